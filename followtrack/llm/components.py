"""Connected components of a table of links, as a distributed union-find.

Every round joins each node to the smallest node it knows: first its larger neighbours
(path compression), then its smaller ones (union).  The number of rounds grows with the
logarithm of a component's size, and a node with very many links is never gathered: its
smallest neighbour is a combinable aggregate, and the join back can be split by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrack.session import checkpoint_root


def _nearest(links: DataFrame) -> DataFrame:
    """Per ``u`` its smallest ``v``, stored so that the join back deals both sides anew."""
    return links.groupBy("u").agg(F.min("v").alias("m")).checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links``,
    a table of pairs in columns ``a`` and ``b``.  Pairs with a NULL or equal ends count for
    nothing; repeated pairs count once."""
    checkpoint_root(links.sparkSession)
    state = None
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
        .checkpoint()
    )
    while True:
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state = found
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (
            both.join(_nearest(both), "u")
            .where("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
            .distinct()
            .checkpoint()
        )
        smallest = _nearest(larger)
        edges = (
            larger.join(smallest, "u")
            .where("v <> m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.select("u", F.col("m").alias("v")))
            .distinct()
            .checkpoint()
        )
