"""Groups of near-duplicate texts by SuperMinHash.

1. Every text gets a SuperMinHash signature of its distinct five-word shingles.  Each
   shingle deals one value to every place of the signature along a random permutation, in
   rising order, so a text stops as soon as no place can improve.
2. Texts with equal shingle sets become one representative, however many there are.
3. Signatures are cut into bands.  Texts that share no band with another are done.
4. The others are compared on their full shingle sets.  Pairs come from shared shingles at
   the rare end of a common order, where two similar enough texts must meet.  Within the
   texts that meet at one shingle, each is first compared with the most central text only;
   what is then still unconnected is compared with the texts that its size allows.
5. A distributed union-find turns confirmed links into groups.

A group of copies is thus never expanded into pairs, and no link between different texts is
given up for size.  With 16 bands of 4, a pair at the threshold shares no band with
probability 0.00001; closer pairs with less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack.llm.columns import with_batch_columns
from followtrack.llm.components import components
from followtrack.llm.shingles import mix, packed_lists, shingle_sets
from followtrack.session import checkpoint_root

BANDS, BAND_ROWS = 16, 4
PERCENT = 85  # of the union of two texts' shingles that they must share
COUNTERS = 1 << 20  # hashed counters that tell frequent shingles from rare ones


def super_minhash(values: np.ndarray, owner: np.ndarray, n: int, places: int) -> np.ndarray:
    """Signatures of ``n`` sets; ``values`` are their elements and ``owner`` whose they are.
    A set without elements keeps infinity everywhere."""
    signature = np.full(n * places, np.inf)
    order = None
    for level in range(places):
        draw = mix(values + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
        value = level + (draw >> np.uint64(32)) * 2.0**-32
        swap = level + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places - level) >> np.uint64(32)).astype(np.int64)
        row = np.arange(len(values))
        if order is None:
            place = swap
        else:
            place = order[row, swap].astype(np.int64)
            order[row, swap] = order[row, level]
        np.minimum.at(signature, owner * places + place, value)
        open_ = signature.reshape(n, places).max(axis=1)[owner] > level + 1
        if not open_.any():
            break
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint16), (int(open_.sum()), 1))
            order[np.arange(len(order)), place[open_]] = 0
        else:
            order = order[open_]
        values, owner = values[open_], owner[open_]
    return signature.reshape(n, places)


def sketches(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by n_shingles, set_key (equal for equal shingle sets) and bands."""

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        sets = shingle_sets(texts)
        sizes = np.array([len(s) for s in sets])
        signature = super_minhash(
            np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), len(sets), BANDS * BAND_ROWS)
        cells = mix(signature.view(np.uint64)).reshape(len(sets), BANDS, BAND_ROWS)
        bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(BAND_ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, i])
        return {
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_key": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            "bands": packed_lists(list(bands)),
        }

    return with_batch_columns(df, text, compute, "n_shingles long, set_key binary, bands array<long>", False)


def _shingle_table(df: DataFrame) -> DataFrame:
    """id and sorted shingle hashes of each text in ``df`` (id, text)."""
    return with_batch_columns(df, "text", lambda t: {"shingles": packed_lists(shingle_sets(t))}, "shingles array<long>", False)


def _slot(values: np.ndarray) -> np.ndarray:
    return (values.view(np.uint64) >> np.uint64(44)).astype(np.int64) % COUNTERS


def _frequencies(sets: DataFrame) -> np.ndarray:
    """Hashed counters of the shingles that repeat within a partition.  They only order
    shingles, so any collision or omission costs time, never a link."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_slot(batch.column(0).flatten().to_numpy()), minlength=COUNTERS)
        slots = np.flatnonzero(total > 2)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    found = sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, dtype=np.int64)
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    return out


def _rare_ends(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, id, n, cap): the shingles at the rare end of each set where a similar enough
    set must meet it first, and the size a partner may have that first meets it there."""
    shared = sets.sparkSession.sparkContext.broadcast(_frequencies(sets).astype(np.int32))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches:
            lists = batch.column(1)
            edges, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            keys, caps, sizes = [], [], []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                own, n = flat[a:b], b - a
                ends = n - -(-percent * n // 100) + 1
                keys.append(own[np.lexsort((own, frequency[_slot(own)]))[:ends]])
                caps.append((n - np.arange(ends)) * (100 + percent) // percent - n)
                sizes.append(ends)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(keys)),
                pa.array(np.repeat(batch.column(0).to_numpy(), sizes)),
                pa.array(np.repeat(np.diff(edges).astype(np.int64), sizes)),
                pa.array(np.concatenate(caps).astype(np.int64)),
            ], names=["shingle", "id", "n", "cap"])

    return sets.select("id", "shingles").mapInArrow(compute, "shingle long, id long, n long, cap long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return pairs.distinct().join(left, "a").join(right, "b").where(
        100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect every two similar enough sets, directly or through others."""
    ends = _rare_ends(sets, percent).checkpoint()
    # The most central text of those that meet at a shingle has the fewest rarer shingles.
    meetings = (
        ends.groupBy("shingle")
        .agg(F.max(F.struct(F.col("cap") - F.col("n"), -F.col("id"), "n", "cap")).alias("c"),
             F.min("id").alias("lo"), F.max("id").alias("hi"))
        .where("lo <> hi")
        .select("shingle", (-F.col("c.col2")).alias("centre"), F.col("c.n").alias("centre_n"), F.col("c.cap").alias("centre_cap"))
        .checkpoint()
    )
    met = ends.join(meetings, "shingle")
    first = _confirmed(
        met.where("id <> centre and n <= centre_cap and centre_n <= cap")
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")), sets, percent).checkpoint()
    group = components(first).checkpoint()
    own = group.select(F.col("node").alias("id"), F.col("component").alias("g"))
    central = group.select(F.col("node").alias("centre"), F.col("component").alias("centre_g"))
    placed = (
        met.join(own, "id", "left").join(central, "centre", "left")
        .select("shingle", "id", "n", "cap", F.coalesce("g", "id").alias("g"),
                (F.coalesce("g", "id") != F.coalesce("centre_g", "centre")).alias("apart"))
        .checkpoint()
    )
    # Only texts apart from the centre's group are compared further, with partners that fit.
    bounds = (
        placed.groupBy("shingle")
        .agg(F.min("n").alias("least_n"), F.max("cap").alias("most_cap"),
             F.min(F.when(F.col("apart"), F.col("n"))).alias("apart_n"),
             F.max(F.when(F.col("apart"), F.col("cap"))).alias("apart_cap"))
        .where("apart_n is not null").checkpoint()
    )
    fitting = placed.join(bounds, "shingle")
    x = fitting.where("apart and least_n <= cap and n <= most_cap").select("shingle", *[F.col(c).alias(f"x_{c}") for c in ("id", "n", "cap", "g")])
    y = fitting.where("n <= apart_cap and apart_n <= cap").select("shingle", "id", "n", "cap", "g")
    rest = x.join(y, "shingle").where("x_g <> g and n <= x_cap and x_n <= cap").select(
        F.least("id", "x_id").alias("a"), F.greatest("id", "x_id").alias("b"))
    return first.union(_confirmed(rest, sets, percent))


def near_duplicate_groups(df: DataFrame, percent: int = PERCENT, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: the id, n_shingles, component_id and kept.

    Texts are linked if they share at least ``percent`` % of their joint shingles (80 or more,
    as the bands are laid out for that); component_id is the smallest id reachable by links
    and kept marks that document.  Texts that are NULL or without words are linked with
    nothing.  Rows that repeat an id are one document; a row without id stays on its own,
    with a NULL component_id, and is kept.
    """
    checkpoint_root(df.sparkSession)
    plain = df.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = sketches(plain).checkpoint()
    sets = (
        sketched.where("n_shingles > 0 and id is not null")
        .groupBy("set_key").agg(F.min(F.struct("id", "bands")).alias("first"))
        .select("set_key", "first.*").checkpoint()
    )
    banded = sets.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo <> hi").select("band").checkpoint()
    candidates = banded.join(shared, "band").select("id").distinct()
    compared = _shingle_table(plain.join(candidates, "id", "left_semi").dropDuplicates(["id"])).checkpoint()
    group = components(_links(compared, percent))
    labels = sets.select("id", "set_key").join(group, F.col("id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id")).checkpoint()
    return sketched.join(labels, "set_key", "left").select(
        F.col("id").alias(id), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
