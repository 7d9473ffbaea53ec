"""Licences inside documents, by the Dice coefficient over word bigrams.

A document is read in four grains: sentences and lines, sentences that may run over several
lines, paragraphs (lines up to one without letters or digits), and the whole text.  Each passage
is compared only with the licence templates whose size lets them reach the wanted coefficient, and
must agree with them on the words that tell licences apart.  Everything runs as Spark expressions
and joins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack.llm.license_texts import EXTENDED, NOTICES, TEXTS

LEAST_DICE = 80  # per cent


# Words that change what a notice says, however alike the rest is.
DECIDING = ("nd", "nc", "sa", "lesser", "affero", "not", "never", "isn")
_SHORT = {r"noderiv\w*": "nd", "noncommercial": "nc", "sharealike": "sa"}
_VERSION = r"\b(?:version|licen[cs]e|attribution|by|sa|nc|nd|cc0|gpl|v) v?(\d{1,2}(?: \d{1,2}\b)?)"


def words(text: Column) -> Column:
    """Lower-case words of the normalised text."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def bigrams(read: Column) -> Column:
    """Distinct pairs of neighbouring words, as hashes; fewer than two words: none."""
    return F.array_distinct(F.zip_with(
        F.slice(read, 1, F.greatest(F.size(read) - 1, F.lit(0))), F.slice(read, 2, F.size(read)),
        lambda a, b: F.xxhash64(a, b)))


def deciding(text: Column) -> Column:
    """The versions, kinds and negations that ``text`` names, in order."""
    read = F.array_join(words(text), " ")
    for long, short in _SHORT.items():
        read = F.regexp_replace(read, rf"\b{long}\b", short)
    versions = F.transform(F.regexp_extract_all(read, F.lit(_VERSION), F.lit(1)), lambda v: F.regexp_replace(v, " 0$", ""))
    clauses = F.regexp_extract_all(read, F.lit(r"\b\d clause"), F.lit(0))
    return F.array_sort(F.array_distinct(F.concat(versions, clauses, F.filter(F.split(read, " "), lambda w: w.isin(*DECIDING)))))


def telling_words(least: int = LEAST_DICE) -> list[str]:
    """Words of which every close enough passage has one: a passage holds at least
    least / (200 - least) of a template's pairs, and fewer pairs than that are without these words."""
    found: set[str] = set()
    for text in [t for texts in (*NOTICES.values(), *TEXTS.values()) for t in texts]:
        read = re.findall(r"[^\W_]+", text.lower())
        pairs = set(zip(read, read[1:]))
        for word in sorted(set(read), key=lambda w: (-len(w), w)):
            if sum(found.isdisjoint(p) for p in pairs) * (200 - least) < least * len(pairs):
                break
            found.add(word)
    return sorted(found)


def templates(spark: SparkSession, least: int = LEAST_DICE) -> DataFrame:
    """(license, template, longer, pairs, size): each template with every size a passage may have;
    ``longer`` is a licence that holds the same text.
    Sizes count repeated pairs too, so that a passage's distinct pairs, which the coefficient
    compares, need to be found only where its length fits."""
    rows = [(name, text, None) for name, texts in NOTICES.items() for text in texts]
    rows += [(name, text, EXTENDED.get(name)) for name, texts in TEXTS.items() for text in texts]
    sized = spark.createDataFrame(rows, "license string, template string, longer string").withColumn("read", words(F.col("template")))
    low = F.ceil(F.size("pairs") * least / (200 - least))
    high = F.floor((F.size("read") - 1) * (200 - least) / least)
    return sized.withColumn("pairs", bigrams(F.col("read"))).select(
        "license", "template", "longer", "pairs", F.explode(F.sequence(low.cast("int"), high.cast("int"))).alias("size"))


def licenses(df: DataFrame, known: DataFrame, least: int = LEAST_DICE, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, license, dice, passage): the best passage of each licence that a document holds.

    NULL, empty and licence-free texts give no row; rows that repeat an id count as one
    document, and rows without id keep a NULL id together.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    paragraphs = F.split(whole, r"\n[^\p{L}\p{N}\n]*\n")
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, r"(?<=[.!?])\s+")))
    passages = F.array_distinct(F.concat(F.split(whole, r"(?<=[.!?:;])\s+|\n"), sentences, paragraphs, F.array(whole)))
    may_state = F.exists(words(whole), lambda w: w.isin(telling_words(least)))
    limits = known.agg(F.min("size").alias("low"), F.max("size").alias("high")).first()
    return (
        df.where(may_state).select(F.col(id).alias("id"), F.explode(passages).alias("passage"))
        .withColumn("read", words(F.col("passage")))
        .withColumn("size", F.size("read") - 1)
        .where(F.col("size").between(limits.low, limits.high))
        .withColumn("own", bigrams(F.col("read")))
        .join(F.broadcast(known), "size")
        .withColumn("common", F.size(F.array_intersect("own", "pairs")))
        .withColumn("both", F.size("own") + F.size("pairs"))
        .where(200 * F.col("common") >= least * F.col("both"))
        .where(deciding(F.col("passage")) == deciding(F.col("template")))
        .withColumn("dice", 2 * F.col("common") / F.col("both"))
        # A passage states the licence it is closest to.
        .groupBy("id", "passage").agg(F.max(F.struct("dice", "license", "longer")).alias("closest"))
        .select("id", "passage", "closest.*")
        .groupBy("id", "license").agg(
            F.max(F.struct("dice", "passage")).alias("best"),
            F.when(F.bool_and(F.col("longer").isNotNull()), F.max("longer")).alias("longer"))
        .groupBy("id").agg(F.collect_list(F.struct("license", "best", "longer")).alias("held"))  # one per licence
        .select("id", F.explode(F.filter("held", lambda h: ~F.coalesce(
            F.array_contains("held.license", h["longer"]), F.lit(False)))).alias("h"))
        .select(F.col("id").alias(id), "h.license", "h.best.dice", "h.best.passage")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents state."""
    return licenses(spark.read.parquet(f"{root}/documents.parquet"), templates(spark))
