"""The corpus pipeline: from raw documents to token ids, one stored stage after another.

Each stage reads what its predecessor kept and returns the columns of ``documents``; the last
adds the packed token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack.llm import byte_bpe, decontamination, near_duplicates, quality, toxicity
from followtrack.session import run_folder


BROADCAST_IDS = 5_000_000  # up to this many ids, of 8 bytes each, go to every executor


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """All columns as one, beside those ``used``, so that none is overwritten by an operator's."""
    return docs.select(F.struct("*").alias("row"), *used)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those in ``ids`` (doc_id); texts are only shuffled beside a very long list."""
    stored = ids.select("doc_id").distinct().checkpoint()
    listed = F.broadcast(stored) if stored.count() <= BROADCAST_IDS else stored
    return docs.join(listed, "doc_id", "left_anti").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text and site speak for them.  Empty texts are judged like others, and rows
    without id or repeated rows stay or go by their text."""
    model = quality.fit_text_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = quality.score(_packed(docs, "text", "source", "lang"), model, "source", "lang")
    return scored.where(F.col("quality") >= quality.KEPT_FROM).select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity network does not reject; each row is judged by its text alone."""
    model = toxicity.fit_sample(docs, spark.read.parquet(f"{root}/labels.parquet").where(~toxicity.held_out()))
    # The text travels to the Python workers once, beside all other columns as one.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    scored = toxicity.score(docs.select(others, "text"), model).where("score < 0.5")
    return scored.select(*["text" if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, linked from 80 % of joint shingles.  Texts
    without words and rows without id stay; rows that repeat an id stay or go together."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs, percent=80).where("not kept"))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item.  Rows without id stay; rows that repeat an id go
    together."""
    return _without(docs, decontamination.leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their packed token ids and the number of them."""
    encoded = byte_bpe.encode(docs, byte_bpe.rank_lines())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmark items", no_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is stored and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
