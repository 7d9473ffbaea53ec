"""A uniform shuffle into shards of exact size, with one exchange.

The partitions of the input and the target blocks form a matrix: how many rows of each
partition go to each block.  In a uniform shuffle its rows follow a multivariate
hypergeometric law.  Each task draws the line of its own partition: it descends a binary
tree over the partitions and splits what the blocks still need between the two halves, with
random numbers that depend only on the seed and the node, so all tasks agree without talking
to each other.  A task then permutes its rows, sends them to their blocks, and each block is
permuted again.  Large shards consist of several blocks, so no task holds a whole shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from followtrack.llm.columns import without
from followtrack.session import checkpoint_root

SHARDS = 40
BLOCK_ROWS = 100_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Exact draw also beyond numpy's limit of a billion items: there by inverting the
    distribution within 40 standard deviations of its mode."""
    if max(good, bad) < 1_000_000_000:
        return int(rng.hypergeometric(good, bad, drawn))
    total = good + bad
    mode = (drawn + 1) * (good + 1) // (total + 2)
    spread = int(40 * np.sqrt(drawn * (good / total) * (bad / total) * (1 - drawn / total) + 1)) + 1
    k = np.arange(max(0, drawn - bad, mode - spread), min(drawn, good, mode + spread) + 1, dtype=np.float64)
    steps = np.log(good - k[:-1]) + np.log(drawn - k[:-1]) - np.log(k[1:]) - np.log(bad - drawn + k[1:])
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.exp(weight - weight.max())
    return int(k[np.searchsorted(np.cumsum(weight), rng.random() * weight.sum())])


def split(rng: np.random.Generator, needed: np.ndarray, drawn: int) -> np.ndarray:
    """How many of ``drawn`` rows, taken at random from rows bound for the blocks in
    ``needed``, are bound for each."""
    out, left = np.zeros_like(needed), int(needed.sum())
    for i in np.flatnonzero(needed):
        if not drawn:
            break
        left -= int(needed[i])
        out[i] = hypergeometric(rng, int(needed[i]), left, drawn) if left else drawn
        drawn -= int(out[i])
    return out


def matrix_line(sizes: np.ndarray, needed: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """Rows that ``partition`` sends to each block; ``sizes`` are those of all partitions."""
    low, high, before = 0, len(sizes), np.concatenate([[0], np.cumsum(sizes)])
    while high - low > 1:
        middle = (low + high) // 2
        first = split(np.random.default_rng([seed, low, high]), needed, int(before[middle] - before[low]))
        low, high, needed = (low, middle, first) if partition < middle else (middle, high, needed - first)
    return needed


def block_sizes(rows: int, shards: int, block_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shard, first slot and size of each block; shards differ by one row at most."""
    sizes = rows // shards + (np.arange(shards) < rows % shards)
    per_shard = max(1, -(-int(sizes.max()) // block_rows))
    cuts = sizes[:, None] * np.arange(per_shard + 1) // per_shard
    return np.repeat(np.arange(shards), per_shard), cuts[:, :-1].ravel(), np.diff(cuts, axis=1).ravel()


def shuffle_into_shards(df: DataFrame, shards: int = SHARDS, seed: int = 7, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within the shard).

    Every row gets a place of its own, whatever it holds: repeated rows and NULLs count like
    others.  Columns named shard or slot are replaced.  The rows are checkpointed first, so
    that a task that is run again sees the same rows in the same order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    rows = without(df, ["shard", "slot"]).checkpoint()
    counted = {r[0]: r[1] for r in rows.groupBy(F.spark_partition_id()).count().collect()}  # one row per partition
    sizes = np.array([counted.get(i, 0) for i in range(max(counted, default=0) + 1)], dtype=np.int64)
    shard, start, needed = block_sizes(int(sizes.sum()), shards, block_rows)
    shared = spark.sparkContext.broadcast((sizes, needed))
    added = [StructField("_block", IntegerType()), StructField("_order", LongType())]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, at = TaskContext.get().partitionId(), 0
        rng, targets = np.random.default_rng([seed, partition]), None
        for batch in batches:
            if targets is None:
                line = matrix_line(*shared.value, partition, seed)
                targets = rng.permutation(np.repeat(np.arange(len(line), dtype=np.int32), line))
            n = batch.num_rows
            arrays = [*batch.columns, pa.array(targets[at : at + n]), pa.array(rng.integers(0, 2**63 - 1, n))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names, "_block", "_order"])
            at += n

    blocks = spark.createDataFrame(
        list(zip(range(len(shard)), shard.tolist(), start.tolist(), strict=True)), "_block int, shard int, _start long")
    within = Window.partitionBy("_block").orderBy("_order")
    return (
        rows.mapInArrow(deal, StructType([*rows.schema.fields, *added]))
        .withColumn("_place", F.row_number().over(within) - 1)
        .join(F.broadcast(blocks), "_block")
        .withColumn("slot", F.col("_start") + F.col("_place"))
        .drop("_block", "_order", "_start", "_place")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
