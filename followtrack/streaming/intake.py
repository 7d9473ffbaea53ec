"""The intake of the collector's files as a stream: lines that fit go to the landing, all others to
a quarantine with their exact text, each once however often it is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followtrack import schemas
from followtrack.sources.landing import fitting_line

COLUMNS = [f.name for f in schemas.RESPONSES.fields]


def start_intake(
    spark: SparkSession,
    files: str,
    out: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Take in JSON lines as they arrive in ``files``.

    Each batch writes ``{out}/batch=<n>`` once, split into ``kind=landing`` and ``kind=quarantine``;
    a batch that runs again after a restart replaces its own folder.  Repeats are told by a
    checkpointed state of request ids and of the digests of lines that don't fit."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(files).select("value")
    rows = fitting_line(lines, "value").withColumn("_digest", F.sha2("rejected_line", 256))
    once = rows.dropDuplicates(["request_id", "_digest"]).drop("_digest")

    def per_batch(batch: DataFrame, number: int) -> None:
        kind = F.when(F.col("rejected_line").isNull(), "landing").otherwise("quarantine")
        batch.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(f"{out}/batch={number:08d}")

    writer = once.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def taken_in(spark: SparkSession, out: str, kind: str | None = None) -> DataFrame:
    """Rows taken in so far, with ``rejected_line`` for those that don't fit; ``kind`` (landing or
    quarantine) reads only that part."""
    rows = spark.read.schema(f"{schemas.RESPONSES.simpleString()[7:-1].replace(':', ' ')}, rejected_line string, batch string, kind string").parquet(out)
    return (rows if kind is None else rows.where(F.col("kind") == kind)).select(*COLUMNS, "rejected_line")
