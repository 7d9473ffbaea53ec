"""Hourly counts of fetch outcomes over the response stream.

Event time is fetched_at.  The stream tolerates rows up to ``lateness`` late: the
watermark bounds both the de-duplication state (a request_id repeats with the same
fetched_at) and the window state.  In append mode a window is written once, when the
watermark has passed its end and it can no longer change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followtrack.functions.profile_json import classify_responses
from followtrack.functions.timestamps import epoch_micros
from followtrack.session import path_exists, use_profile_semantics
from followtrack.sources.landing import read_response_stream

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _as_instant(ntz: Column) -> Column:
    """The instant with the same epoch microseconds; watermarks need zoned timestamps,
    and this keeps hour windows aligned to the zone-less clock in any session zone."""
    return F.timestamp_micros(epoch_micros(ntz))


def _as_ntz(instant: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def outcome_window_counts(classified: DataFrame, lateness: str = "3 days") -> DataFrame:
    """(window_start, window_end, outcome, n) over a stream of classified responses."""
    events = classified.select("request_id", "outcome", _as_instant(F.col("fetched_at")).alias("event_ts"))
    deduped = events.withWatermark("event_ts", lateness).dropDuplicates(["request_id", "event_ts"])
    counts = deduped.groupBy(F.window("event_ts", "1 hour").alias("w"), "outcome").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select(
        _as_ntz(F.col("w.start")).alias("window_start"), _as_ntz(F.col("w.end")).alias("window_end"),
        "outcome", "n",
    )


def start_outcome_windows(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    *,
    lateness: str = "3 days",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Write each closed window once to ``{out}/closed``."""
    use_profile_semantics(spark)
    classified = classify_responses(read_response_stream(spark, landing, fmt, max_files_per_trigger))
    counts = outcome_window_counts(classified, lateness)

    def per_batch(closed: DataFrame, batch_seq: int) -> None:
        closed.write.mode("overwrite").parquet(f"{out}/closed/batch={batch_seq:08d}")

    writer = (
        counts.writeStream.outputMode("append").foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still open in the checkpointed aggregation state (read with Spark's state
    data source), as (window_start, window_end, outcome, n).  The state keeps the
    grouping key (window, outcome) and the count's buffer, named ``count``."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    op = meta.where(F.col("operatorName") == "stateStoreSave").agg(F.min("operatorId")).first()[0]
    state = spark.read.format("statestore").option("operatorId", int(op)).load(checkpoint)
    return state.select(
        _as_ntz(F.col("key.window.start")).alias("window_start"), _as_ntz(F.col("key.window.end")).alias("window_end"),
        F.col("key.outcome").alias("outcome"), F.col("value.count").alias("n"),
    )


def outcome_windows_table(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """Every window seen so far: the closed ones as written, plus the open ones' counts."""
    closed = (
        spark.read.parquet(f"{out}/closed").select("window_start", "window_end", "outcome", "n")
        if path_exists(spark, f"{out}/closed") else None
    )
    still_open = open_windows(spark, checkpoint)
    if closed is None:
        return still_open
    return closed.unionByName(
        still_open.join(closed.select("window_start", "outcome"), ["window_start", "outcome"], "left_anti")
    )
