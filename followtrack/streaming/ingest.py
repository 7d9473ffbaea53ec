"""The sweep as a stream: landed responses keep the profile history current.

Each micro-batch is classified, repeated request_ids are dropped by a checkpointed
streaming de-duplication (so a delivery repeated in a later landing yields nothing), and
``foreachBatch`` runs the batch sweep against the registry as it stands then.  Every
output of a batch lives in a folder named for the batch, so a replayed batch overwrites
its own files; new history ids continue from a small per-batch ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followtrack import schemas
from followtrack.functions.profile_json import classify_responses
from followtrack.plans.sweep_jobs import read_history, run_sweep
from followtrack.session import path_exists, use_profile_semantics
from followtrack.sources.landing import read_response_stream
from followtrack.sources.tables import read_table


def _next_id(spark: SparkSession, ledger: str, batch_seq: int, first_id: int):
    """First history id of batch ``batch_seq``: one past the last id of earlier batches.

    Batch numbers run consecutively, so the entry of the batch before is read directly;
    the whole ledger is scanned only when that entry is absent."""
    if not path_exists(spark, ledger):
        return first_id
    before = f"{ledger}/batch={batch_seq - 1:08d}"
    if batch_seq > 0 and path_exists(spark, f"{before}/_SUCCESS"):
        return int(spark.read.parquet(before).first()["last_id"]) + 1
    last = (
        spark.read.parquet(ledger).where(F.col("batch_seq") < batch_seq)
        .agg(F.max("last_id")).first()[0]
    )
    return first_id if last is None else int(last) + 1


def start_ingest(
    spark: SparkSession,
    landing: str,
    registry_path: str,
    out: str,
    checkpoint: str,
    *,
    job: str = "incremental_ingest",
    first_history_id: int = 1,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental sweep; history rows go to ``{out}/history``."""
    use_profile_semantics(spark)
    parsed = classify_responses(
        read_response_stream(spark, landing, fmt, max_files_per_trigger)
    ).dropDuplicates(["request_id"])
    ledger = f"{out}/_history_ids"

    def per_batch(batch: DataFrame, batch_seq: int) -> None:
        accounts = read_table(spark, registry_path, schemas.ACCOUNTS)
        base = _next_id(spark, ledger, batch_seq, first_history_id)
        name = f"{job}-{batch_seq:08d}"
        paths = run_sweep(spark, accounts, batch, out, name, base, include_unanswered=False)
        added = read_history(spark, paths["history"]).count()
        spark.createDataFrame(
            [(batch_seq, base + added - 1)], "batch_seq long, last_id long"
        ).write.mode("overwrite").parquet(f"{ledger}/batch={batch_seq:08d}")

    writer = parsed.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_history(spark: SparkSession, out: str) -> DataFrame:
    """The history rows the stream has appended so far."""
    return read_history(spark, f"{out}/history")
