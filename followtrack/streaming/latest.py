"""A continuously updated latest profile per active account.

The newest ok response per requested username is kept in Spark's checkpointed state
store by a streaming aggregation (max by fetched_at, then request_id), so late rows
never overwrite newer ones and repeated deliveries change nothing.  After every batch a
new version of the table of names is written; a replayed batch rewrites its own version.
Readers match the names to the registry as it stands then, so pausing or activating an
account shows at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followtrack import schemas
from followtrack.functions.profile_json import classify_responses
from followtrack.operators.history import active_accounts
from followtrack.session import newest_version, use_profile_semantics
from followtrack.sources.landing import read_response_stream
from followtrack.sources.tables import read_table

CURRENT_COLUMNS = ["account_id", "username", "request_id", *schemas.PROFILE_FIELDS, "fetched_at"]
_NAMES_SCHEMA = (
    "username string, fetched_at timestamp_ntz, request_id bigint, follower_count bigint, "
    "profile_pic_url string, full_name string, biography string"
)
_VALUES = ["fetched_at", "request_id", *schemas.PROFILE_FIELDS]


def _names(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest version of the table of names, or the newest written before a batch."""
    n = newest_version(spark, table, before)
    if n is None:
        return spark.createDataFrame([], _NAMES_SCHEMA)
    return spark.read.schema(_NAMES_SCHEMA).parquet(f"{table}/version={n}")


def current_profiles(spark: SparkSession, out: str, registry_path: str) -> DataFrame:
    """The latest profile of every account that is active now."""
    active = active_accounts(read_table(spark, registry_path, schemas.ACCOUNTS)).withColumnRenamed("id", "account_id")
    return _names(spark, f"{out}/latest").join(active, "username").select(*CURRENT_COLUMNS)


def start_latest_profiles(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    registry_path: str | None = None,
) -> StreamingQuery:
    """Keep the newest ok response per name under ``{out}/latest``.  With ``registry_path`` each batch
    also writes the profiles of the accounts active at that time to ``{out}/current``."""
    use_profile_semantics(spark)
    ok = classify_responses(read_response_stream(spark, landing, fmt, max_files_per_trigger)).where(
        F.col("outcome") == "ok"
    )
    best = ok.groupBy("username").agg(
        F.max(F.struct(*_VALUES)).alias("best")
    )
    table = f"{out}/latest"

    def per_batch(changed: DataFrame, batch_seq: int) -> None:
        known = _names(spark, table, before=batch_seq).unionByName(changed.select("username", "best.*"))
        merged = known.groupBy("username").agg(F.max(F.struct(*_VALUES)).alias("best")).select("username", "best.*")
        merged.write.mode("overwrite").parquet(f"{table}/version={batch_seq}")
        if registry_path:
            current_profiles(spark, out, registry_path).write.mode("overwrite").parquet(f"{out}/current/version={batch_seq}")

    writer = (
        best.writeStream.outputMode("update").foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
