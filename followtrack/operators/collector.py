"""Health of the outside collector: repeated deliveries, late rows, duplicate requests,
status mix, sweep runs and the load per username."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrack.functions.timestamps import micros_between
from followtrack.operators.ordering import number_bounded


def distinct_responses(responses: DataFrame, *cols: str) -> DataFrame:
    """One row per request_id (repeated deliveries are identical copies)."""
    picked = responses.select("request_id", *cols) if cols else responses
    return picked.dropDuplicates(["request_id"])


def response_duplicates(responses: DataFrame) -> DataFrame:
    """request_ids delivered more than once, with the number of copies."""
    return (
        responses.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_responses(responses: DataFrame, sweep_runs: DataFrame) -> DataFrame:
    """Responses fetched before their sweep started, and by how many seconds."""
    runs = sweep_runs.select("sweep_id", "started_at")
    x = distinct_responses(responses, "sweep_id", "fetched_at").join(runs, "sweep_id")
    lag_us = micros_between(F.col("fetched_at"), F.col("started_at"))
    return x.where(F.col("fetched_at") < F.col("started_at")).select(
        "request_id", "sweep_id", "fetched_at", "started_at",
        (lag_us / F.lit(1_000_000.0)).alias("lag_seconds"),
    )


def duplicate_fetches_per_sweep(responses: DataFrame) -> DataFrame:
    """(sweep, username) pairs requested more than once, by distinct request_id."""
    return (
        distinct_responses(responses, "sweep_id", "username")
        .groupBy("sweep_id", "username").agg(F.count(F.lit(1)).alias("n_requests"))
        .where(F.col("n_requests") > 1)
    )


def http_status_daily(responses: DataFrame) -> DataFrame:
    """Responses per calendar day and HTTP status; transport failures (NULL) included."""
    return (
        distinct_responses(responses, "http_status", "fetched_at")
        .groupBy(F.to_date("fetched_at").alias("day"), "http_status")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sweep_run_health(sweep_runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per logged sweep: duration, crash flag, landed responses and transport failures."""
    landed = distinct_responses(responses, "sweep_id", "http_status").groupBy("sweep_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("http_status").isNull()).alias("n_transport_failures"),
    )
    dur_us = micros_between(F.col("started_at"), F.col("finished_at"))
    return sweep_runs.join(landed, "sweep_id", "left").select(
        "sweep_id", "trigger_kind", "started_at",
        F.col("finished_at").isNull().alias("crashed"),
        (dur_us / F.lit(60_000_000.0)).alias("duration_minutes"),
        F.coalesce("n_responses", F.lit(0)).cast("long").alias("n_responses"),
        F.coalesce("n_transport_failures", F.lit(0)).cast("long").alias("n_transport_failures"),
    )


def approx_distinct_usernames_daily(responses: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per day: exact response count and the number of distinct requested names.

    By default the distinct count is exact, in two combinable aggregation steps (distinct
    (day, name) pairs, then a count per day); it meets any error bound and here costs
    less than a precise sketch, whose wide register arrays slow Spark's aggregation.
    With ``rsd`` a HyperLogLog++ estimate with that relative standard deviation is used.
    """
    d = distinct_responses(responses, "username", "fetched_at").withColumn("day", F.to_date("fetched_at"))
    if rsd is not None:
        return d.groupBy("day").agg(
            F.count(F.lit(1)).alias("n_responses"), F.approx_count_distinct("username", rsd).alias("n_usernames"))
    return d.groupBy("day", "username").agg(F.count(F.lit(1)).alias("n")).groupBy("day").agg(
        F.sum("n").alias("n_responses"), F.count("username").alias("n_usernames"))


def heavy_hitter_usernames(responses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested usernames.  Counting per name is a combinable aggregate,
    so Spark's exact count is as cheap as a sketch here and its error is zero."""
    counts = distinct_responses(responses, "username").groupBy("username").agg(
        F.count(F.lit(1)).alias("n_estimate")
    )
    top = counts.orderBy(F.desc("n_estimate"), F.asc("username")).limit(k)
    return number_bounded(top, [F.desc("n_estimate"), F.asc("username")], "rank").select(
        F.col("rank").cast("int").alias("rank"), "username", "n_estimate"
    )


def outcome_daily(parsed: DataFrame) -> DataFrame:
    """Classified responses per calendar day and outcome: the batch counterpart of the
    hourly stream monitor, for any account, tracked or not."""
    return parsed.groupBy(F.to_date("fetched_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("n")
    )
