"""A collection sweep over landed responses: matching to active accounts, history rows,
the quarantine, per-outcome counts, coverage and failure tracking.

A response belongs to every active account whose username equals the requested name
exactly; the name inside the body plays no part.  Responses are parsed before repeated
deliveries are dropped, so only the small parsed columns cross the shuffle, never the
raw bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrack import schemas
from followtrack.functions.profile_json import classify_responses
from followtrack.functions.text import loose_handle
from followtrack.operators.history import active_accounts
from followtrack.session import checkpoint_root

HISTORY_ROW = ["request_id", "account_id", *schemas.PROFILE_FIELDS, "checked_at"]


def parse_distinct(responses: DataFrame, follow_key_fallback: bool = False) -> DataFrame:
    """Classify responses and keep one row per request_id (repeated deliveries are copies).

    Bodies are parsed where they are read; only the small parsed columns are shuffled."""
    return classify_responses(responses, follow_key_fallback).dropDuplicates(["request_id"])


def matched_pairs(accounts: DataFrame, parsed: DataFrame) -> DataFrame:
    """(active account, response) pairs by exact requested username.

    The registry side is small next to the responses; adaptive execution broadcasts it
    when its measured size allows and otherwise splits a hot username's partition."""
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    return parsed.join(active, "username", "inner")


def history_rows(pairs: DataFrame) -> DataFrame:
    """History rows a sweep appends: one per (ok response, matching active account)."""
    return pairs.where(F.col("outcome") == "ok").select(
        "request_id", "account_id", *schemas.PROFILE_FIELDS, F.col("fetched_at").alias("checked_at")
    )


def unanswered_accounts(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Active accounts without any landed response for their exact username.  Raw responses
    do as well as parsed ones; reading only their names spares a second parse."""
    asked = responses.select("username").distinct()
    return active_accounts(accounts).join(asked, "username", "left_anti").select(
        F.col("id").alias("account_id"), "username"
    )


def sweep_rejects(
    accounts: DataFrame, parsed: DataFrame, pairs: DataFrame | None = None, landed: DataFrame | None = None
) -> DataFrame:
    """The quarantine: non-ok (account, response) pairs plus 'no_response' per unanswered
    active account."""
    pairs = matched_pairs(accounts, parsed) if pairs is None else pairs
    failed = pairs.where(F.col("outcome") != "ok").select(
        "account_id", "username", "request_id", "http_status", "outcome"
    )
    silent = unanswered_accounts(accounts, parsed if landed is None else landed).select(
        "account_id", "username",
        F.lit(None).cast("long").alias("request_id"),
        F.lit(None).cast("int").alias("http_status"),
        F.lit("no_response").alias("outcome"),
    )
    return failed.unionByName(silent)


def sweep_summary(
    accounts: DataFrame, parsed: DataFrame, pairs: DataFrame | None = None, landed: DataFrame | None = None
) -> DataFrame:
    """Items per outcome: matched pairs plus one 'no_response' per unanswered active
    account; ('no_active_accounts', 0) when the registry tracks nobody."""
    pairs = matched_pairs(accounts, parsed) if pairs is None else pairs
    counts = pairs.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    silent = unanswered_accounts(accounts, parsed if landed is None else landed).agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > 0
    ).select(F.lit("no_response").alias("outcome"), "n")
    nobody = active_accounts(accounts).agg(F.count(F.lit(1)).alias("_a")).where(
        F.col("_a") == 0
    ).select(F.lit("no_active_accounts").alias("outcome"), F.lit(0).cast("long").alias("n"))
    return counts.unionByName(silent).unionByName(nobody)


def response_matching(accounts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per active account: matched responses, ok ones, and first and last fetch time."""
    per_name = parsed.groupBy("username").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    return active.join(per_name, "username", "left").select(
        "account_id", "username",
        F.coalesce("n_responses", F.lit(0)).cast("long").alias("n_responses"),
        F.coalesce("n_ok", F.lit(0)).cast("long").alias("n_ok"),
        "first_fetched_at", "last_fetched_at",
    )


def sweep_coverage(accounts: DataFrame, parsed: DataFrame, sweep_runs: DataFrame) -> DataFrame:
    """Per logged sweep: landed responses, ok ones, active accounts with an ok response
    that sweep, the active count and the covered share."""
    # One pass over the responses: per sweep and name, then with the accounts of that name.
    named = active_accounts(accounts).groupBy("username").agg(F.count(F.lit(1)).alias("_accounts"))
    per_sweep = (
        parsed.groupBy("sweep_id", "username")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "ok").alias("ok"))
        .join(named, "username", "left")
        .groupBy("sweep_id").agg(
            F.sum("n").alias("n_responses"), F.sum("ok").alias("n_ok"),
            F.sum(F.when(F.col("ok") > 0, F.col("_accounts"))).alias("n_accounts_ok"))
    )
    n_active = active_accounts(accounts).select(F.count(F.lit(1))).scalar()
    return (
        sweep_runs.select("sweep_id", "started_at")
        .join(per_sweep, "sweep_id", "left")
        .select(
            "sweep_id", "started_at",
            F.coalesce("n_responses", F.lit(0)).cast("long").alias("n_responses"),
            F.coalesce("n_ok", F.lit(0)).cast("long").alias("n_ok"),
            F.coalesce("n_accounts_ok", F.lit(0)).cast("long").alias("n_accounts_ok"),
            n_active.alias("n_active"),
        )
        .withColumn(
            "coverage",
            F.when(F.col("n_active") > 0, F.col("n_accounts_ok") / F.col("n_active")),
        )
    )


def failure_streaks(accounts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per active account with matched responses: attempts, failures since the last ok
    response (by fetched_at, then request_id), the last ok time and the last attempt."""
    day = F.to_date("fetched_at").alias("day")
    checkpoint_root(parsed.sparkSession)
    attempts = parsed.select("username", "request_id", "fetched_at", "outcome", day).checkpoint()
    daily = attempts.groupBy("username", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("fetched_at").alias("last"),
        F.max(F.when(F.col("outcome") == "ok", F.struct("fetched_at", "request_id"))).alias("ok"),
    )
    head = daily.groupBy("username").agg(
        F.sum("n").alias("attempts"), F.max("last").alias("last_attempt_at"), F.max("ok").alias("_last_ok"),
        F.collect_list(F.struct("day", "n")).alias("_days"),  # one entry per calendar day
    ).withColumn("_ok_day", F.to_date("_last_ok.fetched_at")).checkpoint()
    # Later days count as a whole; single attempts matter only on the day of the last ok one.
    same_day = (
        attempts.join(head.select("username", F.col("_ok_day").alias("day"), "_last_ok"), ["username", "day"])
        .where(F.struct("fetched_at", "request_id") > F.col("_last_ok"))
        .groupBy("username").agg(F.count(F.lit(1)).alias("_same_day"))
    )
    later = F.aggregate(
        F.filter("_days", lambda d: F.col("_ok_day").isNull() | (d["day"] > F.col("_ok_day"))),
        F.lit(0).cast("long"), lambda n, d: n + d["n"])
    after = head.join(same_day, "username", "left").select(
        "username", (later + F.coalesce("_same_day", F.lit(0))).alias("current_failures"))
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    return active.join(head, "username").join(after, "username", "left").select(
        "account_id", "username", "attempts",
        F.coalesce("current_failures", F.lit(0)).cast("long").alias("current_failures"),
        F.col("_last_ok").getField("fetched_at").alias("last_ok_at"),
        "last_attempt_at",
    )


def chronic_failures(accounts: DataFrame, parsed: DataFrame, min_attempts: int = 5) -> DataFrame:
    """Active accounts fetched at least ``min_attempts`` times without one ok response,
    with their most frequent outcome (ties to the alphabetically first)."""
    per_name = parsed.groupBy("username", "outcome").agg(F.count(F.lit(1)).alias("n")).groupBy("username").agg(
        F.sum("n").alias("attempts"),
        F.max(F.col("outcome") == "ok").alias("_ok"),
        F.min(F.struct((-F.col("n")).alias("n"), "outcome")).alias("_top"),
    )
    chronic = per_name.where(~F.col("_ok") & (F.col("attempts") >= min_attempts)).select(
        "username", "attempts", F.col("_top.outcome").alias("top_outcome"), (-F.col("_top.n")).alias("top_outcome_n"))
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    return active.join(chronic, "username").select(
        "account_id", "username", F.col("attempts").cast("long").alias("attempts"),
        "top_outcome", "top_outcome_n",
    )


def untracked_responses(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Distinct responses for names no active account has exactly: 'inactive' when a
    registry account has the name, 'case_or_blank_variant' when it matches an active name
    after trimming and lower-casing, else 'unknown'."""
    distinct = responses.select("request_id", "username").dropDuplicates(["request_id"])
    active = active_accounts(accounts)
    tracked = active.select("username").distinct()
    known = accounts.select("username").distinct().withColumn("_known", F.lit(True))
    loose = active.select(loose_handle(F.col("username")).alias("_loose")).distinct().withColumn(
        "_variant", F.lit(True)
    )
    return (
        distinct.join(tracked, "username", "left_anti")
        .join(known, "username", "left")
        .withColumn("_loose", loose_handle(F.col("username")))
        .join(loose, "_loose", "left")
        .select(
            "request_id", "username",
            F.when(F.col("_known"), F.lit("inactive"))
            .when(F.col("_variant"), F.lit("case_or_blank_variant"))
            .otherwise(F.lit("unknown")).alias("reason"),
        )
    )


def body_username_mismatch(parsed: DataFrame) -> DataFrame:
    """Ok responses whose profile names a different handle than the requested one."""
    return parsed.where(
        (F.col("outcome") == "ok")
        & F.col("body_username").isNotNull()
        & (F.col("body_username") != F.col("username"))
    ).select(
        "request_id",
        F.col("username").alias("requested_username"),
        "body_username",
        (loose_handle(F.col("username")) == loose_handle(F.col("body_username"))).alias("case_only"),
    )
