"""Questions about the profile history: latest rows, the leaderboard, staleness, gaps,
compaction, change logs and validity checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrack import schemas
from followtrack.functions.timestamps import micros_between
from followtrack.operators.ordering import first_per_group, with_position
from followtrack.operators.sequence import with_next_position_value, with_previous

SNAPSHOT_COLUMNS = [f.name for f in schemas.SNAPSHOTS.fields]


def latest_order():
    """Newest first: NULL checked_at counts as the latest; ties to the higher id."""
    return [F.desc_nulls_first("checked_at"), F.desc("id")]


def leaderboard_order():
    """Follower count descending with NULL first, then username and account id."""
    return [F.desc_nulls_first("follower_count"), F.asc("username"), F.asc("account_id")]


# Fields whose change makes a new profile version (text and picture).
VERSION_FIELDS = ["full_name", "biography", "profile_pic_url"]


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts a sweep collects: status exactly 'active' (case and blanks count; NULL is not)."""
    return accounts.where(F.col("status") == schemas.ACTIVE).select("id", "username")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Each account's most recent history row: greatest checked_at, NULL counting as the
    latest, ties to the higher id.  NULL account_id rows form one group of their own."""
    return first_per_group(snapshots, ["account_id"], latest_order())


def ranked_latest(accounts: DataFrame, latest: DataFrame) -> DataFrame:
    """Active accounts joined to their latest row, numbered in leaderboard order."""
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    joined = active.join(latest.drop("id"), "account_id", "inner")
    ranked = with_position(joined, leaderboard_order(), "position")
    return ranked.select(
        "position", "account_id", "username", *schemas.PROFILE_FIELDS, "checked_at"
    )


def leaderboard(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Active accounts ranked by the follower count of their latest observation: NULL
    counts first, then username and account id.  No age limit; accounts without history
    are absent and orphaned history is ignored."""
    return ranked_latest(accounts, latest_snapshot(snapshots))


def account_profiles_all(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every registry account with its latest observed profile, or NULLs without history."""
    latest = latest_snapshot(snapshots.where(F.col("account_id").isNotNull()))
    latest = latest.select(
        F.col("account_id").alias("id"), F.lit(True).alias("has_history"),
        *schemas.PROFILE_FIELDS, "checked_at",
    )
    return accounts.select("id", "username", "status").join(latest, "id", "left").select(
        "id", "username", "status",
        F.coalesce("has_history", F.lit(False)).alias("has_history"),
        *schemas.PROFILE_FIELDS, "checked_at",
    )


def stale_profiles(
    accounts: DataFrame,
    snapshots: DataFrame,
    as_of=None,
    max_age: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Active accounts whose latest observation is missing, of unknown age or older than
    ``as_of - max_age``; ``as_of`` defaults to the newest observation in the history."""
    if as_of is None:
        as_of_col = snapshots.select(F.max("checked_at")).scalar()
    else:
        as_of_col = F.lit(as_of).cast("timestamp_ntz")
    cutoff = as_of_col - F.make_dt_interval(secs=F.lit(max_age.total_seconds()))
    latest = latest_snapshot(snapshots.where(F.col("account_id").isNotNull())).select(
        F.col("account_id").alias("id"), F.lit(True).alias("_seen"), "checked_at"
    )
    joined = active_accounts(accounts).join(latest, "id", "left")
    reason = (
        F.when(F.col("_seen").isNull(), F.lit("never_checked"))
        .when(F.col("checked_at").isNull(), F.lit("unknown_age"))
        .when(F.col("checked_at") < cutoff, F.lit("stale"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "id", "username",
            F.when(F.col("reason") == "stale", F.col("checked_at")).alias("last_checked_at"),
            "reason",
        )
    )


def snapshot_stats_per_account(snapshots: DataFrame) -> DataFrame:
    """Per non-NULL account_id: rows, NULL counts, first and last time, observed days and
    the follower range.  One aggregate with map-side combine, so hot accounts are fine."""
    return (
        snapshots.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n_snapshots"),
            F.count_if(F.col("follower_count").isNull()).alias("n_null_counts"),
            F.min("checked_at").alias("first_checked_at"),
            F.max("checked_at").alias("last_checked_at"),
            F.count_distinct(F.to_date("checked_at")).alias("n_days"),
            F.min("follower_count").alias("min_count"),
            F.max("follower_count").alias("max_count"),
        )
    )


def snapshot_interval_gaps(snapshots: DataFrame, max_gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Consecutive observations of an account further apart than ``max_gap``."""
    timed = snapshots.where(F.col("account_id").isNotNull() & F.col("checked_at").isNotNull())
    x = with_previous(timed.select("account_id", "id", "checked_at"), ["account_id"],
                      ["checked_at", "id"], ["checked_at"], numbered=False)
    gap_us = micros_between(F.col("prev_checked_at"), F.col("checked_at"))
    return x.where(F.col("has_prev") & (gap_us > int(max_gap.total_seconds() * 1_000_000))).select(
        "account_id",
        F.col("prev_checked_at").alias("gap_start"),
        F.col("checked_at").alias("gap_end"),
        (gap_us / F.lit(3_600_000_000.0)).alias("gap_hours"),
    )


def _differs(cols: list[str], prefix: str = "prev_"):
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"{prefix}{c}"))
    return cond


def _runs(history: DataFrame, fields: list[str]) -> DataFrame:
    """Rows of each account that start a run of equal ``fields`` (history order: time with
    NULL last, then id), with ``hist_pos``, the run number ``run``, ``run_rows`` and the
    next run's first time ``next_checked_at``."""
    x = with_previous(history, ["account_id"], ["checked_at", "id"], fields, length="_rows")
    starts = x.where(~F.col("has_prev") | _differs(fields)).drop(
        "has_prev", *[f"prev_{c}" for c in fields]
    ).withColumnRenamed("seq_pos", "hist_pos")
    numbered = with_previous(starts, ["account_id"], ["checked_at", "id"], []).drop("has_prev")
    out = with_next_position_value(numbered, ["account_id"], ["hist_pos", "checked_at"])
    end = F.coalesce(F.col("next_hist_pos"), F.col("_rows") + 1)
    return out.withColumn("run", F.col("seq_pos")).withColumn(
        "run_rows", end - F.col("hist_pos")
    ).drop("seq_pos", "_rows", "next_hist_pos")


def history_compaction(snapshots: DataFrame) -> DataFrame:
    """Keep an account's first row and every row whose count, picture, name or biography
    differs from the previous row's; ``n_collapsed`` counts the dropped repeats after it.
    Kept rows plus the sum of n_collapsed equals the history's row count."""
    runs = _runs(snapshots, schemas.PROFILE_FIELDS)
    return runs.select(*SNAPSHOT_COLUMNS, (F.col("run_rows") - 1).alias("n_collapsed"))


def profile_versions(snapshots: DataFrame) -> DataFrame:
    """Validity intervals of each run of equal (full_name, biography, profile_pic_url)."""
    runs = _runs(snapshots.where(F.col("account_id").isNotNull()), VERSION_FIELDS)
    return runs.select(
        "account_id",
        F.col("run").cast("int").alias("version"),
        F.col("id").alias("first_id"),
        F.col("checked_at").alias("valid_from"),
        F.col("next_checked_at").alias("valid_to"),
        F.col("run_rows").alias("n_snapshots"),
        *VERSION_FIELDS,
    )


def profile_attribute_changes(snapshots: DataFrame) -> DataFrame:
    """One row per (observation, field) whose name, biography or picture differs from the
    account's previous observation."""
    x = with_previous(
        snapshots.where(F.col("account_id").isNotNull()).select(
            "account_id", "id", "checked_at", *VERSION_FIELDS
        ),
        ["account_id"], ["checked_at", "id"], VERSION_FIELDS, numbered=False,
    ).where(F.col("has_prev"))
    changes = F.array(*[
        F.when(
            ~F.col(c).eqNullSafe(F.col(f"prev_{c}")),
            F.struct(F.lit(c).alias("field"), F.col(f"prev_{c}").alias("old_value"),
                     F.col(c).alias("new_value")),
        )
        for c in VERSION_FIELDS
    ])
    return (
        x.select("account_id", "id", "checked_at", F.explode(changes).alias("ch"))
        .where(F.col("ch").isNotNull())
        .select("account_id", "id", "checked_at", "ch.field", "ch.old_value", "ch.new_value")
    )


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Groups of history rows equal in every column but id (NULL equal to NULL)."""
    keys = [c for c in SNAPSHOT_COLUMNS if c != "id"]
    return (
        snapshots.groupBy(*keys)
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("keep_id", "account_id", "checked_at", "copies")
    )


def orphan_snapshots(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """History rows whose non-NULL account_id matches no registry id."""
    ids = accounts.select(F.col("id").alias("account_id"))
    return snapshots.where(F.col("account_id").isNotNull()).join(ids, "account_id", "left_anti").select(
        *SNAPSHOT_COLUMNS
    )


def snapshot_validation(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per (history row, broken rule) with a stable reason code."""
    ids = accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_known")).distinct()
    x = snapshots.select("id", "account_id", "full_name", "checked_at").join(ids, "account_id", "left")
    reasons = F.array(
        F.when(F.col("account_id").isNull(), F.lit("null_account_id")),
        F.when(F.col("account_id").isNotNull() & F.col("_known").isNull(), F.lit("orphan_account")),
        F.when(F.length("full_name") > schemas.FULL_NAME_MAX, F.lit("full_name_too_long")),
        F.when(F.col("checked_at").isNull(), F.lit("null_checked_at")),
    )
    return (
        x.select("id", "account_id", F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def onboarding_lag(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Active accounts with a registration time: first observation at or after it, and
    the wait in hours.  Observations before registration are ignored."""
    acc = accounts.where((F.col("status") == schemas.ACTIVE) & F.col("created_at").isNotNull()).select(
        "id", "username", "created_at"
    )
    obs = snapshots.select(F.col("account_id").alias("id"), "checked_at").where(
        F.col("id").isNotNull() & F.col("checked_at").isNotNull()
    )
    # Single observations matter only on the day of registration; later days are reduced to
    # their first one before the join, so a long history is never gathered in one task.
    registered = acc.select("id", F.col("created_at").alias("_reg"), F.to_date("created_at").alias("_day"))
    timed = obs.withColumn("_day", F.to_date("checked_at"))
    same_day = timed.join(registered, ["id", "_day"]).where(F.col("checked_at") >= F.col("_reg"))
    daily = timed.groupBy("id", F.col("_day").alias("_seen")).agg(F.min("checked_at").alias("checked_at"))
    first = (
        daily.join(registered, "id").where(F.col("_seen") > F.col("_day")).select("id", "checked_at")
        .union(same_day.select("id", "checked_at"))
        .groupBy("id")
        .agg(F.min("checked_at").alias("first_checked_at"))
    )
    lag_us = micros_between(F.col("created_at"), F.col("first_checked_at"))
    return acc.join(first, "id", "left").select(
        "id", "username", "created_at", "first_checked_at",
        (lag_us / F.lit(3_600_000_000.0)).alias("lag_hours"),
    )


def profile_change_counts(snapshots: DataFrame) -> DataFrame:
    """Per non-NULL account_id of the history: observations, how often the display name,
    biography and picture changed (as in profile_attribute_changes), and the latest known
    time of a change (NULL when none has a time)."""
    changes = profile_attribute_changes(snapshots).groupBy("account_id").agg(
        F.count_if(F.col("field") == "full_name").alias("name_changes"),
        F.count_if(F.col("field") == "biography").alias("biography_changes"),
        F.count_if(F.col("field") == "profile_pic_url").alias("picture_changes"),
        F.max("checked_at").alias("last_change_at"),
    )
    observed = snapshots.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_snapshots")
    )
    return observed.join(changes, "account_id", "left").select(
        "account_id", "n_snapshots",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("name_changes", "biography_changes", "picture_changes")],
        "last_change_at",
    )


def leaderboard_with_new_rows(accounts: DataFrame, snapshots: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The leaderboard over the history plus rows a sweep is appending (``new_rows`` with
    request_id, account_id, the profile fields and checked_at).  Latest row: greatest
    checked_at with NULL latest; at equal times a new row beats an old one; then the higher
    id among old rows, or the higher request_id among new rows."""
    cols = [c for c in SNAPSHOT_COLUMNS if c != "id"]
    old = snapshots.select(*cols, F.lit(0).alias("_new"), F.col("id").alias("_tie"))
    new = new_rows.select(*cols, F.lit(1).alias("_new"), F.col("request_id").alias("_tie"))
    latest = first_per_group(
        old.unionByName(new), ["account_id"],
        [F.desc_nulls_first("checked_at"), F.desc("_new"), F.desc("_tie")],
    )
    return ranked_latest(accounts, latest.drop("_new", "_tie"))
