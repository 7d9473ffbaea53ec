"""Trends over the irregular history: daily series, changes, growth, slopes, milestones,
drops, rankings by day and week, distributions and a simple forecast.

Per-account work on raw history rows uses aggregates (combined map-side) or the segmented
previous-row operator.  Windows over the daily series are bounded: an account has at most
one row per calendar day of the history's span.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrack.functions.timestamps import epoch_micros
from followtrack.operators.history import active_accounts, latest_snapshot
from followtrack.operators.ordering import (
    nearest_rank_percentiles,
    number_bounded,
    rank_within,
    top_per_group,
)
from followtrack.operators.sequence import with_previous

DEFAULT_THRESHOLDS = (1_000, 10_000, 100_000, 1_000_000, 10_000_000)
_US_PER_DAY = 86_400_000_000.0


def points(snapshots: DataFrame) -> DataFrame:
    """History rows usable as follower points: account, time and count all present."""
    return snapshots.where(
        F.col("account_id").isNotNull() & F.col("checked_at").isNotNull()
        & F.col("follower_count").isNotNull()
    )


def _first_last(df: DataFrame, keys: list) -> DataFrame:
    """Per group: earliest point (ties to the lower id), latest (ties to the higher id)."""
    pt = F.struct("checked_at", "id", "follower_count")
    return df.groupBy(*keys).agg(
        F.min(pt).alias("_first"), F.max(pt).alias("_last"), F.count(F.lit(1)).alias("n_points")
    )


def daily_follower_series(snapshots: DataFrame) -> DataFrame:
    """One count per account and day: the day's last point (ties to the higher id)."""
    return (
        points(snapshots)
        .groupBy("account_id", F.to_date("checked_at").alias("day"))
        .agg(
            F.max(F.struct("checked_at", "id", "follower_count")).alias("_last"),
            F.count(F.lit(1)).alias("n_points"),
        )
        .select("account_id", "day", F.col("_last.follower_count").alias("follower_count"), "n_points")
    )


def daily_follower_change(snapshots: DataFrame) -> DataFrame:
    """Change between consecutive observed days of each account (gaps not filled)."""
    w = Window.partitionBy("account_id").orderBy("day")
    s = daily_follower_series(snapshots)
    return (
        s.select(
            "account_id", "day", F.lag("day").over(w).alias("prev_day"), "follower_count",
            F.lag("follower_count").over(w).alias("prev_count"),
        )
        .where(F.col("prev_day").isNotNull())
        .select(
            "account_id", "day", "prev_day", "follower_count", "prev_count",
            (F.col("follower_count") - F.col("prev_count")).alias("change"),
            F.datediff("day", "prev_day").alias("days_between"),
        )
    )


def rolling_7d_follower_average(snapshots: DataFrame) -> DataFrame:
    """Trailing seven-day mean over an account's observed days (day - 6 to day)."""
    w = Window.partitionBy("account_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily_follower_series(snapshots).select(
        "account_id", "day", "follower_count",
        F.count(F.lit(1)).over(w).alias("n_days"),
        F.avg("follower_count").over(w).alias("avg_7d"),
    )


def _window_points(snapshots: DataFrame, start=None, end=None) -> DataFrame:
    p = points(snapshots)
    if start is not None:
        p = p.where(F.col("checked_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        p = p.where(F.col("checked_at") < F.lit(end).cast("timestamp_ntz"))
    return p


def follower_growth_window(snapshots: DataFrame, start: datetime | None = None,
                           end: datetime | None = None) -> DataFrame:
    """Growth between each account's first and last point in [start, end)."""
    fl = _first_last(_window_points(snapshots, start, end), ["account_id"])
    return fl.select(
        "account_id",
        F.col("_first.checked_at").alias("first_at"), F.col("_first.follower_count").alias("first_count"),
        F.col("_last.checked_at").alias("last_at"), F.col("_last.follower_count").alias("last_count"),
        (F.col("_last.follower_count") - F.col("_first.follower_count")).alias("growth"),
        "n_points",
    )


def _gainer_candidates(accounts, snapshots, start, end) -> DataFrame:
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    g = follower_growth_window(snapshots, start, end).where(F.col("n_points") >= 2)
    return g.join(active, "account_id")


def top_gainers(accounts: DataFrame, snapshots: DataFrame, start=None, end=None, k: int = 10) -> DataFrame:
    """The ``k`` active accounts with the largest growth in the window."""
    order = [F.desc("growth"), F.asc("username"), F.asc("account_id")]
    top = _gainer_candidates(accounts, snapshots, start, end).orderBy(*order).limit(k)
    return number_bounded(top, order, "position").select(
        F.col("position").cast("long").alias("position"), "account_id", "username",
        "first_count", "last_count", "growth",
    )


def top_gainers_relative(accounts: DataFrame, snapshots: DataFrame, start=None, end=None, k: int = 10) -> DataFrame:
    """The ``k`` active accounts with the highest percentage growth (first count >= 1)."""
    c = _gainer_candidates(accounts, snapshots, start, end).where(F.col("first_count") >= 1)
    c = c.withColumn("growth_pct", F.lit(100.0) * F.col("growth") / F.col("first_count"))
    order = [F.desc("growth_pct"), F.desc("growth"), F.asc("username"), F.asc("account_id")]
    top = c.orderBy(*order).limit(k)
    return number_bounded(top, order, "position").select(
        F.col("position").cast("long").alias("position"), "account_id", "username",
        "first_count", "last_count", "growth_pct",
    )


def _trend(p: DataFrame) -> DataFrame:
    """Per account: points, mean count and least-squares slope in followers per microsecond.
    covar_pop / var_pop use numerically stable running moments."""
    t = epoch_micros(F.col("checked_at")).cast("double")  # whole microseconds stay exact
    return p.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("follower_count").alias("mean_count"),
        F.avg(t).alias("_mean_t"),
        F.covar_pop(t, F.col("follower_count").cast("double")).alias("_cov"),
        F.var_pop(t).alias("_var"),
        F.min("checked_at").alias("_tmin"),
        F.max(F.struct("checked_at", "id", "follower_count")).alias("_last"),
    )


def follower_growth_slope(snapshots: DataFrame) -> DataFrame:
    """OLS slope of follower count on time (days) per account with two or more times."""
    tr = _trend(points(snapshots))
    return tr.where(F.col("_tmin") < F.col("_last.checked_at")).select(
        "account_id", "n_points", "mean_count",
        (F.col("_cov") / F.col("_var") * _US_PER_DAY).alias("slope_per_day"),
    )


def follower_forecast(accounts: DataFrame, snapshots: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Linear-trend forecast ``horizon_days`` after each active account's last point.

    The fitted least-squares line is evaluated at the target time and floored at zero, as
    a count cannot be negative; an account observed at a single time is forecast flat at
    its last count."""
    tr = _trend(points(snapshots))
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    slope = F.when(F.col("_var") > 0, F.col("_cov") / F.col("_var")).otherwise(F.lit(0.0))
    target_t = epoch_micros(F.col("_last.checked_at")) + F.lit(horizon_days * _US_PER_DAY)
    fitted = F.when(
        F.col("_var") > 0, F.col("mean_count") + slope * (target_t - F.col("_mean_t"))
    ).otherwise(F.col("_last.follower_count").cast("double"))
    return tr.join(active, "account_id").select(
        "account_id", "username", "n_points",
        F.col("_last.checked_at").alias("last_checked_at"),
        F.col("_last.follower_count").alias("last_count"),
        (slope * _US_PER_DAY).alias("slope_per_day"),
        F.lit(horizon_days).alias("horizon_days"),
        (F.col("_last.checked_at") + F.make_dt_interval(days=F.lit(horizon_days))).alias("forecast_at"),
        F.greatest(fitted, F.lit(0.0)).alias("forecast_count"),
    )


def follower_milestones(snapshots: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Earliest crossing of each threshold: a point at or above it whose previous point
    (by time, then id) was below it.  An account's first point never crosses."""
    x = with_previous(
        points(snapshots).select("account_id", "id", "checked_at", "follower_count"),
        ["account_id"], ["checked_at", "id"], ["follower_count"], numbered=False,
    ).where(F.col("has_prev"))
    ts = F.array(*[F.lit(int(t)) for t in thresholds])
    crossed = (
        x.select("*", F.explode(ts).alias("threshold"))
        .where((F.col("follower_count") >= F.col("threshold")) & (F.col("prev_follower_count") < F.col("threshold")))
    )
    return crossed.groupBy("account_id", "threshold").agg(
        F.min(F.struct("checked_at", "id", "follower_count")).alias("_c")
    ).select(
        "account_id", F.col("threshold").cast("long").alias("threshold"),
        F.col("_c.id").alias("snapshot_id"), F.col("_c.checked_at").alias("crossed_at"),
        F.col("_c.follower_count").alias("follower_count"),
    )


def follower_drops(snapshots: DataFrame, min_drop: float = 0.10) -> DataFrame:
    """Consecutive points where the count fell by at least ``min_drop`` of a positive
    previous count."""
    x = with_previous(
        points(snapshots).select("account_id", "id", "checked_at", "follower_count"),
        ["account_id"], ["checked_at", "id"], ["follower_count", "id"], numbered=False,
    ).where(F.col("has_prev"))
    share = (F.col("prev_follower_count") - F.col("follower_count")) / F.col("prev_follower_count")
    return x.where((F.col("prev_follower_count") > 0) & (share >= F.lit(min_drop))).select(
        "account_id", "id", F.col("prev_id").alias("prev_id"),
        F.col("prev_follower_count").alias("prev_count"), "follower_count", "checked_at",
        (F.lit(100.0) * share).alias("drop_pct"),
    )


def _week_start(d):
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def weekly_growth_leaderboard(accounts: DataFrame, snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Per Monday-based week, the ``k`` active accounts with the largest growth in it."""
    p = points(snapshots).withColumn("week_start", _week_start(F.to_date("checked_at")))
    fl = _first_last(p, ["week_start", "account_id"]).where(F.col("n_points") >= 2)
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    g = fl.join(active, "account_id").select(
        "week_start", "account_id", "username",
        (F.col("_last.follower_count") - F.col("_first.follower_count")).alias("growth"),
    )
    top = top_per_group(g, ["week_start"], [F.desc("growth"), F.asc("username"), F.asc("account_id")], k)
    return top.select("week_start", F.col("rank").cast("int").alias("rank"), "account_id", "username", "growth")


def daily_top10(accounts: DataFrame, snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` active accounts with the highest count observed that day."""
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    s = daily_follower_series(snapshots).join(active, "account_id")
    top = top_per_group(s, ["day"], [F.desc("follower_count"), F.asc("username"), F.asc("account_id")], k)
    return top.select("day", F.col("rank").cast("int").alias("rank"), "account_id", "username", "follower_count")


def daily_rank_history(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The leaderboard as it stood at the end of every day of the history's span."""
    timed = snapshots.where(F.col("checked_at").isNotNull())
    last_day = timed.select(F.max(F.to_date("checked_at"))).scalar()
    daily = (
        timed.where(F.col("account_id").isNotNull())
        .groupBy("account_id", F.to_date("checked_at").alias("day"))
        .agg(F.max(F.struct("checked_at", "id", "follower_count")).alias("_last"))
    )
    # At most one row per account and day of the span: a bounded window per account.
    w = Window.partitionBy("account_id").orderBy("day")
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    spans = daily.join(active, "account_id").select(
        "account_id", "username", "day", F.col("_last.follower_count").alias("follower_count"),
        F.date_sub(F.lead("day").over(w), 1).alias("_next"),
    ).withColumn("_upto", F.coalesce("_next", last_day))
    filled = spans.select(
        "account_id", "username", F.explode(F.sequence("day", "_upto")).alias("day"), "follower_count"
    )
    ranked = rank_within(
        filled, ["day"],
        [F.desc_nulls_first("follower_count"), F.asc("username"), F.asc("account_id")], "rank",
    )
    return ranked.select("day", "rank", "account_id", "username", "follower_count")


def _latest_active(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    return active.join(latest_snapshot(snapshots).drop("id"), "account_id")


def follower_count_histogram(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Leaderboard accounts per order of magnitude of their latest count."""
    fc = F.col("follower_count")
    bucket = F.when(fc >= 1, F.length(fc.cast("string")) - 1).when(fc <= 0, F.lit(-1))
    return _latest_active(accounts, snapshots).groupBy(bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n")
    )


PERCENTILES = {"p50": "0.5", "p90": "0.9", "p99": "0.99"}


def follower_count_percentiles(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of the leaderboard's non-NULL latest counts."""
    return nearest_rank_percentiles(_latest_active(accounts, snapshots), "follower_count", PERCENTILES)


def approx_follower_percentiles(accounts: DataFrame, snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Percentiles with rank error at most n / accuracy (Greenwald-Khanna summaries)."""
    v = _latest_active(accounts, snapshots).where(F.col("follower_count").isNotNull())
    q = F.percentile_approx("follower_count", [float(p) for p in PERCENTILES.values()], accuracy)
    agg = v.agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("n", *[F.col("_q")[i].alias(name) for i, name in enumerate(PERCENTILES)])


def monthly_account_summary(snapshots: DataFrame) -> DataFrame:
    """Per account and calendar month: points, low, high and closing count."""
    return (
        points(snapshots)
        .groupBy("account_id", F.trunc(F.to_date("checked_at"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.min("follower_count").alias("min_count"),
            F.max("follower_count").alias("max_count"),
            F.max(F.struct("checked_at", "id", "follower_count")).alias("_last"),
        )
        .select("account_id", "month", "n_points", "min_count", "max_count",
                F.col("_last.follower_count").alias("last_count"))
    )


def follower_anomalies(snapshots: DataFrame, min_days: int = 5, z_min: float = 3.0) -> DataFrame:
    """Days whose change lies at least ``z_min`` sample deviations from the account's
    mean day-to-day change (accounts with ``min_days`` or more changes)."""
    ch = daily_follower_change(snapshots)
    stats = ch.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("change").alias("_mean"), F.stddev_samp("change").alias("_sd")
    ).where((F.col("_n") >= min_days) & (F.col("_sd") > 0))
    z = (F.col("change") - F.col("_mean")) / F.col("_sd")
    return ch.join(stats, "account_id").where(F.abs(z) >= z_min).select(
        "account_id", "day", "change", z.alias("z")
    )
