"""Accounts day by day: their reach, how they were fetched, and how forecasts would have done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followtrack.functions.timestamps import micros_between
from followtrack.operators.history import active_accounts
from followtrack.operators.ordering import rank_within
from followtrack.operators.sequence import running_totals
from followtrack.operators.trends import daily_follower_series, points

_DAY_US = 86_400_000_000
_NOISE = 0.000001  # smaller relative errors come from rounding


def _active(accounts: DataFrame) -> DataFrame:
    return active_accounts(accounts).withColumnRenamed("id", "account_id")


def daily_total_reach(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per calendar date: the active accounts observed so far, the sum of their latest counts,
    and how much of its change comes from accounts observed first and from the others.

    Only days with an observation change anything, so each account's changes are added up by date
    and accumulated over the dates, without a row per account and day."""
    days = Window.partitionBy("account_id").orderBy("day")  # one row per account and observed day
    series = daily_follower_series(snapshots).join(_active(accounts), "account_id").select(
        "day", "follower_count", F.lag("follower_count").over(days).alias("before"))
    changes = series.groupBy("day").agg(
        F.count_if(F.col("before").isNull()).alias("new"),
        F.sum(F.when(F.col("before").isNull(), F.col("follower_count"))).alias("gained_new"),
        F.sum(F.col("follower_count") - F.col("before")).alias("gained_existing"))
    calendar = changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    gains = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gained_new", "gained_existing")]
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per date
    return calendar.join(changes, "day", "left").select("day", "new", *gains).select(
        "day", F.sum(F.coalesce("new", F.lit(0))).over(so_far).alias("n_accounts"),
        F.sum(F.col("gained_new") + F.col("gained_existing")).over(so_far).alias("total_followers"), "gained_new", "gained_existing")


def _marks(at: str, holds: Column) -> Column:
    """One bit for each day of a stretch of 64 days on which ``holds`` is true for a row."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.unix_date(F.to_date(at)), F.lit(64)))
    return F.coalesce(F.bit_or(F.when(holds, bit)), F.lit(0).cast("long"))


def _stretch(day: Column) -> Column:
    return F.floor(F.unix_date(day) / 64).cast("int")


def account_activity_calendar(accounts: DataFrame, snapshots: DataFrame, responses: DataFrame, parsed: DataFrame) -> DataFrame:
    """For every active account and calendar date of the observed span: 'observed' with a history
    row or an ok response, 'failed' with other responses only, else 'not_fetched'.

    Rows are combined into one bitmap per name or account and stretch of 64 days before the join,
    so a hot name takes no more room than others; days are unfolded at the very end."""
    times = snapshots.select(F.to_date("checked_at").alias("day")).union(responses.select(F.to_date("fetched_at")))
    span = times.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = F.lit(span.first), F.lit(span.last)
    by_name = parsed.groupBy("username", _stretch(F.to_date("fetched_at")).alias("stretch")).agg(
        _marks("fetched_at", F.col("outcome") == "ok").alias("ok"), _marks("fetched_at", F.lit(True)).alias("tried"))
    seen = snapshots.where("account_id is not null and checked_at is not null").groupBy(
        "account_id", _stretch(F.to_date("checked_at")).alias("stretch")).agg(_marks("checked_at", F.lit(True)).alias("seen"))
    day = F.date_from_unix_date("number")
    known = (
        _active(accounts).select("*", F.explode(F.sequence(_stretch(first), _stretch(last))).alias("stretch"))
        .join(by_name, ["username", "stretch"], "left").join(seen, ["account_id", "stretch"], "left")
        .fillna(0, ["ok", "tried", "seen"])
        .select("account_id", "username", F.col("ok").bitwiseOR(F.col("seen")).alias("observed"), "tried", F.explode(F.sequence(
            F.greatest(F.unix_date(first), F.col("stretch") * 64), F.least(F.unix_date(last), F.col("stretch") * 64 + 63))).alias("number"))
    )
    holds = lambda marks: F.getbit(marks, F.pmod("number", F.lit(64))) == 1
    return known.select(
        "account_id", day.alias("day"), "username",
        F.when(holds("observed"), "observed").when(holds("tried"), "failed").otherwise("not_fetched").alias("state"))


def forecast_backtest(accounts: DataFrame, snapshots: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Per date, the median relative error of two forecasts made ``horizon_days`` earlier for each
    active account's last count of that date: the least-squares line and the last known count.

    Sums for the line run along each account's points; a forecast reads them as of its own time,
    whatever the number of points before it."""
    known = points(snapshots).join(_active(accounts), "account_id").select("account_id", "id", "checked_at", "follower_count")
    origin = known.groupBy("account_id").agg(F.min(F.struct("checked_at", "id", "follower_count")).alias("first"))
    last = known.groupBy("account_id", F.to_date("checked_at").alias("day")).agg(
        F.max(F.struct("checked_at", "id", "follower_count")).alias("actual"))
    # A forecast stands among the points it knows, behind those of the same time.
    asked = last.where("actual.follower_count >= 1").select(
        "account_id", (F.col("actual.checked_at") - F.make_dt_interval(days=F.lit(horizon_days))).alias("checked_at"),
        F.lit(1).alias("asks"), F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("follower_count"), "day", "actual")
    rows = known.withColumns({"asks": F.lit(0), "day": F.lit(None).cast("date"), "actual": F.lit(None).cast(last.schema["actual"].dataType)})
    x = micros_between(F.col("first.checked_at"), F.col("checked_at")) / F.lit(float(_DAY_US))
    y = (F.col("follower_count") - F.col("first.follower_count")).cast("double")
    own = lambda c: F.when(F.col("asks") == 0, c).otherwise(0.0)
    sums = {"n": 1 - F.col("asks"), "sx": own(x), "sy": own(y), "sxx": own(x * x), "sxy": own(x * y)}
    summed = running_totals(
        rows.unionByName(asked).join(origin, "account_id"), ["account_id"], ["checked_at", "asks", "id", "day"], sums).checkpoint()
    latest = summed.where("asks = 0").select("account_id", "n", F.col("checked_at").alias("known_at"), F.col("follower_count").alias("known"))
    n, ahead = F.col("n"), micros_between(F.col("first.checked_at"), F.col("actual.checked_at")) / F.lit(float(_DAY_US))
    slope = (F.col("sxy") - F.col("sx") * F.col("sy") / n) / (F.col("sxx") - F.col("sx") * F.col("sx") / n)
    line = F.when(F.col("known_at") > F.col("first.checked_at"), F.greatest(
        F.lit(0.0), F.col("first.follower_count") + F.col("sy") / n + slope * (ahead - F.col("sx") / n))).otherwise(F.col("known"))
    actual = F.col("actual.follower_count")
    errors = summed.where("asks = 1 and n > 0").join(latest, ["account_id", "n"]).select("day", F.posexplode(F.array(
        F.abs(line - actual) / actual, (F.abs(F.col("known") - actual) / actual).cast("double"))).alias("method", "error"))
    cleaned = errors.withColumn("error", F.when(F.col("error") < _NOISE, 0.0).otherwise(F.col("error")))
    ranked = rank_within(cleaned, ["day", "method"], [F.asc("error")])
    sizes = cleaned.where("method = 0").groupBy("day").agg(F.count(F.lit(1)).alias("n_scored"))
    middle = ranked.join(sizes, "day").where(F.col("rank") == F.ceil(F.col("n_scored") / 2))
    return middle.groupBy("day", "n_scored").agg(
        F.max(F.when(F.col("method") == 0, F.col("error"))).alias("line_error"),
        F.max(F.when(F.col("method") == 1, F.col("error"))).alias("last_value_error"))
