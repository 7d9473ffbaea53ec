"""Which accounts to fetch how often, when fetches cost money."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrack.operators.history import active_accounts
from followtrack.operators.ordering import with_position
from followtrack.operators.trends import daily_follower_change

SWEEPS_A_DAY = 4
_SHARES = 12  # divisible by 1, 2 and 3, so that a rate's shares are whole numbers


def usual_change(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every active account with its ``rate``: the median of its daily changes, in millionths of the
    count before; 0 without any."""
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    wide = lambda column: column.cast("decimal(19,0)")
    rate = F.call_function("div", wide(F.abs("change")) * 1_000_000, wide(F.col("prev_count")) * F.col("days_between"))
    observed = snapshots.join(active, "account_id", "left_semi")
    # An account has at most one change per calendar day, so its list is short.
    middle = F.get(F.array_sort(F.collect_list(rate)), F.ceil(F.count(F.lit(1)) / 2).cast("int") - 1)
    rates = daily_follower_change(observed).where("prev_count >= 1").groupBy("account_id").agg(middle.alias("rate"))
    return active.join(rates, "account_id", "left").fillna(0, ["rate"])


def fetch_plan(accounts: DataFrame, snapshots: DataFrame, budget: int | None = None) -> DataFrame:
    """How often to fetch each active account a day, with ``budget`` fetches in all (default: twice the
    number of active accounts).

    Every account gets one fetch.  The others go one by one to the account with the highest rate per
    fetch that it already has, the lowest id first among equals.  These shares only fall as an
    account gets more, so the best of all shares together are the ones that would be chosen."""
    rates = usual_change(accounts, snapshots).select("account_id", "username", "rate").checkpoint()
    n = rates.count()
    left = max(0, (2 * n if budget is None else budget) - n)
    shares = rates.where("rate > 0").select("account_id", F.explode(F.array(
        *[F.col("rate").cast("decimal(21,0)") * (_SHARES // has) for has in range(1, SWEEPS_A_DAY)])).alias("share"))
    given = with_position(shares, [F.desc("share"), F.asc("account_id")], "place").where(F.col("place") <= left)
    more = given.groupBy("account_id").agg(F.count(F.lit(1)).alias("more"))
    return rates.join(more, "account_id", "left").select(
        "account_id", "username", "rate", (F.coalesce("more", F.lit(0)) + 1).cast("int").alias("n_fetches"))


def on_sweeps(plan: DataFrame) -> DataFrame:
    """``plan`` with one row per fetch and its ``sweep`` (1 to 4): an account's fetches lie as far apart as
    they can, and accounts with few fetches are spread over all sweeps."""
    start = F.pmod(F.xxhash64("account_id"), F.lit(SWEEPS_A_DAY))
    each = F.transform(F.sequence(F.lit(0), F.col("n_fetches") - 1), lambda i: F.pmod(
        start + F.floor(i * SWEEPS_A_DAY / F.col("n_fetches")), F.lit(SWEEPS_A_DAY)) + 1)
    return plan.withColumn("sweep", F.explode(each.cast("array<int>")))
