"""Growth side by side: of submitted lists, and of accounts among others of their size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from followtrack.operators.history import active_accounts
from followtrack.operators.ordering import with_position
from followtrack.operators.registry import list_entries
from followtrack.operators.sequence import DEFAULT_SEGMENT_ROWS, running_totals
from followtrack.operators.trends import follower_growth_window, points


def list_growth(accounts: DataFrame, snapshots: DataFrame, submissions: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Per valid submitted list: its registered accounts, how many of them were observed both before
    the list came and within ``horizon_days`` after it, and the followers of those at both times.

    Each list asks for the counts of its accounts as of two times.  The questions stand among an
    account's points and learn how many came before them, so a popular account that many lists name
    is never multiplied with its history."""
    entries, documents = list_entries(submissions)
    named = entries.select("submission_id", "submitted_at", "username").distinct()
    members = named.join(accounts.select("username", F.col("id").alias("account_id")), "username").select(
        "submission_id", "submitted_at", "account_id").checkpoint()
    none = F.lit(None).cast("long")
    horizon = F.make_dt_interval(days=F.lit(horizon_days))
    asked = members.select(
        "account_id", "submission_id", none.alias("id"), none.alias("follower_count"),
        F.posexplode(F.array("submitted_at", F.col("submitted_at") + horizon)).alias("later", "checked_at"),
        F.lit(1).alias("asks"))
    known = points(snapshots).join(members.select("account_id").distinct(), "account_id", "left_semi").select(
        "account_id", none.alias("submission_id"), "id", "follower_count", F.lit(0).alias("later"), "checked_at", F.lit(0).alias("asks"))
    # A question stands behind the points of its own time.
    numbered = running_totals(known.unionByName(asked), ["account_id"], ["checked_at", "asks", "id", "submission_id", "later"],
                              {"n": 1 - F.col("asks")}).checkpoint()
    latest = numbered.where("asks = 0").select("account_id", "n", "follower_count")
    answers = numbered.where("asks = 1").select("account_id", "n", "submission_id", "later").join(latest, ["account_id", "n"], "left")
    at = lambda later, column: F.max(F.when(F.col("later") == later, F.col(column)))
    per_account = answers.groupBy("submission_id", "account_id").agg(
        at(0, "n").alias("n_before"), at(1, "n").alias("n_after"),
        at(0, "follower_count").alias("before"), at(1, "follower_count").alias("after"))
    measured = (F.col("n_before") > 0) & (F.col("n_after") > F.col("n_before"))
    sums = per_account.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.count_if(measured).alias("n_measured"),
        F.sum(F.when(measured, F.col("before"))).alias("followers_before"),
        F.sum(F.when(measured, F.col("after"))).alias("followers_after"))
    before, after = F.col("followers_before"), F.col("followers_after")
    return documents.where("valid").select("submission_id", "submitted_at").join(sums, "submission_id", "left").fillna(
        0, ["n_accounts", "n_measured", "followers_before", "followers_after"]).withColumn(
        "growth_pct", F.when(before >= 1, F.lit(100.0) * (after - before) / before))


def peer_growth(accounts: DataFrame, snapshots: DataFrame, reach: int = 100, block_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """Each active account's growth beside that of the ``reach`` next smaller and ``reach`` next larger
    accounts, by their first count: how many of these peers grew more slowly, and how many equally.

    All accounts are placed in one order and cut into blocks of equal length.  Each block also gets
    the rows within reach of its ends, so every account finds all its peers in its own block."""
    active = active_accounts(accounts).withColumnRenamed("id", "account_id")
    grown = follower_growth_window(snapshots).where("n_points >= 2 and first_count >= 1").join(active, "account_id").select(
        "account_id", "username", "first_count", "growth")
    placed = with_position(grown, [F.asc("first_count"), F.asc("account_id")], "place")
    block = lambda place: F.floor((place - 1) / block_rows)
    touched = F.sequence(block(F.greatest(F.col("place") - reach, F.lit(1))), block(F.col("place") + reach))
    near = Window.partitionBy("block").orderBy("place").rowsBetween(-reach, reach)
    peers = placed.withColumn("block", F.explode(touched)).withColumn(
        "peers", F.collect_list(F.struct("growth", "first_count")).over(near)).where(F.col("block") == block(F.col("place")))
    exact = lambda column: column.cast("decimal(19,0)")
    # a/b < c/d as a*d < c*b, which holds for positive b and d and needs no rounding.
    own = lambda peer: exact(F.col("growth")) * exact(peer["first_count"])
    other = lambda peer: exact(peer["growth"]) * exact(F.col("first_count"))
    return peers.select(
        "account_id", "username", "first_count", (F.lit(100.0) * F.col("growth") / F.col("first_count")).alias("growth_pct"),
        (F.size("peers") - 1).alias("n_peers"),
        F.size(F.filter("peers", lambda p: other(p) < own(p))).alias("n_slower"),
        (F.size(F.filter("peers", lambda p: other(p) == own(p))) - 1).alias("n_equal"))
