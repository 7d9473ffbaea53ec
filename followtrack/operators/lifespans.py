"""When each account existed, and with which status.

The registry overwrites a status in place and forgets deleted accounts.  Submitted lists and
delete requests tell what happened: they act on each name in time order, and the number of
deletions of a name so far tells which account an entry belongs to.  While accounts from the
start are left, each deletion removes the one with the lowest id; after that, an entry creates an
account, which lasts until the next deletion.  So lives follow from joins on (name, number of
deletions), without stepping through the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrack.operators.ordering import rank_within, with_position
from followtrack.operators.registry import rejection
from followtrack.operators.sequence import running_totals, with_next_position_value, with_previous


def status_periods(accounts: DataFrame, entries: DataFrame, documents: DataFrame, deletions: DataFrame,
                   last_id: int) -> DataFrame:
    """One row per account and unbroken period of the same status: account_id, period (from 1),
    username, status, valid_from, valid_to and deleted.

    ``entries`` and ``documents`` are those of ``flatten_account_lists``.  At equal times lists come
    before deletions.  Accounts of the start have a NULL ``valid_from``, periods that still stand a
    NULL ``valid_to``.  New accounts get ids after ``last_id`` in order of creation.  A status that
    stood for no time gives no row.
    """
    submitted = entries.where(rejection().isNull()).join(documents.select("submission_id", "submitted_at"), "submission_id")
    events = submitted.select(
        "username", F.col("submitted_at").alias("at"), F.lit(0).alias("removes"), "seq", "status",
    ).unionByName(deletions.select(
        "username", F.col("requested_at").alias("at"), F.lit(1).alias("removes"), F.col("request_id").alias("seq"),
        F.lit(None).cast("string").alias("status")))
    placed = running_totals(events, ["username"], ["at", "removes", "seq"], {"removed": F.col("removes")}).checkpoint()
    ends = placed.where("removes = 1").select("username", F.col("removed").alias("ends_with"), F.col("at").alias("ended_at"))
    # Of several entries at one time only the last status stands for any time.
    changes = placed.where("removes = 0").groupBy("username", "removed", "at").agg(
        F.max_by("status", "seq").alias("status"), F.min("seq").alias("first_seq")).checkpoint()

    held = accounts.groupBy("username").agg(F.count(F.lit(1)).alias("held"))
    later = changes.join(held, "username", "left").where(F.col("removed") >= F.coalesce("held", F.lit(0)))
    created = with_position(
        later.groupBy("username", "removed").agg(F.min("first_seq").alias("first_seq")), [F.asc("first_seq")], "k",
    ).select("username", "removed", (F.col("k") + last_id).alias("account_id"))
    first = rank_within(accounts.select("id", "username", "status"), ["username"], [F.asc("id")], "ends_with")

    started = first.select(F.col("id").alias("account_id"), "username", "ends_with", F.lit(None).cast("timestamp_ntz").alias("at"), "status")
    updated = changes.join(first.select(F.col("id").alias("account_id"), "username", "ends_with"), "username").where(
        F.col("ends_with") > F.col("removed"))
    own = changes.join(created, ["username", "removed"]).withColumn("ends_with", F.col("removed") + 1)
    states = started.unionByName(updated.select(*started.columns)).unionByName(own.select(*started.columns))
    lasting = states.join(ends, ["username", "ends_with"], "left").where(
        F.col("ended_at").isNull() | F.col("at").isNull() | (F.col("at") < F.col("ended_at")))
    changed = with_previous(lasting, ["account_id"], ["at"], ["status"], nulls_last=False, numbered=False).where(
        ~F.col("has_prev") | ~F.col("status").eqNullSafe(F.col("prev_status"))).drop("has_prev", "prev_status")
    numbered = with_previous(changed, ["account_id"], ["at"], [], nulls_last=False)
    return with_next_position_value(numbered, ["account_id"], ["at"]).select(
        "account_id", F.col("seq_pos").cast("int").alias("period"), "username", "status",
        F.col("at").alias("valid_from"), F.coalesce("next_at", "ended_at").alias("valid_to"),
        (F.col("next_at").isNull() & F.col("ended_at").isNotNull()).alias("deleted"))


def pairs_at_sweeps(periods: DataFrame, parsed: DataFrame, sweep_runs: DataFrame) -> DataFrame:
    """Each response with every account (account_id) that had its name and was active when its
    sweep started.  Responses without a logged sweep belong to one last sweep after everything else."""
    active = periods.where("status = 'active'").select(
        "account_id", "username", "valid_from", "valid_to")
    timed = parsed.join(sweep_runs.select("sweep_id", F.col("started_at").alias("_swept_at")), "sweep_id", "left")
    begun = F.col("valid_from").isNull() | F.col("_swept_at").isNull() | (F.col("valid_from") <= F.col("_swept_at"))
    stands = F.col("valid_to").isNull() | (F.col("_swept_at") < F.col("valid_to"))
    return timed.join(active, "username").where(begun & F.coalesce(stands, F.lit(False))).drop("_swept_at", "valid_from", "valid_to")
