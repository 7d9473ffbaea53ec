"""Accounts and records of one handle, however it is written: merging repeated accounts, and all
data stored about a handle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followtrack import schemas
from followtrack.functions.text import normalized_handle
from followtrack.operators.registry import list_entries

_JSON = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def merge_accounts(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One account per handle: the lowest id, the normalised username, 'active' if any of its accounts
    is (else the status of the lowest id), the earliest known created_at, the other ids and the
    number of history rows of all of them."""
    rows = snapshots.where("account_id is not null").groupBy(F.col("account_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    own = accounts.select("id", "status", "created_at", normalized_handle("username").alias("username")).join(rows, "id", "left")
    return own.groupBy("username").agg(
        F.min("id").alias("lowest"),
        F.when(F.bool_or(F.coalesce(F.col("status") == schemas.ACTIVE, F.lit(False))), schemas.ACTIVE)
        .otherwise(F.min_by("status", "id")).alias("status"),
        F.min("created_at").alias("created_at"), F.array_sort(F.collect_list("id")).alias("ids"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_snapshots"),
    ).select(F.col("lowest").alias("id"), "username", "status", "created_at",
             F.slice("ids", F.lit(2), F.size("ids")).alias("merged_ids"), "n_snapshots")


def move_history(snapshots: DataFrame, merged: DataFrame) -> DataFrame:
    """The history with the rows of merged accounts under the account that remains."""
    moved = merged.select(F.explode("merged_ids").alias("account_id"), F.col("id").alias("_to"))
    return snapshots.join(moved, "account_id", "left").withColumn(
        "account_id", F.coalesce("_to", "account_id")).select(*snapshots.columns)


def _written_as(names: DataFrame, handles: DataFrame) -> DataFrame:
    """Each way in which ``names`` (username) writes one of ``handles``: username, handle.  Only distinct
    names are normalised, so long records never pass through Python."""
    distinct = names.select("username").distinct()
    return distinct.withColumn("handle", normalized_handle("username")).join(handles, "handle")


def stored_records(accounts: DataFrame, snapshots: DataFrame, responses: DataFrame, submissions: DataFrame,
                   requests: DataFrame) -> DataFrame:
    """Everything stored about each handle that is asked to be deleted: handle, source, record_id,
    recorded_at and the whole ``record`` as a JSON object with all its columns.

    A record comes once per handle, however often it was delivered or names the handle.  History of
    accounts that are no longer registered belongs to no name and is left out."""
    asked = requests.select("username").distinct().withColumn("handle", normalized_handle("username"))
    handles = asked.select("handle").distinct()

    def found(source: str, rows: DataFrame, columns: list[str], record_id: str, at: str) -> DataFrame:
        return rows.select("handle", F.lit(source).alias("source"), F.col(record_id).alias("record_id"),
                           F.col(at).alias("recorded_at"), F.to_json(F.struct(*columns), _JSON).alias("record"))

    owned = accounts.join(_written_as(accounts, handles), "username")
    history = snapshots.join(owned.select(F.col("id").alias("account_id"), "handle"), "account_id")
    delivered = responses.join(_written_as(responses, handles), "username").dropDuplicates(["handle", "request_id"])
    entries, _ = list_entries(submissions)
    entries = entries.select("submission_id", "username").distinct()
    naming = entries.join(_written_as(entries, handles), "username").select("submission_id", "handle").distinct()
    return (
        found("registry", owned, accounts.columns, "id", "created_at")
        .unionByName(found("history", history, snapshots.columns, "id", "checked_at"))
        .unionByName(found("response", delivered, responses.columns, "request_id", "fetched_at"))
        .unionByName(found("submission", submissions.join(naming, "submission_id"), submissions.columns, "submission_id", "submitted_at"))
        .unionByName(found("deletion", requests.join(asked, "username"), requests.columns, "request_id", "requested_at"))
    )
