"""The account registry: submitted lists, the ordered upsert, the cascading delete,
lookups and registry checks.

The service applies requests one at a time, in order.  The same decisions are made here
for a whole batch at once: ordering becomes an explicit ``seq`` column, and "the state
left by earlier requests" becomes per-name aggregates and ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followtrack import schemas
from followtrack.functions.json_value import with_json
from followtrack.functions.text import is_blank, normalized_handle
from followtrack.operators.ordering import rank_within, with_position

_ENTRY = "struct<username variant, status variant>"


def listing_order():
    """Newest first: NULL created_at first, then id descending."""
    return [F.desc_nulls_first("created_at"), F.desc("id")]


def account_listing(accounts: DataFrame) -> DataFrame:
    """Every account, newest first (NULL created_at first, then id descending), numbered."""
    return with_position(accounts, listing_order(), "position").select(
        "position", "id", "username", "status", "created_at"
    )


def account_lookup(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve requested usernames to registry ids by exact text; unmatched requests keep
    one row with NULLs, and a shared name gives a row per account."""
    reg = accounts.select("username", F.col("id").alias("account_id"), "status")
    return requests.select("request_id", "username").join(reg, "username", "left").select(
        "request_id", "username", "account_id", "status"
    )


def registry_validation(accounts: DataFrame) -> DataFrame:
    """Registry rows that break a limit or share their exact username with another id."""
    shared = (
        accounts.groupBy("username").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select("username", F.lit(True).alias("_dup"))
    )
    x = accounts.join(shared, "username", "left")
    reasons = F.array(
        F.when(F.col("_dup"), F.lit("duplicate_username")),
        F.when(F.length("username") > schemas.USERNAME_MAX, F.lit("username_too_long")),
        F.when(F.length("status") > schemas.STATUS_MAX, F.lit("status_too_long")),
        F.when(is_blank(F.col("username")), F.lit("username_blank")),
    )
    return x.select("id", "username", F.explode(reasons).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def username_collisions(accounts: DataFrame) -> DataFrame:
    """Accounts whose handles agree up to case, surrounding blanks and Unicode composition."""
    x = accounts.select("id", "username", normalized_handle("username").alias("normalized"))
    sizes = x.groupBy("normalized").agg(F.count(F.lit(1)).alias("group_size")).where(
        F.col("group_size") >= 2
    )
    return x.join(sizes, "normalized").select("normalized", "id", "username", "group_size")


def status_distribution(accounts: DataFrame) -> DataFrame:
    """Accounts per raw status value, and whether a sweep tracks that value."""
    return accounts.groupBy("status").agg(F.count(F.lit(1)).alias("n")).select(
        "status", "n", F.coalesce(F.col("status") == schemas.ACTIVE, F.lit(False)).alias("tracked")
    )


def list_entries(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Submitted ``{"accounts": [...]}`` documents as (entries, documents), without an overall order.

    entries: submission_id, submitted_at, position, username, status, status_given — one row per
    element of a valid document.  An omitted status becomes 'active', an explicit null stays NULL.
    documents: submission_id, submitted_at, valid, reason — one row per submission; a
    document is invalid (and gives no entries) if it is not JSON, has no list under
    'accounts', or any element is not an object with a string username and a status that
    is absent, null or a string.
    """
    doc = F.col("doc")
    items = F.try_variant_get(doc, "$.accounts", "array<variant>")
    parsed = with_json(submissions, "payload", "doc", "submission_id", "submitted_at").select(
        "submission_id", "submitted_at",
        F.explode(F.array(F.struct(doc.alias("doc"), items.alias("items")))).alias("p"),
    )

    def good(e):
        s = F.try_variant_get(e, "$", _ENTRY)
        status = s.getField("status")
        return F.coalesce(
            s.isNotNull()
            & (F.schema_of_variant(s.getField("username")) == "STRING")
            & (status.isNull() | F.schema_of_variant(status).isin("VOID", "STRING")),
            F.lit(False),
        )

    reason = (
        F.when(F.col("p.doc").isNull(), F.lit("not_json"))
        .when(F.col("p.items").isNull(), F.lit("no_accounts_list"))
        .when(~F.forall(F.col("p.items"), good), F.lit("bad_element"))
    )
    documents = parsed.select(
        "submission_id", "submitted_at", "p.items", reason.alias("reason")
    ).withColumn("valid", F.col("reason").isNull())

    entry = F.try_variant_get(F.col("e"), "$", _ENTRY)
    given = entry.getField("status").isNotNull()
    rows = (
        documents.where("valid")
        .select("submission_id", "submitted_at", F.posexplode("items").alias("position", "e"))
        .select(
            "submission_id", "submitted_at", F.col("position").cast("int").alias("position"),
            F.try_variant_get(entry.getField("username"), "$", "string").alias("username"),
            F.when(given, F.try_variant_get(entry.getField("status"), "$", "string"))
            .otherwise(F.lit(schemas.ACTIVE)).alias("status"),
            given.alias("status_given"),
        )
    )
    return rows, documents.drop("items")


def flatten_account_lists(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entries, documents) as in :func:`list_entries`, with ``seq``: the number of an entry by
    (submitted_at, submission_id, position)."""
    rows, documents = list_entries(submissions)
    entries = with_position(
        rows, [F.asc("submitted_at"), F.asc("submission_id"), F.asc("position")], "seq"
    ).select("submission_id", "position", "seq", "username", "status", "status_given")
    return entries, documents


def rejection() -> Column:
    """Why an entry of a valid list is rejected; NULL if it isn't."""
    return F.when(F.length("username") > schemas.USERNAME_MAX, F.lit("username_too_long")).when(
        F.length("status") > schemas.STATUS_MAX, F.lit("status_too_long"))


def upsert_accounts(
    accounts: DataFrame,
    entries: DataFrame,
    documents: DataFrame,
    now,
    next_id=None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply ordered entries to the registry: (next registry, outcomes, summary).

    An entry is rejected when its username exceeds 255 characters or its status 50.  A
    valid entry adds its name when the name is neither registered nor added by an earlier
    entry, and otherwise updates it.  The last valid entry per name sets the status of
    every row with that name (NULL included); ids and created_at stay.  New names get
    ids ``next_id + k`` in order of first valid appearance and ``created_at = now``.
    ``next_id`` defaults to one more than the largest registry id.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")
    if next_id is None:
        base = accounts.select(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    else:
        base = F.lit(int(next_id))
    checked = entries.withColumn("reason", rejection())
    valid = checked.where(F.col("reason").isNull())
    per_name = valid.groupBy("username").agg(
        F.min("seq").alias("first_seq"), F.max_by("status", "seq").alias("last_status")
    )
    existing = accounts.groupBy("username").agg(F.min("id").alias("account_id"))
    new_names = with_position(
        per_name.join(existing, "username", "left_anti"), [F.asc("first_seq")], "_k"
    ).select("username", "first_seq", "last_status", (base + F.col("_k") - 1).alias("account_id"))

    hits = per_name.select("username", "last_status", F.lit(True).alias("_hit"))
    kept = accounts.join(hits, "username", "left").select(
        "id", "username",
        F.when(F.col("_hit"), F.col("last_status")).otherwise(F.col("status")).alias("status"),
        "created_at",
    )
    added = new_names.select(
        F.col("account_id").alias("id"), "username", F.col("last_status").alias("status"),
        now_col.alias("created_at"),
    )
    registry = kept.unionByName(added)

    ids = existing.withColumn("_new_first", F.lit(None).cast("long")).unionByName(
        new_names.select("username", "account_id", F.col("first_seq").alias("_new_first"))
    )
    decided = checked.join(ids, "username", "left")
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(F.col("seq") == F.col("_new_first"), F.lit("added"))
        .otherwise(F.lit("updated"))
    )
    entry_outcomes = decided.select(
        "submission_id", "position", "username", outcome.alias("outcome"), "reason",
        F.when(F.col("reason").isNull(), F.col("account_id")).alias("account_id"),
    )
    bad_docs = documents.where(~F.col("valid")).select(
        "submission_id",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("username"),
        F.lit("rejected").alias("outcome"),
        F.lit("invalid_document").alias("reason"),
        F.lit(None).cast("long").alias("account_id"),
    )
    outcomes = entry_outcomes.unionByName(bad_docs)

    counts = entry_outcomes.groupBy("submission_id").agg(
        F.count_if(F.col("outcome") == "added").alias("_added"),
        F.count_if(F.col("outcome") != "added").alias("_skipped"),
    )
    summary = documents.select("submission_id", "valid").join(counts, "submission_id", "left")
    added_n = F.when(F.col("valid"), F.coalesce("_added", F.lit(0))).otherwise(F.lit(0))
    skipped_n = F.when(F.col("valid"), F.coalesce("_skipped", F.lit(0))).otherwise(F.lit(0))
    summary = summary.select(
        "submission_id", "valid",
        added_n.cast("long").alias("added"), skipped_n.cast("long").alias("skipped"),
        F.when(F.col("valid"), F.format_string("Added %d new accounts, skipped %d", added_n, skipped_n))
        .alias("message"),
    )
    return registry, outcomes, summary


def replies(outcomes: DataFrame, summary: DataFrame) -> DataFrame:
    """The service's reply to each submitted list: its message, the usernames it ``added`` and the
    ``skipped`` ones with a reason, in list order.  Invalid documents get NULLs."""
    entry = F.struct("position", "username", "outcome", "reason")
    listed = outcomes.where("position is not null").groupBy("submission_id").agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    reason = lambda e: F.coalesce(e["reason"], F.lit("Account already exists, status updated"))
    entries = F.coalesce("entries", F.array().cast(listed.schema["entries"].dataType))
    of = lambda column: F.when(F.col("valid"), column)
    return summary.join(listed, "submission_id", "left").withColumn("entries", entries).select(
        "submission_id", "valid", "message",
        of(F.transform(F.filter("entries", lambda e: e["outcome"] == "added"), lambda e: e["username"])).alias("added"),
        of(F.transform(F.filter("entries", lambda e: e["outcome"] != "added"),
                       lambda e: F.struct(e["username"].alias("username"), reason(e).alias("reason")))).alias("skipped"))


def erased_names(registry: DataFrame, report: DataFrame) -> DataFrame:
    """Usernames (one row each) of which deletions removed an account and left none in ``registry``."""
    return report.where("outcome = 'deleted'").select("username").distinct().join(registry, "username", "left_anti")


def delete_accounts(
    accounts: DataFrame, snapshots: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply delete requests in order: (next registry, next history, report).

    Requests run by (requested_at, request_id) and compare names exactly.  The i-th
    request for a name removes the account with the i-th lowest id of that name, with all
    its history, whatever its status; requests beyond the accounts of that name find none.
    """
    reqs = rank_within(
        requests.select("request_id", "username", "requested_at"),
        ["username"], [F.asc("requested_at"), F.asc("request_id")], "_i",
    )
    wanted = requests.select("username").distinct()
    candidates = rank_within(
        accounts.join(wanted, "username", "left_semi").select(F.col("id").alias("account_id"), "username"),
        ["username"], [F.asc("account_id")], "_i",
    )
    matched = reqs.join(candidates, ["username", "_i"], "left")
    removed = matched.where(F.col("account_id").isNotNull()).select("account_id")
    # Counted per account before the join, so a long history is never gathered in one task.
    history_counts = snapshots.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("snapshots_deleted"))
    report = matched.join(history_counts, "account_id", "left").select(
        "request_id", "username",
        F.when(F.col("account_id").isNotNull(), F.lit("deleted")).otherwise(F.lit("not_found")).alias("outcome"),
        "account_id",
        F.coalesce("snapshots_deleted", F.lit(0)).cast("long").alias("snapshots_deleted"),
    )
    registry = accounts.join(removed.select(F.col("account_id").alias("id")), "id", "left_anti").select(
        *accounts.columns
    )
    history = snapshots.join(removed, "account_id", "left_anti").select(*snapshots.columns)
    return registry, history, report
