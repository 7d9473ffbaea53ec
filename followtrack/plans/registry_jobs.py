"""Registry changes as batch jobs: submitted lists, the upsert and the cascading delete.

Lists come from the table of submissions, or with ``lists`` from a folder of JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack import schemas
from followtrack.operators import handles, registry
from followtrack.session import run_folder, use_profile_semantics
from followtrack.sources.sinks import write_table
from followtrack.sources.tables import Tables


def _delete(spark: SparkSession, root: str):
    """Next registry, next history and the report of applying every delete request."""
    t = Tables(spark, root)
    return registry.delete_accounts(t.accounts(), t.snapshots(), t.delete_requests())


def account_delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Remove requested accounts and their history; writes registry first, then history
    and the report.  Returns the remaining registry."""
    reg, hist, report = _delete(spark, root)
    t, out = Tables(spark, root), run_folder(spark, "account_delete_cascade")
    write_table(report, f"{out}/delete_report")
    for name in ("accounts", "profile_snapshots"):
        t.keep_last_id(name)
    written = write_table(reg, t.next_path("accounts") if t.state else f"{out}/accounts")
    write_table(hist, t.next_path("profile_snapshots") if t.state else f"{out}/profile_snapshots")
    return spark.read.schema(schemas.ACCOUNTS).parquet(written)


def delete_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delete request: removed or not, which account, and how much history went with it."""
    return _delete(spark, root)[2]


def landing_purge(spark: SparkSession, root: str) -> DataFrame:
    """Erase the landed responses of names that the delete requests leave without an account.

    Writes the remaining landing, every row as it was, and the number of erased rows per name.
    Run it before the deletions change the registry in a state folder."""
    t, out = Tables(spark, root), run_folder(spark, "landing_purge")
    reg, _, report = _delete(spark, root)
    erased = spark.read.parquet(write_table(registry.erased_names(reg, report), f"{out}/erased_names"))
    counts = t.responses().join(erased, "username", "left_semi").groupBy("username").agg(F.count(F.lit(1)).alias("n_erased"))
    write_table(counts, f"{out}/erased_rows")
    # The names are few beside the responses; they are broadcast if their measured size allows.
    kept = t.responses().join(erased, "username", "left_anti").select(*t.responses().columns)
    return spark.read.schema(schemas.RESPONSES).parquet(write_table(kept, f"{out}/fetch_responses"))


def merge_duplicate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts of the same handle; writes the merged accounts, the next history and the next
    registry.  The history comes first: a run that was cut short between them can be repeated."""
    t, out = Tables(spark, root), run_folder(spark, "merge_duplicate_accounts")
    merged = spark.read.parquet(write_table(handles.merge_accounts(t.accounts(), t.snapshots()), f"{out}/merged_accounts"))
    t.keep_last_id("accounts")
    moved = handles.move_history(t.snapshots(), merged)
    write_table(moved, t.next_path("profile_snapshots") if t.state else f"{out}/profile_snapshots")
    write_table(merged.select(*schemas.ACCOUNTS.names), t.next_path("accounts") if t.state else f"{out}/accounts")
    return merged


def personal_data_export(spark: SparkSession, root: str) -> DataFrame:
    """Write all data stored about each handle that is asked to be deleted, and return the list of records.

    Each handle has a folder of its own, named by the SHA-256 of the handle, so that it can be handed
    out or read alone; a handle with very many records gets several files."""
    use_profile_semantics(spark)
    t, out = Tables(spark, root), f"{run_folder(spark, 'personal_data_export')}/records"
    records = handles.stored_records(t.accounts(), t.snapshots(), t.responses(), t.submissions(), t.delete_requests())
    keyed = records.withColumn("handle_sha256", F.sha2("handle", 256))
    keyed.hint("rebalance", "handle_sha256").write.partitionBy("handle_sha256").parquet(out)
    return spark.read.parquet(out).select("handle", "source", "record_id", "recorded_at")
