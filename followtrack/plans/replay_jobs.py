"""The registry and the history through time: status periods, and the replay of all lists,
deletions and sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack import schemas
from followtrack.operators import history, registry, sweep
from followtrack.operators.lifespans import pairs_at_sweeps, status_periods
from followtrack.operators.ordering import number_scanned
from followtrack.plans.sweep_jobs import HISTORY_COLUMNS, read_history
from followtrack.session import path_exists, run_folder, use_profile_semantics
from followtrack.sources.sinks import append_snapshots, write_table
from followtrack.sources.tables import Tables


def _last_account_id(t: Tables) -> int:
    """The largest account id in the registry or the history, removed accounts included."""
    return max(t.last_id("accounts"), t.snapshots().agg(F.max("account_id")).first()[0] or 0)


def _periods(t: Tables, last_id: int) -> DataFrame:
    entries, documents = registry.flatten_account_lists(t.submissions())
    return status_periods(t.accounts(), entries, documents, t.delete_requests(), last_id)


def account_status_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each account had which status, from the submitted lists and the delete requests."""
    use_profile_semantics(spark)
    t = Tables(spark, root)
    return _periods(t, _last_account_id(t))


def _start(spark: SparkSession, root: str, state: str, out: str) -> tuple[Tables, int, int]:
    """The tables as they were when the batch first began, and the last ids used by then.  They are
    written down, so a batch that was cut short begins again from the same state."""
    path = f"{out}/start"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        t = Tables(spark, root, state)
        row = (t.version("accounts"), t.version("profile_snapshots"), _last_account_id(t), t.last_id("profile_snapshots"))
        spark.createDataFrame([row], "accounts long, profile_snapshots long, last_account long, last_snapshot long").write.mode(
            "overwrite").parquet(path)
    row = spark.read.parquet(path).first()
    return Tables(spark, root, state, {n: row[n] for n in ("accounts", "profile_snapshots")}), row.last_account, row.last_snapshot


def tracking_replay(spark: SparkSession, root: str, batch_id: str = "tracking_replay") -> DataFrame:
    """Replay all lists, deletions and sweeps in time order and return the final leaderboard.

    A sweep stores the responses of accounts that were active when it started; accounts deleted
    later take their rows with them.  The next registry and history go to the state folder, where
    later jobs read them; failed responses go to a quarantine by sweep.  A finished batch is not
    applied again: its leaderboard is read back.
    """
    use_profile_semantics(spark)
    fresh = run_folder(spark, "tracking_replay")
    state = Tables(spark, root).state or fresh
    out = f"{state}/replays/batch_id={batch_id}"
    if not path_exists(spark, f"{out}/leaderboard/_SUCCESS"):
        _replay(spark, root, state, out, batch_id)
    return spark.read.parquet(f"{out}/leaderboard")


def _replay(spark: SparkSession, root: str, state: str, out: str, batch_id: str) -> None:
    t, last_account, last_snapshot = _start(spark, root, state, out)
    periods = spark.read.parquet(write_table(_periods(t, last_account), f"{out}/status_periods"))
    pairs = spark.read.parquet(write_table(
        pairs_at_sweeps(periods, sweep.parse_distinct(t.responses()), t.sweep_runs()), f"{out}/matched"))
    write_table(pairs.where("outcome <> 'ok'").select(
        "sweep_id", "account_id", "username", "request_id", "http_status", "outcome"), f"{out}/quarantine")

    standing = periods.where("valid_to is null")
    since = periods.where("period = 1").select("account_id", "valid_from")
    known = t.accounts().select(F.col("id").alias("account_id"), "created_at")
    accounts = standing.join(since.withColumnRenamed("valid_from", "_since"), "account_id").join(known, "account_id", "left").select(
        F.col("account_id").alias("id"), "username", "status", F.coalesce("created_at", "_since").alias("created_at"))
    gone = periods.where("deleted").select("account_id")
    # Accounts may have come and gone, so the ids given out are remembered.
    t.keep_last_id("accounts", max(last_account, periods.agg(F.max("account_id")).first()[0] or 0))
    t.keep_last_id("profile_snapshots", last_snapshot + pairs.count())
    next_tables = Tables(spark, root, state, {n: v + 1 for n, v in t.versions.items()})
    write_table(accounts, t.next_path("accounts"))
    write_table(t.snapshots().join(gone, "account_id", "left_anti").select(*history.SNAPSHOT_COLUMNS), t.next_path("profile_snapshots"))
    rows = number_scanned(sweep.history_rows(pairs), "_n").join(gone, "account_id", "left_anti")
    stored = append_snapshots(
        rows.select((F.col("_n") + last_snapshot).alias("id"), *[c for c in HISTORY_COLUMNS if c != "id"]),
        next_tables.batches_path(), batch_id)

    kept, added = next_tables.current("profile_snapshots"), read_history(spark, stored)
    counts = kept.select("account_id").unionAll(added.select("account_id")).groupBy("account_id").agg(F.count(F.lit(1)).alias("n_snapshots"))
    board = history.leaderboard_with_new_rows(next_tables.accounts(), kept, added)
    write_table(board.join(counts, "account_id").select(*board.columns, "n_snapshots"), f"{out}/leaderboard")
