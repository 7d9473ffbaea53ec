"""Streaming jobs equal their batch forms, survive a restart and ignore replays."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from compare import assert_same_rows, root_of
from followtrack import schemas
from followtrack.operators import sweep
from followtrack.session import newest_version, use_profile_semantics
from followtrack.streaming.ingest import ingested_history, start_ingest
from followtrack.streaming.latest import CURRENT_COLUMNS, current_profiles, start_latest_profiles
from followtrack.streaming.windows import outcome_windows_table, start_outcome_windows

PARTS = 6


def _land(spark, root, landing, parts):
    """Lay the response table out as landing files in sweep order (one per sweep group)."""
    resp = spark.read.schema(schemas.RESPONSES).parquet(str(root / "fetch_responses.parquet"))
    size = -(-240 // PARTS)
    for g in parts:
        resp.where((F.col("sweep_id") > g * size) & (F.col("sweep_id") <= (g + 1) * size)) \
            .coalesce(1).write.mode("append").parquet(landing)


def test_incremental_ingest_equals_batch_sweep_across_restart(spark, data_dir, scratch):
    use_profile_semantics(spark)
    root = root_of(data_dir, "sf0.01")
    landing, out, ck = str(scratch / "landing"), str(scratch / "out"), str(scratch / "ck")
    registry = str(root / "accounts.parquet")
    for parts in (range(0, 3), range(3, PARTS)):
        _land(spark, root, landing, parts)
        start_ingest(spark, landing, registry, out, ck, first_history_id=10_000,
                     max_files_per_trigger=1).awaitTermination()
    streamed = ingested_history(spark, out)
    acc = spark.read.schema(schemas.ACCOUNTS).parquet(registry)
    resp = spark.read.schema(schemas.RESPONSES).parquet(str(root / "fetch_responses.parquet"))
    batch = sweep.history_rows(sweep.matched_pairs(acc, sweep.parse_distinct(resp)))
    assert_same_rows(streamed.select(*sweep.HISTORY_ROW).collect(), batch.collect(), "ingest")
    ids = [r.id for r in streamed.select("id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) == 10_000
    # A restart with nothing new, and a re-landed copy of an old file, add nothing.
    _land(spark, root, landing, range(0, 1))
    start_ingest(spark, landing, registry, out, ck, first_history_id=10_000).awaitTermination()
    assert ingested_history(spark, out).count() == len(ids)


def test_latest_profiles_stream_equals_batch(spark, data_dir, scratch):
    use_profile_semantics(spark)
    root = root_of(data_dir, "odd")
    landing, out, ck = str(scratch / "landing"), str(scratch / "out"), str(scratch / "ck")
    registry = str(root / "accounts.parquet")
    # Later sweeps land first: late rows must not overwrite newer ones.
    for parts in (range(3, PARTS), range(0, 3)):
        _land(spark, root, landing, parts)
        start_latest_profiles(spark, landing, out, ck, max_files_per_trigger=1, registry_path=registry).awaitTermination()
    acc = spark.read.schema(schemas.ACCOUNTS).parquet(registry)
    resp = spark.read.schema(schemas.RESPONSES).parquet(str(root / "fetch_responses.parquet"))
    ok = sweep.matched_pairs(acc, sweep.parse_distinct(resp)).where("outcome = 'ok'")
    best = ok.groupBy("account_id", "username").agg(
        F.max(F.struct("fetched_at", "request_id", *schemas.PROFILE_FIELDS)).alias("b"))
    expected = best.select("account_id", "username", "b.request_id",
                           *[f"b.{c}" for c in schemas.PROFILE_FIELDS], "b.fetched_at")
    assert_same_rows(current_profiles(spark, out, registry).select(*CURRENT_COLUMNS).collect(), expected.collect(), "latest")
    written = spark.read.parquet(f"{out}/current/version={newest_version(spark, f'{out}/current')}")
    assert_same_rows(written.select(*CURRENT_COLUMNS).collect(), expected.collect(), "written after the last batch")
    # Pausing an account hides it and activating one shows its earlier response, without new ones.
    swapped = str(scratch / "swapped")
    acc.withColumn("status", F.when(F.col("status") == "active", "paused").otherwise("active")).write.parquet(swapped)
    flipped = spark.read.schema(schemas.ACCOUNTS).parquet(swapped)
    others = sweep.matched_pairs(flipped, sweep.parse_distinct(resp)).where("outcome = 'ok'").select("account_id").distinct()
    shown = current_profiles(spark, out, swapped).select("account_id").collect()
    assert shown and sorted(r[0] for r in shown) == sorted(r[0] for r in others.collect())


def test_outcome_windows_stream_equals_batch(spark, data_dir, scratch):
    use_profile_semantics(spark)
    root = root_of(data_dir, "odd")
    landing, out, ck = str(scratch / "landing"), str(scratch / "out"), str(scratch / "ck")
    for parts in (range(0, 3), range(3, PARTS)):
        _land(spark, root, landing, parts)
        start_outcome_windows(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    resp = spark.read.schema(schemas.RESPONSES).parquet(str(root / "fetch_responses.parquet"))
    counts = Counter(
        (r.fetched_at.replace(minute=0, second=0, microsecond=0), r.outcome)
        for r in sweep.parse_distinct(resp).select("fetched_at", "outcome").collect()
    )
    got = outcome_windows_table(spark, out, ck).collect()
    assert_same_rows([(r.window_start, r.outcome, r.n) for r in got],
                     [(w, o, n) for (w, o), n in counts.items()], "windows")
    assert all(r.window_end - r.window_start == timedelta(hours=1) for r in got)


def test_next_history_id_reads_the_entry_before(spark, scratch):
    from followtrack.streaming.ingest import _next_id

    ledger = str(scratch / "ledger")
    assert _next_id(spark, ledger, 0, 100) == 100
    for seq, last in [(0, 104), (1, 104), (2, 130)]:
        spark.createDataFrame([(seq, last)], "batch_seq long, last_id long").write.parquet(
            f"{ledger}/batch={seq:08d}")
    assert _next_id(spark, ledger, 3, 100) == 131  # entry of batch 2
    assert _next_id(spark, ledger, 2, 100) == 105  # replay of batch 2 reads batch 1
    assert _next_id(spark, ledger, 5, 100) == 131  # no entry for batch 4: whole ledger
