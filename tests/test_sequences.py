"""Order-dependent operators give the same answer whatever the partitioning, and the
segmented previous-row operator equals a plain window even when keys are split."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, root_of
from followtrack import schemas
from followtrack.functions.timestamps import iso_timestamp
from followtrack.operators import history
from followtrack.operators.ordering import rank_within, with_position
from followtrack.operators.sequence import with_next_position_value, with_previous


def _snapshots(spark, root):
    return spark.read.schema(schemas.SNAPSHOTS).parquet(str(root / "profile_snapshots.parquet"))


@pytest.mark.parametrize("segment_rows", [1, 3, 50, 10_000])
def test_segmented_previous_equals_plain_window(spark, data_dir, segment_rows):
    snaps = _snapshots(spark, root_of(data_dir, "odd"))
    cols = ["follower_count", "full_name", "id"]
    got = with_previous(snaps, ["account_id"], ["checked_at", "id"], cols, segment_rows=segment_rows)
    w = Window.partitionBy("account_id").orderBy(F.asc_nulls_last("checked_at"), "id")
    plain = snaps.select(
        "id", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
        (F.row_number().over(w) > 1).alias("has_prev"), F.row_number().over(w).alias("seq_pos"),
    )
    assert_same_rows(
        got.select("id", *[f"prev_{c}" for c in cols], "has_prev", "seq_pos").collect(),
        plain.collect(), f"segment_rows={segment_rows}",
    )


def test_next_position_value(spark, data_dir):
    snaps = _snapshots(spark, root_of(data_dir, "sf0.01")).where("account_id IS NOT NULL")
    seq = with_previous(snaps, ["account_id"], ["checked_at", "id"], [], segment_rows=7)
    got = with_next_position_value(seq, ["account_id"], ["id"]).select("id", "next_id")
    w = Window.partitionBy("account_id").orderBy(F.asc_nulls_last("checked_at"), "id")
    assert_same_rows(got.collect(), snaps.select("id", F.lead("id").over(w)).collect(), "lead")


def test_positions_are_a_total_order_over_many_partitions(spark, data_dir):
    snaps = _snapshots(spark, root_of(data_dir, "sf0.01")).repartition(13)
    order = [F.desc_nulls_first("follower_count"), F.asc("id")]
    rows = with_position(snaps, order, "pos").select("pos", "follower_count", "id").collect()
    assert sorted(r.pos for r in rows) == list(range(1, len(rows) + 1))
    expect = sorted(rows, key=lambda r: (r.follower_count is not None, -(r.follower_count or 0), r.id))
    assert [r.id for r in sorted(rows, key=lambda r: r.pos)] == [r.id for r in expect]


def test_rank_within_groups(spark, data_dir):
    snaps = _snapshots(spark, root_of(data_dir, "odd"))
    got = rank_within(snaps, ["account_id"], [F.asc("id")], "r").select("id", "r")
    w = Window.partitionBy("account_id").orderBy("id")
    assert_same_rows(got.collect(), snaps.select("id", F.row_number().over(w)).collect(), "rank")


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = root_of(data_dir, "odd")
    snaps = _snapshots(spark, root)
    accounts = spark.read.schema(schemas.ACCOUNTS).parquet(str(root / "accounts.parquet"))
    a = history.history_compaction(snaps).collect()
    b = history.history_compaction(snaps.repartition(11, "id")).collect()
    assert_same_rows(a, b, "compaction")
    la = history.leaderboard(accounts, snaps).collect()
    lb = history.leaderboard(accounts.repartition(5), snaps.repartition(9)).collect()
    assert_same_rows(la, lb, "leaderboard")


def test_compaction_law(spark, data_dir):
    snaps = _snapshots(spark, root_of(data_dir, "odd"))
    kept = history.history_compaction(snaps).agg(F.count("*"), F.sum("n_collapsed")).first()
    assert kept[0] + kept[1] == snaps.count()


def test_iso_timestamp_text(spark):
    base = datetime(2024, 1, 1, 10, 0, 0)
    rows = [(base,), (base + timedelta(microseconds=120000),), (base + timedelta(microseconds=123456),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert [r.s for r in df.select(iso_timestamp(F.col("t")).alias("s")).collect()] == [
        "2024-01-01T10:00:00", "2024-01-01T10:00:00.120000", "2024-01-01T10:00:00.123456", None]


def test_hot_key_is_spread_over_segments(spark):
    from followtrack.operators.sequence import in_blocks

    # Made-up history for the test: one account observed every minute for 20,000
    # minutes, holding far more than a third of all rows, beside 100 small accounts.
    start = datetime(2024, 1, 1)
    hot = spark.range(20_000).select(
        F.col("id"), F.lit(1).cast("long").alias("account_id"),
        (F.lit(start) + F.make_dt_interval(mins=F.col("id").cast("int"))).cast("timestamp_ntz").alias("checked_at"),
    )
    small = spark.range(20_000, 20_500).select(
        F.col("id"), (F.col("id") % 100 + 2).alias("account_id"),
        (F.lit(start) + F.make_dt_interval(hours=(F.col("id") % 50).cast("int"))).cast("timestamp_ntz").alias("checked_at"),
    )
    df = hot.unionByName(small)
    # A burst: another 20,000 rows of that account at one time, and 3,000 without a time.
    burst = spark.range(30_000, 53_000).select(
        F.col("id"), F.lit(1).cast("long").alias("account_id"),
        F.when(F.col("id") < 50_000, F.lit(start)).cast("timestamp_ntz").alias("checked_at"))
    df = df.unionByName(burst)
    sizes = in_blocks(df, ["account_id"], ["checked_at", "id"], segment_rows=1000).groupBy("_sq_block").count().collect()
    assert len(sizes) >= 43 and max(r["count"] for r in sizes) <= 1001  # with the row before the block
    got = with_previous(df, ["account_id"], ["checked_at", "id"], ["id"], segment_rows=1000)
    w = Window.partitionBy("account_id").orderBy(F.asc_nulls_last("checked_at"), "id")
    assert_same_rows(got.select("id", "prev_id", "seq_pos").collect(),
                     df.select("id", F.lag("id").over(w), F.row_number().over(w)).collect(), "hot key")


def test_scan_numbers_are_unique_and_contiguous(spark, data_dir, scratch):
    from followtrack.operators.ordering import number_scanned

    snaps = _snapshots(spark, root_of(data_dir, "sf0.1"))
    path = str(scratch / "t")
    snaps.repartition(23).write.parquet(path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        scan = spark.read.parquet(path).where("follower_count IS NOT NULL")
        assert scan.rdd.getNumPartitions() > 20
        rows = number_scanned(scan, "n").select("n", "id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(r.n for r in rows) == list(range(1, len(rows) + 1))
    assert len({r.id for r in rows}) == len(rows) == snaps.where("follower_count IS NOT NULL").count()
