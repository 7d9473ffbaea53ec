"""The sweep: matching, history rows, quarantine and counts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from compare import assert_same_rows, root_of
from followtrack import schemas
from followtrack.operators import sweep
from followtrack.session import use_profile_semantics
from profile_rules import classify


def _tables(spark, root):
    acc = spark.read.schema(schemas.ACCOUNTS).parquet(str(root / "accounts.parquet"))
    resp = spark.read.schema(schemas.RESPONSES).parquet(str(root / "fetch_responses.parquet"))
    return acc, resp


def _python_sweep(root):
    con = duckdb.connect()
    active = con.execute(f"SELECT id, username FROM '{root}/accounts.parquet' WHERE status = 'active'").fetchall()
    resp = con.execute(
        f"SELECT DISTINCT request_id, username, http_status, body, fetched_at FROM '{root}/fetch_responses.parquet'"
    ).fetchall()
    by_name = {}
    for rid, name, st, body, at in resp:
        by_name.setdefault(name, []).append((rid, st, body, at))
    rows, items = [], Counter()
    for acc_id, name in active:
        got = by_name.get(name, [])
        if not got:
            items["no_response"] += 1
        for rid, st, body, at in got:
            outcome, *fields = classify(st, body)
            items[outcome] += 1
            if outcome == "ok":
                rows.append((rid, acc_id, *fields[:4], at))
    return rows, items


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sweep_matches_account_by_account_loop(spark, data_dir, scale):
    use_profile_semantics(spark)
    root = root_of(data_dir, scale)
    acc, resp = _tables(spark, root)
    parsed = sweep.parse_distinct(resp)
    pairs = sweep.matched_pairs(acc, parsed)
    exp_rows, exp_items = _python_sweep(root)
    assert_same_rows(sweep.history_rows(pairs).collect(), exp_rows, "history rows")
    assert {r.outcome: r.n for r in sweep.sweep_summary(acc, parsed).collect()} == dict(exp_items)
    rejects = sweep.sweep_rejects(acc, parsed).collect()
    assert Counter(r.outcome for r in rejects) == Counter({k: v for k, v in exp_items.items() if k != "ok"})


def test_sweep_does_not_depend_on_file_or_partition_split(spark, data_dir):
    use_profile_semantics(spark)
    acc, resp = _tables(spark, root_of(data_dir, "odd"))
    a = sweep.history_rows(sweep.matched_pairs(acc, sweep.parse_distinct(resp))).collect()
    split = resp.repartition(17, "sweep_id")
    b = sweep.history_rows(sweep.matched_pairs(acc.repartition(3), sweep.parse_distinct(split))).collect()
    assert_same_rows(a, b, "split")


def test_no_active_accounts(spark, data_dir):
    use_profile_semantics(spark)
    acc, resp = _tables(spark, root_of(data_dir, "sf0.01"))
    nobody = acc.where("status = 'no such status'")
    rows = sweep.sweep_summary(nobody, sweep.parse_distinct(resp)).collect()
    assert [(r.outcome, r.n) for r in rows] == [("no_active_accounts", 0)]


def test_failure_streaks_hand_case(spark):
    use_profile_semantics(spark)
    t = datetime(2024, 1, 1)
    acc = spark.createDataFrame([(1, "a", "active", t), (2, "b", "active", t)], schemas.ACCOUNTS)
    ok = '{"results":[{"content":{"data":{"user":{"edge_followed_by":{"count":1}}}}}]}'
    resp = spark.createDataFrame([
        (1, 1, "a", 200, ok, datetime(2024, 1, 1)), (2, 1, "a", 500, None, datetime(2024, 1, 2)),
        (3, 1, "a", 200, "<html>", datetime(2024, 1, 3)), (4, 2, "b", 500, None, datetime(2024, 1, 1)),
    ], schemas.RESPONSES)
    got = {r.account_id: r for r in sweep.failure_streaks(acc, sweep.parse_distinct(resp)).collect()}
    assert (got[1].attempts, got[1].current_failures, got[1].last_ok_at) == (3, 2, datetime(2024, 1, 1))
    assert (got[2].attempts, got[2].current_failures, got[2].last_ok_at) == (1, 1, None)


def test_outcome_daily_counts_every_distinct_response(spark, data_dir):
    from followtrack.operators.collector import outcome_daily

    use_profile_semantics(spark)
    root = root_of(data_dir, "odd")
    _, resp = _tables(spark, root)
    got = {(r.day, r.outcome): r.n for r in outcome_daily(sweep.parse_distinct(resp)).collect()}
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT request_id, http_status, body, fetched_at FROM '{root}/fetch_responses.parquet'"
    ).fetchall()
    expected = Counter((at.date(), classify(st, body)[0]) for _, st, body, at in rows)
    assert got == dict(expected)


def test_every_matched_response_is_stored_or_quarantined(spark, data_dir):
    use_profile_semantics(spark)
    acc, resp = _tables(spark, root_of(data_dir, "odd"))
    parsed = sweep.parse_distinct(resp)
    pairs = sweep.matched_pairs(acc, parsed)
    stored = sweep.history_rows(pairs).count()
    rejected = sweep.sweep_rejects(acc, parsed, pairs).where("outcome != 'no_response'").count()
    assert stored + rejected == pairs.count()
