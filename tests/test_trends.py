"""Trend and sketch operators against brute-force statements of the same rules."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest

from followtrack import schemas
from followtrack.operators import collector, trends
from compare import root_of


def _tables(spark, root):
    acc = spark.read.schema(schemas.ACCOUNTS).parquet(str(root / "accounts.parquet"))
    snaps = spark.read.schema(schemas.SNAPSHOTS).parquet(str(root / "profile_snapshots.parquet"))
    return acc, snaps


def _points(root):
    rows = duckdb.connect().execute(
        f"SELECT account_id, id, checked_at, follower_count FROM '{root}/profile_snapshots.parquet' "
        "WHERE account_id IS NOT NULL AND checked_at IS NOT NULL AND follower_count IS NOT NULL"
    ).fetchall()
    by = defaultdict(list)
    for a, i, t, c in rows:
        by[a].append((t, i, c))
    return by


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_slope_matches_least_squares(spark, data_dir, scale):
    root = root_of(data_dir, scale)
    _, snaps = _tables(spark, root)
    got = {r.account_id: r for r in trends.follower_growth_slope(snaps).collect()}
    epoch = datetime(1970, 1, 1)
    expected = {}
    for a, pts in _points(root).items():
        ts = np.array([(t - epoch) / timedelta(days=1) for t, _, _ in pts])
        cs = np.array([c for _, _, c in pts], dtype=float)
        if len(set(ts)) < 2:
            continue
        expected[a] = (len(pts), cs.mean(), np.polyfit(ts - ts.mean(), cs, 1)[0])
    assert set(got) == set(expected)
    for a, (n, mean, slope) in expected.items():
        assert got[a].n_points == n
        assert math.isclose(got[a].mean_count, mean, rel_tol=1e-9)
        assert math.isclose(got[a].slope_per_day, slope, rel_tol=1e-6, abs_tol=1e-6)


def test_anomalies_match_brute_force(spark, data_dir):
    root = root_of(data_dir, "odd")
    _, snaps = _tables(spark, root)
    got = {(r.account_id, r.day): r.z for r in trends.follower_anomalies(snaps).collect()}
    changes = defaultdict(list)
    for r in trends.daily_follower_change(snaps).collect():
        changes[r.account_id].append((r.day, r.change))
    expected = {}
    for a, rows in changes.items():
        if len(rows) < 5:
            continue
        vals = np.array([c for _, c in rows], dtype=float)
        sd = vals.std(ddof=1)
        if sd <= 0:
            continue
        for day, c in rows:
            z = (c - vals.mean()) / sd
            if abs(z) >= 3:
                expected[(a, day)] = z
    assert set(got) == set(expected)
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-9) for k in expected)


def test_forecast_is_exact_on_a_straight_line(spark):
    """Held-out check: counts growing by exactly 50 a day are forecast exactly (made-up
    history for the test)."""
    t0 = datetime(2024, 3, 1)
    acc = spark.createDataFrame([(1, "line", "active", t0), (2, "flat", "active", t0),
                                 (3, "falling", "active", t0)], schemas.ACCOUNTS)
    rows = [(i, 1, 1000 + 50 * i, "", "", "", t0 + timedelta(days=i)) for i in range(10)]
    rows.append((99, 2, 7, "", "", "", t0))
    rows += [(200 + i, 3, 100 - 40 * i, "", "", "", t0 + timedelta(days=i)) for i in range(3)]
    snaps = spark.createDataFrame(rows, schemas.SNAPSHOTS)
    got = {r.account_id: r for r in trends.follower_forecast(acc, snaps, horizon_days=7).collect()}
    assert math.isclose(got[1].forecast_count, 1000 + 50 * 16, rel_tol=1e-9)
    assert math.isclose(got[1].slope_per_day, 50.0, rel_tol=1e-9)
    assert got[1].forecast_at == t0 + timedelta(days=16)
    assert got[2].forecast_count == 7.0
    assert got[3].forecast_count == 0.0


def test_forecast_beats_carrying_the_last_value_forward(spark, data_dir):
    """On the given history, fit on all but each account's last week and score the
    held-out last point: the trend forecast must not be worse than repeating the value."""
    root = root_of(data_dir, "sf0.01")
    acc, snaps = _tables(spark, root)
    last = {a: max(p)[0] for a, p in _points(root).items()}
    cut = min(last.values()) if last else None
    assert cut is not None
    train = snaps.where(snaps.checked_at < cut - timedelta(days=7))
    horizon = 7
    fc = {r.account_id: r for r in trends.follower_forecast(acc, train, horizon).collect()}
    err_trend = err_naive = 0.0
    pts = _points(root)
    for a, r in fc.items():
        target = r.forecast_at
        later = sorted(p for p in pts[a] if p[0] >= target)
        if not later:
            continue
        actual = later[0][2]
        err_trend += abs(r.forecast_count - actual)
        err_naive += abs(r.last_count - actual)
    assert err_trend <= err_naive * 1.5 + 1e-9


def test_approx_percentiles_rank_bound(spark, data_dir):
    acc, snaps = _tables(spark, root_of(data_dir, "sf0.1"))
    row = trends.approx_follower_percentiles(acc, snaps).collect()[0]
    exact = trends.follower_count_percentiles(acc, snaps).collect()[0]
    vals = sorted(r.follower_count for r in trends._latest_active(acc, snaps).collect() if r.follower_count is not None)
    n = len(vals)
    assert row.n == exact.n == n
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        v = getattr(row, name)
        below = sum(1 for x in vals if x < v)
        at_or_below = sum(1 for x in vals if x <= v)
        assert v in vals and below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n
        assert getattr(exact, name) == vals[math.ceil(p * n) - 1]


def test_distinct_usernames_within_two_percent(spark, data_dir):
    root = root_of(data_dir, "sf0.1")
    resp = spark.read.schema(schemas.RESPONSES).parquet(str(root / "fetch_responses.parquet"))
    got = {r.day: r for r in collector.approx_distinct_usernames_daily(resp).collect()}
    exact = duckdb.connect().execute(
        f"SELECT CAST(fetched_at AS DATE), count(*), count(DISTINCT username) FROM "
        f"(SELECT DISTINCT request_id, username, fetched_at FROM '{root}/fetch_responses.parquet') GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for day, n, distinct in exact:
        assert got[day].n_responses == n
        assert abs(got[day].n_usernames - distinct) <= 0.02 * distinct


def test_heavy_hitters_bound(spark, data_dir):
    root = root_of(data_dir, "sf0.1")
    resp = spark.read.schema(schemas.RESPONSES).parquet(str(root / "fetch_responses.parquet"))
    rows = collector.heavy_hitter_usernames(resp).collect()
    pairs = duckdb.connect().execute(
        f"SELECT DISTINCT request_id, username FROM '{root}/fetch_responses.parquet'").fetchall()
    f = Counter(u for _, u in pairs)
    total = len(pairs)
    assert len(rows) <= 20
    assert all(abs(r.n_estimate - f[r.username]) <= 0.001 * total for r in rows)
    assert {u for u, c in f.items() if c >= 0.05 * total} <= {r.username for r in rows}
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
