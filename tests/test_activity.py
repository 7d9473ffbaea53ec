"""Calendar, forecast backtest, replies to lists and the purged landing against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil

import numpy as np
import pytest

from compare import assert_same_rows, root_of
from followtrack.operators import registry, sweep
from followtrack.plans import registry_jobs, reports
from followtrack.sources.tables import Tables

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
def test_activity_calendar(spark, data_dir, scale):
    root = str(root_of(data_dir, scale))
    t = Tables(spark, root)
    history, parsed = t.snapshots().collect(), sweep.parse_distinct(t.responses()).collect()
    days = {s.checked_at.date() for s in history if s.checked_at} | {r.fetched_at.date() for r in parsed}
    tried, ok = {(r.username, r.fetched_at.date()) for r in parsed}, {(r.username, r.fetched_at.date()) for r in parsed if r.outcome == "ok"}
    seen = {(s.account_id, s.checked_at.date()) for s in history if s.checked_at}
    want = []
    for a in t.accounts().where("status = 'active'").collect():
        for i in range((max(days) - min(days)).days + 1):
            day = min(days) + timedelta(i)
            state = "observed" if (a.id, day) in seen or (a.username, day) in ok else "failed" if (a.username, day) in tried else "not_fetched"
            want.append((a.id, day, a.username, state))
    assert_same_rows(reports.account_activity_calendar(spark, root).collect(), want)


@SCALES
def test_forecast_backtest(spark, data_dir, scale):
    root = str(root_of(data_dir, scale))
    t = Tables(spark, root)
    active = {a.id for a in t.accounts().where("status = 'active'").collect()}
    points = defaultdict(list)
    for s in t.snapshots().collect():
        if s.account_id in active and s.checked_at is not None and s.follower_count is not None:
            points[s.account_id].append((s.checked_at, s.id, s.follower_count))
    errors = defaultdict(lambda: ([], []))
    for own in points.values():
        own.sort()
        for day, (at, _, count) in {p[0].date(): p for p in own}.items():
            known = [p for p in own if p[0] <= at - timedelta(days=7)]
            if count < 1 or not known:
                continue
            x, y = np.array([(p[0] - at) / timedelta(days=1) for p in known]), np.array([p[2] for p in known], float)
            line = known[-1][2]
            if x.min() < x.max():
                slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
                line = max(0.0, y.mean() - slope * x.mean())
            for found, forecast in zip(errors[day], (line, known[-1][2])):
                error = abs(forecast - count) / count
                found.append(error if error >= 1e-6 else 0.0)
    got = {r.day: r for r in reports.forecast_backtest(spark, root).collect()}
    assert got.keys() == errors.keys()
    for day, both in errors.items():
        middle = [sorted(e)[ceil(len(e) / 2) - 1] for e in both]
        assert got[day].n_scored == len(both[0])
        assert np.allclose([got[day].line_error, got[day].last_value_error], middle, rtol=1e-6, atol=1e-9)


@SCALES
def test_purged_landing(spark, data_dir, scale):
    root = str(root_of(data_dir, scale))
    t = Tables(spark, root)
    left = {a.username for a in registry_jobs.account_delete_cascade(spark, root).collect()}
    erased = {r.username for r in registry_jobs.delete_report(spark, root).where("outcome = 'deleted'").collect()} - left
    landed = Counter(map(tuple, t.responses().collect()))
    got = Counter(map(tuple, registry_jobs.landing_purge(spark, root).collect()))
    assert erased and got == Counter({r: n for r, n in landed.items() if r[2] not in erased})


def test_erased_names(spark):
    left = spark.createDataFrame([("b",)], "username string")
    report = spark.createDataFrame([("a", "deleted"), ("a", "deleted"), ("b", "deleted"), ("c", "not_found")], "username string, outcome string")
    assert [r.username for r in registry.erased_names(left, report).collect()] == ["a"]
