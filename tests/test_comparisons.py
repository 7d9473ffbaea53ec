"""Growth of lists and among peers, and the plan of paid fetches, against plain Python."""

from __future__ import annotations

import heapq
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest

from compare import assert_same_rows, root_of
from followtrack.operators import budget, comparisons, registry
from followtrack.plans import reports
from followtrack.sources.tables import Tables

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def points_by_account(t: Tables) -> dict[int, list[tuple]]:
    found = defaultdict(list)
    for s in t.snapshots().collect():
        if None not in (s.account_id, s.checked_at, s.follower_count):
            found[s.account_id].append((s.checked_at, s.id, s.follower_count))
    return {i: sorted(own) for i, own in found.items()}


@SCALES
def test_list_growth(spark, data_dir, scale):
    root = str(root_of(data_dir, scale))
    t = Tables(spark, root)
    known, ids, names = points_by_account(t), defaultdict(list), defaultdict(set)
    for a in t.accounts().collect():
        ids[a.username].append(a.id)
    got = reports.list_growth_report(spark, root).collect()
    entries, documents = registry.flatten_account_lists(t.submissions())
    for e in entries.collect():
        names[e.submission_id].add(e.username)
    want = []
    for d in documents.where("valid").collect():
        members = [i for name in names[d.submission_id] for i in ids[name]]
        sums, until = [0, 0, 0], d.submitted_at + timedelta(days=14)
        for i in members:
            before = [p for p in known.get(i, []) if p[0] <= d.submitted_at]
            after = [p for p in known.get(i, []) if d.submitted_at < p[0] <= until]
            if before and after:
                sums = [sums[0] + 1, sums[1] + before[-1][2], sums[2] + after[-1][2]]
        growth = 100 * (sums[2] - sums[1]) / sums[1] if sums[1] >= 1 else None
        want.append((d.submission_id, d.submitted_at, len(members), *sums, growth))
    assert any(w[3] for w in want)
    assert_same_rows(got, want)


@SCALES
@pytest.mark.parametrize("reach, block_rows", [(100, 500_000), (5, 7), (9, 4)])
def test_peer_growth(spark, data_dir, scale, reach, block_rows):
    t = Tables(spark, str(root_of(data_dir, scale)))
    active = {a.id: a.username for a in t.accounts().where("status = 'active'").collect()}
    rows = sorted((own[0][2], i, own[-1][2] - own[0][2]) for i, own in points_by_account(t).items()
                  if i in active and len(own) >= 2 and own[0][2] >= 1)
    want = []
    for n, (first, i, growth) in enumerate(rows):
        peers = [Fraction(p[2], p[0]) for p in rows[max(0, n - reach):n] + rows[n + 1:n + 1 + reach]]
        own = Fraction(growth, first)
        want.append((i, active[i], first, 100 * growth / first, len(peers), sum(p < own for p in peers), sum(p == own for p in peers)))
    assert_same_rows(comparisons.peer_growth(t.accounts(), t.snapshots(), reach, block_rows).collect(), want)


@SCALES
@pytest.mark.parametrize("fetches", [None, 0, 250, 10**6])
def test_fetch_plan(spark, data_dir, scale, fetches):
    root = str(root_of(data_dir, scale))
    t = Tables(spark, root)
    active = {a.id: a.username for a in t.accounts().where("status = 'active'").collect()}
    rates = dict.fromkeys(active, 0)
    for i, own in points_by_account(t).items():
        days = list({p[0].date(): p[2] for p in own}.items())
        changes = sorted(abs(b - a) * 1_000_000 // (a * (until - at).days) for (at, a), (until, b) in zip(days, days[1:]) if a >= 1)
        if i in active and changes:
            rates[i] = changes[(len(changes) + 1) // 2 - 1]
    # One fetch at a time, as the rule is stated.
    n, queue = dict.fromkeys(active, 1), [(-Fraction(rate), i) for i, rate in rates.items() if rate]
    heapq.heapify(queue)
    for _ in range((2 * len(active) if fetches is None else fetches) - len(active)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        n[i] += 1
        if n[i] < 4:
            heapq.heappush(queue, (-Fraction(rates[i], n[i]), i))
    got = budget.fetch_plan(t.accounts(), t.snapshots(), fetches)
    assert_same_rows(got.collect(), [(i, name, rates[i], n[i]) for i, name in active.items()])
