"""Sweep and collector reports against plain-Python statements over whole tables."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from compare import assert_same_rows, root_of
from followtrack import schemas
from followtrack.operators import history, registry, sweep
from followtrack.session import use_profile_semantics
from profile_rules import classify


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    use_profile_semantics(spark)
    root = root_of(data_dir, "odd")
    con = duckdb.connect()
    accounts = con.execute(f"SELECT id, username, status, created_at FROM '{root}/accounts.parquet'").fetchall()
    resp = con.execute(
        f"SELECT DISTINCT request_id, sweep_id, username, http_status, body, fetched_at "
        f"FROM '{root}/fetch_responses.parquet'").fetchall()
    runs = con.execute(f"SELECT sweep_id, started_at FROM '{root}/sweep_runs.parquet'").fetchall()
    classified = [(rid, sw, name, st, at, classify(st, body)[0], body) for rid, sw, name, st, body, at in resp]
    frames = {
        "accounts": spark.read.schema(schemas.ACCOUNTS).parquet(str(root / "accounts.parquet")),
        "responses": spark.read.schema(schemas.RESPONSES).parquet(str(root / "fetch_responses.parquet")),
        "runs": spark.read.schema(schemas.SWEEP_RUNS).parquet(str(root / "sweep_runs.parquet")),
        "snapshots": spark.read.schema(schemas.SNAPSHOTS).parquet(str(root / "profile_snapshots.parquet")),
    }
    frames["parsed"] = sweep.parse_distinct(frames["responses"])
    active = [(i, u) for i, u, s, _ in accounts if s == "active"]
    return {"account_rows": accounts, "active": active, "classified": classified, "run_rows": runs, **frames}


def _by_name(classified):
    out = defaultdict(list)
    for row in classified:
        out[row[2]].append(row)
    return out


def test_response_matching(odd):
    by = _by_name(odd["classified"])
    expected = []
    for acc_id, name in odd["active"]:
        got = by.get(name, [])
        times = [r[4] for r in got]
        expected.append((acc_id, name, len(got), sum(r[5] == "ok" for r in got),
                         min(times) if times else None, max(times) if times else None))
    assert_same_rows(sweep.response_matching(odd["accounts"], odd["parsed"]).collect(), expected, "matching")


def test_sweep_coverage(odd):
    per_sweep = Counter(r[1] for r in odd["classified"])
    ok_sweep = Counter(r[1] for r in odd["classified"] if r[5] == "ok")
    names = defaultdict(set)
    for acc_id, name in odd["active"]:
        names[name].add(acc_id)
    covered = defaultdict(set)
    for r in odd["classified"]:
        if r[5] == "ok":
            covered[r[1]] |= names.get(r[2], set())
    n_active = len(odd["active"])
    expected = [(sw, at, per_sweep[sw], ok_sweep[sw], len(covered[sw]), n_active,
                 len(covered[sw]) / n_active if n_active else None) for sw, at in odd["run_rows"]]
    got = sweep.sweep_coverage(odd["accounts"], odd["parsed"], odd["runs"]).collect()
    assert_same_rows(got, expected, "coverage")


def test_failure_streaks_and_chronic(odd):
    by = _by_name(odd["classified"])
    streaks, chronic = [], []
    for acc_id, name in odd["active"]:
        got = sorted(by.get(name, []), key=lambda r: (r[4], r[0]))
        if not got:
            continue
        oks = [i for i, r in enumerate(got) if r[5] == "ok"]
        last_ok = oks[-1] if oks else None
        streaks.append((acc_id, name, len(got), len(got) - 1 - last_ok if oks else len(got),
                        got[last_ok][4] if oks else None, max(r[4] for r in got)))
        if not oks and len(got) >= 5:
            counts = Counter(r[5] for r in got)
            top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
            chronic.append((acc_id, name, len(got), top[0], top[1]))
    assert_same_rows(sweep.failure_streaks(odd["accounts"], odd["parsed"]).collect(), streaks, "streaks")
    assert_same_rows(sweep.chronic_failures(odd["accounts"], odd["parsed"]).collect(), chronic, "chronic")


def test_untracked_responses(odd):
    active_names = {u for _, u in odd["active"]}
    known = {u for _, u, _, _ in odd["account_rows"]}
    loose = {u.strip().lower() for u in active_names}
    expected = []
    for rid, _, name, *_ in odd["classified"]:
        if name in active_names:
            continue
        reason = "inactive" if name in known else ("case_or_blank_variant" if name.strip().lower() in loose else "unknown")
        expected.append((rid, name, reason))
    got = sweep.untracked_responses(odd["accounts"], odd["responses"]).collect()
    assert_same_rows(got, expected, "untracked")


def test_body_username_mismatch(odd):
    expected = []
    for rid, _, name, _, _, outcome, body in odd["classified"]:
        if outcome != "ok":
            continue
        user = json.loads(body)["results"][0]["content"]["data"]["user"]
        other = user.get("username")
        if isinstance(other, str) and other != name:
            expected.append((rid, name, other, other.strip().lower() == name.strip().lower()))
    assert_same_rows(sweep.body_username_mismatch(odd["parsed"]).collect(), expected, "mismatch")


def test_username_collisions_over_the_registry(odd):
    def norm(u):
        return unicodedata.normalize("NFC", u).strip().lower()

    groups = defaultdict(list)
    for i, u, _, _ in odd["account_rows"]:
        groups[norm(u)].append((i, u))
    expected = [(k, i, u, len(v)) for k, v in groups.items() if len(v) > 1 for i, u in v]
    assert_same_rows(registry.username_collisions(odd["accounts"]).collect(), expected, "collisions")


def test_leaderboard_after_sweep_uses_the_new_rows(spark, odd):
    pairs = sweep.matched_pairs(odd["accounts"], odd["parsed"])
    new = sweep.history_rows(pairs)
    board = history.leaderboard_with_new_rows(odd["accounts"], odd["snapshots"], new).collect()
    # Plain statement: latest row per active account over old and new rows, new rows
    # beating old ones at equal times and request_id ordering new rows among themselves.
    rows = defaultdict(list)
    for r in odd["snapshots"].collect():
        rows[r.account_id].append(((r.checked_at is None, r.checked_at, 0, r.id), r))
    for r in new.collect():
        rows[r.account_id].append(((False, r.checked_at, 1, r.request_id), r))

    def key(item):
        (is_null, at, src, tie), _ = item
        return (is_null, at.timestamp() if at else 0, src, tie)

    expected = []
    for acc_id, name in odd["active"]:
        if acc_id in rows:
            _, best = max(rows[acc_id], key=key)
            expected.append((acc_id, name, best.follower_count, best.checked_at))
    got = [(r.account_id, r.username, r.follower_count, r.checked_at) for r in board]
    assert_same_rows(got, expected, "after sweep")
    assert sorted(r.position for r in board) == list(range(1, len(board) + 1))
