"""Registry operators: submitted lists, the ordered upsert, the cascading delete."""

from __future__ import annotations

import json
from datetime import datetime

import duckdb
import pytest

from compare import assert_same_rows, root_of
from followtrack import schemas
from followtrack.operators import history, registry
from followtrack.session import use_profile_semantics

NOW = datetime(2024, 6, 1, 12, 0, 0)


def _accounts(spark, rows):
    return spark.createDataFrame(rows, schemas.ACCOUNTS)


def _submissions(spark, payloads):
    rows = [(i + 1, datetime(2024, 1, 1, 0, 0, i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.SUBMISSIONS)


def test_upsert_hand_case(spark):
    # Made-up handles and lists for the test.
    use_profile_semantics(spark)
    t0 = datetime(2023, 1, 1)
    accounts = _accounts(spark, [(1, "a", "active", t0), (2, "b", "paused", t0)])
    payload = json.dumps({"accounts": [
        {"username": "b"}, {"username": "c", "status": "paused"}, {"username": "c", "status": None},
        {"username": "A"}, {"username": "x" * 256}, {"username": "a", "status": "s" * 51},
    ]})
    entries, docs = registry.flatten_account_lists(_submissions(spark, [payload]))
    reg, outcomes, summary = registry.upsert_accounts(accounts, entries, docs, NOW, next_id=3)
    assert sorted((r.id, r.username, r.status) for r in reg.collect()) == [
        (1, "a", "active"), (2, "b", "active"), (3, "c", None), (4, "A", "active")]
    got = sorted((r.position, r.outcome, r.reason) for r in outcomes.collect())
    assert got == [(0, "updated", None), (1, "added", None), (2, "updated", None), (3, "added", None),
                   (4, "rejected", "username_too_long"), (5, "rejected", "status_too_long")]
    s = summary.collect()[0]
    assert (s.added, s.skipped, s.message) == (2, 4, "Added 2 new accounts, skipped 4")


def test_invalid_documents_change_nothing(spark):
    # Made-up submissions for the test, most of them deliberately malformed.
    use_profile_semantics(spark)
    payloads = ["not json", '{"accounts": {}}', '{"accountz": []}', '{"accounts": [1]}',
                '{"accounts": [{"status": "active"}]}', '{"accounts": [{"username": 5}]}',
                '{"accounts": [{"username": "z", "status": 3}]}', '{"accounts": []}',
                '{"accounts": [{"username": "ok", "extra": 1}]}']
    entries, docs = registry.flatten_account_lists(_submissions(spark, payloads))
    valid = {r.submission_id: r.valid for r in docs.collect()}
    assert valid == {1: False, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False, 8: True, 9: True}
    assert [(r.username, r.status, r.status_given, r.seq) for r in entries.collect()] == [("ok", "active", False, 1)]


def _python_upsert(root):
    con = duckdb.connect()
    acc = con.execute(f"SELECT id, username, status, created_at FROM '{root}/accounts.parquet'").fetchall()
    subs = con.execute(
        f"SELECT submission_id, submitted_at, payload FROM '{root}/account_submissions.parquet' "
        "ORDER BY submitted_at, submission_id").fetchall()
    now = max(s[1] for s in subs)
    reg = {r[0]: list(r[1:]) for r in acc}
    next_id = max(reg, default=0) + 1
    outcomes, summary = [], []
    for sid, _, payload in subs:
        try:
            doc = json.loads(payload)
        except ValueError:
            doc = None
        items = doc.get("accounts") if isinstance(doc, dict) else None
        ok = isinstance(items, list) and all(
            isinstance(e, dict) and isinstance(e.get("username"), str)
            and (e.get("status") is None or isinstance(e.get("status"), str)) for e in items)
        if not ok:
            outcomes.append([sid, None, None, "rejected", "invalid_document", None])
            summary.append((sid, False, 0, 0, None))
            continue
        added = skipped = 0
        for pos, e in enumerate(items):
            name, status = e["username"], e.get("status", "active")
            if len(name) > 255 or (status is not None and len(status) > 50):
                reason = "username_too_long" if len(name) > 255 else "status_too_long"
                outcomes.append([sid, pos, name, "rejected", reason, None])
                skipped += 1
                continue
            ids = [i for i, r in reg.items() if r[0] == name]
            if ids:
                for i in ids:
                    reg[i][1] = status
                outcomes.append([sid, pos, name, "updated", None, name])
                skipped += 1
            else:
                reg[next_id] = [name, status, now]
                next_id += 1
                outcomes.append([sid, pos, name, "added", None, name])
                added += 1
        summary.append((sid, True, added, skipped, f"Added {added} new accounts, skipped {skipped}"))
    lowest = {}
    for i, r in reg.items():
        lowest[r[0]] = min(i, lowest.get(r[0], i))
    for o in outcomes:
        o[5] = lowest[o[5]] if o[5] is not None else None
    return [(i, *r) for i, r in reg.items()], [tuple(o) for o in outcomes], summary, now


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_matches_one_by_one_application(spark, data_dir, scale):
    """The batch upsert decides exactly as applying entries one at a time would."""
    use_profile_semantics(spark)
    root = root_of(data_dir, scale)
    exp_reg, exp_out, exp_sum, now = _python_upsert(root)
    accounts = spark.read.schema(schemas.ACCOUNTS).parquet(str(root / "accounts.parquet"))
    subs = spark.read.schema(schemas.SUBMISSIONS).parquet(str(root / "account_submissions.parquet"))
    entries, docs = registry.flatten_account_lists(subs)
    reg, outcomes, summary = registry.upsert_accounts(accounts, entries, docs, now)
    assert_same_rows(reg.collect(), exp_reg, "registry")
    assert_same_rows(outcomes.collect(), exp_out, "outcomes")
    assert_same_rows(summary.collect(), exp_sum, "summary")
    seqs = [r.seq for r in entries.collect()]
    assert sorted(seqs) == list(range(1, len(seqs) + 1))


def test_upsert_is_idempotent_and_split_invariant(spark, data_dir):
    use_profile_semantics(spark)
    root = root_of(data_dir, "sf0.01")
    accounts = spark.read.schema(schemas.ACCOUNTS).parquet(str(root / "accounts.parquet"))
    subs = spark.read.schema(schemas.SUBMISSIONS).parquet(str(root / "account_submissions.parquet"))
    entries, docs = registry.flatten_account_lists(subs)
    once, _, _ = registry.upsert_accounts(accounts, entries, docs, NOW)
    once = spark.createDataFrame(once.collect(), schemas.ACCOUNTS)
    twice, _, _ = registry.upsert_accounts(once, entries, docs, NOW)
    assert_same_rows(twice.collect(), once.collect(), "repeat")
    cut = sorted(r.submitted_at for r in subs.collect())[len(subs.collect()) // 2]
    first, second = subs.where(subs.submitted_at < cut), subs.where(subs.submitted_at >= cut)
    e1, d1 = registry.flatten_account_lists(first)
    step, _, _ = registry.upsert_accounts(accounts, e1, d1, NOW)
    step = spark.createDataFrame(step.collect(), schemas.ACCOUNTS)
    e2, d2 = registry.flatten_account_lists(second)
    split, _, _ = registry.upsert_accounts(step, e2, d2, NOW)
    assert_same_rows(split.collect(), once.collect(), "split")


def _leaderboard_fixture(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    accounts = _accounts(spark, [(1, "a", "active", t1), (2, "b", "active", t1), (3, "c", "active", t1),
                                 (4, "d", "active", t1), (5, "e", "active", t1), (6, "f", "Active", t1)])
    snaps = [(1, 1, 90, "p", "n", "b", t1), (2, 1, 40, "p", "n", "b", t2), (3, 2, 70, "p", "n", "b", t1),
             (4, 2, None, "p", "n", "b", t2), (5, 3, 10, "p", "n", "b", t2), (6, 3, 60, "p", "n", "b", t2),
             (7, 4, 5, "p", "n", "b", None), (8, 4, 99, "p", "n", "b", t2), (9, 6, 500, "p", "n", "b", t2)]
    return accounts, spark.createDataFrame(snaps, schemas.SNAPSHOTS)


def test_leaderboard_hand_case(spark):
    accounts, snaps = _leaderboard_fixture(spark)
    rows = sorted(history.leaderboard(accounts, snaps).collect(), key=lambda r: r.position)
    assert [(r.position, r.username, r.follower_count) for r in rows] == [
        (1, "b", None), (2, "c", 60), (3, "a", 40), (4, "d", 5)]


def test_delete_hand_case(spark):
    accounts, snaps = _leaderboard_fixture(spark)
    reqs = spark.createDataFrame(
        [(1, "a", datetime(2024, 2, 1)), (2, "e", datetime(2024, 2, 1)), (3, "zz", datetime(2024, 2, 1))],
        schemas.DELETE_REQUESTS)
    reg, hist, report = registry.delete_accounts(accounts, snaps, reqs)
    assert sorted((r.username, r.outcome, r.snapshots_deleted) for r in report.collect()) == [
        ("a", "deleted", 2), ("e", "deleted", 0), ("zz", "not_found", 0)]
    assert reg.count() == 4 and hist.count() == 7


def test_repeated_delete_removes_next_account_of_that_name(spark):
    t = datetime(2024, 1, 1)
    accounts = _accounts(spark, [(5, "x", "active", t), (2, "x", "paused", t), (9, "x", None, t), (3, "y", "active", t)])
    snaps = spark.createDataFrame([(1, 2, 1, "", "", "", t), (2, 5, 1, "", "", "", t)], schemas.SNAPSHOTS)
    reqs = spark.createDataFrame([(10, "x", t), (11, "x", t), (12, "x", datetime(2024, 1, 2)),
                                  (13, "x", datetime(2024, 1, 3)), (14, "y ", t)], schemas.DELETE_REQUESTS)
    _, _, report = registry.delete_accounts(accounts, snaps, reqs)
    assert sorted((r.request_id, r.outcome, r.account_id, r.snapshots_deleted) for r in report.collect()) == [
        (10, "deleted", 2, 1), (11, "deleted", 5, 1), (12, "deleted", 9, 0),
        (13, "not_found", None, 0), (14, "not_found", None, 0)]


def test_listing_order_is_data(spark, data_dir):
    root = root_of(data_dir, "sf0.01")
    accounts = spark.read.schema(schemas.ACCOUNTS).parquet(str(root / "accounts.parquet")).repartition(7)
    rows = registry.account_listing(accounts).collect()
    by_pos = sorted(rows, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, len(rows) + 1))
    newest_first = sorted(
        rows, key=lambda r: (r.created_at is None, r.created_at or datetime.min, r.id), reverse=True
    )
    assert [r.id for r in by_pos] == [r.id for r in newest_first]


def test_username_collisions_laws(spark):
    t = datetime(2024, 1, 1)
    names = ["Renée", "renée ", " RENÉE", "solo", "solo", "other"]
    accounts = _accounts(spark, [(i + 1, n, "active", t) for i, n in enumerate(names)])
    got = sorted((r.normalized, r.id, r.group_size) for r in registry.username_collisions(accounts).collect())
    assert got == [("renée", 1, 3), ("renée", 2, 3), ("renée", 3, 3), ("solo", 4, 2), ("solo", 5, 2)]


def test_delete_leaves_no_history_of_removed_accounts(spark, data_dir):
    root = root_of(data_dir, "odd")
    accounts = spark.read.schema(schemas.ACCOUNTS).parquet(str(root / "accounts.parquet"))
    snaps = spark.read.schema(schemas.SNAPSHOTS).parquet(str(root / "profile_snapshots.parquet"))
    reqs = spark.read.schema(schemas.DELETE_REQUESTS).parquet(str(root / "delete_requests.parquet"))
    reg, hist, report = registry.delete_accounts(accounts, snaps, reqs)
    removed = {r.account_id for r in report.collect() if r.outcome == "deleted"}
    assert removed and not removed & {r.account_id for r in hist.select("account_id").collect()}
    assert not removed & {r.id for r in reg.collect()}
    before = history.orphan_snapshots(accounts, snaps).count()
    assert history.orphan_snapshots(reg, hist).count() == before
    assert snaps.count() - hist.count() == sum(r.snapshots_deleted for r in report.collect())


def test_readding_a_deleted_account_gets_a_new_id_and_no_history(spark):
    use_profile_semantics(spark)
    accounts, snaps = _leaderboard_fixture(spark)
    reqs = spark.createDataFrame([(1, "a", datetime(2024, 2, 1))], schemas.DELETE_REQUESTS)
    reg, hist, _ = registry.delete_accounts(accounts, snaps, reqs)
    reg = spark.createDataFrame(reg.collect(), schemas.ACCOUNTS)
    hist = spark.createDataFrame(hist.collect(), schemas.SNAPSHOTS)
    # The caller carries the id counter forward (7: one past every id ever given).
    entries, docs = registry.flatten_account_lists(_submissions(spark, ['{"accounts": [{"username": "a"}]}']))
    again, outcomes, _ = registry.upsert_accounts(reg, entries, docs, NOW, next_id=7)
    assert [(r.id, r.status) for r in again.collect() if r.username == "a"] == [(7, "active")]
    assert [r.outcome for r in outcomes.collect()] == ["added"]
    board = history.leaderboard(again, hist).collect()
    assert "a" not in {r.username for r in board}
