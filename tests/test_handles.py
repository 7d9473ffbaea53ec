"""Merged accounts and the export of personal data, against plain Python."""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections import Counter, defaultdict

import pytest

from compare import assert_same_rows, root_of
from followtrack.operators import handles, registry
from followtrack.plans import registry_jobs
from followtrack.sources.tables import Tables

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def handle(name: str) -> str:
    return unicodedata.normalize("NFC", name).strip().lower()


@SCALES
def test_merged_accounts(spark, data_dir, scratch, scale):
    root = str(root_of(data_dir, scale))
    t = Tables(spark, root)
    history = t.snapshots().collect()
    rows = Counter(s.account_id for s in history)
    groups = defaultdict(list)
    for a in sorted(t.accounts().collect()):
        groups[handle(a.username)].append(a)
    want, moved = [], {}
    for name, own in groups.items():
        status = "active" if any(a.status == "active" for a in own) else own[0].status
        created = min((a.created_at for a in own if a.created_at), default=None)
        ids = [a.id for a in own]
        moved |= {i: ids[0] for i in ids}
        want.append((ids[0], name, status, created, tuple(ids[1:]), sum(rows[i] for i in ids)))
    spark.conf.set("spark.followtrack.state", f"{scratch}/state")
    try:
        got = [(*r[:4], tuple(r[4]), r[5]) for r in registry_jobs.merge_duplicate_accounts(spark, root).collect()]
        assert_same_rows(got, want)
        after = Tables(spark, root)
        assert_same_rows(after.accounts().collect(), [w[:4] for w in want])
        assert_same_rows(after.snapshots().collect(), [(s[0], moved.get(s[1], s[1]), *s[2:]) for s in history])
        assert after.last_id("accounts") == max(moved)
        again = registry_jobs.merge_duplicate_accounts(spark, root)
        assert again.where("size(merged_ids) > 0").count() == 0 and again.count() == len(want)
    finally:
        spark.conf.unset("spark.followtrack.state")


@SCALES
def test_personal_data(spark, data_dir, scale):
    root = str(root_of(data_dir, scale))
    t = Tables(spark, root)
    requests = t.delete_requests().collect()
    asked = {handle(r.username) for r in requests}
    want = {(handle(r.username), "deletion", r.request_id, r.requested_at) for r in requests}
    owner = {a.id: handle(a.username) for a in t.accounts().collect()}
    want |= {(owner[a.id], "registry", a.id, a.created_at) for a in t.accounts().collect()}
    want |= {(owner[s.account_id], "history", s.id, s.checked_at) for s in t.snapshots().collect() if s.account_id in owner}
    want |= {(handle(r.username), "response", r.request_id, r.fetched_at) for r in t.responses().collect()}
    entries, documents = registry.flatten_account_lists(t.submissions())
    at = {d.submission_id: d.submitted_at for d in documents.collect()}
    want |= {(handle(e.username), "submission", e.submission_id, at[e.submission_id]) for e in entries.collect()}
    got = registry_jobs.personal_data_export(spark, root)
    assert_same_rows(got.collect(), [w for w in want if w[0] in asked])


def test_records_are_whole_and_apart(spark, data_dir):
    root = str(data_dir / "sf0.001")
    t = Tables(spark, root)
    exported = registry_jobs.personal_data_export(spark, root)
    name = exported.where("source = 'response'").first().handle
    folder = exported.inputFiles()[0].removeprefix("file:").split("/handle_sha256=")[0]
    own = spark.read.parquet(f"{folder}/handle_sha256={hashlib.sha256(name.encode()).hexdigest()}").collect()
    assert {r.handle for r in own} == {name} and len(own) == exported.where(exported.handle == name).count()
    landed = {r.request_id: r for r in t.responses().collect()}
    for r in own:
        if r.source == "response":
            stored, record = landed[r.record_id].asDict(), json.loads(r.record)
            assert record.keys() == stored.keys() and record["body"] == stored["body"]
            assert record["fetched_at"] == stored["fetched_at"].isoformat(timespec="microseconds")


def test_nothing_stored(spark, data_dir):
    t = Tables(spark, str(data_dir / "sf0.001"))
    none = t.accounts().limit(0)
    assert handles.merge_accounts(none, t.snapshots()).count() == 0
    records = handles.stored_records(none, t.snapshots(), t.responses().limit(0), t.submissions().limit(0), t.delete_requests())
    assert {r.source for r in records.collect()} == {"deletion"}
