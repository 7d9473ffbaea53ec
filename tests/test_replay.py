"""Status periods and the replay of lists, deletions and sweeps, against a one-by-one replay."""

from __future__ import annotations

from collections import defaultdict

import pytest

from compare import assert_same_rows, root_of
from followtrack.operators import registry, sweep
from followtrack.operators.sequence import running_totals
from followtrack.plans.replay_jobs import account_status_periods, tracking_replay
from followtrack.sources.tables import Tables


class Replay:
    """The service's own way: one request after the other."""

    def __init__(self, spark, root: str):
        t = Tables(spark, root)
        entries, documents = registry.flatten_account_lists(t.submissions())
        lists = defaultdict(list)
        for e in entries.orderBy("seq").collect():
            lists[e.submission_id].append(e)
        events = [(d.submitted_at, 0, d.submission_id) for d in documents.collect()]
        requests = {d.request_id: d for d in t.delete_requests().collect()}
        events += [(d.requested_at, 1, d.request_id) for d in requests.values()]
        runs = {r.sweep_id: r.started_at for r in t.sweep_runs().collect()}
        events += [(at, 2, i) for i, at in runs.items()]
        responses = defaultdict(list)
        for r in sweep.parse_distinct(t.responses()).where("outcome = 'ok'").collect():
            responses[r.sweep_id if r.sweep_id in runs else None].append(r)
        self.accounts = {a.id: [a.username, a.status] for a in t.accounts().collect()}
        self.history = [(s.account_id, s.checked_at, 0, s.id, s) for s in t.snapshots().collect()]
        self.next_id = max([*self.accounts, *(s[0] for s in self.history if s[0] is not None)]) + 1
        self.by_name = defaultdict(list)
        for i in sorted(self.accounts):
            self.by_name[self.accounts[i][0]].append(i)
        self.periods = {i: [[status, None]] for i, (_, status) in self.accounts.items()}
        self.names, self.ended = {i: name for i, (name, _) in self.accounts.items()}, {}
        for at, kind, key in sorted(events):
            if kind == 0:
                for e in lists[key]:
                    self.submit(at, e)
            elif kind == 1:
                self.delete(at, requests[key].username)
            else:
                self.sweep(responses[key])
        self.sweep(responses[None])

    def submit(self, at, e) -> None:
        if len(e.username) > 255 or len(e.status or "") > 50:
            return
        if not self.by_name[e.username]:
            self.by_name[e.username].append(self.next_id)
            self.names[self.next_id], self.periods[self.next_id] = e.username, []
            self.next_id += 1
        for i in self.by_name[e.username]:
            self.accounts[i] = [e.username, e.status]
            self.periods[i].append([e.status, at])

    def delete(self, at, name: str) -> None:
        if self.by_name[name]:
            gone = self.by_name[name].pop(0)
            del self.accounts[gone]
            self.ended[gone] = at
            self.history = [s for s in self.history if s[0] != gone]

    def sweep(self, responses) -> None:
        for r in responses:
            for i in self.by_name.get(r.username, []):
                if self.accounts[i][1] == "active":
                    self.history.append((i, r.fetched_at, 1, r.request_id, r))

    def status_periods(self) -> list[tuple]:
        out = []
        for i, states in self.periods.items():
            ended, lasting = self.ended.get(i), []
            for n, (status, at) in enumerate(states):
                until = states[n + 1][1] if n + 1 < len(states) else ended
                if at is not None and at == until or lasting and lasting[-1][0] == status:
                    continue
                lasting.append((status, at))
            for n, (status, at) in enumerate(lasting):
                last = n + 1 == len(lasting)
                out.append((i, n + 1, self.names[i], status, at, ended if last else lasting[n + 1][1], last and ended is not None))
        return out

    def leaderboard(self) -> list[tuple]:
        latest, counts = {}, defaultdict(int)
        for s in self.history:
            counts[s[0]] += 1
            if s[0] not in latest or (s[1] is None, s[1] or 0, *s[2:4]) > (latest[s[0]][1] is None, latest[s[0]][1] or 0, *latest[s[0]][2:4]):
                latest[s[0]] = s
        rows = [(i, name, s[4].follower_count, s[4].profile_pic_url, s[4].full_name, s[4].biography, s[1], counts[i])
                for i, (name, status) in self.accounts.items() if status == "active" and (s := latest.get(i))]
        rows.sort(key=lambda r: (r[2] is not None, -(r[2] or 0), r[1].encode(), r[0]))
        return [(n + 1, *r) for n, r in enumerate(rows)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_one_by_one_replay(spark, data_dir, scratch, scale):
    root = str(root_of(data_dir, scale))
    plain = Replay(spark, root)
    assert_same_rows(account_status_periods(spark, root).collect(), plain.status_periods(), "periods")
    spark.conf.set("spark.followtrack.state", f"{scratch}/{scale}")
    try:
        board = sorted(tracking_replay(spark, root).collect())
        assert_same_rows(board, plain.leaderboard(), "leaderboard")
        after = Tables(spark, root)
        history = after.snapshots().collect()
        assert len({s.id for s in history}) == len(history) == len(plain.history)
        assert {(a.id, a.username, a.status) for a in after.accounts().collect()} == {(i, *a) for i, a in plain.accounts.items()}
        assert after.last_id("accounts") == plain.next_id - 1
        assert sorted(tracking_replay(spark, root).collect()) == board and Tables(spark, root).snapshots().count() == len(history)
    finally:
        spark.conf.unset("spark.followtrack.state")


def test_running_totals_across_blocks(spark):
    rows = [(k, i, v) for k, n in (("a", 1), ("b", 23), (None, 4), ("c", 2), ("d", 9)) for i, v in enumerate(range(n))]
    df = spark.createDataFrame([(k, i, v) for k, i, v in rows], "k string, i int, v int").selectExpr(
        "k", "timestamp_ntz'2020-01-01' + make_dt_interval(i) as at", "i", "v").repartition(3)
    from pyspark.sql import functions as F

    got = {(r.k, r.i): r.total for r in running_totals(df, ["k"], ["at", "i"], {"total": F.col("v")}, segment_rows=5).collect()}
    assert got == {(k, i): i * (i + 1) // 2 for k, i, _ in rows}
