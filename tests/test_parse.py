"""Response classification and field extraction."""

from __future__ import annotations

import duckdb
import pytest

from followtrack.operators import history
from followtrack.operators.sweep import parse_distinct
from followtrack.schemas import ACCOUNTS, RESPONSES, SNAPSHOTS
from followtrack.session import use_profile_semantics
from profile_rules import classify
from compare import root_of


def U(x):
    return '{"results":[{"content":{"data":{"user":' + x + "}}}]}"


def C(x):
    return U('{"edge_followed_by":{"count":' + x + "}}")


# Made-up collector responses for the test, including deliberately broken bodies.
# (status, body, outcome, [follower_count, profile_pic_url, full_name, biography])
CASES = [
    (200, U('{"edge_followed_by":{"count":10},"profile_pic_url_hd":"hd","profile_pic_url":"sd","full_name":"N","biography":"B"}'), "ok", [10, "hd", "N", "B"]),
    (200, U('{"edge_followed_by":{"count":0},"profile_pic_url":"sd"}'), "ok", [0, "sd", "", ""]),
    (200, U('{"edge_followed_by":{"count":5},"profile_pic_url_hd":null,"profile_pic_url":"sd","full_name":null}'), "ok", [5, None, None, ""]),
    (200, U('{"edge_followed_by":{"count":5},"profile_pic_url_hd":"","profile_pic_url":"sd"}'), "ok", [5, "", "", ""]),
    (200, C("null"), "ok", [None, "", "", ""]),
    (200, C('"12"'), "ok", [12, "", "", ""]),
    (200, C("12.5"), "ok", [13, "", "", ""]),
    (200, C("-5"), "ok", [-5, "", "", ""]),
    (200, C('"-1"'), "ok", [-1, "", "", ""]),
    (200, C("3000000000"), "ok", [3000000000, "", "", ""]),
    (200, C("-1"), "no_count", None),
    (200, U('{"full_name":"N"}'), "no_count", None),
    (200, U('{"edge_followed_by":null}'), "no_count", None),
    (200, U('{"edge_follow":{"count":7}}'), "no_count", None),
    (200, U("null"), "no_user", None),
    (200, '{"results":[]}', "no_user", None),
    (200, '{"results":[{},{"content":{"data":{"user":{"edge_followed_by":{"count":1}}}}}]}', "no_user", None),
    (200, '{"results":[{"content":"some data"}]}', "no_user", None),
    (200, "[]", "no_user", None),
    (200, "<html>", "bad_json", None),
    (201, C("1"), "http_error", None),
    (None, None, "http_error", None),
    (200, C('"1.2M"'), "bad_value", None),
    (200, C("true"), "bad_value", None),
    # Further odd rows: rounding away from zero, blanks around digits, a repeated key
    # (the last one counts), -1.0 as the number -1, over-long name, 64-bit overflow.
    (200, C("-12.5"), "ok", [-13, "", "", ""]),
    (200, C('" +7 "'), "ok", [7, "", "", ""]),
    (200, U('{"edge_followed_by":{"count":1},"edge_followed_by":{"count":2}}'), "ok", [2, "", "", ""]),
    (200, C("-1.0"), "no_count", None),
    (200, U('{"edge_followed_by":{"count":1},"full_name":"' + "x" * 256 + '"}'), "bad_value", None),
    (200, C("9223372036854775808"), "bad_value", None),
    (200, C("1e400"), "bad_value", None),
    (200, U('{"edge_followed_by":{"count":3},"full_name":123,"biography":{"a":[1]}}'), "ok", [3, "", "123", '{"a":[1]}']),
    (200, "", "bad_json", None),
    (200, '{"results":[{"content":{"data":{"user":{"edge_followed_by":{"count":1}}}}}]', "bad_json", None),
]


def _frame(spark, cases):
    rows = [(i, 1, "name", st, body, None) for i, (st, body, *_rest) in enumerate(cases)]
    return spark.createDataFrame(rows, RESPONSES)


def test_hand_written_cases(spark):
    use_profile_semantics(spark)
    got = {r.request_id: r for r in parse_distinct(_frame(spark, CASES)).collect()}
    for i, (st, body, outcome, stored) in enumerate(CASES):
        r = got[i]
        assert r.outcome == outcome, (i, body, r.outcome)
        fields = [r.follower_count, r.profile_pic_url, r.full_name, r.biography]
        assert fields == (stored or [None] * 4), (i, body, fields)
        assert classify(st, body)[0] == outcome


def test_fallback_finds_last_follow_key_in_document_order(spark):
    use_profile_semantics(spark)
    cases = [
        (200, U('{"edge_follow":{"count":7}}')),
        (200, U('{"b_follow":{"count":1},"a_Follow":{"count":2},"zz":{"count":3}}')),
        (200, U('{"follows":5,"edge_follow":{"count":"x"}}')),
        (200, U('{"edge_followed_by":{"n":1},"edge_follow":{"count":7}}')),
        (200, U('{"full_name":"N"}')),
    ]
    rows = [(i, 1, "u", st, b, None) for i, (st, b) in enumerate(cases)]
    got = {r.request_id: r for r in parse_distinct(spark.createDataFrame(rows, RESPONSES), True).collect()}
    assert (got[0].outcome, got[0].follower_count, got[0].count_key) == ("ok", 7, "edge_follow")
    assert (got[1].outcome, got[1].follower_count, got[1].count_key) == ("ok", 2, "a_Follow")
    assert (got[2].outcome, got[2].count_key) == ("bad_value", "edge_follow")
    assert (got[3].outcome, got[3].count_key) == ("no_count", None)
    assert (got[4].outcome, got[4].count_key) == ("no_count", None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fallback", [False, True])
def test_whole_table_matches_plain_python(spark, data_dir, scale, fallback):
    """Every landed response classified by Spark as the plain-Python statement does."""
    use_profile_semantics(spark)
    root = root_of(data_dir, scale)
    table = spark.read.schema(RESPONSES).parquet(str(root / "fetch_responses.parquet"))
    got = {r.request_id: r for r in parse_distinct(table, fallback).collect()}
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT request_id, http_status, body FROM '{root}/fetch_responses.parquet'"
    ).fetchall()
    assert len(got) == len(rows)
    for rid, status, body in rows:
        exp = classify(status, body, fallback)
        g = got[rid]
        assert (g.outcome, g.follower_count, g.profile_pic_url, g.full_name, g.biography) == exp[:5], rid
        if fallback:
            key = exp[5] if exp[0] not in ("http_error", "bad_json", "no_user") else None
            assert g.count_key == key, rid


def test_follow_keys_come_from_the_last_repeated_user(spark):
    use_profile_semantics(spark)
    # Made-up bodies: `user` twice, with other keys or the same keys in another order.
    last = '{"z_follow":{"count":4},"a_follow":{"count":5}}'
    bodies = ['{"results":[{"content":{"data":{"user":%s,"user":%s}}}]}' % (first, last)
              for first in ('{"x":1}', '{"a_follow":{"count":1},"z_follow":{"count":2}}')]
    rows = [(i, 1, "name", 200, body, None) for i, body in enumerate(bodies)]
    got = parse_distinct(spark.createDataFrame(rows, RESPONSES), True).collect()
    assert [(r.outcome, r.follower_count, r.count_key) for r in got] == [("ok", 5, "a_follow")] * 2


def test_each_body_is_parsed_once(spark, data_dir):
    use_profile_semantics(spark)
    table = spark.read.schema(RESPONSES).parquet(str(root_of(data_dir, "sf0.01") / "fetch_responses.parquet"))
    plan = parse_distinct(table).where("outcome = 'ok'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_status_filter_and_group_limit_reach_the_plan(spark, data_dir):
    root = root_of(data_dir, "sf0.01")
    accounts = spark.read.schema(ACCOUNTS).parquet(str(root / "accounts.parquet"))
    snaps = spark.read.schema(SNAPSHOTS).parquet(str(root / "profile_snapshots.parquet"))
    plan = history.latest_snapshot(snaps)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    scan = history.active_accounts(accounts)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in scan
    assert "ReadSchema: struct<id:bigint,username:string,status:string>" in scan

