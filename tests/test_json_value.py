"""Texts that hold exactly one JSON value, in responses and in account lists."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from followtrack.functions.json_value import with_json
from followtrack.functions.profile_json import classify_responses
from followtrack.operators.registry import flatten_account_lists
from followtrack.operators.trends import follower_growth_slope
from followtrack.session import use_profile_semantics


def body(count: str) -> str:
    """A made-up response body with ``count`` as its follower count."""
    return '{"results": [{"content": {"data": {"user": {"edge_followed_by": {"count": %s}}}}}]}' % count


@pytest.mark.parametrize("text, one", [
    ("{}", True), (" [1, 2] ", True), ("null", True), ('"end"', True), ("", False), ("  ", False), ("1, 2", False),
    ("{} x", False), ("{}{}", False), ('1,"end"', False), ("1],[2", False), (None, False), ('{"a": 1', False),
])
def test_one_value(spark, text, one):
    df = spark.createDataFrame([(1, text)], "id long, text string")
    assert with_json(df, "text", "doc", "id").select(F.col("doc").isNotNull()).first()[0] == one


def test_response_outcomes(spark):
    use_profile_semantics(spark)
    bodies = [body("5"), body("5") + " trailing", body("5") * 2, body("9.223372036854775808e18"), body("9e18")]
    df = spark.createDataFrame([(i, 1, "a", 200, b, datetime(2024, 1, 1)) for i, b in enumerate(bodies)],
                               "request_id long, sweep_id long, username string, http_status int, body string, fetched_at timestamp_ntz")
    got = [r.outcome for r in classify_responses(df).orderBy("request_id").collect()]
    assert got == ["ok", "bad_json", "bad_json", "bad_value", "ok"]


def test_account_list_with_trailing_text(spark):
    use_profile_semantics(spark)
    good = json.dumps({"accounts": [{"username": "a"}]})
    df = spark.createDataFrame([(1, datetime(2024, 1, 1), good), (2, datetime(2024, 1, 1), good + good)],
                               "submission_id long, submitted_at timestamp_ntz, payload string")
    _, documents = flatten_account_lists(df)
    assert {r.submission_id: r.reason for r in documents.collect()} == {1: None, 2: "not_json"}


def test_slope_of_points_a_microsecond_apart(spark):
    df = spark.createDataFrame([(1, 1, 10, datetime(2024, 1, 1, 0, 0, 0, 1)), (2, 1, 11, datetime(2024, 1, 1, 0, 0, 0, 2))],
                               "id long, account_id long, follower_count long, checked_at timestamp_ntz")
    assert follower_growth_slope(df).first().slope_per_day == pytest.approx(8.64e10, rel=1e-9)
