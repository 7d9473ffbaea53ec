"""Sources and sinks: bootstrap, JSON exports, JDBC, landed files."""

from __future__ import annotations

import json
from datetime import datetime
from followtrack import schemas
from followtrack.sources.bootstrap import ensure_tables
from followtrack.sources.landing import read_responses, split_landing


def test_bootstrap_creates_missing_tables_only(spark, scratch):
    reg, hist = str(scratch / "accounts"), str(scratch / "history")
    made = ensure_tables(spark, reg, hist, ["one", "two"], datetime(2024, 1, 1))
    assert sorted((r.id, r.username, r.status) for r in made.collect()) == [(1, "one", "active"), (2, "two", "active")]
    assert spark.read.parquet(hist).count() == 0
    again = ensure_tables(spark, reg, hist, ["three"], datetime(2024, 2, 1))
    assert sorted(r.username for r in again.collect()) == ["one", "two"]


def test_existing_empty_registry_gets_no_seeds(spark, scratch):
    reg = str(scratch / "accounts")
    spark.createDataFrame([], schemas.ACCOUNTS).write.parquet(reg)
    assert ensure_tables(spark, reg, str(scratch / "h"), ["x"]).count() == 0


def test_json_landing_quarantines_misfits(spark, scratch):
    # Made-up landed lines: two fit, one has a non-numeric status, one lacks its sweep id,
    # and one fitting row is delivered twice.
    lines = [
        {"request_id": 1, "sweep_id": 1, "username": "a", "http_status": 200, "body": "{}", "fetched_at": "2024-01-01T10:00:00"},
        {"request_id": 1, "sweep_id": 1, "username": "a", "http_status": 200, "body": "{}", "fetched_at": "2024-01-01T10:00:00"},
        {"request_id": 2, "sweep_id": 1, "username": "b", "http_status": None, "body": None, "fetched_at": "2024-01-01T10:00:01.5"},
        {"request_id": 3, "sweep_id": 1, "username": "c", "http_status": "oops", "body": "x", "fetched_at": "2024-01-01T10:00:00"},
        {"request_id": 4, "username": "d", "http_status": 200, "body": "x", "fetched_at": "2024-01-01T10:00:00"},
    ]
    (scratch / "landing.jsonl").write_text("\n".join(json.dumps(x) for x in lines) + "\n")
    rows, quarantine = split_landing(read_responses(spark, str(scratch / "landing.jsonl"), "json"))
    assert sorted(r.request_id for r in rows.collect()) == [1, 2]
    assert sorted(r.reason for r in quarantine.collect()) == ["does_not_fit_schema", "missing_sweep_id"]


def test_wide_parquet_landing_loads_and_quarantines_overflow(spark, scratch):
    # Made-up landing whose status column is wider than the schema; one value is too large.
    path = str(scratch / "wide")
    spark.sql("""
        SELECT id AS request_id, 1L AS sweep_id, 'a' AS username, IF(id = 2, 5000000000L, 200L) AS http_status,
               '{}' AS body, TIMESTAMP_NTZ '2024-01-01 10:00:00' AS fetched_at FROM range(1, 4)""").write.parquet(path)
    rows, quarantine = split_landing(read_responses(spark, path))
    assert sorted((r.request_id, r.http_status) for r in rows.collect()) == [(1, 200), (3, 200)]
    assert rows.schema["http_status"].dataType.simpleString() == "int"
    bad = quarantine.collect()
    assert [r.reason for r in bad] == ["does_not_fit_schema"] and "5000000000" in bad[0].raw_record
