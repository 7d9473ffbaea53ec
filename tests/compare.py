"""Order-insensitive comparison of result rows, with a tolerance for floating point."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = ["accounts", "profile_snapshots", "fetch_responses", "account_submissions",
          "delete_requests", "sweep_runs"]


def duck(root, sql: str):
    """Run ``sql`` in DuckDB with the stored tables under ``root`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, (str, datetime, date)):
        return v
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        if isinstance(v, Decimal) and v != v.to_integral_value():
            return round(float(v), 6)
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, label=""):
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} vs {sum(b.values())} rows; "
            f"only in Spark {only_spark}; only in DuckDB {only_duck}"
        )


def root_of(data_dir, scale: str):
    """The folder of one scale's tables; tests of a scale that is not present are skipped."""
    import pytest

    root = data_dir / scale
    if not root.exists():
        pytest.skip(f"no {scale} tables under {data_dir}")
    return root
