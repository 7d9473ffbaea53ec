"""Writers of history batches, next table states and JSON object files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_snapshots(history: DataFrame, path: str, batch_id: str) -> str:
    """Append one batch of history rows to the history table at ``path``.

    Each batch owns the folder ``batch_id=<batch_id>`` and is partitioned by observation
    date, so rerunning a batch replaces its own rows instead of adding them twice.  Rows of one
    date are brought together first: otherwise every task would write a small file per date.
    """
    target = f"{path.rstrip('/')}/batch_id={batch_id}"
    (
        history.withColumn("checked_date", F.to_date("checked_at"))
        .hint("rebalance", F.col("checked_date"))
        .write.mode("overwrite")
        .partitionBy("checked_date")
        .parquet(target)
    )
    return target


def write_table(df: DataFrame, path: str) -> str:
    """Write the next state of a table to a new location (tables are never rewritten in place)."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_json_lines(df: DataFrame, json_col: str, path: str, order_col: str | None = None) -> str:
    """Write one JSON object per line; with ``order_col`` the file set follows that order."""
    out = df
    if order_col is not None:
        out = out.orderBy(order_col)
    out.select(F.col(json_col).alias("value")).write.mode("overwrite").text(path)
    return path
