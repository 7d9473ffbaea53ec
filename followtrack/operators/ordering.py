"""Order as data: positions, ranks within groups and exact percentiles, without funnelling
all rows through one task.

A global ``row_number()`` needs a window without ``partitionBy``, which Spark runs in a
single task.  Instead the rows are sorted globally (range-partitioned), each task numbers
its own rows, and a table with one row per partition supplies the offsets.  The sorted
rows are checkpointed first, so the numbering and the offsets are computed from the very
same partitions even if a stage is recomputed after an executor is lost.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followtrack.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` (a total order, as sort Columns or names)."""
    checkpoint_root(df.sparkSession)
    # A global sort: adaptive execution may merge neighbouring ranges, which keeps them in
    # order.  The checkpoint then fixes which rows each partition holds.
    tagged = (
        df.orderBy(*order)
        .withColumn("_pos_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_pos_mid", _LOCAL_BITS)
    local = F.col("_pos_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to broadcast.
    offsets = (
        tagged.groupBy(part.alias("_pos_part"))
        .agg(F.count(F.lit(1)).alias("_pos_n"))
        .select("_pos_part", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_off"))
    )
    return (
        tagged.withColumn("_pos_part", part)
        .join(F.broadcast(offsets), "_pos_part")
        .withColumn(name, F.col("_pos_off") + local + 1)
        .drop("_pos_mid", "_pos_part", "_pos_off")
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL; the right side's key columns are dropped."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def rank_within(df: DataFrame, groups: list[str], order: list, name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``groups`` in ``order``.

    Works for groups of any size: a group holding a third of all rows is spread over many
    range partitions instead of landing in one window task.
    """
    pos = with_position(df, [*[F.asc(g) for g in groups], *order], "_rw_pos")
    starts = pos.groupBy(*groups).agg(F.min("_rw_pos").alias("_rw_start"))
    return (
        join_null_safe(pos, starts, groups)
        .withColumn(name, F.col("_rw_pos") - F.col("_rw_start") + 1)
        .drop("_rw_pos", "_rw_start")
    )


def top_per_group(df: DataFrame, groups: list[str], order: list, k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group.  Spark trims each group to ``k`` rows before the
    shuffle (WindowGroupLimit), so a hot group sends at most ``k`` rows per map task."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def first_per_group(df: DataFrame, groups: list[str], order: list) -> DataFrame:
    """The first row of each group in ``order``, all columns unchanged."""
    return top_per_group(df, groups, order, 1, "_first_rn").drop("_first_rn")


def nearest_rank_percentiles(values: DataFrame, col: str, ps: dict[str, str]) -> DataFrame:
    """One row: n, one column per entry of ``ps`` (name -> p as decimal text) holding the
    value at position ceil(p * n) in ascending order, and min/max.  Exact, distributed."""
    vals = values.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    n = vals.select(F.count(F.lit(1))).scalar()
    pos = with_position(vals, [F.asc("_v")], "_p")
    picks = [
        F.max(F.when(F.col("_p") == F.ceil(F.lit(Decimal(p)) * n), F.col("_v"))).alias(name)
        for name, p in ps.items()
    ]
    return pos.agg(
        F.count(F.lit(1)).alias("n"), *picks,
        F.min("_v").alias("min_count"), F.max("_v").alias("max_count"),
    )


def order_columns(spec: list[tuple[str, str]]) -> list[Column]:
    """Sort columns from (name, direction) pairs, directions as in SQL:
    'asc', 'desc', 'asc_nulls_last', 'desc_nulls_first' and so on."""
    return [getattr(F, direction)(name) for name, direction in spec]


def number_bounded(df: DataFrame, order: list, name: str) -> DataFrame:
    """Number the rows of a result whose size is bounded by a parameter (a top-k report);
    a single window task is fine for k rows."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def number_scanned(scan: DataFrame, name: str) -> DataFrame:
    """Number the rows of a scan of written files 1, 2, ... in scan order, without sorting.

    Each task numbers the rows of its file split, and a table with one row per split gives
    the offsets.  Both uses read the same files, which Spark splits and reads identically,
    so numbers are unique and contiguous.  Use it on a table written by the same job (no
    concurrent writers); the numbering follows file layout, not any column.
    """
    tagged = scan.withColumn("_ns_mid", F.monotonically_increasing_id())
    part = F.shiftright("_ns_mid", _LOCAL_BITS)
    local = F.col("_ns_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    before = Window.orderBy("_ns_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(part.alias("_ns_part"))
        .agg(F.count(F.lit(1)).alias("_ns_n"))
        .select("_ns_part", F.coalesce(F.sum("_ns_n").over(before), F.lit(0)).alias("_ns_off"))
    )
    return (
        tagged.withColumn("_ns_part", part)
        .join(F.broadcast(offsets), "_ns_part")
        .withColumn(name, F.col("_ns_off") + local + 1)
        .drop("_ns_mid", "_ns_part", "_ns_off")
    )
