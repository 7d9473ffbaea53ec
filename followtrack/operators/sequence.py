"""The previous row of each row within a key, for keys of any size.

A plain ``lag()`` over ``Window.partitionBy(key)`` puts every row of a key into one task;
with one account holding a third of the history that task would hold a third of the
data.  Here all rows are placed in one order by key, time and id, and cut into blocks of
equal length whatever keys and times they hold.  ``lag()`` runs inside each block, and the
last row of a block also opens the next one, where the first row finds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from followtrack.operators.ordering import join_null_safe, with_position

DEFAULT_SEGMENT_ROWS = 500_000  # rows that one window task holds at most


def in_blocks(df: DataFrame, keys: list[str], order: list[str], *, nulls_last: bool = True,
              segment_rows: int = DEFAULT_SEGMENT_ROWS) -> DataFrame:
    """``df`` with ``_sq_pos`` (place in the order of ``keys`` and ``order``), ``_sq_block`` and
    ``_sq_own``, which is false for the copy of a block's last row that opens the next block."""
    time_order = F.asc_nulls_last(order[0]) if nulls_last else F.asc_nulls_first(order[0])
    placed = with_position(df, [*[F.asc(k) for k in keys], time_order, *[F.asc(c) for c in order[1:]]], "_sq_pos")
    block = F.floor((F.col("_sq_pos") - 1) / segment_rows)
    closes = F.col("_sq_pos") % segment_rows == 0
    blocks = F.when(closes, F.array(block, block + 1)).otherwise(F.array(block))
    return placed.withColumn("_sq_block", F.explode(blocks)).withColumn("_sq_own", F.col("_sq_block") == block)


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    cols: list[str],
    *,
    nulls_last: bool = True,
    segment_rows: int = DEFAULT_SEGMENT_ROWS,
    prefix: str = "prev_",
    numbered: bool = True,
    length: str | None = None,
) -> DataFrame:
    """Add ``<prefix><c>`` for each of ``cols``, ``has_prev`` and ``seq_pos``.

    ``order`` names ascending columns forming a total order within a key; its first
    column is a timestamp, whose NULLs sort after (``nulls_last``) or before all times.
    ``seq_pos`` numbers the rows of each key from 1 in that order; with ``length`` the
    key's row count is added under that name.  Without ``numbered`` both are left out,
    which saves a join.
    """
    rows = in_blocks(df, keys, order, nulls_last=nulls_last, segment_rows=segment_rows)
    within = Window.partitionBy("_sq_block").orderBy("_sq_pos")
    key = F.struct(*keys)
    out = rows.select(
        "*", F.lag(key).over(within).eqNullSafe(key).alias("has_prev"),
        *[F.lag(c).over(within).alias(f"{prefix}{c}") for c in cols],
    ).where("_sq_own").withColumns(
        {f"{prefix}{c}": F.when(F.col("has_prev"), F.col(f"{prefix}{c}")) for c in cols})
    if numbered:
        spans = rows.where("_sq_own").groupBy(*keys).agg(
            F.min("_sq_pos").alias("_sq_first"), *([F.count(F.lit(1)).alias(length)] if length else []))
        out = join_null_safe(out, spans, keys).withColumn("seq_pos", F.col("_sq_pos") - F.col("_sq_first") + 1)
    return out.drop("_sq_pos", "_sq_block", "_sq_own", "_sq_first")


def with_next_position_value(df: DataFrame, keys: list[str], cols: list[str], prefix: str = "next_") -> DataFrame:
    """Given ``seq_pos`` from :func:`with_previous`, add the values of the row at
    ``seq_pos + 1`` of the same key (NULL for the last row).  The join key (key, position)
    is unique, so no key is concentrated in one task."""
    nxt = df.select(
        *keys,
        (F.col("seq_pos") - 1).alias("seq_pos"),
        *[F.col(c).alias(f"{prefix}{c}") for c in cols],
    )
    return join_null_safe(df, nxt, [*keys, "seq_pos"], "left")


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    sums: dict[str, Column],
    *,
    nulls_last: bool = True,
    segment_rows: int = DEFAULT_SEGMENT_ROWS,
) -> DataFrame:
    """Add a running total per entry of ``sums``: over the rows of the same key up to this one.

    ``order`` is as in :func:`with_previous`.  Each block adds up its own rows; what a key had
    before the block comes from a table with one row per block.
    """
    rows = in_blocks(df, keys, order, nulls_last=nulls_last, segment_rows=segment_rows).where("_sq_own")
    within = Window.partitionBy("_sq_block", *keys).orderBy("_sq_pos").rowsBetween(Window.unboundedPreceding, 0)
    key = F.struct(*keys)
    totals = rows.withColumns({name: F.sum(value).over(within) for name, value in sums.items()})
    ends = totals.groupBy("_sq_block").agg(F.max_by(F.struct(key.alias("key"), *sums), "_sq_pos").alias("_sq_end"))
    so_far = Window.partitionBy("_sq_end.key").orderBy("_sq_block").rowsBetween(Window.unboundedPreceding, 0)
    carried = ends.select("_sq_block", F.struct(
        F.col("_sq_end.key").alias("key"), *[F.sum(f"_sq_end.{name}").over(so_far).alias(name) for name in sums]).alias("_sq_end"))
    before = carried.select("_sq_block", F.lag("_sq_end").over(Window.orderBy("_sq_block")).alias("_sq_before"))
    goes_on = F.col("_sq_before.key").eqNullSafe(key)
    return (
        totals.join(F.broadcast(before), "_sq_block")
        .withColumns({name: F.when(goes_on, F.coalesce(F.col(name) + F.col(f"_sq_before.{name}"), name, f"_sq_before.{name}"))
                      .otherwise(F.col(name)) for name in sums})
        .drop("_sq_pos", "_sq_block", "_sq_own", "_sq_before")
    )
