"""Adding computed columns to a table of texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that ``names`` would clash with (case does not count)."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def with_batch_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], dict[str, pa.Array]],
    fields: str,
    keep_input: bool = True,
) -> DataFrame:
    """Append the columns that ``compute`` derives from ``column`` on Arrow batches.

    ``compute`` gets about 4 MB of texts at a time, with NULL as the empty text.  ``fields``
    is the new columns' DDL.  Columns of ``df`` with the same names are replaced.  With
    ``keep_input=False`` the input column is not sent back from the Python workers.
    """
    added = StructType.fromDDL(fields)
    rest = without(df, [*added.names, *([] if keep_input else [column])])
    # A kept input is sent once, as the last column, and put back in its place afterwards.
    place = rest.columns.index(column) if column in rest.columns else None
    source = df.select(*[rest[f"`{c}`"] for i, c in enumerate(rest.columns) if i != place], df[f"`{column}`"].alias("_input"))
    schema = StructType([*rest.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column(part.num_columns - 1)
                found = compute(pc.fill_null(texts, "" if pa.types.is_string(texts.type) else b""))
                arrays = part.columns[:-1]
                if place is not None:
                    arrays.insert(place, texts)
                arrays += [found[n] for n in added.names]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return source.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose last column holds about ``max_bytes`` each (one
    row at least), so that temporary objects stay small whatever the batch holds."""
    start = size = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_pylist()):
        if i > start and size + n > max_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if batch.num_rows > start:
        yield batch.slice(start)
