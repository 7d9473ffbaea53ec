"""Landed collector responses: fixed-schema reads, the quarantine and streaming reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from followtrack import schemas

_CORRUPT = "_corrupt_record"
REQUIRED = ["request_id", "sweep_id", "username", "fetched_at"]


def _with_corrupt(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(_CORRUPT, StringType(), True)])


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed responses with the fixed response schema plus ``_corrupt_record``, which holds
    the raw line of a JSON record, or a Parquet row as JSON, that does not fit the schema.

    Parquet integers are read at their full width first, so a file with wider columns loads
    and only values too large for the schema are misfits."""
    if fmt == "json":
        return (
            spark.read.schema(_with_corrupt(schemas.RESPONSES))
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", _CORRUPT)
            .json(path)
        )
    narrow = [f.name for f in schemas.RESPONSES.fields if f.dataType == IntegerType()]
    wide = StructType([StructField(f.name, LongType() if f.name in narrow else f.dataType) for f in schemas.RESPONSES.fields])
    rows = spark.read.schema(wide).format(fmt).load(path)
    misfit = F.lit(False)
    for c in narrow:
        misfit = misfit | (F.col(c).isNotNull() & F.col(c).try_cast("int").isNull())
    return rows.withColumn(_CORRUPT, F.when(misfit, F.to_json(F.struct(*rows.columns)))).withColumns(
        {c: F.col(c).try_cast("int") for c in narrow})


def read_response_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream with the fixed schema (files in arrival order)."""
    reader = spark.readStream.schema(schemas.RESPONSES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def fitting_line(lines: DataFrame, text: str) -> DataFrame:
    """The response in each JSON line of column ``text``, with ``rejected_line`` NULL.  A line that
    doesn't fit the schema or lacks a required value has only its text in ``rejected_line``."""
    names = [f.name for f in schemas.RESPONSES.fields]
    read = lines.select(text, F.from_json(text, _with_corrupt(schemas.RESPONSES), {"columnNameOfCorruptRecord": _CORRUPT}).alias("r"))
    fits = F.col(f"r.{_CORRUPT}").isNull()
    for c in REQUIRED:
        fits = fits & F.col(f"r.{c}").isNotNull()
    fits = F.coalesce(fits, F.lit(False))
    return read.select(*[F.when(fits, F.col(f"r.{c}")).alias(c) for c in names], F.when(~fits, F.col(text)).alias("rejected_line"))


def split_landing(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fitting rows, one per request_id; quarantined rows with a reason).

    A row fits when it parsed with the schema and has request_id, sweep_id, username and
    fetched_at.  Values of fitting rows are kept unchanged, the body byte for byte."""
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    reason = F.when(F.col(_CORRUPT).isNotNull(), F.lit("does_not_fit_schema")).when(
        F.size(F.array_compact(missing)) > 0,
        F.concat(F.lit("missing_"), F.array_join(F.array_compact(missing), "_")),
    )
    tagged = raw.withColumn("_reason", reason)
    cols = [f.name for f in schemas.RESPONSES.fields]
    rows = tagged.where(F.col("_reason").isNull()).select(*cols).dropDuplicates(["request_id"])
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        *cols, F.col(_CORRUPT).alias("raw_record"), F.col("_reason").alias("reason")
    )
    return rows, quarantine
