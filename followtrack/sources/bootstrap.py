"""Creation of missing registry and history tables before a sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followtrack import schemas
from followtrack.sources.tables import read_table


def ensure_tables(spark: SparkSession, registry_path: str, history_path: str,
                  seeds=(), now=None) -> DataFrame:
    """Create what is missing and return the registry.

    A missing registry is created holding ``seeds`` (status 'active', ids 1, 2, ... in
    list order, created_at ``now``).  An existing registry is left as it is, even when
    empty, and gets no seeds.  A missing history is created empty.  Spark's ``ignore``
    save mode writes only when nothing exists at the path.
    """
    created = F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
    rows = [(i + 1, name) for i, name in enumerate(seeds)]
    seeded = spark.createDataFrame(rows, "id bigint, username string").select(
        "id", "username", F.lit(schemas.ACTIVE).alias("status"), created.alias("created_at")
    )
    seeded.write.mode("ignore").parquet(registry_path)
    spark.createDataFrame([], schemas.SNAPSHOTS).write.mode("ignore").parquet(history_path)
    return read_table(spark, registry_path, schemas.ACCOUNTS)
