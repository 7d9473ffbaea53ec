"""Scans of the stored tables with their fixed schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from followtrack import schemas
from followtrack.session import newest_version, path_exists, state_folder


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan a Parquet table at ``path`` with ``schema``; filters and projections reach the scan."""
    return spark.read.schema(schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Location of a stored table under a data root (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """The stored tables under one data root, each read with its fixed schema.

    With a state folder (setting ``spark.followtrack.state``), the registry and the history
    are those that earlier jobs left there: the newest complete version of each, or else the
    table under the root, and for the history also the batches appended since.  ``state`` names
    another state folder, and ``versions`` holds tables at older versions.
    """

    def __init__(self, spark: SparkSession, root: str, state: str | None = None, versions: dict[str, int] | None = None):
        self.spark = spark
        self.root = root
        self.state = state or state_folder(spark)
        self.versions = versions or {}

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, table_path(self.root, name), schemas.TABLES[name])

    def version(self, name: str) -> int:
        """Number of the newest version in the state folder; 0 for the table under the root."""
        if name in self.versions:
            return self.versions[name]
        return (newest_version(self.spark, f"{self.state}/{name}") or 0) if self.state else 0

    def next_path(self, name: str) -> str:
        """Where the next version of a table belongs."""
        return f"{self.state}/{name}/version={self.version(name) + 1}"

    def batches_path(self) -> str:
        """Where batches of new history rows belong: beside the version that they extend."""
        return f"{self.state}/history/after={self.version('profile_snapshots')}"

    def current(self, name: str) -> DataFrame:
        n = self.version(name)
        return read_table(self.spark, f"{self.state}/{name}/version={n}", schemas.TABLES[name]) if n else self.read(name)

    def accounts(self) -> DataFrame:
        return self.current("accounts")

    def snapshots(self, without_batch: str | None = None) -> DataFrame:
        """The history; ``without_batch`` leaves out a batch that is about to be replaced."""
        history = self.current("profile_snapshots")
        if not self.state or not path_exists(self.spark, self.batches_path()):
            return history
        stored = StructType([*schemas.STORED_HISTORY.fields, StructField("batch_id", StringType())])
        appended = self.spark.read.schema(stored).parquet(self.batches_path())
        if without_batch is not None:
            appended = appended.where(appended.batch_id != without_batch)
        return history.unionByName(appended.select(*history.columns))

    def last_id(self, name: str) -> int:
        """The largest id that a row of the registry or the history ever had, removed rows included."""
        rows = self.snapshots() if name == "profile_snapshots" else self.current(name)
        largest = rows.agg(F.max("id")).first()[0] or 0
        kept = f"{self.state}/last_ids/{name}"
        n = newest_version(self.spark, kept) if self.state else None
        return largest if n is None else max(largest, self.spark.read.parquet(f"{kept}/version={n}").first()[0])

    def keep_last_id(self, name: str, used: int = 0) -> None:
        """Remember ``last_id``, or ``used`` if that is larger, in the state folder; jobs call it
        before they remove rows."""
        if self.state:
            kept = f"{self.state}/last_ids/{name}"
            self.spark.createDataFrame([(max(used, self.last_id(name)),)], "last_id long").write.mode("overwrite").parquet(
                f"{kept}/version={(newest_version(self.spark, kept) or 0) + 1}")

    def responses(self) -> DataFrame:
        return self.read("fetch_responses")

    def submissions(self) -> DataFrame:
        return self.read("account_submissions")

    def delete_requests(self) -> DataFrame:
        return self.read("delete_requests")

    def sweep_runs(self) -> DataFrame:
        return self.read("sweep_runs")
