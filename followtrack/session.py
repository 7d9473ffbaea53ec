"""Session settings the jobs rely on, and where jobs keep their own outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Response bodies may repeat a key; like Python's JSON decoder, the last occurrence wins.
_SEMANTIC_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Throughput settings for a cluster or a local run; none of them changes a result.
_DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed sort orders are deleted by Spark once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen request_ids, per-name latest profiles, open windows) lives in
    # RocksDB on local disk rather than on the JVM heap; it is checkpointed as usual.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def use_profile_semantics(spark: SparkSession) -> None:
    """Set the session options that parsing depends on (kept set until the session ends)."""
    for key, value in _SEMANTIC_CONF.items():
        spark.conf.set(key, value)


def build_session(app: str = "followtrack", master: str | None = None, **conf) -> SparkSession:
    """Create or reuse a session with the library's settings; extra ``conf`` wins."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULT_CONF, **_SEMANTIC_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A cluster must name one that every executor can reach.  Only a local session
    without one gets a fresh temporary folder of its own."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="followtrack-"))
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/followtrack/{job}/{uuid.uuid4().hex}"


def state_folder(spark: SparkSession) -> str | None:
    """Where jobs keep what later jobs build on (setting ``spark.followtrack.state``)."""
    return (spark.conf.get("spark.followtrack.state", None) or "").rstrip("/") or None


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Number of the newest completely written ``version=`` folder under ``path``, or of the
    newest one older than ``before``; None if there is none.  Only folder names are listed."""
    if not path_exists(spark, path):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = [f.getPath().getName() for f in found]
    numbers = sorted((int(n.removeprefix("version=")) for n in names if n.startswith("version=")), reverse=True)
    return next((n for n in numbers if (before is None or n < before) and path_exists(spark, f"{path}/version={n}/_SUCCESS")), None)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
