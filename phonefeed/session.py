"""Session helpers: the shared working folder and tables stored in it.

Jobs that store intermediate tables or streaming checkpoints put them below the shared
folder the cluster names in ``spark.checkpoint.dir``. Only when that setting is absent and
Spark runs in local mode (tests, a laptop) does the library pick a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_session(app_name: str = "phonefeed", master: str | None = None, partitions: int = 8) -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time, adaptive execution with skew-join splitting, no web UI, and the
    RocksDB state store for streaming state (seen notification ids, line keys), which
    keeps large state off the JVM heap. Choose the state store before a stream's first
    run: a checkpoint written with one provider cannot be read with another.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared working folder, from ``spark.checkpoint.dir``.

    When the setting is missing, a local session gets a new temporary folder (and Spark's
    checkpoint directory is pointed at it); a cluster session raises instead, because a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="phonefeed-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/phonefeed-runs/{job}-{uuid.uuid4().hex[:12]}"


def store_once(df: DataFrame, name: str = "rows") -> DataFrame:
    """Compute ``df`` once into a Parquet table of its own and return the stored rows.

    Used where a result is read more than once (for example rows and their group
    statistics): each reader scans only the columns it needs.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
