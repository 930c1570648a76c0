"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Maximum measured size at which one side of a join is broadcast.
BROADCAST_LIMIT_SETTING = "spark.changelake.broadcastLimitBytes"
# Skew threshold: a key with fewer rows than this is never split across tasks.
HOT_KEY_ROWS_SETTING = "spark.changelake.hotKeyRows"
# Table lease duration (how long a crashed writer blocks others) and the timeout for acquiring a lease.
LEASE_SECONDS_SETTING = "spark.changelake.leaseSeconds"
LEASE_WAIT_SECONDS_SETTING = "spark.changelake.leaseWaitSeconds"
_DEFAULT_LIMITS = {
    BROADCAST_LIMIT_SETTING: 32 * 1024 * 1024,
    HOT_KEY_ROWS_SETTING: 10_000,
    LEASE_SECONDS_SETTING: 120,
    LEASE_WAIT_SECONDS_SETTING: 4 * 3600,
}

# Small writes are dominated by the cost of opening files, which AQE ignores when coalescing partitions by size.
SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}

# These settings only affect performance and resource usage, never results.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up checkpoints of completed micro-batches, which would otherwise accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    **SMALL_WRITE_SETTINGS,
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults, overridden by ``settings`` or the cluster's SQL configuration."""
    settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for setting, value in _SQL_DEFAULTS.items():
        if setting not in settings and not spark_conf.contains(setting):
            spark.conf.set(setting, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_bytes(spark: SparkSession) -> int:
    """Return the advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def get_limit(spark: SparkSession, setting: str) -> int:
    """Return the session's value for a ``spark.changelake`` setting, or its default if unset."""
    return int(spark.conf.get(setting, str(_DEFAULT_LIMITS[setting])))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one,
    because a folder on one machine disappears with that machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="changelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def without_size_estimate(df: DataFrame) -> DataFrame:
    """Strip the optimizer's size estimate from a materialized DataFrame before the next loop iteration.

    Checkpoints keep their plan's estimate and joins multiply estimates, so the digit count would double each iteration.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps, such as writes to different tables, concurrently and return their results.

    This keeps the cluster busy while a step plans or commits. A failure is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
