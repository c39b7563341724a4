"""SparkSession setup for the CLI and a helper for running Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    # Results do not depend on the session time zone; this only displays timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A single cup or common team name can account for a third of a table. Splitting the skewed
    # join partition is worth the extra shuffle that Spark avoids by default.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of teams and windows, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings that only take effect at session startup.
_STARTUP_SETTINGS = {
    # Disable the Spark UI unless explicitly enabled.
    "spark.ui.enabled": "false",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing call sites adds ten JVM calls per column expression, an overhead that streaming
    # queries would incur in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "pitchledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Cluster config and ``settings`` override ``DEFAULT_SETTINGS``."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()

    for key, value in DEFAULT_SETTINGS.items():
        _set_if_unset(spark, key, value)
    if is_local_mode(spark):
        # A streaming query's partition count is fixed on its first run, and each partition writes
        # a state file per batch, so the default of 200 is far too high for a single machine.
        num_cores = spark.sparkContext.defaultParallelism
        _set_if_unset(spark, "spark.sql.shuffle.partitions", str(num_cores))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
