"""Shared storage utilities: temporary directories, lineage truncation and small metadata files.

All operations use the Hadoop FileSystem API, so a path may be local, on HDFS or in an object
store.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitchledger.errors import SharedStorageError
from pitchledger.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Thread-local property. If set, data is materialized to this directory instead of checkpointed.
_TEMP_FOLDER_SETTING = "pitchledger.transientFolder"


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared storage root. Requires a checkpoint directory except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise SharedStorageError(
                f"set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        # Spark deletes its working directory when the session stops.
        root = f"{SparkFiles.getRootDirectory()}/shared"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_shared_root(spark)}/pitchledger/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and save them to shared storage so they survive executor loss."""
    if folder := rows.sparkSession.sparkContext.getLocalProperty(_TEMP_FOLDER_SETTING):
        return _materialize_to_parquet(folder, rows)
    get_shared_root(rows.sparkSession)
    return _reset_size_estimate(rows.checkpoint())


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory under ``parent``, deleted on success and kept on failure."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    yield folder
    fs.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames as temporary Parquet tables in shared storage.

    Unlike checkpoints, these tables are compact and support column pruning. Any data needed after
    the ``with`` block must be written elsewhere before it exits.
    """
    with own_folder(spark, f"{get_shared_root(spark)}/pitchledger") as folder:
        yield partial(_materialize_to_parquet, folder)


@contextmanager
def leaving_no_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's materializations to a temporary directory scoped to the block."""
    sc = spark.sparkContext
    with own_folder(spark, f"{get_shared_root(spark)}/pitchledger") as folder:
        previous_folder = sc.getLocalProperty(_TEMP_FOLDER_SETTING)
        sc.setLocalProperty(_TEMP_FOLDER_SETTING, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_TEMP_FOLDER_SETTING, previous_folder)


def write_json_file(
    spark: SparkSession, path: str, data: dict[str, Any], replace: bool = False
) -> None:
    """Write a small JSON file.

    By default, the file is created atomically. With ``replace``, any existing file is overwritten
    in place, so an interrupted write can leave it corrupt.
    """
    folder, _, name = path.rpartition("/")
    write_path = path if replace else f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, write_path)
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(json.dumps(data).encode())
    finally:
        stream.close()
    if not replace:
        move(spark, write_path, path)


def read_json_file(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a file written by :func:`write_json_file`, or return ``None`` if it does not exist."""
    return json.loads(read_small_file(spark, path)) if exists(spark, path) else None


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def _materialize_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _reset_size_estimate(df: DataFrame) -> DataFrame:
    """Discard an inflated size estimate that a checkpoint inherited from its logical plan.

    Joins multiply estimates, so iterating grows them until query planning takes hours.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().logical()
    if plan.computeStats().sizeInBytes() < 2**63:
        return df
    jdf = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
