"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pitchledger.errors import TableLayoutError
from pitchledger.functions import ColumnOrName
from pitchledger.functions.periods import period_start
from pitchledger.sources import storage
from pitchledger.sources.files import read_parquet
from pitchledger.sources.partitioned import PartitionedTable

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamRun:
    """Output, checkpoint and trigger configuration for a streaming job.

    Restarting a job with the same folder resumes it from its checkpoints.

    Attributes:
        folder: root directory, with one subdirectory per output and their checkpoints under
            ``checkpoints``.
        every: processing-time trigger interval for a job that runs until stopped. If unset, the
            job processes the available data and terminates.
        period, buckets: tables updated in place are partitioned by this time period, then into
            this many buckets by key hash. A batch reads and rewrites only the affected partitions.
            Neither can change once a table exists.
    """

    folder: str
    every: timedelta | None = None
    period: str = "month"
    buckets: int = 8

    def output(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of the named output."""
        return f"{self.folder}/checkpoints/{name}"

    def partition(
        self, day: ColumnOrName, *keys: ColumnOrName
    ) -> tuple[Column, Column]:
        """Return the ``period`` and ``bucket`` partition columns for a date and key."""
        return period_start(day, self.period).alias("period"), self.bucket(*keys)

    def bucket(self, *keys: ColumnOrName) -> Column:
        """Return the hash ``bucket`` column for a key."""
        return pmod(xxhash64(*keys), lit(self.buckets)).cast("int").alias("bucket")

    def table(
        self, spark: SparkSession, name: str, schema: str, by: str = "period"
    ) -> PartitionedTable:
        """Open the named output as an updatable table with ``schema`` plus the partition columns.

        Raises:
            TableLayoutError: if the table was created with a different period or bucket count.
        """
        layout_path = f"{self.output(name)}/_layout.json"
        layout = {self.period: self.buckets}
        if (stored_layout := storage.read_json_file(spark, layout_path)) is None:
            storage.write_json_file(spark, layout_path, layout)
        elif stored_layout != layout:
            ((period, buckets),) = stored_layout.items()
            raise TableLayoutError(
                f"{self.output(name)} is kept in {buckets} buckets per {period}"
            )
        partition_ddl = "period date, bucket int" if by == "period" else "bucket int"
        return PartitionedTable(
            spark, self.output(name), f"{schema}, {partition_ddl}", by, "bucket"
        )

    def read_table(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Read the named output, selecting exactly the columns in ``schema``."""
        df = read_parquet(spark, self.output(name), schema)
        return df.select(*StructType.fromDDL(schema).names)

    def append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append a stream to the named Parquet output with exactly-once semantics."""
        return (
            self.writer(df, name, "append").format("parquet").start(self.output(name))
        )

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each batch and its ID. A batch may be replayed after a failure."""

        def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with storage.leaving_no_checkpoints(df.sparkSession):
                handler(batch_df, batch_id)

        return self.writer(df, name, mode).foreachBatch(handle_with_cleanup).start()

    def writer(self, df: DataFrame, name: str, mode: str) -> DataStreamWriter:
        """Build a stream writer with this run's trigger and the named output's checkpoint."""
        checkpoint = self.checkpoint(name)
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", checkpoint
        )
        if self.every:
            return writer.trigger(processingTime=to_interval_string(self.every))
        return writer.trigger(availableNow=True)


@dataclass(frozen=True)
class BatchMetricsStore:
    """Persists metrics per completed batch so the next batch can resume from them on restart."""

    spark: SparkSession
    folder: str

    def entry(self, batch_id: int) -> dict[str, Any]:
        """Return the metrics for a batch, or an empty dict if it has not completed."""
        return (
            storage.read_json_file(self.spark, f"{self.folder}/{batch_id}.json") or {}
        )

    def record(self, batch_id: int, metrics: dict[str, Any]) -> None:
        """Write the metrics for a batch, marking it as completed."""
        entry = {"batch_id": batch_id, **metrics}
        storage.write_json_file(self.spark, f"{self.folder}/{batch_id}.json", entry)

    def read(self, schema: str) -> DataFrame:
        """Read the metrics of all batches as a DataFrame."""
        storage.make_folder(self.spark, self.folder)
        return self.spark.read.schema(schema).json(self.folder)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's streaming APIs."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If any fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
