"""Incremental replay of a stored table into a streaming job, for backfills and catch-up runs."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from pitchledger.sources import storage
from pitchledger.sources.tables import stream_files

_DELIVERY_PREFIX = "delivery="


class StagedDeliveries:
    """Split a table into numbered deliveries and release them to a stream in order.

    The file source orders by modification time and batches by file count, neither of which a
    parallel write controls. The table is therefore staged once, partitioned by delivery, and the
    partitions are moved into the stream's input directory one at a time::

        deliveries = StagedDeliveries(messages, month_number, folder)
        for _ in deliveries:
            run_job(deliveries.stream)

    Args:
        rows: the table to replay. Its first column must be a unique ID.
        delivery_number: a non-null integer expression; lower numbers are delivered first.
        folder: the root directory for pending and released deliveries. Reusing it resumes from
            the last released delivery.
    """

    def __init__(self, rows: DataFrame, delivery_number: Column, folder: str):
        self._spark = rows.sparkSession
        self._waiting = f"{folder}/waiting"
        self._arrived = f"{folder}/arrived"
        if not storage.exists(self._spark, self._arrived):
            # Repartition by ID so each delivery has evenly sized files to read in parallel.
            numbered_df = rows.withColumn("delivery", delivery_number.cast("bigint"))
            writer = numbered_df.repartition(rows.columns[0]).write.partitionBy(
                "delivery"
            )
            writer.mode("overwrite").parquet(self._waiting)
            storage.make_folder(self._spark, self._arrived)
        self.stream = stream_files(self._spark, self._arrived, rows.schema)

    def __iter__(self) -> Iterator[int]:
        """Release each delivery and yield its number. An empty table yields one empty delivery."""
        released = self._numbers(self._arrived)
        pending = self._numbers(self._waiting)
        if released or not pending:
            yield max(released, default=0)
        for number in pending:
            name = f"{_DELIVERY_PREFIX}{number}"
            storage.move(
                self._spark, f"{self._waiting}/{name}", f"{self._arrived}/{name}"
            )
            yield number

    def _numbers(self, folder: str) -> list[int]:
        names = storage.list_names(self._spark, folder)
        return sorted(
            int(name.removeprefix(_DELIVERY_PREFIX))
            for name in names
            if name.startswith(_DELIVERY_PREFIX)
        )
