"""Upserts into a plain, partitioned Parquet table."""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitchledger.sources import storage
from pitchledger.sources.files import read_parquet


class PartitionedTable:
    """A single-writer Parquet table that is updated by rewriting only the affected partitions.

    Dynamic partition overwrite deletes a partition before moving its replacement in, so a crash
    in between would lose data. New partitions are therefore fully staged in a write-ahead journal
    next to the data, and opening the table completes any interrupted rewrite. Other readers can
    use plain ``spark.read.parquet``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *partition_by: str,
    ):
        """Open the table. ``partition_by`` lists date or numeric columns, outermost first."""
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._layout = partition_by
        self._journal = f"{path}/_journal"
        self._pending = f"{self._journal}/pending.json"
        storage.make_folder(spark, f"{self._journal}/applied")
        self._finish_pending()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing any other directories."""
        paths = [self._path] if partitions is None else self._existing(partitions)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition paths for ``df``, relative to the table root."""
        partition_values = df.select(*self._layout).distinct().collect()
        return [
            "/".join(map("{}={}".format, self._layout, row)) for row in partition_values
        ]

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: int | str | None = None,
    ) -> list[str]:
        """Replace the partitions affected by ``changes`` with ``merge_fn(existing_df, changes)``.

        Passing a ``change_id``, such as a micro-batch ID, makes the merge idempotent.
        Returns the affected partitions.
        """
        is_applied = change_id is not None and storage.exists(
            self._spark, self._receipt(change_id)
        )
        with storage.cached(changes):
            # Consume the changes even if already applied, or streaming state is not committed.
            affected_partitions = self.partitions_of(changes)
            if affected_partitions and not is_applied:
                self.rewrite(
                    merge_fn(self.read(affected_partitions), changes), change_id
                )
        return affected_partitions

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows that match on ``keys`` (null-safe equality)."""

        def replace_matching_rows(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key]) for key in keys
            ]
            return existing_df.join(
                updates_df, join_condition, "left_anti"
            ).unionByName(updates_df)

        if next(self._partitions(self._path), None):
            self.merge(df.select(*self._schema.names), replace_matching_rows)
        else:
            self.overwrite(df)

    def rewrite(self, df: DataFrame, change_id: int | str | None = None) -> None:
        """Replace the partitions present in ``df``, which may be derived from this table."""
        with storage.own_folder(self._spark, self._journal) as staging_dir:
            self._write(self._clustered(df), staging_dir, "append")
            journal_entry = {
                "rows": staging_dir.rpartition("/")[2],
                "change_id": uuid.uuid4().hex if change_id is None else change_id,
            }
            storage.write_json_file(self._spark, self._pending, journal_entry)
            self._finish_pending()

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite partitions without journaling. Use for data that a rerun can recompute."""
        self._write(self._clustered(df), self._path, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows without checking existing data."""
        self._write(self._clustered(df), self._path, "append")

    def _finish_pending(self) -> None:
        if not (journal_entry := storage.read_json_file(self._spark, self._pending)):
            return
        staging_dir = f"{self._journal}/{journal_entry['rows']}"
        partitions = list(self._partitions(staging_dir))
        existing_paths = set(self._existing(partitions))
        # Move new partitions into place to avoid writing them twice.
        for name in partitions:
            if (target := f"{self._path}/{name}") not in existing_paths:
                storage.make_folder(self._spark, target.rpartition("/")[0])
                storage.move(self._spark, f"{staging_dir}/{name}", target)
        if existing_paths:
            self._write(
                read_parquet(self._spark, staging_dir, self._schema),
                self._path,
                "overwrite",
            )
        storage.move(
            self._spark, self._pending, self._receipt(journal_entry["change_id"])
        )

    def _existing(self, partitions: Collection[str]) -> list[str]:
        paths = (f"{self._path}/{name}" for name in partitions)
        return [path for path in paths if storage.exists(self._spark, path)]

    def _partitions(self, path: str, depth: int = 0) -> Iterator[str]:
        for name in storage.list_names(self._spark, path):
            if not name.startswith(f"{self._layout[depth]}="):
                continue
            if depth + 1 == len(self._layout):
                yield name
            else:
                for subpartition in self._partitions(f"{path}/{name}", depth + 1):
                    yield f"{name}/{subpartition}"

    def _receipt(self, change_id: int | str) -> str:
        return f"{self._journal}/applied/{change_id}.json"

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files while still writing large partitions in parallel."""
        return df.select(*self._schema.names).hint("rebalance", *self._layout)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._layout).parquet(path)
