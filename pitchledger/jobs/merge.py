"""Incremental merges of exports and result files into the stored match tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from pitchledger.functions.periods import utc_month
from pitchledger.operators.cleaning import (
    enrich,
    filter_invalid_rows,
    filter_valid_rows,
)
from pitchledger.operators.csv_files import parse_files
from pitchledger.operators.exports import repair_swapped_exports
from pitchledger.operators.matches import (
    history_matches,
    get_latest_export_lines,
    upsert_matches,
)
from pitchledger.operators.skew import broadcast_if_small
from pitchledger.schema import (
    FIXTURE_KEY,
    MATCH_FIELDS,
    SCORE_COLUMNS,
    TYPED_MATCH_SCHEMA,
)
from pitchledger.session import run_concurrently
from pitchledger.sources import storage
from pitchledger.sources.files import write_parquet
from pitchledger.sources.partitioned import PartitionedTable


class MatchTable:
    """A table with one enriched row per fixture, partitioned by ``match_year``.

    ``merge_action`` records the source of a row's scores: the historical load (``kept``), or an
    export that added the fixture (``inserted``) or corrected it (``updated``).
    """

    _SCHEMA = (
        f"competition_id bigint, {TYPED_MATCH_SCHEMA}, total_goals int, goal_difference int, "
        "result string, match_year int, merge_action string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, self._SCHEMA, "match_year")
        self._started = f"{path}/_history_loaded.json"

    def read(self) -> DataFrame:
        """Return all stored matches."""
        return self._table.read()

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table from raw history, unless a previous run completed the load."""
        if not storage.exists(history.sparkSession, self._started):
            matches = enrich(history_matches(history))
            self._table.overwrite(matches.withColumn("merge_action", lit("kept")))
            storage.write_json_file(history.sparkSession, self._started, {})

    def merge_exports(self, exports: DataFrame, rejects_path: str) -> DataFrame:
        """Upsert new fixtures and changed scores from the exports. Rows are never deleted.

        Only year partitions with changes are rewritten, so merging the same exports again leaves
        the table untouched. Invalid rows are written to ``rejects_path``. Returns the changed
        fixtures with their ``merge_action``, either ``inserted`` or ``updated``.
        """
        lines = repair_swapped_exports(exports)
        incoming, _ = run_concurrently(
            exports.sparkSession,
            lambda: storage.materialize(
                enrich(get_latest_export_lines(lines).drop("line_id"))
            ),
            lambda: write_parquet(filter_invalid_rows(lines), rejects_path),
        )

        stored = self._table.read(self._table.partitions_of(incoming))
        stored_scores = stored.select(
            *FIXTURE_KEY, struct(*SCORE_COLUMNS).alias("stored")
        )
        action = when(col("stored").isNull(), "inserted").when(
            col("stored") != struct(*SCORE_COLUMNS), "updated"
        )
        changes = storage.materialize(
            incoming.join(stored_scores, list(FIXTURE_KEY), "left")
            .select(*incoming.columns, action.alias("merge_action"))
            .where(col("merge_action").isNotNull())
        )
        if affected_years := self._table.partitions_of(changes):
            self._table.rewrite(
                upsert_matches(self._table.read(affected_years), changes)
            )
        return changes.select(*FIXTURE_KEY, "merge_action")


class FileRowsTable:
    """Valid rows from the latest version of each result file, partitioned by ``landed_month``.

    Every loaded file also has a load marker: a row with a null line number. Markers and data rows
    are committed atomically, so an interrupted run cannot leave a file partly loaded or untracked.
    """

    _FILE = ("file_path", "file_id", "competition_id", "landed_at")
    _SCHEMA = (
        "file_path string, line_no int, file_id bigint, competition_id bigint, "
        f"{TYPED_MATCH_SCHEMA}, landed_at timestamp, landed_month date"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, self._SCHEMA, "landed_month")

    def read(self) -> DataFrame:
        """Return the stored data rows, excluding load markers."""
        lines = self._table.read().where(col("line_no").isNotNull())
        return lines.drop("landed_at", "landed_month")

    def loaded_files(self) -> DataFrame:
        """Return all files loaded so far, including superseded versions."""
        return self._table.read().where(col("line_no").isNull()).select(*self._FILE)

    def load(self, files: DataFrame) -> None:
        """Load new files incrementally. The latest file for a path replaces all its earlier rows.

        A new file is parsed only if it is the latest version of its path, and only month partitions
        that gain or lose rows are rewritten.
        """
        loaded = self.loaded_files()
        new_files = storage.materialize(
            files.select(*self._FILE).join(loaded, "file_id", "left_anti")
        )
        if new_files.isEmpty():
            return

        def get_latest_per_path(versions: DataFrame, alias: str) -> DataFrame:
            latest = F.max(struct("landed_at", "file_id"))
            return versions.groupBy("file_path").agg(latest.alias(alias))

        version_changes = storage.materialize(
            get_latest_per_path(new_files, "incoming")
            .join(get_latest_per_path(loaded, "outgoing"), "file_path", "left")
            .where(col("outgoing").isNull() | (col("incoming") > col("outgoing")))
        )
        incoming_ids = broadcast_if_small(version_changes.select("incoming.file_id"))
        superseded = version_changes.where(col("outgoing").isNotNull()).select(
            "outgoing.*"
        )
        superseded_ids = broadcast_if_small(
            superseded.select(col("file_id").alias("outgoing_id"))
        )

        month = utc_month("landed_at").alias("landed_month")
        months = self._table.partitions_of(
            new_files.select(month).union(superseded.select(month))
        )
        is_superseded = (col("file_id") == col("outgoing_id")) & col(
            "line_no"
        ).isNotNull()
        retained = self._table.read(months).join(
            superseded_ids, is_superseded, "left_anti"
        )

        lines = filter_valid_rows(
            parse_files(files.join(incoming_ids, "file_id", "left_semi"))
        )
        lines = lines.select(*self._FILE, "line_no", *MATCH_FIELDS)
        with_markers = lines.unionByName(new_files, allowMissingColumns=True)
        self._table.rewrite(retained.unionByName(with_markers.select("*", month)))
