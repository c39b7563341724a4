"""Goal totals per team over tumbling event-time windows."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    timestamp_seconds,
    unix_millis,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.periods import period_index, utc_day, utc_month
from pitchledger.operators.matches import explode_appearances
from pitchledger.operators.messages import get_dated_messages, get_undated_messages
from pitchledger.operators.shaping import sum_columns
from pitchledger.schema import SIDES
from pitchledger.sources import storage
from pitchledger.streaming.running import StreamRun, to_interval_string

LIVE = "live"
CLOSED = "closed"
REJECTED = "rejected"

_WINDOW_KEY = ("window_start", "window_end", "team")
TOTALS_SCHEMA = (
    "window_start timestamp, window_end timestamp, team string, entries bigint, "
    "total_goals bigint, goals_conceded bigint"
)


@dataclass(frozen=True)
class WindowConfig:
    """Window length, allowed lateness and the sides (home, away) to aggregate."""

    length: timedelta = timedelta(minutes=10)
    lateness: timedelta = timedelta(minutes=10)
    sides: tuple[str, ...] = ("home",)

    def __post_init__(self):
        if self.length <= timedelta(0) or self.length.microseconds:
            raise ValueError("a window lasts a positive, whole number of seconds")
        if not self.sides or not set(self.sides) <= set(SIDES):
            raise ValueError(f"sides are chosen from {SIDES}")

    def window_start(self) -> Column:
        """Return the start of the window containing ``event_time``, in epoch seconds."""
        return period_index("event_time", self.length) * int(
            self.length.total_seconds()
        )

    def window_end(self) -> Column:
        """Return the exclusive end of the window containing ``event_time``, in epoch seconds."""
        return self.window_start() + int(self.length.total_seconds())


def compute_window_totals(
    messages: DataFrame, config: WindowConfig = WindowConfig(), closing: bool = False
) -> DataFrame:
    """Aggregate entries and goals per window and team, for streaming or batch input.

    Null teams form their own group. With ``closing``, a watermark finalizes each window
    ``config.lateness`` after it ends, evicts its state and drops messages that arrive after that.
    """
    bounds = {"window_start": config.window_start(), "window_end": config.window_end()}
    entries = explode_appearances(get_dated_messages(messages), config.sides).select(
        *(timestamp_seconds(seconds).alias(name) for name, seconds in bounds.items()),
        "team",
        "scored",
        "conceded",
        # Spark's watermark starts at the Unix epoch and would drop pre-1970 matches as late, so
        # clamp their event time to the epoch for watermarking.
        greatest("event_time", timestamp_seconds(lit(0))).alias("clock"),
    )
    keys = [*bounds, "team"]
    if closing:
        entries = entries.withWatermark("clock", to_interval_string(config.lateness))
        keys.append(window("clock", to_interval_string(config.length)))
    totals = entries.groupBy(*keys).agg(
        count("*").alias("entries"),
        F.sum("scored").alias("total_goals"),
        F.sum("conceded").alias("goals_conceded"),
    )
    return totals.drop("window")


def start_live_totals(
    messages: DataFrame, run: StreamRun, config: WindowConfig = WindowConfig()
) -> StreamingQuery:
    """Maintain a table of all window totals, including open windows and late messages.

    Each batch is aggregated separately and merged idempotently into the stored totals, so replays
    are not double-counted. The query itself is stateless.
    """
    table = run.table(messages.sparkSession, LIVE, TOTALS_SCHEMA)

    def sum_totals(stored: DataFrame, new: DataFrame) -> DataFrame:
        grouped = stored.unionByName(new).groupBy(*_WINDOW_KEY, "period", "bucket")
        return grouped.agg(*sum_columns("entries", "total_goals", "goals_conceded"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_columns = run.partition(utc_day("window_start"), "team")
        table.merge(
            compute_window_totals(batch_df, config).select("*", *partition_columns),
            sum_totals,
            batch_id,
        )

    return run.for_each_batch(messages, LIVE, merge_batch)


def start_closed_windows(
    messages: DataFrame,
    run: StreamRun,
    config: WindowConfig = WindowConfig(),
    tags: Mapping[str, int | str] | None = None,
) -> StreamingQuery:
    """Append each window's totals once, when it closes. ``tags`` are constant columns to add."""
    tag_columns = {name: lit(value) for name, value in (tags or {}).items()}
    return run.append(
        compute_window_totals(messages, config, closing=True).withColumns(tag_columns),
        CLOSED,
    )


def start_dead_letter_sink(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Write messages with no event time to the dead-letter output, as they cannot be windowed."""
    return run.append(get_undated_messages(messages), REJECTED)


def start_console_view(
    messages: DataFrame,
    run: StreamRun,
    config: WindowConfig = WindowConfig(),
    num_rows: int = 20,
) -> StreamingQuery:
    """Print the latest ``num_rows`` rows of the complete totals after each batch.

    Spark's built-in console sink would collect the whole table to the driver to print a few rows.
    """

    def show_latest(totals: DataFrame, _batch_id: int) -> None:
        totals.orderBy(desc("window_start"), "team").show(num_rows, truncate=False)

    return run.for_each_batch(
        compute_window_totals(messages, config), "console", show_latest, mode="complete"
    )


def read_live_totals(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the table written by :func:`start_live_totals`."""
    return run.read_table(spark, LIVE, TOTALS_SCHEMA)


def read_closed_windows(
    spark: SparkSession, run: StreamRun, *tag_columns: str
) -> DataFrame:
    """Read the rows committed by :func:`start_closed_windows`. Pass tags as ``"name type"``."""
    return run.read_table(spark, CLOSED, ", ".join([TOTALS_SCHEMA, *tag_columns]))


def compute_monthly_totals(windows: DataFrame) -> DataFrame:
    """Roll up window totals by team and calendar month."""
    return windows.groupBy(utc_month("window_start").alias("month_start"), "team").agg(
        count("*").alias("n_windows"),
        F.sum("total_goals").alias("total_goals"),
        F.max("total_goals").alias("best_window_goals"),
    )


def get_committed_watermark(spark: SparkSession, run: StreamRun) -> int | None:
    """Return the watermark of the last batch committed by :func:`start_closed_windows`, if any.

    The value is in epoch milliseconds. Any window ending at or before it has either been written
    or never will be.
    """
    checkpoint = run.checkpoint(CLOSED)
    committed_ids = filter(
        str.isdigit, storage.list_names(spark, f"{checkpoint}/commits")
    )
    if (batch_id := max(map(int, committed_ids), default=None)) is None:
        return None
    lines = storage.read_small_file(
        spark, f"{checkpoint}/offsets/{batch_id}"
    ).splitlines()
    return json.loads(lines[1])["batchWatermarkMs"]


def find_incomplete_windows(
    closed_windows: DataFrame,
    watermark_ms: int | None,
    archive: DataFrame,
    config: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Return windows that ended by ``watermark_ms`` and are missing messages found in the archive.

    ``streamed_goals`` is the total written by the stream, or null if it wrote none.
    ``total_goals`` is the correct total, recomputed from the archive.
    """
    expected = compute_window_totals(archive, config).where(
        unix_millis("window_end") <= lit(watermark_ms)
    )
    streamed = closed_windows.select(
        *_WINDOW_KEY,
        (-col("entries")).alias("entries"),
        col("total_goals").alias("streamed_goals"),
    )
    return (
        expected.unionByName(streamed, allowMissingColumns=True)
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.sum("entries").alias("missed_entries"),
            *sum_columns("streamed_goals", "total_goals"),
        )
        .where(col("missed_entries") > 0)
    )
