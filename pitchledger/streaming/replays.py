"""Deduplicate replayed results so each is counted once, however late its duplicates arrive."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.periods import utc_day
from pitchledger.operators.messages import get_valid_messages
from pitchledger.operators.shaping import sum_columns
from pitchledger.schema import TEAM_COLUMNS, SCORE_COLUMNS
from pitchledger.sources import storage
from pitchledger.streaming.running import StreamRun, to_interval_string

RESULTS, TRENDS = "results", "trends"

# Deduplication key. It includes the score, so a corrected score counts as a separate result.
RESULT_KEY = ("competition_id", "event_time", *TEAM_COLUMNS, *SCORE_COLUMNS)

_RESULTS_SCHEMA = (
    "competition_id bigint, event_time timestamp, home_team string, away_team string, "
    "home_goals int, away_goals int"
)
_TREND_KEY = ("window_start", "window_end", "competition_id")
_TREND_SUM_COLUMNS = ("results", "goals", "home_wins")
_TRENDS_SCHEMA = (
    "window_start timestamp, window_end timestamp, competition_id bigint, results bigint, "
    "goals bigint, home_wins bigint"
)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task, creating a straggler when
    a producer is stuck in a retry loop. Partial aggregation combines them before the shuffle.
    ``current_timestamp`` is constant within a batch and preserved on recovery, so a key is new if
    and only if its minimum and maximum batch timestamps are equal.
    """
    return (
        df.select(*keys, current_timestamp().alias("batch_time"))
        .groupBy(*keys)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .select(*keys)
    )


def start_distinct_results(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Append the first occurrence of each valid result. State holds one entry per result."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(
            f"{run.output(RESULTS)}/batch={batch_id}"
        )

    storage.make_folder(messages.sparkSession, run.output(RESULTS))
    results = deduplicate_stream(get_valid_messages(messages), RESULT_KEY)
    return run.for_each_batch(results, RESULTS, write_batch, mode="update")


def read_distinct_results(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the deduplicated results written by :func:`start_distinct_results`."""
    return run.read_table(spark, RESULTS, _RESULTS_SCHEMA)


def start_scoring_trends(
    messages: DataFrame,
    run: StreamRun,
    length: timedelta = timedelta(days=28),
    slide: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Aggregate distinct results, goals and home wins by competition and sliding window."""
    window = F.window(
        "event_time", to_interval_string(length), to_interval_string(slide)
    )
    table = run.table(messages.sparkSession, TRENDS, _TRENDS_SCHEMA)
    partition_columns = run.partition(utc_day("window_start"), "competition_id")

    def merge_totals(existing_df: DataFrame, increments_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(increments_df)
        return combined_df.groupBy(*_TREND_KEY, "period", "bucket").agg(
            *sum_columns(*_TREND_SUM_COLUMNS)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            batch_df.groupBy(window, "competition_id")
            .agg(
                count("*").alias("results"),
                F.sum(col("home_goals") + col("away_goals")).alias("goals"),
                count_if(col("home_goals") > col("away_goals")).alias("home_wins"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .select(*_TREND_KEY, *_TREND_SUM_COLUMNS, *partition_columns)
        )
        table.merge(increments_df, merge_totals, batch_id)

    results = deduplicate_stream(get_valid_messages(messages), RESULT_KEY)
    return run.for_each_batch(results, TRENDS, process_batch, mode="update")


def read_scoring_trends(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the aggregates written by :func:`start_scoring_trends` and add ``goals_per_result``."""
    trends = run.read_table(spark, TRENDS, _TRENDS_SCHEMA)
    return trends.withColumn("goals_per_result", col("goals") / col("results"))
