"""Sessionize message arrivals into bursts to distinguish live reporting from producer replays.

Spark's session window would sort all of a competition's messages in one task and only emit a burst
after the watermark passes it. This job instead pre-aggregates messages into time slots one gap
long, which cannot contain a session boundary, and merges those slots with the existing bursts.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.periods import period_index, utc_day
from pitchledger.operators.messages import decode_messages
from pitchledger.operators.shaping import sum_columns
from pitchledger.streaming.running import StreamRun

BURSTS = "bursts"
BURST_GAP = timedelta(minutes=10)
STALE_AFTER = timedelta(hours=48)

_MICROSECOND = timedelta(microseconds=1)
_COUNT_COLUMNS = ("n_messages", "n_undated", "n_stale")
_SCHEMA = (
    "competition_id bigint, first_at timestamp, last_at timestamp, n_messages bigint, "
    "n_undated bigint, n_stale bigint"
)


def start_bursts(
    messages: DataFrame,
    run: StreamRun,
    gap: timedelta = BURST_GAP,
    stale_after: timedelta = STALE_AFTER,
) -> StreamingQuery:
    """Track bursts per competition. Inactivity longer than ``gap`` starts a new burst.

    Bursts are never finalized: a later batch can extend one, or merge two by filling their gap.
    """
    table = run.table(messages.sparkSession, BURSTS, _SCHEMA)
    delay_micros = unix_micros("received_at") - unix_micros("event_time")

    def merge_bursts(existing_df: DataFrame, slots_df: DataFrame) -> DataFrame:
        return merge_intervals(
            existing_df.unionByName(slots_df),
            ["competition_id", "period", "bucket"],
            gap,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot = period_index("received_at", gap).alias("slot")
        partition_columns = run.partition(utc_day("received_at"), "competition_id")
        slots_df = batch_df.groupBy("competition_id", *partition_columns, slot).agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("n_messages"),
            count_if(col("event_time").isNull()).alias("n_undated"),
            count_if(delay_micros > stale_after // _MICROSECOND).alias("n_stale"),
        )
        table.merge(slots_df.drop("slot"), merge_bursts, batch_id)

    arrivals = decode_messages(messages).select(
        "competition_id", "received_at", "event_time"
    )
    return run.for_each_batch(arrivals, BURSTS, process_batch)


def read_bursts(
    spark: SparkSession, run: StreamRun, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Read all bursts, merging any that were split across partition boundaries."""
    return merge_intervals(
        run.read_table(spark, BURSTS, _SCHEMA), ["competition_id"], gap
    )


def merge_intervals(
    intervals: DataFrame, group_keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each group's intervals that overlap or are at most ``gap`` apart, summing counts."""
    window = Window.partitionBy(*group_keys).orderBy("first_at")
    max_prior_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = (
        unix_micros("first_at") - unix_micros(max_prior_end) > gap // _MICROSECOND
    )
    return (
        intervals.withColumn("opens", is_new_burst)
        .withColumn("burst", count_if("opens").over(window))
        .groupBy(*group_keys, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_columns(*_COUNT_COLUMNS)
        )
        .drop("burst")
    )
