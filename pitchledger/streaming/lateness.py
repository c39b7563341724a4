"""Audit the late messages that the watermark drops from the closed-window totals.

Spark only reports the number of pre-aggregated groups it dropped and does not retain them. This
job tracks the same watermark to count individual late messages and save them for backfills.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.periods import period_index, utc_month
from pitchledger.operators.messages import get_dated_messages, decode_messages
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.skew import broadcast_if_small
from pitchledger.sources.storage import materialize
from pitchledger.streaming.running import BatchMetricsStore, StreamRun
from pitchledger.streaming.totals import WindowConfig

SET_ASIDE, LEDGER = "set_aside", "lateness"

CANDIDATE_WATERMARK_DELAYS = (
    timedelta(minutes=10),
    *(timedelta(hours=hours) for hours in (1, 6)),
    *(timedelta(days=days) for days in (1, 3, 7, 30, 90)),
)

_STATUSES = ("rejected", "late", "accepted")
_COUNT_COLUMNS = ("received", *_STATUSES, "late_home_goals")


def start_lateness_audit(
    messages: DataFrame, run: StreamRun, rules: WindowConfig = WindowConfig()
) -> StreamingQuery:
    """Count each batch's messages by status and quarantine the late and rejected ones.

    They are written with their payloads to ``set_aside/status=late`` and ``set_aside/status=rejected``.
    """
    metrics_store = BatchMetricsStore(messages.sparkSession, run.output(LEDGER))

    def audit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if metrics_store.entry(batch_id):
            return
        watermark = metrics_store.entry(batch_id - 1).get("next_watermark")
        status = (
            when(col("event_time").isNull(), "rejected")
            .when(rules.window_end() <= lit(watermark), "late")
            .otherwise("accepted")
        )
        candidate_watermark = (
            F.max(unix_seconds("event_time")) - rules.lateness.total_seconds()
        )
        late_goals = F.sum(when(col("status") == "late", col("home_goals")))
        observation = Observation()
        classified_df = batch_df.withColumns(
            {"status": status, "batch": lit(batch_id)}
        ).observe(
            observation,
            F.min(utc_month("received_at")).cast("string").alias("delivery_month"),
            greatest(candidate_watermark, lit(watermark)).alias("next_watermark"),
            count("*").alias("received"),
            *(count_if(col("status") == name).alias(name) for name in _STATUSES),
            coalesce(late_goals, lit(0)).alias("late_home_goals"),
        )
        quarantined_df = classified_df.where("status != 'accepted'").select(
            *messages.columns, "status", "batch"
        )
        writer = quarantined_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("status", "batch").parquet(run.output(SET_ASIDE))
        metrics_store.record(batch_id, {"watermark": watermark, **observation.get})

    return run.for_each_batch(decode_messages(messages), LEDGER, audit_batch)


def read_lateness_report(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Return the earliest arrival month, applied watermark and counts for each non-empty batch."""
    count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    schema = f"delivery_month date, watermark double, {count_fields}"
    metrics_df = (
        BatchMetricsStore(spark, run.output(LEDGER))
        .read(schema)
        .where(col("received") > 0)
    )
    watermark = timestamp_seconds("watermark").alias("watermark_at")
    return metrics_df.select("delivery_month", watermark, *_COUNT_COLUMNS)


def compare_watermark_delays(
    archive: DataFrame,
    delays: Sequence[timedelta] = CANDIDATE_WATERMARK_DELAYS,
    trigger_interval: timedelta = timedelta(minutes=1),
    rules: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Count the archived messages that each candidate watermark delay would have dropped.

    A batch's watermark depends on the maximum event time of earlier batches. Batches are derived
    from arrival times and ``trigger_interval``, so all delays can be evaluated in a single pass.
    """
    arrivals = materialize(
        get_dated_messages(archive)
        .groupBy(
            period_index("received_at", trigger_interval).alias("batch"),
            rules.window_end().alias("end"),
        )
        .agg(
            count("*").alias("messages"),
            *sum_columns("home_goals"),
            F.max("event_time").alias("last"),
        )
    )
    # This unpartitioned window only sorts one row per batch, regardless of message volume.
    prior_batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    max_event_time = unix_seconds(F.max(F.max("last")).over(prior_batches))
    progress = broadcast_if_small(
        arrivals.groupBy("batch").agg(max_event_time.alias("reached"))
    )

    delay_minutes = lit([delay // timedelta(minutes=1) for delay in delays])
    is_late = col("end") <= col("reached") - 60 * col("lateness_minutes")
    return (
        arrivals.join(progress, "batch")
        .withColumn("lateness_minutes", explode(delay_minutes))
        .groupBy("lateness_minutes")
        .agg(
            *sum_columns("messages"),
            zeroifnull(F.sum(when(is_late, col("messages")))).alias("late"),
            zeroifnull(F.sum(when(is_late, col("home_goals")))).alias(
                "late_home_goals"
            ),
        )
        .withColumn("late_share", col("late") / col("messages"))
    )
