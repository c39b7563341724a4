"""Streaming evaluation of a fitted model against actual match results."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.outcomes import score_label
from pitchledger.models.registry import OutcomeModel
from pitchledger.operators.messages import get_valid_messages
from pitchledger.schema import TEAM_COLUMNS
from pitchledger.sources import storage
from pitchledger.streaming.running import BatchMetricsStore, StreamRun

logger = logging.getLogger(__name__)

SCORED, ACCURACY = "scored", "accuracy"

_SCHEMA = (
    "message_id bigint, home_team string, away_team string, label double, prediction double, "
    "hit boolean"
)


def start_scoring(
    messages: DataFrame, model: OutcomeModel, run: StreamRun
) -> StreamingQuery:
    """Append each valid message with the model's prediction, and track cumulative accuracy."""
    spark = messages.sparkSession
    metrics_store = BatchMetricsStore(spark, run.output(ACCURACY))
    results = get_valid_messages(messages).select(
        "message_id", *TEAM_COLUMNS, score_label().alias("label")
    )
    is_correct = (col("prediction") == col("label")).alias("hit")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if metrics_store.entry(batch_id):
            return
        observation = Observation()
        scored = model.predict(batch_df).select(
            *results.columns, "prediction", is_correct
        )
        scored = scored.observe(
            observation, F.count("*").alias("scored"), count_if("hit").alias("hits")
        )
        scored.write.mode("overwrite").parquet(f"{run.output(SCORED)}/batch={batch_id}")

        previous_totals = metrics_store.entry(batch_id - 1)
        totals = {
            name: previous_totals.get(name, 0) + count
            for name, count in observation.get.items()
        }
        metrics_store.record(batch_id, totals)
        logger.info(
            "after batch %d: %d of %d right", batch_id, totals["hits"], totals["scored"]
        )

    storage.make_folder(spark, run.output(SCORED))
    return run.for_each_batch(results, SCORED, score_batch)


def read_scored(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the table written by :func:`start_scoring`."""
    return run.read_table(spark, SCORED, _SCHEMA)


def read_running_accuracy(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Return the cumulative ``scored`` count, ``hits`` and ``accuracy`` as of each batch."""
    metrics_store = BatchMetricsStore(spark, run.output(ACCURACY))
    metrics = metrics_store.read("batch_id int, scored bigint, hits bigint")
    return metrics.withColumn("accuracy", try_divide("hits", "scored"))
