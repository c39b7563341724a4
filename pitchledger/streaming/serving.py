"""Serve a stream of prediction requests with the active model version.

A retry is an exact duplicate of its request, so both map to the same partition of the response
log. Each batch reads its partitions and appends only the missing responses. This preserves the
first response across retries, restarts and model changes without any streaming state.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.periods import utc_day
from pitchledger.models.registry import ModelRegistry
from pitchledger.schema import TEAM_COLUMNS
from pitchledger.sources import storage
from pitchledger.streaming.running import StreamRun

ANSWERS = "answers"

_SCHEMA = (
    "request_id bigint, requested_at timestamp, home_team string, away_team string, "
    "model_version int, teams_known boolean, prediction double, p_home double"
)


def start_serving(
    requests: DataFrame, registry: ModelRegistry, run: StreamRun
) -> StreamingQuery:
    """Log one response per request, looking up the active model version for each batch.

    Raises:
        ModelLoadError: if there is no active model, or it cannot be loaded.
    """
    load_model = lru_cache(maxsize=1)(registry.load)
    load_model(registry.version_in_service())
    response_log = run.table(requests.sparkSession, ANSWERS, _SCHEMA)
    partition_columns = run.partition(utc_day("requested_at"), "request_id")

    def serve_batch(batch_df: DataFrame, _batch_id: int) -> None:
        version = registry.version_in_service()
        unique_requests = storage.materialize(batch_df.distinct())
        new_requests = unique_requests.join(
            response_log.read(response_log.partitions_of(unique_requests)),
            "request_id",
            "left_anti",
        )
        teams_known = col("home_known") & col("away_known")
        metadata = {"model_version": lit(version), "teams_known": teams_known}
        response_log.append(
            load_model(version).predict(new_requests).withColumns(metadata)
        )

    prepared_requests = requests.select(
        "request_id", "requested_at", *TEAM_COLUMNS, *partition_columns
    )
    return run.for_each_batch(prepared_requests, ANSWERS, serve_batch)


def read_answers(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the response log written by :func:`start_serving`."""
    return run.read_table(spark, ANSWERS, _SCHEMA)
