"""Queries that run each streaming job until it has processed the landing tables.

Some jobs process the whole archive as one backlog. Jobs that maintain a table receive it in several
batches, stopping after each and resuming from their checkpoint to simulate scheduled runs.
"""

import math
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.periods import utc_month
from pitchledger.jobs.end_to_end import run_live_path
from pitchledger.jobs.totals import backfill_totals, compact_totals, replay, run_totals
from pitchledger.models.encoding import with_label
from pitchledger.models.forest import OutcomeForest, TrainingSet, update_pair_outcomes
from pitchledger.models.registry import ModelRegistry
from pitchledger.plans.inputs import read_history_matches, read_season_matches
from pitchledger.schema import TEAM_COLUMNS, SIDES
from pitchledger.session import run_concurrently
from pitchledger.sources.channels import MessageFolder
from pitchledger.sources.deliveries import StagedDeliveries
from pitchledger.sources.storage import materialize, new_workspace
from pitchledger.sources.tables import (
    read_table,
    stream_files,
    stream_table,
    table_path,
)
from pitchledger.streaming import (
    bursts,
    lateness,
    replays,
    scores,
    scoring,
    serving,
    settlement,
    totals,
)
from pitchledger.streaming.running import StreamRun, await_all

NUM_DELIVERIES = 3
RESTART_AT = datetime(2026, 1, 1, tzinfo=UTC)

_WINDOW_KEY = ("window_start", "window_end", "team")


def stream_goal_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Stream home goals per team and ten-minute window to a live table and a closed-window sink."""
    run = _new_run(spark)
    run_totals(spark, _message_archive(tables), run)
    live_totals = totals.read_live_totals(spark, run).withColumn("sink", lit("live"))
    closed_windows = totals.read_closed_windows(spark, run).withColumn(
        "sink", lit("file")
    )
    return live_totals.union(closed_windows).select("sink", *_WINDOW_KEY, "total_goals")


def stream_goal_totals_restart(
    spark: SparkSession, tables: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Restart the totals job: open windows resume, closed ones are final, late rows are dropped."""
    run = _close_windows_in_two_runs(
        read_table(spark, tables, "match_messages"), restart_at
    )
    closed_windows = totals.read_closed_windows(spark, run, "closed_in int")
    return closed_windows.select(*_WINDOW_KEY, "total_goals", "closed_in")


def window_totals_backfill(
    spark: SparkSession, tables: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Backfill the closed windows with late messages that the stream dropped."""
    archive = read_table(spark, tables, "match_messages")
    run = _close_windows_in_two_runs(archive, restart_at)
    return backfill_totals(archive, run, run.output("corrections"))


def stream_totals_both_sides(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate goals scored and conceded per team and ten-minute window, both home and away."""
    run = _new_run(spark)
    messages = _message_archive(tables).stream(spark)
    await_all(totals.start_live_totals(messages, run, totals.WindowConfig(sides=SIDES)))
    return totals.read_live_totals(spark, run)


def window_totals_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the stream's small closed-window files into a table of monthly totals per team."""
    run = _new_run(spark)
    await_all(totals.start_closed_windows(_message_archive(tables).stream(spark), run))
    return compact_totals(spark, run, run.output("monthly"))


def replay_history_stream(
    spark: SparkSession, tables: str, batch_size: int | None = None
) -> DataFrame:
    """Backfill the closed windows by replaying the history as messages, in time order."""
    history = read_table(spark, tables, "match_history")
    batch_size = batch_size or max(math.ceil(history.count() / NUM_DELIVERIES), 1)
    closed_windows = replay(history, new_workspace(spark, "replay"), batch_size)
    return closed_windows.select(*_WINDOW_KEY, "total_goals")


def pages_to_live_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pipeline from fetched pages through CSV and messages to windowed goal totals."""
    live_totals, _ = run_live_path(spark, tables, new_workspace(spark, "live-path"))
    return live_totals.select(
        *_WINDOW_KEY, col("entries").alias("results"), "total_goals"
    )


def stream_late_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Count the messages and goals dropped by the watermark, per arrival month."""
    run = _new_run(spark)
    arrival_month = unix_date(utc_month("received_at"))
    deliveries = StagedDeliveries(
        read_table(spark, tables, "match_messages"), arrival_month, run.output("inbox")
    )
    for _ in deliveries:
        await_all(lateness.start_lateness_audit(deliveries.stream, run))
    return lateness.read_lateness_report(spark, run)


def stream_drop_replays(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the message stream so that each result is emitted once."""
    run = _run_incrementally(
        read_table(spark, tables, "match_messages"), replays.start_distinct_results
    )
    return replays.read_distinct_results(spark, run)


def stream_sliding_goals(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate each competition's goals and home wins over a four-week sliding window."""
    run = _new_run(spark)
    await_all(replays.start_scoring_trends(_message_archive(tables).stream(spark), run))
    return replays.read_scoring_trends(spark, run)


def stream_prepare_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Validate and enrich incoming results using the batch rules, and append them to a table."""
    run = _new_run(spark)
    competitions = read_table(spark, tables, "competitions")
    await_all(
        *scores.start_prepared_matches(
            _message_archive(tables).stream(spark), competitions, run
        )
    )
    return scores.read_prepared_matches(spark, run)


def stream_latest_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a table with the latest score for each match."""
    run = _run_incrementally(
        read_table(spark, tables, "match_messages"), scores.start_latest_scores
    )
    return scores.read_latest_scores(spark, run)


def stream_live_standings(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain league standings, ignoring duplicate messages and retracting superseded scores."""
    run = _run_incrementally(
        read_table(spark, tables, "match_messages"), scores.start_live_standings
    )
    return scores.read_live_standings(spark, run)


def stream_feed_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each competition's messages to distinguish live reporting from replays."""
    run = _run_incrementally(
        read_table(spark, tables, "match_messages"), bursts.start_bursts
    )
    return bursts.read_bursts(spark, run)


def stream_new_results(spark: SparkSession, tables: str) -> DataFrame:
    """Scrape pages incrementally and record the fetch in which each result first appeared."""
    pages = read_table(spark, tables, "result_pages")
    run = _run_incrementally(pages, scores.start_first_sightings, "fetched_at")
    return scores.read_first_sightings(spark, run)


def stream_request_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Match each prediction request to its team pair's first result in the next seven days."""
    run = _new_run(spark)
    requests = stream_table(spark, tables, "prediction_requests")
    await_all(
        settlement.start_settlement(
            requests, _message_archive(tables).stream(spark), run
        )
    )
    return settlement.read_settled(spark, run)


def stream_score_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Apply a saved outcome model to incoming results and track its accuracy."""
    run = _new_run(spark)
    training_set = TrainingSet.of(
        with_label(read_history_matches(spark, tables, by=TEAM_COLUMNS))
    )
    OutcomeForest.fit(training_set).save(run.output("model"))
    model = OutcomeForest.load(spark, run.output("model"))
    await_all(scoring.start_scoring(_message_archive(tables).stream(spark), model, run))
    return scoring.read_scored(spark, run)


def serve_prediction_requests(
    spark: SparkSession, tables: str, change_at: datetime = RESTART_AT
) -> DataFrame:
    """Serve predictions across a model update, logging each request once with its model version."""
    run = _new_run(spark)
    requests = read_table(spark, tables, "prediction_requests")
    registry = ModelRegistry(spark, run.output("models"))
    sources = run_concurrently(
        spark,
        lambda: read_history_matches(spark, tables, by=TEAM_COLUMNS),
        lambda: materialize(read_season_matches(spark, tables)),
    )
    is_before_cutover = col("match_date") < change_at.date()
    history, season = (
        with_label(matches.where(is_before_cutover)) for matches in sources
    )

    def fit_model(outcome_counts: DataFrame) -> tuple[OutcomeForest, dict]:
        training_set = TrainingSet.of_tallies(outcome_counts)
        return OutcomeForest.fit(training_set), {"train_rows": training_set.rows}

    fit_tasks = (
        partial(fit_model, outcome_counts)
        for outcome_counts in update_pair_outcomes(history, season)
    )
    model_versions = run_concurrently(spark, *fit_tasks)
    # The batch after the cutover is the full table, so it redelivers every request already served.
    request_batches = requests.where(col("requested_at") < change_at), requests
    for model_version, request_batch in zip(model_versions, request_batches):
        registry.put_in_service(registry.add(*model_version))
        request_batch.write.mode("append").parquet(run.output("inbox"))
        request_stream = stream_files(spark, run.output("inbox"), requests.schema)
        await_all(serving.start_serving(request_stream, registry, run))
    return serving.read_answers(spark, run)


def _message_archive(tables: str) -> MessageFolder:
    return MessageFolder(table_path(tables, "match_messages"))


def _new_run(spark: SparkSession) -> StreamRun:
    return StreamRun(new_workspace(spark, "stream"))


def _close_windows_in_two_runs(messages: DataFrame, restart_at: datetime) -> StreamRun:
    run = _new_run(messages.sparkSession)
    delivery_key = when(col("received_at") < restart_at, 1).otherwise(2)
    deliveries = StagedDeliveries(messages, delivery_key, run.output("inbox"))
    for run_number in deliveries:
        await_all(
            totals.start_closed_windows(
                deliveries.stream, run, tags={"closed_in": run_number}
            )
        )
    return run


def _run_incrementally(
    rows: DataFrame,
    start_query: Callable[[DataFrame, StreamRun], StreamingQuery],
    arrival_column: str = "received_at",
) -> StreamRun:
    """Split ``rows`` into equal arrival-time intervals and run the job once per batch."""
    run = _new_run(rows.sparkSession)
    arrival_seconds = unix_seconds(arrival_column)
    min_seconds, max_seconds = rows.agg(
        zeroifnull(F.min(arrival_seconds)), zeroifnull(F.max(arrival_seconds))
    ).first()
    delivery_key = floor(
        (arrival_seconds - min_seconds)
        * NUM_DELIVERIES
        / (max_seconds - min_seconds + 1)
    )
    deliveries = StagedDeliveries(rows, delivery_key, run.output("inbox"))
    for _ in deliveries:
        await_all(start_query(deliveries.stream, run))
    return run
