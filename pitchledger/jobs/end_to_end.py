"""End-to-end live and forecast pipelines. A failed stage raises, so later stages do not run."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from pitchledger.functions.outcomes import PROBABILITIES
from pitchledger.jobs.publish import publish_csv
from pitchledger.jobs.scrape import export_season
from pitchledger.jobs.training import predict, train
from pitchledger.models.classifiers import ForestSettings
from pitchledger.operators.cards import (
    CURRENT_SEASON,
    SeasonCalendar,
    extract_upcoming_fixtures,
)
from pitchledger.operators.cleaning import prepare
from pitchledger.schema import FIXTURE_KEY
from pitchledger.sources import storage
from pitchledger.sources.channels import MessageFolder
from pitchledger.sources.files import write_parquet
from pitchledger.sources.tables import read_table
from pitchledger.streaming import totals
from pitchledger.streaming.running import StreamRun, await_all

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LivePipelineReport:
    """Row counts for each stage. Every exported row is either counted or rejected."""

    exported: int
    published: int
    counted: int
    rejected: int


def run_live_path(
    spark: SparkSession,
    tables: str,
    folder: str,
    calendar: SeasonCalendar = CURRENT_SEASON,
) -> tuple[DataFrame, LivePipelineReport]:
    """Scrape, export, publish and stream; return the live totals and each stage's row count.

    Raises:
        FileExistsError: if ``folder`` already contains messages, which would be double-counted.
    """
    channel = MessageFolder(f"{folder}/messages")
    stream_config = StreamRun(f"{folder}/totals")
    if storage.exists(spark, channel.path):
        raise FileExistsError(
            f"{folder} holds an earlier run; give each run a folder of its own"
        )

    scrape_report = export_season(spark, tables, f"{folder}/export", calendar)
    published_count = publish_csv(
        spark, replace(scrape_report.export, keep_empty_text=False), channel
    )
    messages = channel.stream(spark)
    await_all(
        totals.start_live_totals(messages, stream_config),
        totals.start_dead_letter_sink(messages, stream_config),
    )

    live_totals = totals.read_live_totals(spark, stream_config)
    report = LivePipelineReport(
        exported=scrape_report.scraped_rows + scrape_report.fallback_rows,
        published=published_count,
        counted=live_totals.agg(zeroifnull(F.sum("entries"))).first()[0],
        rejected=stream_config.read_table(
            spark, totals.REJECTED, "reason string"
        ).count(),
    )
    logger.info("%s", report)
    return live_totals, report


def run_forecast_path(
    spark: SparkSession,
    tables: str,
    folder: str,
    calendar: SeasonCalendar = CURRENT_SEASON,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Prepare the history, train and save the model, and write forecasts for upcoming fixtures."""
    pages = read_table(spark, tables, "result_pages")
    write_parquet(
        prepare(read_table(spark, tables, "match_history")), f"{folder}/prepared"
    )
    train(spark, f"{folder}/prepared", f"{folder}/model", settings)
    forecasts = predict(f"{folder}/model", extract_upcoming_fixtures(pages, calendar))
    columns = [*FIXTURE_KEY, *PROBABILITIES, "predicted_result"]
    return write_parquet(forecasts.select(columns), f"{folder}/predictions")
