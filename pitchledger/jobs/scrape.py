"""Job that extracts results from fetched pages and exports the season as CSV."""

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import col, count_if

from pitchledger.operators.cards import (
    CURRENT_SEASON,
    SeasonCalendar,
    extract_results,
    with_fallback,
)
from pitchledger.sources.files import EXPORT_COLUMNS, CsvInput, write_csv
from pitchledger.sources.tables import read_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScrapeReport:
    """The written export and its scraped and fallback row counts."""

    export: CsvInput
    scraped_rows: int
    fallback_rows: int


def export_season(
    spark: SparkSession,
    tables_dir: str,
    output_path: str,
    calendar: SeasonCalendar = CURRENT_SEASON,
) -> ScrapeReport:
    """Write results from the latest pages to CSV, overwriting the previous export.

    Competitions with no scraped results fall back to manually maintained rows. ``tables_dir`` must
    contain ``result_pages``, ``competitions`` and ``fallback_results``.
    """
    pages = read_table(spark, tables_dir, "result_pages")
    scraped = extract_results(
        pages, read_table(spark, tables_dir, "competitions"), calendar
    )
    results = with_fallback(scraped, read_table(spark, tables_dir, "fallback_results"))
    observation = Observation()
    results = results.select(*EXPORT_COLUMNS, "competition_id", "origin").observe(
        observation,
        count_if(col("origin") == "page").alias("scraped_rows"),
        count_if(col("origin") == "fallback").alias("fallback_rows"),
    )
    report = ScrapeReport(write_csv(results, output_path), **observation.get)

    logger.info("scraped %d results into %s", report.scraped_rows, output_path)
    if report.fallback_rows:
        logger.warning(
            "%d hand-kept rows stand in for pages without results", report.fallback_rows
        )
    return report
