"""Jobs that write raw results to typed Parquet tables and quarantine invalid rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchledger.functions.outcomes import match_result
from pitchledger.operators.cleaning import (
    filter_invalid_rows,
    prepare,
    cast_match_columns,
)
from pitchledger.operators.csv_files import VALUE_COLUMNS, parse_files
from pitchledger.operators.exports import repair_swapped_exports
from pitchledger.session import run_concurrently
from pitchledger.sources.files import CsvInput, write_parquet
from pitchledger.sources.storage import materialize

logger = logging.getLogger(__name__)


def prepare_csv(
    spark: SparkSession, source: CsvInput, output_path: str, strict: bool = False
) -> DataFrame:
    """Clean and enrich CSV results, overwrite the output Parquet table, and return it."""
    lines = source.read(spark)
    logger.info("reading %s as\n%s", source.path, lines.schema.treeString())
    return write_parquet(prepare(lines, strict), output_path)


def prepare_with_quarantine(
    lines: DataFrame, output_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write prepared valid rows, quarantine raw invalid rows with a reason, and return both."""
    valid, invalid = run_concurrently(
        lines.sparkSession,
        lambda: write_parquet(prepare(lines, strict=True), output_path),
        lambda: write_parquet(filter_invalid_rows(lines), quarantine_path),
    )
    counts = dict(sorted(invalid.groupBy("reason").count().collect()))
    logger.info("lines quarantined in %s by reason: %s", quarantine_path, counts)
    return valid, invalid


def repair_exports(lines: DataFrame, output_path: str, report_path: str) -> DataFrame:
    """Repair exports, write all rows with a single typed schema, and return the table.

    Exports whose away columns were swapped are listed at ``report_path``.
    """
    repaired = cast_match_columns(repair_swapped_exports(lines)).withColumn(
        "result", match_result()
    )
    table = write_parquet(repaired, output_path)
    swapped = write_parquet(
        table.where("repaired").groupBy("export_id").count(), report_path
    )
    logger.info(
        "repaired %d swapped exports, listed in %s", swapped.count(), report_path
    )
    return table


def ingest_files(
    files: DataFrame, output_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse whole CSV files, write well-formed rows, and quarantine malformed lines as raw text."""
    lines = materialize(
        parse_files(files.select("file_id", "competition_id", "csv_text"))
    )
    lineage_columns = ["file_id", "competition_id", "line_no"]
    well_formed = lines.where("well_formed")
    malformed = lines.where(~col("well_formed"))
    return (
        write_parquet(
            well_formed.select(*lineage_columns, *VALUE_COLUMNS), output_path
        ),
        write_parquet(malformed.select(*lineage_columns, "raw_line"), quarantine_path),
    )
