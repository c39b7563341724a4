"""Queries that scrape, prepare, publish and merge match results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchledger.jobs.merge import FileRowsTable, MatchTable
from pitchledger.jobs.prepare import ingest_files, prepare_csv, repair_exports
from pitchledger.jobs.publish import publish_csv
from pitchledger.jobs.scrape import export_season
from pitchledger.operators.cards import CARD_FIELDS, extract_cards
from pitchledger.operators.csv_files import VALUE_COLUMNS
from pitchledger.operators.matches import deduplicate_history_with_counts
from pitchledger.operators.messages import decode_messages
from pitchledger.schema import MATCH_FIELDS, TEAM_COLUMNS, SCORE_COLUMNS
from pitchledger.sources.channels import MessageFolder
from pitchledger.sources.files import write_csv
from pitchledger.sources.storage import new_workspace
from pitchledger.sources.tables import read_table


def scrape_results_to_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the latest pages' results as CSV, using manual fallback rows for empty scrapes."""
    export = export_season(spark, tables, new_workspace(spark, "export")).export
    results = export.read(spark).withColumns(
        {name: col(name).cast("int") for name in SCORE_COLUMNS}
    )
    return results.select("competition_id", "season", *MATCH_FIELDS, "origin")


def prepare_history(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the history as CSV and convert it to a typed, enriched table for model training."""
    workspace = new_workspace(spark, "prepare")
    history_csv = write_csv(
        read_table(spark, tables, "match_history"), f"{workspace}/history"
    )
    return prepare_csv(spark, history_csv, f"{workspace}/prepared")


def publish_season_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each season CSV row as a JSON message and return the payloads and decoded fields."""
    workspace = new_workspace(spark, "publish")
    season_results = read_table(spark, tables, "season_results").drop(
        "export_id", "exported_at"
    )
    channel = MessageFolder(f"{workspace}/messages")
    publish_csv(spark, write_csv(season_results, f"{workspace}/season"), channel)
    return decode_messages(channel.read(spark)).select(
        col("message_id").alias("line_id"),
        col("payload").cast("string").alias("message"),
        col("date_text").alias("match_date"),
        "season",
        *TEAM_COLUMNS,
        *SCORE_COLUMNS,
    )


def upsert_season_into_history(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the season exports into the stored history and report each fixture's merge action."""
    workspace = new_workspace(spark, "upsert")
    table = MatchTable(spark, f"{workspace}/matches")
    table.start_from(read_table(spark, tables, "match_history"))
    table.merge_exports(
        read_table(spark, tables, "season_results"), f"{workspace}/rejects"
    )
    return table.read()


def csv_files_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest files with differing headers into one table, keeping malformed lines as raw text."""
    workspace = new_workspace(spark, "ingest")
    files = read_table(spark, tables, "result_files")
    parsed_rows, malformed_rows = ingest_files(
        files, f"{workspace}/rows", f"{workspace}/quarantine"
    )
    is_well_formed = col("raw_line").isNull().alias("well_formed")
    all_rows = parsed_rows.unionByName(malformed_rows, allowMissingColumns=True)
    return all_rows.select(
        "file_id", "line_no", is_well_formed, *VALUE_COLUMNS, "raw_line"
    )


def reload_changed_files(
    spark: SparkSession,
    tables: str,
    first_load_at: datetime = datetime(2026, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the result files in two runs; a redelivered file overwrites its earlier rows."""
    files = read_table(spark, tables, "result_files")
    table = FileRowsTable(spark, new_workspace(spark, "reload"))
    table.load(files.where(col("landed_at") < first_load_at))
    table.load(files)
    return table.read()


def season_results_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize all season exports to one typed schema, repairing swapped away columns."""
    workspace = new_workspace(spark, "repair")
    season_results = read_table(spark, tables, "season_results")
    repaired_results = repair_exports(
        season_results, f"{workspace}/season", f"{workspace}/repaired"
    )
    id_columns = ("line_id", "export_id", "competition_id")
    return repaired_results.select(
        *id_columns, "season", *MATCH_FIELDS, "result", "repaired"
    )


def history_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the history to one row per match, counting source rows and distinct scores."""
    return deduplicate_history_with_counts(read_table(spark, tables, "match_history"))


def page_cards_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Extract every match card from the page archive, with the reason it is kept or skipped."""
    cards = extract_cards(read_table(spark, tables, "result_pages"))
    return cards.select("page_id", "card_no", *CARD_FIELDS, "verdict")


def messages_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the archived messages, flagging those ineligible for windowed aggregation."""
    decoded = decode_messages(read_table(spark, tables, "match_messages"))
    return decoded.drop("competition_id", "received_at", "payload")
