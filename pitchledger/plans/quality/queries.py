"""Data quality checks for files, exports, pages, the message feed and team names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, unix_micros

from pitchledger.jobs.prepare import prepare_with_quarantine
from pitchledger.operators import (
    consolidation,
    csv_files,
    exports,
    identity,
    leagues,
    page_audit,
    provenance,
    quality,
    spellings,
)
from pitchledger.operators.cards import extract_played_cards
from pitchledger.operators.cleaning import filter_valid_rows
from pitchledger.operators.matches import feed_matches
from pitchledger.operators.messages import get_keyed_results
from pitchledger.plans.inputs import read_history_matches, read_season_matches
from pitchledger.schema import TEAM_COLUMNS
from pitchledger.sources.files import write_parquet
from pitchledger.sources.storage import cached, new_workspace
from pitchledger.sources.tables import read_table
from pitchledger.streaming.lateness import compare_watermark_delays


def csv_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each file's column types to detect schema or content drift."""
    return csv_files.infer_column_types(read_table(spark, tables, "result_files"))


def season_role_check(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Validate that each season export's values match their column headers."""
    return exports.validate_export_columns(
        read_table(spark, tables, "season_results"), strict
    )


def history_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Prepare the history with strict validation and return the quarantined rows with reasons."""
    workspace = new_workspace(spark, "quarantine")
    history = read_table(spark, tables, "match_history")
    _, quarantined = prepare_with_quarantine(
        history, f"{workspace}/valid", f"{workspace}/quarantine"
    )
    return quarantined


def history_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the raw history per competition and column to show what cleaning will drop."""
    return quality.profile_columns(read_table(spark, tables, "match_history"))


def score_policy_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Compare outcome counts when invalid scores are kept, set to zero or dropped."""
    return quality.compare_score_policies(read_table(spark, tables, "match_history"))


def feed_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the message feed with the season exports and return the discrepancies."""
    feed = feed_matches(read_table(spark, tables, "match_messages"))
    return quality.reconcile(feed, read_season_matches(spark, tables))


def source_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compare pages, feed and exports by result coverage and by which source reports first."""
    return provenance.compute_source_coverage(_read_season_reports(spark, tables))


def export_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Count the results added, updated and removed between consecutive season exports."""
    return provenance.detect_export_changes(read_table(spark, tables, "season_results"))


def fallback_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the manual fallback results against the exports before a failed scrape needs them."""
    fallback = read_table(spark, tables, "fallback_results")
    return quality.audit_fallback(fallback, read_season_matches(spark, tables))


def watermark_tradeoff(spark: SparkSession, tables: str) -> DataFrame:
    """Count the messages and goals that each candidate watermark delay would have dropped."""
    return compare_watermark_delays(read_table(spark, tables, "match_messages"))


def page_fetch_health(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often each page fetch fails or is empty, which the fallback would mask."""
    return page_audit.compute_fetch_health(read_table(spark, tables, "result_pages"))


def page_score_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Find the results that the site corrected between two fetches."""
    return page_audit.detect_score_changes(read_table(spark, tables, "result_pages"))


def missing_fixtures(spark: SparkSession, tables: str) -> DataFrame:
    """List the home-and-away pairings of each league season that have no valid result."""
    competitions = read_table(spark, tables, "competitions")
    return leagues.find_unplayed_league_pairings(
        read_history_matches(spark, tables), competitions
    )


def team_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Group each club's name variants across the history and the season exports."""
    history = filter_valid_rows(read_table(spark, tables, "match_history"))
    season = filter_valid_rows(
        exports.repair_swapped_exports(read_table(spark, tables, "season_results"))
    )
    name_counts = spellings.count_mentions(
        history.select(*TEAM_COLUMNS).union(season.select(*TEAM_COLUMNS))
    )
    return spellings.group_name_variants(name_counts)


def unseen_team_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest the closest known team name for each requested name missing from the history."""
    requests = read_table(spark, tables, "prediction_requests").distinct()
    known_names = spellings.count_mentions(
        filter_valid_rows(read_table(spark, tables, "match_history"))
    )
    return spellings.suggest_known_names(
        spellings.count_mentions(requests), known_names
    )


def team_identity_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each match's teams to canonical clubs across history, exports, pages and feed."""
    history = filter_valid_rows(read_table(spark, tables, "match_history"))
    return identity.resolve_clubs(
        {"history": history, **_read_season_reports(spark, tables)}
    )


def consolidate_results(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write one golden record per match from all four sources, plus their votes on conflicts."""
    output = output or new_workspace(spark, "consolidated")
    reports = _read_season_reports(spark, tables)
    reports["history"] = filter_valid_rows(read_table(spark, tables, "match_history"))
    reported_micros = unix_micros("reported_at")
    recency_keys = {
        "exports": array(reported_micros, "line_id"),
        "feed": array(reported_micros, "message_id"),
        "pages": array(reported_micros, "page_id", -col("card_no")),
        "history": array("line_id"),
    }
    sources = {
        name: reports[name].withColumn("recency", sort_key)
        for name, sort_key in recency_keys.items()
    }
    with cached(consolidation.collect_votes(sources)) as votes:
        write_parquet(consolidation.get_disputed_votes(votes), f"{output}/disputes")
        return write_parquet(
            consolidation.resolve_scores_by_vote(votes), f"{output}/matches"
        )


def _read_season_reports(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    """Return the valid results of each current-season source, with a ``reported_at`` column."""
    cards = filter_valid_rows(
        extract_played_cards(read_table(spark, tables, "result_pages"))
    )
    messages = get_keyed_results(read_table(spark, tables, "match_messages"))
    season_results = filter_valid_rows(
        exports.repair_swapped_exports(read_table(spark, tables, "season_results"))
    )
    return {
        "pages": cards.withColumnRenamed("fetched_at", "reported_at"),
        "feed": messages.withColumnRenamed("received_at", "reported_at"),
        "exports": season_results.withColumnRenamed("exported_at", "reported_at"),
    }
