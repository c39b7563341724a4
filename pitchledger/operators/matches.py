"""Deduplicate each source to one row per match, and explode matches into per-team rows.

Every source contains duplicates and corrections. The latest version is selected with an aggregate
rather than a window, so partial aggregation leaves one row per fixture per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    inline,
    lit,
    max_by,
    struct,
)

from pitchledger.operators.cleaning import filter_valid_rows
from pitchledger.operators.exports import repair_swapped_exports
from pitchledger.operators.messages import get_keyed_results
from pitchledger.operators.skew import estimate_partition_count
from pitchledger.schema import FIXTURE_KEY, SCORE_COLUMNS, SIDES


def history_matches(
    history: DataFrame, by: Sequence[str] = (), range_partition: bool = False
) -> DataFrame:
    """Return the most recently ingested valid history line for each fixture.

    Set ``by`` to the team or competition columns that the next step groups by, and also set
    ``range_partition`` if it sorts by them. Both steps then share one shuffle, unless a group is
    too large for a single task.
    """
    valid_lines = filter_valid_rows(history)
    if by and (num_partitions := estimate_partition_count(history, by)):
        valid_lines = (
            valid_lines.repartitionByRange(num_partitions, *by)
            if range_partition
            else valid_lines.repartition(num_partitions, *by)
        )
    return valid_lines.groupBy(*FIXTURE_KEY).agg(*_latest_line_aggregates())


def deduplicate_history_with_counts(history: DataFrame) -> DataFrame:
    """Like :func:`history_matches`, but add ``copies`` and ``score_versions`` counts."""
    score_counts = (
        filter_valid_rows(history)
        .groupBy(*FIXTURE_KEY, *SCORE_COLUMNS)
        .agg(F.max("line_id").alias("line_id"), count("*").alias("copies"))
    )
    return score_counts.groupBy(*FIXTURE_KEY).agg(
        *_latest_line_aggregates(),
        F.sum("copies").alias("copies"),
        count("*").alias("score_versions"),
    )


def season_matches(exports: DataFrame) -> DataFrame:
    """Repair swapped exports, then return the most recently exported valid line per fixture."""
    return get_latest_export_lines(repair_swapped_exports(exports))


def get_latest_export_lines(repaired_exports: DataFrame) -> DataFrame:
    """Like :func:`season_matches`, but for exports that have already been repaired."""
    return _get_latest_per_fixture(
        filter_valid_rows(repaired_exports), ["exported_at", "line_id"]
    ).drop("exported_at")


def feed_matches(messages: DataFrame) -> DataFrame:
    """Return the most recently received valid message for each fixture."""
    return _get_latest_per_fixture(
        get_keyed_results(messages), ["received_at", "message_id"]
    )


def upsert_matches(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, replacing rows with the same fixture key."""
    return existing.join(updates, list(FIXTURE_KEY), "left_anti").unionByName(updates)


def filter_to_leagues(df: DataFrame, competitions: DataFrame) -> DataFrame:
    """Keep only rows whose competition is listed as a league."""
    leagues = competitions.where(col("kind") == "league").select("competition_id")
    return df.join(leagues, "competition_id", "left_semi")


def explode_appearances(matches: DataFrame, sides: Sequence[str] = SIDES) -> DataFrame:
    """Explode to one row per ``side``, adding ``team``, ``opponent``, ``scored`` and ``conceded``."""

    def build_appearance(side: str) -> Column:
        opponent_side = {"home": "away", "away": "home"}[side]
        return struct(
            lit(side).alias("side"),
            col(f"{side}_team").alias("team"),
            col(f"{opponent_side}_team").alias("opponent"),
            col(f"{side}_goals").alias("scored"),
            col(f"{opponent_side}_goals").alias("conceded"),
        )

    return matches.select("*", inline(array(*map(build_appearance, sides))))


def explode_team_mentions(pairings: DataFrame) -> DataFrame:
    """Explode each row into a home and an away row, adding ``side`` and ``team``.

    Unlike :func:`explode_appearances`, this does not require score columns.
    """
    teams_by_side = create_map(lit("home"), "home_team", lit("away"), "away_team")
    return pairings.select("*", explode(teams_by_side).alias("side", "team"))


def _latest_line_aggregates() -> list[Column]:
    scores = (max_by(name, "line_id").alias(name) for name in SCORE_COLUMNS)
    return [F.max("line_id").alias("line_id"), *scores]


def _get_latest_per_fixture(df: DataFrame, order_columns: Sequence[str]) -> DataFrame:
    latest = F.max(struct(*order_columns, *SCORE_COLUMNS)).alias("latest")
    return df.groupBy(*FIXTURE_KEY).agg(latest).select(*FIXTURE_KEY, "latest.*")
