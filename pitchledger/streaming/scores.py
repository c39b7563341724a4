"""Match and standings tables maintained incrementally from a stream.

A correction can arrive months after its match, so no watermark could safely evict this state. It
is stored in the output tables instead: each batch is reduced to one row per fixture and merged
into the affected partitions. Merges resolve conflicts using timestamps in the data, so results do
not depend on processing order or batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    lit,
    make_date,
    sequence,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from pitchledger.functions.parsing import read_day
from pitchledger.functions.periods import SEASON_START_MONTH, period_start, season_year
from pitchledger.operators.cards import (
    CURRENT_SEASON,
    SeasonCalendar,
    extract_played_cards,
)
from pitchledger.operators.cleaning import enrich
from pitchledger.operators.messages import (
    get_invalid_messages,
    get_keyed_results,
    get_valid_messages,
)
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.skew import Lookup
from pitchledger.operators.standings import compute_league_standings
from pitchledger.schema import (
    FIXTURE_KEY,
    LEAGUE_SEASON_KEY,
    MATCH_FIELDS,
    TEAM_COLUMNS,
    SCORE_COLUMNS,
    TYPED_MATCH_SCHEMA,
)
from pitchledger.sources import storage
from pitchledger.streaming.running import StreamRun

MATCHES, QUARANTINE = "matches", "quarantine"
LATEST_SCORES = "latest_scores"
STANDINGS = "standings"
FIRST_SIGHTINGS = "first_sightings"

_MATCHES_SCHEMA = (
    "message_id bigint, competition_id bigint, competition_name string, tier int, "
    f"{TYPED_MATCH_SCHEMA}, total_goals int, goal_difference int, result string, match_year int"
)
_LATEST_SCHEMA = (
    f"competition_id bigint, {TYPED_MATCH_SCHEMA}, message_id bigint, updated_at timestamp, "
    "first_seen_at timestamp, n_messages bigint"
)
_STANDINGS_SCHEMA = (
    "competition_id bigint, season_year int, team string, played bigint, points bigint, "
    "goals_for bigint, goals_against bigint, place int"
)
_SIGHTINGS_SCHEMA = f"competition_id bigint, {TYPED_MATCH_SCHEMA}, page_id bigint, first_seen_at timestamp"


def start_prepared_matches(
    messages: DataFrame, competitions: DataFrame, run: StreamRun
) -> list[StreamingQuery]:
    """Append enriched valid messages to the match table; quarantine the rest with their errors."""
    competition_details = competitions.select(
        "competition_id", "competition_name", "tier"
    )
    matches = get_valid_messages(messages).join(
        competition_details, "competition_id", "left"
    )
    return [
        run.append(
            enrich(
                matches.select(
                    "message_id", *competition_details.columns, *MATCH_FIELDS
                )
            ),
            MATCHES,
        ),
        run.append(get_invalid_messages(messages), QUARANTINE),
    ]


def read_prepared_matches(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the match table written by :func:`start_prepared_matches`."""
    return run.read_table(spark, MATCHES, _MATCHES_SCHEMA)


def start_latest_scores(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Upsert one row per fixture with the score from its most recently received message."""
    scores_table = run.table(messages.sparkSession, LATEST_SCORES, _LATEST_SCHEMA)

    def upsert_scores(updates: DataFrame, batch_id: int) -> None:
        scores_table.merge(updates, _keep_latest, batch_id)

    return run.for_each_batch(
        _to_score_updates(messages, run, TEAM_COLUMNS), LATEST_SCORES, upsert_scores
    )


def read_latest_scores(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the table written by :func:`start_latest_scores`."""
    return run.read_table(spark, LATEST_SCORES, _LATEST_SCHEMA)


def start_live_standings(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Maintain league standings based on the latest score of each fixture.

    Each batch recomputes only the competitions and seasons that it contains.
    """
    spark = messages.sparkSession
    scores_table = run.table(spark, f"{STANDINGS}_scores", _LATEST_SCHEMA)
    standings_table = run.table(spark, STANDINGS, _STANDINGS_SCHEMA, by="season_year")
    season_start = make_date("season_year", lit(SEASON_START_MONTH), lit(1))
    season_days = explode(
        sequence(season_start, add_months(season_start, 12) - 1)
    ).alias("day")

    def refresh_standings(updates: DataFrame, batch_id: int) -> None:
        updates = storage.materialize(updates)
        scores_table.merge(updates, _keep_latest, batch_id)
        seasons = updates.withColumn("season_year", season_year()).select(
            *LEAGUE_SEASON_KEY, "bucket"
        )
        changed_seasons = Lookup.of(seasons.distinct())
        calendar = (
            changed_seasons.table.select("season_year", "bucket")
            .distinct()
            .select(season_days, "bucket")
        )
        periods = calendar.select(
            period_start("day", run.period).alias("period"), "bucket"
        )
        stored = scores_table.read(scores_table.partitions_of(periods))
        matches = stored.withColumn("season_year", season_year())
        standings = compute_league_standings(
            changed_seasons.join_onto(matches, LEAGUE_SEASON_KEY, "left_semi")
        )
        # Matches are never deleted, so no team drops out of the standings and an upsert suffices.
        standings_table.upsert(
            standings.select("*", run.bucket("competition_id")),
            [*LEAGUE_SEASON_KEY, "team"],
        )

    return run.for_each_batch(
        _to_score_updates(messages, run, ["competition_id"]),
        STANDINGS,
        refresh_standings,
    )


def read_live_standings(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the table written by :func:`start_live_standings`."""
    return run.read_table(spark, STANDINGS, _STANDINGS_SCHEMA)


def start_first_sightings(
    pages: DataFrame, run: StreamRun, calendar: SeasonCalendar = CURRENT_SEASON
) -> StreamingQuery:
    """Store the earliest fetched result for each fixture in a stream of pages."""
    table = run.table(pages.sparkSession, FIRST_SIGHTINGS, _SIGHTINGS_SCHEMA)
    value_columns = ("first_seen_at", "page_id", *SCORE_COLUMNS)

    def keep_earliest(stored: DataFrame, new: DataFrame) -> DataFrame:
        combined = stored.unionByName(new, allowMissingColumns=True)
        earliest = F.min(struct("first_seen_at", "page_id", "card_no", *SCORE_COLUMNS))
        per_fixture = combined.groupBy(*FIXTURE_KEY, "period", "bucket")
        return per_fixture.agg(*(earliest[name].alias(name) for name in value_columns))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        results = (
            extract_played_cards(batch_df, calendar)
            .withColumn("match_date", read_day("match_date"))
            .withColumnRenamed("fetched_at", "first_seen_at")
            .where(col("match_date").isNotNull())
            .select(
                *FIXTURE_KEY,
                *value_columns,
                "card_no",
                *run.partition("match_date", *TEAM_COLUMNS),
            )
        )
        table.merge(results, keep_earliest, batch_id)

    return run.for_each_batch(pages, FIRST_SIGHTINGS, merge_batch)


def read_first_sightings(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Read the table written by :func:`start_first_sightings`."""
    return run.read_table(spark, FIRST_SIGHTINGS, _SIGHTINGS_SCHEMA)


def _to_score_updates(
    messages: DataFrame, run: StreamRun, bucket_by: Sequence[str]
) -> DataFrame:
    """Map each valid, keyed message to a latest-scores row representing that message alone."""
    return get_keyed_results(messages).select(
        *FIXTURE_KEY,
        *SCORE_COLUMNS,
        "message_id",
        col("received_at").alias("updated_at"),
        col("received_at").alias("first_seen_at"),
        lit(1).cast("bigint").alias("n_messages"),
        *run.partition("match_date", *bucket_by),
    )


def _keep_latest(stored: DataFrame, new: DataFrame) -> DataFrame:
    value_columns = ("updated_at", "message_id", *SCORE_COLUMNS)
    latest = F.max(struct(*value_columns))
    return (
        stored.unionByName(new)
        .groupBy(*FIXTURE_KEY, "period", "bucket")
        .agg(
            *(latest[name].alias(name) for name in value_columns),
            F.min("first_seen_at").alias("first_seen_at"),
            *sum_columns("n_messages"),
        )
    )
