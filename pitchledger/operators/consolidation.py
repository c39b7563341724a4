"""Consolidate each match into one canonical record by voting across sources."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    col,
    inline,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from pitchledger.operators.spellings import NORMALIZED_FIXTURE_KEY, with_name_keys
from pitchledger.schema import FIXTURE_KEY, TEAM_COLUMNS, SCORE_COLUMNS

_REPORT_COLUMNS = (*TEAM_COLUMNS, *SCORE_COLUMNS)


def collect_votes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Collect each source's latest report into a ``votes`` array per normalized fixture key.

    ``sources`` must be ordered from most to least trusted. Their rows must be valid results with a
    ``recency`` column, a numeric array that sorts highest for the latest report.
    """
    reports = (
        df.select(*FIXTURE_KEY, *SCORE_COLUMNS, "recency", lit(rank).alias("rank"))
        for rank, df in enumerate(sources.values())
    )

    def build_vote(rank: int, source: str) -> Column:
        recency = when(col("rank") == rank, col("recency"))
        latest_report = max_by(struct(*_REPORT_COLUMNS), recency)
        source_fields = lit(-rank).alias("trust"), lit(source).alias("source")
        report_fields = (latest_report[name].alias(name) for name in _REPORT_COLUMNS)
        return when(latest_report.isNotNull(), struct(*source_fields, *report_fields))

    # Collect all sources' votes in a single aggregation so each report is shuffled only once.
    votes = array_compact(
        array(*(build_vote(*ranked_source) for ranked_source in enumerate(sources)))
    )
    keyed_reports = with_name_keys(reduce(DataFrame.union, reports))
    return keyed_reports.groupBy(*NORMALIZED_FIXTURE_KEY).agg(votes.alias("votes"))


def resolve_scores_by_vote(match_votes: DataFrame) -> DataFrame:
    """Select the most trusted report of the score with the most votes; source trust breaks ties."""

    def with_support(vote: Column) -> Column:
        matching_votes = F.filter(
            "votes",
            lambda other: (other.home_goals == vote.home_goals)
            & (other.away_goals == vote.away_goals),
        )
        return struct(size(matching_votes).alias("support"), vote.alias("vote"))

    return match_votes.withColumn(
        "winner", array_max(transform("votes", with_support))
    ).select(
        "competition_id",
        "match_date",
        *(f"winner.vote.{name}" for name in (*TEAM_COLUMNS, *SCORE_COLUMNS, "source")),
        size("votes").alias("n_sources"),
        col("winner.support").alias("n_agreeing"),
    )


def get_disputed_votes(match_votes: DataFrame) -> DataFrame:
    """Return one row per vote for matches whose sources disagree on the score."""
    scores = transform("votes", lambda vote: struct(vote.home_goals, vote.away_goals))
    disputed_matches = match_votes.where(size(array_distinct(scores)) > 1)
    return disputed_matches.select(*NORMALIZED_FIXTURE_KEY, inline("votes")).drop(
        "trust"
    )
