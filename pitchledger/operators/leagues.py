"""League membership, unplayed pairings and team movements between tiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pitchledger.functions.periods import season_year
from pitchledger.operators.matches import filter_to_leagues, explode_team_mentions
from pitchledger.operators.skew import join_lookup, broadcast_if_small
from pitchledger.schema import LEAGUE_SEASON_KEY, TEAM_COLUMNS
from pitchledger.sources.storage import materialize, materialize_with_metrics

# A name with fewer matches in a league season is treated as a misspelling or a non-member.
MIN_MEMBER_MATCHES = 5


def find_unplayed_league_pairings(
    matches: DataFrame,
    competitions: DataFrame,
    min_matches: int = MIN_MEMBER_MATCHES,
    roster_size: int = 256,
) -> DataFrame:
    """Run :func:`find_unplayed_pairings` on league competitions only."""
    return find_unplayed_pairings(
        materialize(filter_to_leagues(matches, competitions)), min_matches, roster_size
    )


def find_unplayed_pairings(
    matches: DataFrame, min_matches: int = MIN_MEMBER_MATCHES, roster_size: int = 256
) -> DataFrame:
    """Return the home/away pairs of members that have no result, per league and season.

    To avoid a full cross join, members are hashed into buckets of about ``roster_size`` teams, and
    the opponents each home team has already hosted are subtracted from each bucket. Only the
    missing pairings become rows, and a league of any size is distributed across many tasks.
    """
    played_pairings = matches.select(
        "competition_id", season_year().alias("season_year"), *TEAM_COLUMNS
    )
    match_counts = (
        explode_team_mentions(played_pairings)
        .groupBy(*LEAGUE_SEASON_KEY, "team")
        .count()
    )
    members = materialize(match_counts.where(col("count") >= min_matches))
    bucket_counts = members.groupBy(*LEAGUE_SEASON_KEY).agg(
        ceil(count("*") / roster_size).alias("rosters")
    )
    members = members.join(broadcast_if_small(bucket_counts), list(LEAGUE_SEASON_KEY))
    members = members.withColumn("roster", pmod(xxhash64("team"), col("rosters")))

    bucket_key = [*LEAGUE_SEASON_KEY, "roster"]
    buckets = members.groupBy(*bucket_key).agg(collect_list("team").alias("names"))
    away_members = broadcast_if_small(
        members.select(*bucket_key, col("team").alias("away_team"))
    )
    hosted_opponents = (
        played_pairings.join(away_members, [*LEAGUE_SEASON_KEY, "away_team"])
        .groupBy(*bucket_key, "home_team")
        .agg(collect_set("away_team").alias("guests"))
    )
    home_team_buckets = members.select(
        *LEAGUE_SEASON_KEY,
        col("team").alias("home_team"),
        explode(sequence(lit(0), col("rosters") - 1)).alias("roster"),
    )
    excluded_teams = array_append(coalesce("guests", array()), col("home_team"))
    return (
        join_lookup(
            home_team_buckets.join(
                hosted_opponents, [*bucket_key, "home_team"], "left"
            ),
            buckets,
            bucket_key,
            "inner",
        )
        .withColumn("away_team", explode(array_except("names", excluded_teams)))
        .select(*LEAGUE_SEASON_KEY, *TEAM_COLUMNS)
    )


def compute_tier_movements(
    matches: DataFrame, competitions: DataFrame, min_matches: int = MIN_MEMBER_MATCHES
) -> DataFrame:
    """Return each team's tier changes between consecutive seasons, including entries and exits.

    A team's tier is that of the league in which it played most, with ties going to the higher
    league. The first season is excluded because it has no baseline, and the season after the last
    because it has not been played.
    """
    tiered_leagues = competitions.where(
        (col("kind") == "league") & col("tier").isNotNull()
    )
    match_counts, season_range = materialize_with_metrics(
        explode_team_mentions(matches)
        .groupBy("competition_id", season_year().alias("season_year"), "team")
        .count()
        .join(tiered_leagues.select("competition_id", "tier"), "competition_id"),
        first=F.min("season_year"),
        last=F.max("season_year"),
    )
    current_tiers = (
        match_counts.where(col("count") >= min_matches)
        .groupBy("team", "season_year")
        .agg(min_by("tier", struct(-col("count"), "tier")).alias("new_tier"))
    )
    previous_tiers = current_tiers.select(
        "team",
        (col("season_year") + 1).alias("season_year"),
        col("new_tier").alias("old_tier"),
    )
    old_tier = col("old_tier")
    new_tier = col("new_tier")
    season = col("season_year")
    movement = (
        when(old_tier.isNull(), "entered")
        .when(new_tier.isNull(), "left")
        .when(new_tier < old_tier, "promoted")
        .otherwise("relegated")
    )
    return (
        previous_tiers.join(current_tiers, ["team", "season_year"], "full")
        .where(
            (season > season_range["first"])
            & (season <= season_range["last"])
            & ~old_tier.eqNullSafe(new_tier)
        )
        .withColumn("movement", movement)
    )
