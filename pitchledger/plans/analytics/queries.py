"""Analytics queries for standings, team statistics, ratings and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.operators import (
    competition_stats,
    elo,
    estimates,
    leagues,
    ratings,
    standings,
    streaks,
    team_stats,
)
from pitchledger.operators.cleaning import filter_valid_rows
from pitchledger.operators.messages import get_dated_messages
from pitchledger.plans.inputs import read_history_matches, read_season_matches
from pitchledger.sources.files import write_parquet
from pitchledger.sources.storage import new_workspace
from pitchledger.sources.tables import read_table
from pitchledger.streaming.totals import compute_window_totals


def league_standings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the final standings for each competition and season."""
    return standings.compute_league_standings(read_history_matches(spark, tables))


def head_to_head_standings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the final standings, breaking ties on points by head-to-head results."""
    return standings.compute_head_to_head_standings(read_history_matches(spark, tables))


def standings_progression(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each team's points and league position by month."""
    return standings.compute_monthly_standings(read_history_matches(spark, tables))


def latest_results(spark: SparkSession, tables: str) -> DataFrame:
    """Return each competition's five latest results in the current season."""
    return competition_stats.get_latest_results(read_season_matches(spark, tables))


def biggest_wins(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three wins by goal margin for each competition and season."""
    return competition_stats.get_biggest_wins(read_history_matches(spark, tables))


def outcome_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up outcomes, goals and home advantage by district, competition and year."""
    competitions = read_table(spark, tables, "competitions")
    return competition_stats.outcomes_by_district(
        read_history_matches(spark, tables), competitions
    )


def scoreline_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each competition's scoreline frequencies with those expected under independence."""
    return competition_stats.scoreline_shares(read_history_matches(spark, tables))


def team_goal_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum each team's home and away goals per year."""
    return team_stats.compute_yearly_goal_totals(read_history_matches(spark, tables))


def window_goal_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum home goals per team and ten-minute window from the message archive in batch mode."""
    totals = compute_window_totals(read_table(spark, tables, "match_messages"))
    return totals.select("window_start", "window_end", "team", "total_goals")


def head_to_head(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the head-to-head record for each pair of teams that have played each other."""
    return team_stats.compute_head_to_head_records(read_history_matches(spark, tables))


def schedule_congestion(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each team's rest days between matches and report double-booked dates."""
    return team_stats.compute_rest_days(read_history_matches(spark, tables))


def team_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Find each team's longest winning, unbeaten and losing streaks."""
    return streaks.find_longest_streaks(read_history_matches(spark, tables))


def team_movements(spark: SparkSession, tables: str) -> DataFrame:
    """Identify promoted, relegated, new and departed teams between seasons."""
    competitions = read_table(spark, tables, "competitions")
    return leagues.compute_tier_movements(
        read_history_matches(spark, tables), competitions
    )


def elo_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute team Elo ratings per competition, updating them after each match."""
    return elo.compute_elo_ratings(read_history_matches(spark, tables))


def schedule_adjusted_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Rate teams per season by goal difference, adjusted for strength of schedule."""
    return ratings.compute_schedule_adjusted_ratings(
        read_history_matches(spark, tables)
    )


def win_graph_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all teams by PageRank on the win graph."""
    return ratings.compute_win_pagerank(read_history_matches(spark, tables))


def team_pools(spark: SparkSession, tables: str) -> DataFrame:
    """Find the match graph's connected components; ratings are not comparable across them."""
    return ratings.find_team_pools(read_history_matches(spark, tables))


def approx_distinct_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate yearly and cumulative distinct teams and pairings from stored yearly sketches."""
    sketches = estimates.build_yearly_sketches(
        filter_valid_rows(read_table(spark, tables, "match_history"))
    )
    return estimates.estimate_distinct_counts(
        write_parquet(sketches, new_workspace(spark, "sketches"))
    )


def approx_feed_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate feed delay quantiles per competition to help choose a watermark."""
    return estimates.estimate_delay_quantiles(
        get_dated_messages(read_table(spark, tables, "match_messages"))
    )


def approx_popular_teams(spark: SparkSession, tables: str) -> DataFrame:
    """Find the most frequently requested teams, whose predictions are worth precomputing."""
    return estimates.find_frequent_teams(
        read_table(spark, tables, "prediction_requests")
    )


def home_advantage_interval(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each competition's home advantage."""
    return estimates.bootstrap_home_advantage(read_history_matches(spark, tables))
