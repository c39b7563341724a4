"""Project final league points as current points plus expected points from remaining fixtures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when, zeroifnull

from pitchledger.functions.outcomes import DRAW_POINTS, WIN_POINTS
from pitchledger.functions.periods import season_year
from pitchledger.models.forest import OutcomeForest
from pitchledger.operators.leagues import MIN_MEMBER_MATCHES, find_unplayed_pairings
from pitchledger.operators.matches import explode_team_mentions
from pitchledger.operators.standings import compute_team_records
from pitchledger.sources.storage import materialize

_TEAM_KEY = ("competition_id", "team")


def recency_weight(season: int, decay_factor: float = 0.6) -> Column:
    """Return a training weight: 1 from ``season`` on, decaying exponentially per earlier season."""
    age = greatest(season - season_year(), lit(0))
    return F.pow(lit(decay_factor), age)


def project_points(
    matches: DataFrame, model: OutcomeForest, min_matches: int = MIN_MEMBER_MATCHES
) -> DataFrame:
    """Project the final points of each member from one season's league matches.

    Assumes a double round-robin; ``remaining`` counts each team's unplayed fixtures.
    """
    matches = materialize(matches)
    members = compute_team_records(matches, ["competition_id"]).where(
        col("played") >= min_matches
    )
    p_win = when(col("side") == "home", col("p_home")).otherwise(col("p_away"))
    expected_points = WIN_POINTS * p_win + DRAW_POINTS * col("p_draw")
    remaining_totals = (
        explode_team_mentions(
            model.predict(find_unplayed_pairings(matches, min_matches))
        )
        .groupBy(*_TEAM_KEY)
        .agg(count("*").alias("remaining"), F.sum(expected_points).alias("to_come"))
    )
    return members.join(remaining_totals, list(_TEAM_KEY), "left").select(
        *_TEAM_KEY,
        "played",
        "points",
        zeroifnull("remaining").alias("remaining"),
        (col("points") + zeroifnull("to_come")).alias("projected_points"),
    )
