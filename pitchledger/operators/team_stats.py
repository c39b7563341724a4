"""Per-team and head-to-head statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    least,
    max_by,
    median,
    struct,
    when,
    year,
)

from pitchledger.functions.periods import season_year
from pitchledger.operators.matches import explode_appearances, explode_team_mentions
from pitchledger.schema import TEAM_COLUMNS, SIDES

# A gap between two matches counts as short if it is below this many days.
MIN_REST_DAYS = 3


def compute_yearly_goal_totals(matches: DataFrame) -> DataFrame:
    """Aggregate each team's matches and goals by venue, and its clean sheets, per calendar year."""

    def is_side(side: str) -> Column:
        return col("side") == side

    return (
        explode_appearances(matches)
        .groupBy("team", year("match_date").alias("match_year"))
        .agg(
            *(count_if(is_side(side)).alias(f"{side}_played") for side in SIDES),
            *(
                F.sum(when(is_side(side), col(goals_col)).otherwise(0)).alias(
                    f"{side}_{goals_col}"
                )
                for side in SIDES
                for goals_col in ("scored", "conceded")
            ),
            F.sum("scored").alias("total_goals"),
            count_if(col("conceded") == 0).alias("clean_sheets"),
        )
    )


def compute_head_to_head_records(matches: DataFrame) -> DataFrame:
    """Compute the record for each pair of opponents; ``team_a`` is the name that sorts first."""
    a_is_home = col("home_team") < col("away_team")
    home_goals = col("home_goals")
    away_goals = col("away_goals")
    a_goals = when(a_is_home, home_goals).otherwise(away_goals)
    b_goals = when(a_is_home, away_goals).otherwise(home_goals)
    last_margin = max_by(a_goals - b_goals, struct("match_date", "line_id"))
    last_winner = when(last_margin > 0, col("team_a")).when(
        last_margin < 0, col("team_b")
    )
    return (
        matches.withColumns(
            {"team_a": least(*TEAM_COLUMNS), "team_b": greatest(*TEAM_COLUMNS)}
        )
        .groupBy("team_a", "team_b")
        .agg(
            count("*").alias("meetings"),
            count_if(a_goals > b_goals).alias("a_wins"),
            count_if(a_goals == b_goals).alias("draws"),
            count_if(a_goals < b_goals).alias("b_wins"),
            F.sum(a_goals).alias("a_goals"),
            F.sum(b_goals).alias("b_goals"),
            F.max("match_date").alias("last_date"),
            last_winner.alias("last_winner"),
        )
    )


def compute_rest_days(
    matches: DataFrame, min_rest_days: int = MIN_REST_DAYS
) -> DataFrame:
    """Summarize gaps between match days and count double-booked days, per team and season.

    Matches are pre-aggregated by day, so no window or median processes more than 366 rows.
    """
    daily_counts = explode_team_mentions(matches).groupBy("team", "match_date").count()
    team_window = Window.partitionBy("team", "season_year").orderBy("match_date")
    gap_days = datediff("match_date", lag("match_date").over(team_window))
    return (
        daily_counts.withColumn("season_year", season_year())
        .withColumn("gap", gap_days)
        .groupBy("team", "season_year")
        .agg(
            F.sum("count").alias("played"),
            count_if(col("count") > 1).alias("double_booked_days"),
            count_if(col("gap") < min_rest_days).alias("short_gaps"),
            F.min("gap").alias("min_gap"),
            median("gap").alias("median_gap"),
        )
    )
