"""Baseline predictors for model comparison, and data drift metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    zeroifnull,
)

from pitchledger.functions.outcomes import (
    DRAW,
    HOME_WIN,
    OUTCOME_COUNTS,
    most_likely_label,
    outcome_counts,
    score_label,
)
from pitchledger.models.encoding import join_side_lookup
from pitchledger.operators.matches import explode_team_mentions
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.skew import Lookup, join_lookup
from pitchledger.schema import TEAM_COLUMNS
from pitchledger.sources.storage import materialize


def evaluate_baselines(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute the accuracy of four heuristic baselines on ``test_df``.

    The baselines are: always a home win, always a draw, the home team's most frequent home outcome,
    and the outcome of the last meeting at that venue. The last two default to a home win.
    """
    last_meeting = max_by(score_label(), struct("match_date", "line_id")).alias(
        "last_meeting"
    )
    pair_stats = materialize(
        train_df.groupBy(*TEAM_COLUMNS).agg(
            *outcome_counts(score_label()), last_meeting
        )
    )
    home_modes = pair_stats.groupBy("home_team").agg(
        most_likely_label(*map(F.sum, OUTCOME_COUNTS)).alias("home_team_mode")
    )
    baselines = {
        "always_home": lit(HOME_WIN),
        "always_draw": lit(DRAW),
        "home_team_mode": col("home_team_mode"),
        "last_meeting": col("last_meeting"),
    }

    def build_metrics(name: str, prediction: Column) -> Column:
        correct = count_if(coalesce(prediction, lit(HOME_WIN)) == score_label())
        return struct(
            lit(name).alias("baseline"),
            count("*").alias("tested"),
            correct.alias("correct"),
            count_if(prediction.isNull()).alias("defaulted"),
            try_divide(correct, count("*")).alias("accuracy"),
        )

    return (
        test_df.join(
            pair_stats.select(*TEAM_COLUMNS, "last_meeting"), list(TEAM_COLUMNS), "left"
        )
        .transform(join_lookup, home_modes, "home_team")
        .agg(
            array(
                *(
                    build_metrics(name, prediction)
                    for name, prediction in baselines.items()
                )
            ).alias("rules")
        )
        .select(inline("rules"))
    )


def measure_drift(past: DataFrame, current: DataFrame) -> DataFrame:
    """Measure drift in outcomes, goals and teams for each competition in ``current``.

    ``outcome_shift`` is the total variation distance between the periods' outcome distributions.
    ``unseen_share`` is the fraction of current matches with a team not seen on that side before.
    """
    goals = F.sum(col("home_goals") + col("away_goals")).alias("goals")
    aggregations = [count("*").alias("matches"), goals, *outcome_counts(score_label())]
    past_teams = materialize(
        explode_team_mentions(past)
        .groupBy("competition_id", "side", "team")
        .agg(*aggregations)
    )
    past_stats = (
        past_teams.where(col("side") == "home")
        .groupBy("competition_id")
        .agg(struct(*sum_columns("matches", "goals", *OUTCOME_COUNTS)).alias("past"))
    )
    seen_teams = Lookup.of(
        past_teams.select("side", "team", lit(True).alias("seen")).distinct()
    )
    unseen_count = count_if(
        col("home_seen").isNull() | col("away_seen").isNull()
    ).alias("unseen")
    current_stats = (
        join_side_lookup(current, seen_teams, "seen")
        .groupBy("competition_id")
        .agg(struct(*aggregations, unseen_count).alias("current"))
    )

    def per_match(period: str, metric: str) -> Column:
        return col(period)[metric] / col(period)["matches"]

    shift = (
        sum(
            F.abs(per_match("past", n) - per_match("current", n))
            for n in OUTCOME_COUNTS
        )
        / 2
    )
    return current_stats.join(past_stats, "competition_id", "left").select(
        "competition_id",
        zeroifnull("past.matches").alias("past_matches"),
        col("current.matches").alias("current_matches"),
        per_match("past", "goals").alias("past_goals_per_match"),
        per_match("current", "goals").alias("current_goals_per_match"),
        shift.alias("outcome_shift"),
        per_match("current", "unseen").alias("unseen_share"),
    )
