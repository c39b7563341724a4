"""Aggregate statistics and top-N rankings per competition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    desc,
    format_string,
    greatest,
    grouping_id,
    least,
    rank,
    when,
    year,
)

from pitchledger.functions.outcomes import OUTCOME_COUNTS, outcome_counts, score_label
from pitchledger.functions.periods import season_year
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.skew import top_n_per_group
from pitchledger.schema import LEAGUE_SEASON_KEY, TEAM_COLUMNS, SCORE_COLUMNS
from pitchledger.sources.storage import materialize


def get_latest_results(matches: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each competition's latest ``top_n`` results, with its total match count."""
    matches = materialize(matches)
    match_counts = matches.groupBy("competition_id").agg(
        count("*").alias("competition_matches")
    )
    latest_matches = top_n_per_group(
        matches, ["competition_id"], [desc("match_date"), *TEAM_COLUMNS], top_n
    )
    score = format_string("%d-%d", *SCORE_COLUMNS).alias("score")
    return latest_matches.select(
        "competition_id", "place", "match_date", *TEAM_COLUMNS, score
    ).join(match_counts, "competition_id")


def get_biggest_wins(matches: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` wins by margin for each competition and season.

    Ties are broken by most goals, then by earliest match.
    """
    won_at_home = col("home_goals") > col("away_goals")
    home = col("home_team")
    away = col("away_team")
    wins = matches.where(col("home_goals") != col("away_goals")).select(
        "competition_id",
        season_year().alias("season_year"),
        "line_id",
        "match_date",
        when(won_at_home, home).otherwise(away).alias("winner"),
        when(won_at_home, away).otherwise(home).alias("loser"),
        greatest(*SCORE_COLUMNS).alias("winner_goals"),
        least(*SCORE_COLUMNS).alias("loser_goals"),
        (greatest(*SCORE_COLUMNS) - least(*SCORE_COLUMNS)).alias("margin"),
        won_at_home.alias("won_at_home"),
    )
    order = [desc("margin"), desc("winner_goals"), "match_date", "line_id"]
    detail_columns = [name for name in wins.columns if name not in LEAGUE_SEASON_KEY]
    return top_n_per_group(wins, LEAGUE_SEASON_KEY, order, top_n).select(
        *LEAGUE_SEASON_KEY, "place", *detail_columns
    )


def outcomes_by_district(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Roll up outcomes, goals and home advantage by district, competition and year.

    ``depth`` is the number of grouping columns and distinguishes a subtotal from a null district.
    """
    home = col("home_goals")
    away = col("away_goals")
    yearly_totals = matches.groupBy(
        "competition_id", year("match_date").alias("match_year")
    ).agg(
        count("*").alias("played"),
        *outcome_counts(score_label()),
        F.sum(home + away).alias("goals"),
        F.sum(home - away).alias("margin"),
    )
    levels = ("district", "competition_id", "match_year")
    measures = ("played", *OUTCOME_COUNTS, "goals")
    depth = len(levels) - bit_count(grouping_id())
    return (
        yearly_totals.join(
            competitions.select("competition_id", "district"), "competition_id", "left"
        )
        .rollup(*(col(level) for level in levels))
        .agg(depth.alias("depth"), *sum_columns(*measures, "margin"))
        .select(
            "depth",
            *levels,
            *measures,
            (col("goals") / col("played")).alias("goals_per_match"),
            (col("margin") / col("played")).alias("home_advantage"),
        )
    )


def scoreline_shares(matches: DataFrame) -> DataFrame:
    """Return each scoreline's observed share and its expected share if scores were independent.

    The windows run over aggregated scorelines: at most 10,000 per competition for valid scores.
    """
    scorelines = matches.groupBy("competition_id", *SCORE_COLUMNS).agg(
        count("*").alias("played")
    )

    def count_matches(*partition_columns: str) -> Column:
        return F.sum("played").over(
            Window.partitionBy("competition_id", *partition_columns)
        )

    home_share, away_share = (
        count_matches(name) / count_matches() for name in SCORE_COLUMNS
    )
    frequency_window = Window.partitionBy("competition_id").orderBy(desc("played"))
    return scorelines.withColumns(
        {
            "share": col("played") / count_matches(),
            "independent_share": home_share * away_share,
            "place": rank().over(frequency_window),
        }
    )
