"""Final and monthly league standings."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    rank,
    trunc,
)

from pitchledger.functions import ColumnOrName
from pitchledger.functions.outcomes import points
from pitchledger.functions.periods import season_year
from pitchledger.operators.matches import explode_appearances
from pitchledger.operators.skew import (
    Lookup,
    broadcast_if_small,
    apply_by_group_size,
    with_rank,
)
from pitchledger.schema import LEAGUE_SEASON_KEY, TEAM_COLUMNS, SCORE_COLUMNS, SIDES
from pitchledger.sources.storage import materialize, materialize_with_metrics

TIE_BREAKERS = ("points", "goal_difference", "goals_for")

# Task size for monthly standings, where one match can fan out to two teams in twelve months each.
MATCHES_PER_TASK = 100_000

_CUMULATIVE_COLUMNS = ("played", *TIE_BREAKERS)
_MONTHLY_STANDINGS_KEY = (*LEAGUE_SEASON_KEY, "month_start")


def compute_team_records(
    matches: DataFrame, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Aggregate each team's matches, outcomes, goals and points, home and away, per ``by`` group."""
    margin = col("scored") - col("conceded")
    return (
        explode_appearances(matches)
        .groupBy(*by, "team")
        .agg(
            count("*").alias("played"),
            count_if(margin > 0).alias("won"),
            count_if(margin == 0).alias("drawn"),
            count_if(margin < 0).alias("lost"),
            F.sum("scored").alias("goals_for"),
            F.sum("conceded").alias("goals_against"),
            F.sum(margin).alias("goal_difference"),
            F.sum(points()).alias("points"),
        )
    )


def compute_league_standings(matches: DataFrame) -> DataFrame:
    """Compute standings per competition and season. Teams equal on all tie-breakers share a rank."""
    records = compute_team_records(
        matches.withColumn("season_year", season_year()), LEAGUE_SEASON_KEY
    )
    # Materialize so that checking group sizes before ranking does not run the aggregation twice.
    return with_rank(materialize(records), LEAGUE_SEASON_KEY, TIE_BREAKERS, stored=True)


def compute_head_to_head_standings(matches: DataFrame) -> DataFrame:
    """Compute standings like :func:`compute_league_standings`, with head-to-head tie-breakers.

    As in many leagues, teams tied on points are ranked by points and goal difference in the matches
    between them (``tie_points`` and ``tie_goal_difference``), and only then by their overall goals.
    """
    team_key = [*LEAGUE_SEASON_KEY, "team"]
    season_matches = matches.select(
        "competition_id",
        season_year().alias("season_year"),
        *TEAM_COLUMNS,
        *SCORE_COLUMNS,
    )
    # Co-locate each league season's matches so partial aggregation reduces them before the shuffle.
    season_matches = materialize(
        season_matches.orderBy(*LEAGUE_SEASON_KEY, *TEAM_COLUMNS)
    )
    records_lookup = Lookup.of(
        compute_team_records(season_matches, LEAGUE_SEASON_KEY).select(
            *team_key, "played", *TIE_BREAKERS
        )
    )
    records = records_lookup.table
    for side in SIDES:
        join_key = [*LEAGUE_SEASON_KEY, f"{side}_team"]
        points_lookup = records_lookup.view(
            lambda rows: rows.select(*team_key, "points").toDF(
                *join_key, f"{side}_points"
            )
        )
        match_counts = records.select(*team_key, "played").toDF(*join_key, "count")
        season_matches = points_lookup.join_onto(
            season_matches, join_key, counts=match_counts
        )
    head_to_head = compute_team_records(
        season_matches.where("home_points = away_points"), LEAGUE_SEASON_KEY
    )

    tie_cols = {f"tie_{name}": col(name) for name in ("points", "goal_difference")}
    rank_cols = ["points", *tie_cols, "goal_difference", "goals_for"]
    tables = records.join(
        head_to_head.withColumns(tie_cols).select(*team_key, *tie_cols),
        team_key,
        "left",
    )
    tables = tables.fillna(0, list(tie_cols)).select(*team_key, "played", *rank_cols)
    return with_rank(tables, LEAGUE_SEASON_KEY, rank_cols)


def compute_monthly_standings(matches: DataFrame) -> DataFrame:
    """Compute month-end standings and places gained for each month a competition had matches.

    A team is listed from its first match of the season onward, including months it did not play.
    """
    period_cols = {"season_year": season_year(), "month": trunc("match_date", "month")}
    season_matches, metrics = materialize_with_metrics(
        matches.withColumns(period_cols).select(
            *LEAGUE_SEASON_KEY, "month", *TEAM_COLUMNS, *SCORE_COLUMNS
        ),
        matches=count("*"),
    )
    # Size partitions explicitly: Spark would use shuffle bytes, which ignore the later fan-out.
    parallelism = matches.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(metrics["matches"] / MATCHES_PER_TASK), parallelism)

    def process_small_groups(small_groups: DataFrame) -> DataFrame:
        records = _monthly_records(
            small_groups.repartition(num_partitions, *LEAGUE_SEASON_KEY)
        )
        calendar = collect_set("month").over(Window.partitionBy(*LEAGUE_SEASON_KEY))
        running_totals = _forward_fill_months(
            _to_date(records).withColumn("calendar", calendar)
        )
        rank_window = Window.partitionBy(*_MONTHLY_STANDINGS_KEY).orderBy(
            *map(desc, TIE_BREAKERS)
        )
        return _with_places_gained(
            running_totals.withColumn("place", rank().over(rank_window))
        )

    def process_large_groups(large_groups: DataFrame) -> DataFrame:
        records = materialize(_monthly_records(large_groups))
        months = (
            records.select(*LEAGUE_SEASON_KEY, "month")
            .distinct()
            .groupBy(*LEAGUE_SEASON_KEY)
        )
        calendars = broadcast_if_small(
            months.agg(collect_list("month").alias("calendar"))
        )
        running_totals = _forward_fill_months(
            _to_date(records).join(calendars, list(LEAGUE_SEASON_KEY))
        )
        return _with_places_gained(
            with_rank(running_totals, _MONTHLY_STANDINGS_KEY, TIE_BREAKERS)
        )

    return apply_by_group_size(
        season_matches,
        LEAGUE_SEASON_KEY,
        process_small_groups,
        process_large_groups,
        MATCHES_PER_TASK,
        stored=True,
    )


def _monthly_records(matches: DataFrame) -> DataFrame:
    month_key = [*LEAGUE_SEASON_KEY, "month"]
    return compute_team_records(matches, month_key).select(
        *month_key, "team", *_CUMULATIVE_COLUMNS
    )


def _to_date(records: DataFrame) -> DataFrame:
    """Compute each team's running totals, valid from one active month ``until`` the next."""
    team_window = Window.partitionBy(*LEAGUE_SEASON_KEY, "team").orderBy("month")
    running_totals = {
        name: F.sum(name).over(team_window) for name in _CUMULATIVE_COLUMNS
    }
    return records.withColumns(
        {**running_totals, "until": lead("month").over(team_window)}
    )


def _forward_fill_months(totals: DataFrame) -> DataFrame:
    """Forward-fill totals to each month of the season's ``calendar`` in which they are valid."""
    month_start = col("month_start")
    valid_until = col("until")
    return (
        totals.withColumn("month_start", explode("calendar"))
        .where(
            (month_start >= col("month"))
            & (valid_until.isNull() | (month_start < valid_until))
        )
        .select(*_MONTHLY_STANDINGS_KEY, "team", *_CUMULATIVE_COLUMNS)
    )


def _with_places_gained(tables: DataFrame) -> DataFrame:
    team_window = Window.partitionBy(*LEAGUE_SEASON_KEY, "team").orderBy("month_start")
    places_gained = lag("place").over(team_window) - col("place")
    return tables.withColumn("places_gained", places_gained).drop("goals_for")
