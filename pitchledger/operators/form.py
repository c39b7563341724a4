"""Point-in-time team form features, using only earlier dates to avoid target leakage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    lag,
    last,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from pitchledger.functions.outcomes import points, score_label
from pitchledger.operators.matches import explode_appearances
from pitchledger.operators.skew import join_lookup, apply_by_group_size, top_n_per_group
from pitchledger.schema import TEAM_COLUMNS, SCORE_COLUMNS, SIDES
from pitchledger.sources.storage import materialize

_MATCH_COLUMNS = ("line_id", "match_date", "label")


def compute_recent_form(matches: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute four form features per side from its previous ``window_size`` matches.

    Returns one row per match with ``line_id``, ``label``, ``<side>_recent`` (matches in the
    window), ``<side>_points``, ``<side>_goal_difference`` and ``<side>_rest_days``.
    """
    measures = {"points": points(), "goal_difference": col("scored") - col("conceded")}

    def build_feature_columns(side: str) -> list[Column]:
        features = {"recent": col(f"{side}_played")}
        features |= {name: col(f"{side}_{name}_{window_size}") for name in measures}
        features["rest_days"] = col(f"{side}_rest_days")
        return [
            value.cast("int").alias(f"{side}_{name}")
            for name, value in features.items()
        ]

    return compute_rolling_sums(matches, measures, [window_size]).select(
        "line_id",
        "label",
        *build_feature_columns("home"),
        *build_feature_columns("away"),
    )


def compute_rolling_sums(
    matches: DataFrame, measures: Mapping[str, Column], window_sizes: Sequence[int]
) -> DataFrame:
    """Sum integer ``measures`` of ``scored`` and ``conceded`` over each side's previous matches.

    Returns one row per match, with its ``line_id``, date and ``label``. ``<side>_<measure>_<n>``
    covers the team's last ``n`` matches on strictly earlier dates, for each ``n`` in
    ``window_sizes``. ``<side>_played`` counts the matches in the largest window, and
    ``<side>_rest_days`` is the number of days since the most recent one.
    """
    team_window = Window.partitionBy("team").orderBy("match_date", "line_id")
    # Use differences of running totals, since Spark recomputes a sliding frame for every row.
    preceding_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        name: zeroifnull(F.sum(name).over(preceding_window)) for name in measures
    }
    running_totals["played"] = count("*").over(preceding_window)
    features = {
        f"{name}_{window_size}": col(name) - lag(name, window_size, 0).over(team_window)
        for name in measures
        for window_size in window_sizes
    }
    features["played"] = least("played", lit(max(window_sizes)))
    features["rest_days"] = datediff("match_date", lag("match_date").over(team_window))
    # Only a team's first match of the day excludes same-day results; later ones reuse its features.
    is_first_of_day = ~col("rest_days").eqNullSafe(0)

    def compute_small_groups(appearances: DataFrame) -> DataFrame:
        running_window = team_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        start_of_day_form = last(when(is_first_of_day, struct(*features)), True).over(
            running_window
        )
        enriched = (
            appearances.withColumns(running_totals)
            .withColumns(features)
            .withColumn("form", start_of_day_form)
        )
        return enriched.select(*_MATCH_COLUMNS, "side", "form.*")

    def compute_large_groups(appearances: DataFrame) -> DataFrame:
        # Only a day's last few matches can fall in a lookback window, so the number of dates bounds
        # the partition size even for a skewed key, such as a name shared by thousands of teams.
        latest_per_day = top_n_per_group(
            appearances, ["team", "match_date"], [desc("line_id")], max(window_sizes)
        )
        daily_features = (
            latest_per_day.withColumns(running_totals)
            .withColumns(features)
            .where(is_first_of_day)
        )
        join_keys = ["team", "match_date"]
        enriched = join_lookup(
            appearances, daily_features.select(*join_keys, *features), join_keys
        )
        return enriched.select(*_MATCH_COLUMNS, "side", *features)

    # Materialize so that measuring group sizes does not repeat every upstream shuffle.
    matches = materialize(
        matches.select("line_id", "match_date", *SCORE_COLUMNS, *TEAM_COLUMNS)
    )
    appearances = explode_appearances(
        matches.withColumn("label", score_label())
    ).select(
        *_MATCH_COLUMNS,
        "side",
        "team",
        *(value.alias(name) for name, value in measures.items()),
    )
    pivot_columns = (
        F.max(when(col("side") == side, col(name))).alias(f"{side}_{name}")
        for side in SIDES
        for name in features
    )
    team_features = apply_by_group_size(
        appearances, ["team"], compute_small_groups, compute_large_groups, stored=True
    )
    return team_features.groupBy(*_MATCH_COLUMNS).agg(*pivot_columns)
