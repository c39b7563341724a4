"""The three match outcomes as stored strings, model labels and display captions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count_if, greatest, lit, when

from pitchledger.functions import ColumnOrName, as_column

# One entry per outcome, indexed by label.
RESULTS = ("home_win", "draw", "away_win")
RESULT_CAPTIONS = ("Home Win", "Draw", "Away Win")
OUTCOME_COUNTS = ("home_wins", "draws", "away_wins")
PROBABILITIES = ("p_home", "p_draw", "p_away")
LABELS = HOME_WIN, DRAW, AWAY_WIN = 0.0, 1.0, 2.0

WIN_POINTS = 3
DRAW_POINTS = 1


def match_result(
    home_goals: ColumnOrName = "home_goals",
    away_goals: ColumnOrName = "away_goals",
    unknown: str | None = None,
) -> Column:
    """Return ``home_win``, ``draw`` or ``away_win``; use ``unknown`` if either score is null."""
    home = as_column(home_goals)
    away = as_column(away_goals)
    return (
        when(home > away, "home_win")
        .when(home == away, "draw")
        .when(home < away, "away_win")
        .otherwise(unknown)
    )


def result_label(result: ColumnOrName = "result") -> Column:
    """Encode a result string as a model label. Any value other than a win maps to a draw."""
    result = as_column(result)
    return (
        when(result == "home_win", HOME_WIN)
        .when(result == "away_win", AWAY_WIN)
        .otherwise(DRAW)
    )


def score_label() -> Column:
    """Derive the model label from the numeric ``home_goals`` and ``away_goals`` columns."""
    return result_label(match_result())


def label_caption(label: ColumnOrName = "prediction") -> Column:
    """Return the display caption for a label, or ``Unknown`` if the label is invalid."""
    label = as_column(label)
    captions = (
        when(label == value, text) for value, text in zip(LABELS, RESULT_CAPTIONS)
    )
    return coalesce(*captions, lit("Unknown"))


def most_likely_label(
    home: ColumnOrName, draw: ColumnOrName, away: ColumnOrName
) -> Column:
    """Return the label with the highest count or probability, breaking ties by lowest label."""
    max_value = greatest(home, draw, away)
    return (
        when(as_column(home) == max_value, HOME_WIN)
        .when(as_column(draw) == max_value, DRAW)
        .when(as_column(away) == max_value, AWAY_WIN)
    )


def outcome_counts(label: ColumnOrName = "label") -> list[Column]:
    """Return aggregate expressions for ``home_wins``, ``draws`` and ``away_wins``."""
    label = as_column(label)
    return [
        count_if(label == value).alias(name)
        for value, name in zip(LABELS, OUTCOME_COUNTS)
    ]


def points(
    scored: ColumnOrName = "scored", conceded: ColumnOrName = "conceded"
) -> Column:
    """Return the league points a team earns from one match."""
    scored = as_column(scored)
    conceded = as_column(conceded)
    return (
        when(scored > conceded, WIN_POINTS)
        .when(scored == conceded, DRAW_POINTS)
        .otherwise(0)
    )
