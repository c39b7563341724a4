"""Validation rules for match results, applied to files, exports and messages."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from pitchledger.functions import ColumnOrName, as_column
from pitchledger.functions.parsing import is_full_match

MAX_SCORE = 99


def is_team_name(text: ColumnOrName) -> Column:
    """Return false for null, blank or all-digit text (a missing value or a misplaced score)."""
    text = as_column(text)
    # Fast path: strings >= "A" cannot start with a space or digit, so most names skip the regex.
    return text.isNotNull() & ((text >= "A") | ~is_full_match(text, " *+[0-9]*+ *+"))


def rejection_reason(
    match_date: ColumnOrName = "match_date",
    home_goals: ColumnOrName = "home_goals",
    away_goals: ColumnOrName = "away_goals",
) -> Column:
    """Return the first validation rule that a row fails, or null if the row is valid.

    The date and goals columns must already be parsed.
    """
    home = as_column(home_goals)
    away = as_column(away_goals)
    return (
        when(as_column(match_date).isNull(), "bad_date")
        .when(~(is_team_name("home_team") & is_team_name("away_team")), "bad_team")
        .when(col("home_team") == col("away_team"), "same_team")
        .when(home.isNull() | away.isNull(), "bad_score")
        .when(~(home.between(0, MAX_SCORE) & away.between(0, MAX_SCORE)), "score_range")
    )
