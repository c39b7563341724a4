"""Clean raw result rows into typed, enriched matches. Every step also supports streaming."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_add, try_subtract, when, year

from pitchledger.functions.outcomes import match_result
from pitchledger.functions.parsing import read_day, read_score
from pitchledger.functions.validity import rejection_reason
from pitchledger.operators.shaping import with_columns_evaluated_once
from pitchledger.schema import MATCH_FIELDS, SCORE_COLUMNS


def is_complete(columns: Sequence[str] = MATCH_FIELDS) -> Column:
    """Check that all ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def cast_match_columns(raw_rows: DataFrame) -> DataFrame:
    """Cast the date and both score columns; unparseable values become null."""
    scores = {name: read_score(name) for name in SCORE_COLUMNS}
    return with_columns_evaluated_once(
        raw_rows, match_date=read_day("match_date"), **scores
    )


def cast_scores_or_zero(raw_rows: DataFrame) -> DataFrame:
    """Cast both score columns, defaulting missing or unparseable values to 0."""
    return raw_rows.withColumns(
        {name: coalesce(read_score(name), lit(0)) for name in SCORE_COLUMNS}
    )


def enrich(matches: DataFrame, unknown_result: str | None = "draw") -> DataFrame:
    """Add ``total_goals``, ``goal_difference``, ``result`` and ``match_year`` to typed matches.

    A sum or difference that overflows 32 bits is null. ``unknown_result`` is used as the result
    when a score is missing.
    """
    return matches.withColumns(
        {
            "total_goals": try_add(*SCORE_COLUMNS),
            "goal_difference": try_subtract(*SCORE_COLUMNS),
            "result": match_result(unknown=unknown_result),
            "match_year": year("match_date"),
        }
    )


def prepare(raw_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Drop rows with a missing field, then cast and enrich the rest.

    By default, unparseable values become null and the row is kept; a row with an unparseable score
    counts as a draw. With ``strict``, only valid matches are kept.
    """
    return enrich(
        filter_valid_rows(raw_rows)
        if strict
        else cast_match_columns(raw_rows.where(is_complete()))
    )


def filter_valid_rows(raw_rows: DataFrame) -> DataFrame:
    """Return the typed rows that pass validation. Duplicates are kept."""
    return cast_match_columns(raw_rows.where(is_complete())).where(
        rejection_reason().isNull()
    )


def filter_invalid_rows(raw_rows: DataFrame) -> DataFrame:
    """Return the raw rows that :func:`filter_valid_rows` rejects, with the first ``reason``."""
    reason = when(~is_complete(), "missing_field").otherwise(
        rejection_reason(
            read_day("match_date"), *(read_score(name) for name in SCORE_COLUMNS)
        )
    )
    return with_columns_evaluated_once(raw_rows, reason=reason).where(
        col("reason").isNotNull()
    )
