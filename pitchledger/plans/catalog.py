"""Query discovery and reference SQL lookup."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans.analytics import queries as analytics
from pitchledger.plans.forecasts import queries as forecasts
from pitchledger.plans.ingestion import queries as ingestion
from pitchledger.plans.quality import queries as quality
from pitchledger.plans.streams import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

# Views shared by the SQL files. Each must be listed after its dependencies.
_SHARED_VIEWS = (
    "history_lines",
    "history_matches",
    "history_appearances",
    "season_lines",
    "season_matches",
    "decoded_messages",
    "feed_matches",
    "home_windows",
    "file_lines",
    "file_rows",
    "page_cards",
    "season_export",
)
# Shared SQL macros, written as function calls that take a single column name.
_SHARED_MACRO_PATTERN = re.compile(
    r"\b(read_score|read_time|match_fault|team_key)\((\w+)\)"
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (ingestion, quality, analytics, streams, forecasts)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the landing tables, or None if it has none."""
    sql_file = files(query.__module__) / f"{query.__name__}.sql"
    return (
        with_shared_sql(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_sql(statement: str) -> str:
    """Make a statement self-contained by adding referenced views as CTEs and expanding macros."""
    ctes = []
    for name in reversed(_SHARED_VIEWS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read_shared_sql(name)}\n)")
    if ctes:
        statement = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"

    def expand_macro(call: re.Match) -> str:
        return f"(\n{_read_shared_sql(call[1]).replace('$column', call[2])}\n)"

    return _SHARED_MACRO_PATTERN.sub(expand_macro, statement)


def _read_shared_sql(name: str) -> str:
    return (
        (files(__package__) / "shared" / f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
