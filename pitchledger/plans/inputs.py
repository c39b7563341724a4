"""Input readers shared by the query modules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchledger.operators.matches import history_matches, season_matches
from pitchledger.sources.tables import read_table


def read_history_matches(
    spark: SparkSession, tables: str, by: Sequence[str] = (), ordered: bool = False
) -> DataFrame:
    """Read the match history, deduplicated to one row per match.

    See :func:`history_matches` for how ``by`` and ``ordered`` control partitioning.
    """
    return history_matches(read_table(spark, tables, "match_history"), by, ordered)


def read_season_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Read the season exports, deduplicated to one row per match."""
    return season_matches(read_table(spark, tables, "season_results"))
