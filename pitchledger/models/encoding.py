"""Index encoding of team names, using dictionary tables that scale to any cardinality.

The indexing matches MLlib's ``StringIndexer`` with ``handleInvalid="keep"``, which cannot be
used here because it collects every name to the driver.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, desc, lit, when

from pitchledger.functions.outcomes import match_result, result_label
from pitchledger.functions.parsing import read_score
from pitchledger.operators.matches import explode_team_mentions
from pitchledger.operators.skew import Lookup, with_row_index
from pitchledger.schema import TEAM_COLUMNS, SCORE_COLUMNS, SIDES
from pitchledger.sources.storage import materialize, materialize_with_metrics


def with_label(df: DataFrame) -> DataFrame:
    """Add ``label`` from the ``result`` column if there is one, and otherwise from the scores."""
    if "result" in df.columns:
        return df.withColumn("label", result_label())
    dtypes = dict(df.dtypes)
    scores = (
        col(name) if dtypes[name] == "int" else read_score(name)
        for name in SCORE_COLUMNS
    )
    return df.withColumn("label", result_label(match_result(*scores)))


def build_team_dictionaries(train_df: DataFrame) -> DataFrame:
    """Index each side's teams from 0 by descending ``frequency``, with ties in code point order."""
    team_counts, metrics = materialize_with_metrics(
        explode_team_mentions(train_df)
        .where(col("team").isNotNull())
        .groupBy("side", "team")
        .agg(count("*").alias("frequency")),
        away_names=count_if(col("side") == "away"),
    )
    side_offset = when(col("side") == "home", metrics["away_names"]).otherwise(0)
    return with_row_index(team_counts, ["side", desc("frequency"), "team"]).select(
        *team_counts.columns, (col("position") - side_offset).alias("team_index")
    )


def count_by_side_and_team(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize the row ``count`` per ``side``, ``team`` and any additional ``keys``."""
    return materialize(
        explode_team_mentions(df.select(*keys, *TEAM_COLUMNS))
        .groupBy(*keys, "side", "team")
        .count()
    )


def join_side_lookup(
    df: DataFrame,
    lookup: Lookup,
    value_col: str,
    *keys: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``home_<value_col>`` and ``away_<value_col>`` from a lookup on ``side`` and ``team``.

    Joining a lookup too large to broadcast requires the row ``count`` per join key. Unless
    ``counts`` is given, ``df`` is materialized before counting, so that it is computed only once.
    """

    def select_side(side: str, column: Column, entries: DataFrame) -> DataFrame:
        team = col("team").alias(f"{side}_team")
        return entries.where(col("side") == side).select(*keys, team, column)

    columns = df.columns
    if counts is None and not lookup.is_small:
        df = materialize(df)
        counts = count_by_side_and_team(df, *keys)
    for side in SIDES:
        side_lookup = lookup.view(
            partial(select_side, side, col(value_col).alias(f"{side}_{value_col}"))
        )
        side_counts = (
            None if counts is None else select_side(side, col("count"), counts)
        )
        df = side_lookup.join_onto(
            df, [*keys, f"{side}_team"], "left", side_counts, hashed=True
        )
    return df.select(*columns, *(f"{side}_{value_col}" for side in SIDES))


def encode_teams(pairs: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add both team indexes, a ``features`` array of them and the number of ``unseen_sides``.

    Null and unseen names get the index after the highest one for their side.
    """
    lookup = Lookup.of(
        dictionaries, **{side: count_if(col("side") == side) for side in SIDES}
    )
    raw_indexes = {side: col(f"{side}_team_index") for side in SIDES}
    indexes = {
        f"{side}_team_index": coalesce(index, lit(lookup.measured[side])).cast("double")
        for side, index in raw_indexes.items()
    }
    return join_side_lookup(pairs, lookup, "team_index").withColumns(
        {
            **indexes,
            "features": array(*indexes.values()),
            "unseen_sides": sum(
                index.isNull().cast("int") for index in raw_indexes.values()
            ),
        }
    )
