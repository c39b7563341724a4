"""Resolve spelling variants of a team name, which a model would treat as separate teams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, nullif, struct, trim

from pitchledger.functions.names import name_key
from pitchledger.operators.matches import explode_team_mentions
from pitchledger.operators.shaping import with_columns_evaluated_once
from pitchledger.operators.similarity import find_similar_texts
from pitchledger.operators.skew import join_lookup
from pitchledger.schema import SIDES
from pitchledger.sources.storage import materialize

# Identifies a match regardless of how its team names are spelled.
NORMALIZED_FIXTURE_KEY = ("competition_id", "match_date", "home_key", "away_key")


def with_name_keys(rows: DataFrame) -> DataFrame:
    """Add ``home_key`` and ``away_key``, using the raw name if the normalized one is empty."""

    def build_key(team_col: str) -> Column:
        return coalesce(nullif(name_key(team_col), lit("")), team_col)

    return with_columns_evaluated_once(
        rows, **{f"{side}_key": build_key(f"{side}_team") for side in SIDES}
    )


def count_mentions(team_pairs: DataFrame) -> DataFrame:
    """Count the ``mentions``, home or away, of each exact, non-null ``team`` name."""
    mentions = explode_team_mentions(team_pairs).where(col("team").isNotNull())
    return mentions.groupBy("team").agg(count("*").alias("mentions"))


def group_name_variants(name_counts: DataFrame) -> DataFrame:
    """Group names that differ only in case, accents, spacing or club abbreviations.

    The most frequent spelling is the group's ``canonical_team``. A name that normalizes to an empty
    string, such as ``FC``, forms its own group.
    """
    keyed_names = materialize(name_counts.withColumn("name_key", name_key("team")))
    groups = (
        keyed_names.where(col("name_key") != "")
        .groupBy("name_key")
        .agg(
            F.min(popularity_sort_key())["team"].alias("commonest"),
            count("*").alias("size"),
        )
    )
    return join_lookup(keyed_names, groups, "name_key").select(
        *keyed_names.columns,
        coalesce("commonest", "team").alias("canonical_team"),
        coalesce("size", lit(1)).alias("spellings"),
    )


def suggest_known_names(requested: DataFrame, known: DataFrame) -> DataFrame:
    """Suggest the nearest known name within edit distance two, if any, for each unknown name.

    Case and surrounding spaces are ignored. Ties go to the most frequent name.
    """
    normalized_name = lower(trim("team"))
    known = materialize(known)
    unknown = materialize(
        requested.join(known, "team", "left_anti").withColumn("probe", normalized_name)
    )
    # Names with the same normalized form always tie on distance, so keep only the most frequent.
    candidates = known.groupBy(normalized_name.alias("known")).agg(
        F.min(popularity_sort_key()).alias("name")
    )
    nearest = (
        find_similar_texts(
            unknown.select("probe").distinct(), candidates.select("known")
        )
        .transform(join_lookup, candidates, "known", "inner")
        .groupBy("probe")
        .agg(F.min(struct("distance", "name")).alias("nearest"))
    )
    return join_lookup(unknown, nearest, "probe").select(
        col("team").alias("requested_name"),
        "mentions",
        col("nearest.name.team").alias("suggestion"),
        col("nearest.distance").alias("distance"),
    )


def popularity_sort_key() -> Column:
    """Return a sort key for ``mentions`` descending, then ``team`` in code point order."""
    return struct((-col("mentions")).alias("rarity"), "team")
