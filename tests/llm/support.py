"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql.functions import lit

from pitchledger.sources.tables import create_local_dataframe

# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "score size count group host bucket block label row key token start end value target copies "
    "copy weight spans severity toxic lang_pred list shard rank col n_words kept bytes document"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "?!",
    "\0",
    "one",
    "Ünï cödé\N{NO-BREAK SPACE}😀 字",
    "x" * 70_000,
)


def generate_words(
    seed, count, syllables=("ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vu", "ze")
):
    """Return ``count`` synthetic words built from random syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def with_colliding_columns(df):
    extra_columns = [name for name in COLLIDING_COLUMN_NAMES if name not in df.columns]
    return df.withColumns({name: lit("other") for name in extra_columns})


def make_corpus(spark, rows, schema="doc_id bigint, text string"):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return with_colliding_columns(
        create_local_dataframe(spark, list(rows), schema)
    ).repartition(3)


def collect_by_doc_id(df, column):
    return dict(df.select("doc_id", column).collect())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
