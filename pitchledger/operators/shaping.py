"""Small helpers for building and tuning query plans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expensive expression only once per row.

    Catalyst's predicate pushdown inlines a projected expression wherever the filter references it,
    so a parser can end up running five times per row. A filter cannot be pushed below the generator
    that produces its input, and a one-element generator has negligible overhead.
    """
    quoted_names = {
        name: f"`{name.replace('`', '``')}`" for name in (*rows.columns, *columns)
    }
    passthrough_cols = [
        quoted_names[name] for name in rows.columns if name not in columns
    ]
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, inline(array(values))).select(
        *quoted_names.values()
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ahead of expensive work if there are too few files and partitions for all cores.

    Pages and whole files compress so well that one split can take minutes to parse. Streams and
    inputs with many files, which includes all large ones, are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or len(rows.inputFiles()) >= parallelism
        or rows.rdd.getNumPartitions() >= parallelism
    ):
        return rows
    return rows.repartition(parallelism)


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the same name."""
    return [F.sum(name).alias(name) for name in names]
