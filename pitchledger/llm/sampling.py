"""Deterministic, size-limited sampling for model training."""

from pyspark.sql import Column, DataFrame


def by_lot(
    df: DataFrame, row_hash: Column, population_size: Column | int, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows by their 64-bit ``row_hash``, regardless of partitioning.

    Each row's sort key is scaled by ``population_size``. Passing the size of the row's class gives
    a class-balanced sample, as far as each class has enough rows.
    """
    sort_key = (row_hash / 2.0**64 + 0.5) * population_size
    # Each class has about one row per unit of the sort key. Filter out rows far beyond the cutoff
    # so that tasks do not each send ``sample_size`` rows to the final sort.
    return (
        df.where(sort_key <= 2 * sample_size + 100)
        .orderBy(sort_key, *df.columns)
        .limit(sample_size)
    )
