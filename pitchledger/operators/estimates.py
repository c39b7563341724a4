"""Approximate statistics from fixed-size, mergeable sketches, for sizing and tuning other jobs."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    pandas_udf,
    percentile_approx,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    unix_seconds,
    xxhash64,
    year,
    zeroifnull,
)

from pitchledger.operators.matches import explode_team_mentions
from pitchledger.operators.shaping import sum_columns
from pitchledger.schema import TEAM_COLUMNS
from pitchledger.sources.storage import materialize_with_metrics

# 2^14 registers give a standard error of 0.8% in 16 kB.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}


def build_yearly_sketches(matches: DataFrame) -> DataFrame:
    """Count typed rows and build HyperLogLog sketches of teams and pairings per calendar year."""
    home_sketch, away_sketch = (
        hll_sketch_agg(xxhash64(name), _HLL_PRECISION) for name in TEAM_COLUMNS
    )
    return matches.groupBy(year("match_date").alias("match_year")).agg(
        count("*").alias("n_rows"),
        hll_union(home_sketch, away_sketch).alias("teams"),
        hll_sketch_agg(xxhash64(*TEAM_COLUMNS), _HLL_PRECISION).alias("pairings"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct teams and pairings, merging each year's sketches."""
    sketch_columns = ("teams", "pairings")
    yearly_sketches = sketches.groupBy("match_year").agg(
        F.sum("n_rows").alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    # An unpartitioned window is safe here because there is only one row per year.
    year_window = Window.orderBy("match_year")
    cumulative_columns = {
        f"{name}_to_date": hll_union_agg(name).over(year_window)
        for name in sketch_columns
    }
    return yearly_sketches.withColumns(cumulative_columns).withColumns(
        {
            name: hll_sketch_estimate(name)
            for name in (*sketch_columns, *cumulative_columns)
        }
    )


def estimate_delay_quantiles(dated_messages: DataFrame) -> DataFrame:
    """Estimate per-competition quantiles of the delay from event time to arrival, in seconds."""
    delay = unix_seconds("received_at") - unix_seconds("event_time")
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return dated_messages.groupBy("competition_id").agg(
        count("*").alias("n_messages"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
        F.max(delay).alias("max_delay"),
    )


def find_frequent_teams(
    pairs: DataFrame, min_share: float = 0.005, merge_groups: int = 64
) -> DataFrame:
    """Find the team names that make up at least ``min_share`` of all mentions, in a single pass.

    Each task keeps a frequent-items sketch instead of a count per name. The sketches are merged
    into ``merge_groups`` groups, whose estimates are summed. The error is below a tenth of
    ``min_share``, and the threshold is lowered by that amount to avoid false negatives.
    """
    tolerance = min_share / 10
    # Sketch error is at most 3.5 / max_items of its mentions; names up to twice that may be omitted.
    max_items = math.ceil(8 / tolerance)
    summaries, metrics = materialize_with_metrics(
        explode_team_mentions(pairs)
        .where(col("team").isNotNull())
        .withColumn("merge_group", pmod(spark_partition_id(), lit(merge_groups)))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k(team, {max_items}, {max_items})").alias("frequent"),
            count("*").alias("mentions"),
        ),
        total=zeroifnull(F.sum("mentions")),
    )
    return (
        summaries.select(inline("frequent").alias("team", "mentions"))
        .groupBy("team")
        .agg(*sum_columns("mentions"))
        .withColumn("total_mentions", lit(metrics["total"]).cast("bigint"))
        .where(col("mentions") >= (min_share - tolerance) * col("total_mentions"))
    )


def bootstrap_home_advantage(
    matches: DataFrame,
    num_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute each competition's mean home margin with a bootstrap confidence interval.

    Sampling n matches with replacement is equivalent to one multinomial draw over the margin
    counts. Only a histogram of at most 199 margins is therefore resampled per competition,
    regardless of its size, and the bounds are deterministic for a given dataset and seed.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @pandas_udf("array<double>")
    def bootstrap_interval(
        competition_ids: pd.Series, margins: pd.Series, counts: pd.Series
    ) -> pd.Series:
        def resample(competition_id, bin_margins, bin_counts):
            rng = np.random.default_rng([seed, int(competition_id) % 2**64])
            samples = rng.multinomial(
                bin_counts.sum(), bin_counts / bin_counts.sum(), num_resamples
            )
            return np.quantile(samples @ bin_margins / bin_counts.sum(), quantiles)

        return pd.Series(map(resample, competition_ids, margins, counts), dtype=object)

    margin = (col("home_goals") - col("away_goals")).alias("margin")
    histograms = (
        matches.groupBy("competition_id", margin)
        .count()
        .groupBy("competition_id")
        .agg(
            F.sum("count").alias("played"),
            (F.sum(col("margin") * col("count")) / F.sum("count")).alias(
                "home_advantage"
            ),
            sort_array(collect_list(struct("margin", "count"))).alias("bins"),
        )
    )
    interval = bootstrap_interval("competition_id", "bins.margin", "bins.count")
    bound_columns = {"lower_bound": interval[0], "upper_bound": interval[1]}
    return histograms.withColumns(bound_columns).drop("bins")
