"""Check that estimates are within their documented error bounds of the exact values."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from pitchledger.operators import estimates
from pitchledger.sources.files import write_parquet
from pitchledger.sources.tables import create_local_dataframe
from tests.support import MATCHES_SCHEMA, random_matches, collect_sorted_rows, utc


def test_persisted_sketches_merge_into_distinct_counts(spark, tmp_path):
    matches = random_matches(30_000, teams=300, days=1000)
    batch_dfs = [
        create_local_dataframe(spark, batch, MATCHES_SCHEMA)
        for batch in (matches[:15_000], matches[15_000:])
    ]
    sketch_dfs = [
        write_parquet(estimates.build_yearly_sketches(df), f"{tmp_path}/{n}")
        for n, df in enumerate(batch_dfs)
    ]

    def get_expected_distinct_counts(rows):
        counts = len({team for row in rows for team in row[3:5]}), len(
            {row[3:5] for row in rows}
        )
        return (pytest.approx(count, rel=0.03) for count in counts)

    expected = []
    for year in range(2020, 2024):
        year_matches = [match for match in matches if match[2].year == year]
        cumulative_matches = [match for match in matches if match[2].year <= year]
        expected.append(
            (
                year,
                len(year_matches),
                *get_expected_distinct_counts(year_matches),
                *get_expected_distinct_counts(cumulative_matches),
            )
        )
    assert (
        collect_sorted_rows(
            estimates.estimate_distinct_counts(sketch_dfs[0].union(sketch_dfs[1]))
        )
        == expected
    )


def test_delay_quantiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(1)
    event_time = utc("2025-09-01")
    delays = sorted(rng.sample(range(-1000, 10**7), 20_000))
    rows = [
        (None, event_time, event_time + timedelta(seconds=delay + 0.9))
        for delay in delays
    ]
    rows += [(1, event_time, event_time - timedelta(seconds=0.1))]
    rng.shuffle(rows)
    messages_df = create_local_dataframe(
        spark,
        rows,
        "competition_id bigint, event_time timestamp, received_at timestamp",
    )
    null_key_row, single_message_row = collect_sorted_rows(
        estimates.estimate_delay_quantiles(messages_df)
    )
    assert single_message_row == (1, 1, -1, -1, -1, -1)
    assert (null_key_row[1], null_key_row[5]) == (len(delays), delays[-1])
    ranks = [delays.index(delay) / len(delays) for delay in null_key_row[2:5]]
    assert ranks == pytest.approx([0.5, 0.9, 0.99], abs=0.002)


def test_finds_frequent_teams_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    home_team = (
        when(bucket < 660, "Hot").when(bucket < 670, "").when(bucket < 677, "Too rare")
    )
    pairs_df = spark.range(0, 200_000, 1, 8).select(
        home_team.otherwise(col("id").cast("string")).alias("home_team"),
        when(col("id") > 0, concat(lit("a"), "id")).alias("away_team"),
    )
    total = 399_999
    assert collect_sorted_rows(
        estimates.find_frequent_teams(pairs_df, merge_groups=3)
    ) == [
        ("", pytest.approx(2_000, abs=0.0005 * total), total),
        ("Hot", pytest.approx(132_000, abs=0.0005 * total), total),
    ]


def test_frequent_team_counts_are_exact_at_low_cardinality(spark, many_partitions):
    pairs = [(f"T{n % 199}", None) for n in range(995)]
    frequent_teams_df = estimates.find_frequent_teams(
        create_local_dataframe(spark, pairs, "home_team string, away_team string")
    )
    assert dict(collect_sorted_rows(frequent_teams_df, "team", "mentions")) == Counter(
        home for home, _ in pairs
    )


def test_bootstrap_interval_matches_normal_approximation_and_is_deterministic(spark):
    matches = random_matches(3000, teams=10, competitions=3) + [
        (-1, -1, date(2020, 1, 1), "A", "B", 2, 0)
    ]
    matches_df = create_local_dataframe(spark, matches, MATCHES_SCHEMA)
    single_match_row, *other_rows = intervals = collect_sorted_rows(
        estimates.bootstrap_home_advantage(matches_df)
    )
    assert single_match_row == (-1, 1, 2.0, 2.0, 2.0)
    for competition_id, match_count, mean, lower, upper in other_rows:
        margins = np.array([m[5] - m[6] for m in matches if m[1] == competition_id])
        std_error = margins.std() / len(margins) ** 0.5
        assert (match_count, mean) == (len(margins), pytest.approx(margins.mean()))
        assert (lower, upper) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=std_error
        )
    assert (
        collect_sorted_rows(
            estimates.bootstrap_home_advantage(matches_df.repartition(5, "home_team"))
        )
        == intervals
    )
