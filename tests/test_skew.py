"""Tests that skew-aware operators return the same results as their naive equivalents."""

import itertools
import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    last,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from pitchledger.operators import skew
from pitchledger.operators.form import compute_recent_form
from pitchledger.operators.leagues import find_unplayed_league_pairings
from pitchledger.operators.streaks import find_longest_streaks
from pitchledger.plans.catalog import get_reference_sql, discover_queries
from pitchledger.sources.tables import create_local_dataframe
from tests.support import (
    MATCHES_SCHEMA,
    assert_same_table,
    random_matches,
    collect_sorted_rows,
    run_sql,
    table,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    sparse_values = [None] * 6 + [1, 2, 3]
    records = [
        (row_id, rng.choice("aaaabcd"), rng.randrange(4), rng.choice(sparse_values))
        for row_id in range(400)
    ]
    return create_local_dataframe(
        spark, records, "id int, key string, points int, value int"
    )


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_only_oversized_groups_are_split_including_null_keys(spark):
    keys = create_local_dataframe(
        spark, [(None,)] * 4 + [("hot",)] * 4 + [("mild",)] * 3, "key string"
    )
    actual = skew.apply_by_group_size(
        keys,
        ["key"],
        lambda small_groups: small_groups.withColumn("split", lit(False)),
        lambda large_groups: large_groups.withColumn("split", lit(True)),
        limit=3,
    )
    assert (
        collect_sorted_rows(actual)
        == [(None, True)] * 4 + [("hot", True)] * 4 + [("mild", False)] * 3
    )


def test_with_rank_matches_window_rank(rows, either_way):
    rows = rows.fillna(0)
    rank = F.rank().over(
        Window.partitionBy("key").orderBy(desc("points"), desc("value"))
    )
    ranked = skew.with_rank(rows, ["key"], ["points", "value"])
    assert collect_sorted_rows(ranked) == collect_sorted_rows(rows, "*", rank)


def test_with_row_index_matches_zero_based_row_number(rows):
    order_by = ["key", desc("points"), "id"]
    row_index = row_number().over(Window.orderBy(*order_by)) - 1
    assert collect_sorted_rows(
        skew.with_row_index(rows, order_by)
    ) == collect_sorted_rows(rows, "*", row_index)


def test_previous_value_propagates_across_blocks(rows, either_way):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = skew.with_previous_value(rows, ["key"], ["id"], col("value"))
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        rows, "*", last("value", True).over(preceding_window)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_spreads_hot_keys_across_partitions(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_PART", 20)
    join_key = when(col("id") % 3 < 2, col("id") % 3).when(col("id") > 9, col("id"))
    facts = spark.range(3000).select(join_key.alias("key"), "id")
    lookup = spark.range(0, 3000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined = skew.Lookup.of(lookup).join_onto(facts, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_aqe_splits_hot_key_when_joined_to_its_own_aggregate(spark, set_conf, capsys):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    facts = spark.range(0, 60_000, 1, 8).withColumn("key", join_key)
    joined = skew.join_lookup(facts, facts.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined, capsys)


@pytest.mark.parametrize(
    ("count", "length", "join"),
    [
        (10, 5, "BroadcastHashJoin"),
        (50, 5, "SortMergeJoin"),
        (1, 1000, "SortMergeJoin"),
    ],
)
def test_lookups_are_broadcast_only_within_size_threshold(
    spark, monkeypatch, capsys, count, length, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    lookup = skew.broadcast_if_small(
        spark.range(count).withColumn("name", lit("x" * length))
    )
    assert join in get_final_plan(spark.range(100).join(lookup, "id"), capsys)


def test_top_n_applies_partial_limit_before_shuffle(rows, capsys):
    plan = get_final_plan(skew.top_n_per_group(rows, ["key"], ["id"], 2), capsys)
    assert "row_number(), 2, Partial" in plan.split("Exchange")[1]


def test_streaks_are_merged_across_slices(spark, either_way):
    matches = random_matches(300, teams=5, days=40)
    skewed_day = date(2020, 8, 20)
    matches += [
        (5000 + n, 1, skewed_day, "Team 00", "Victim", 1, n // 390) for n in range(400)
    ]
    games_by_team = defaultdict(list)
    for line_id, _, day, home, away, home_goals, away_goals in matches:
        games_by_team[home].append((day, line_id, home_goals - away_goals))
        games_by_team[away].append((day, line_id, away_goals - home_goals))

    predicates = {
        "winning": lambda game: game[2] > 0,
        "unbeaten": lambda game: game[2] >= 0,
        "losing": lambda game: game[2] < 0,
    }
    expected = []
    for (team, games), (kind, predicate) in itertools.product(
        games_by_team.items(), predicates.items()
    ):
        streaks = [
            list(group)
            for is_streak, group in itertools.groupby(sorted(games), predicate)
            if is_streak
        ]
        if longest := max(streaks, key=len, default=None):
            expected.append(
                (
                    team,
                    kind,
                    len(longest),
                    longest[0][0],
                    longest[-1][0],
                    longest[-1] == max(games),
                )
            )
    actual = find_longest_streaks(
        create_local_dataframe(spark, matches, MATCHES_SCHEMA), slice_rows=9
    )
    assert collect_sorted_rows(actual) == sorted(expected)


def test_recent_form_handles_many_matches_per_day(spark, either_way):
    matches = random_matches(400, teams=16, days=12)

    def compute_form(team, as_of_date):
        games = sorted(
            (day, line_id, (home_goals - away_goals) * (1 if team == home else -1))
            for line_id, _, day, home, away, home_goals, away_goals in matches
            if team in (home, away) and day < as_of_date
        )[-5:]
        margins = [margin for *_, margin in games]
        points = sum(3 if margin > 0 else margin == 0 for margin in margins)
        return (
            len(games),
            points,
            sum(margins),
            (as_of_date - games[-1][0]).days if games else None,
        )

    expected = [
        (n, *compute_form(home, day), *compute_form(away, day))
        for n, _, day, home, away, *_ in matches
    ]
    actual = compute_recent_form(
        create_local_dataframe(spark, matches, MATCHES_SCHEMA)
    ).drop("label")
    assert collect_sorted_rows(actual) == sorted(expected)


@pytest.mark.parametrize(
    "name",
    [
        "standings_progression",
        "page_fetch_health",
        "page_score_changes",
        "stream_request_outcomes",
    ],
)
def test_queries_match_reference_sql_with_skew_handling_forced(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    query = discover_queries()[name]
    expected = run_sql(awkward_tables, get_reference_sql(query))
    assert_same_table(query(spark, awkward_tables).toArrow(), expected)


def test_unplayed_pairings_are_found_across_team_chunks(spark):
    matches = random_matches(400, teams=25, days=300)
    league = table(
        spark, "competitions", [(0, "League", "league", None, 1, None, None)]
    )
    played_pairs = {match[3:5] for match in matches}
    teams = sorted({team for pair in played_pairs for team in pair})
    expected = [
        pair for pair in itertools.permutations(teams, 2) if pair not in played_pairs
    ]
    actual = find_unplayed_league_pairings(
        create_local_dataframe(spark, matches, MATCHES_SCHEMA), league, roster_size=4
    )
    assert collect_sorted_rows(actual, "home_team", "away_team") == expected
