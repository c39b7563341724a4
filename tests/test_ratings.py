"""Compare iterative rating algorithms with single-machine reference implementations."""

import itertools
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from pitchledger.operators import ratings
from pitchledger.operators.elo import compute_elo_ratings
from pitchledger.operators.graphs import connected_components
from pitchledger.operators.skew import MAX_GROUP_ROWS
from pitchledger.plans.analytics import queries
from pitchledger.plans.catalog import with_shared_sql
from pitchledger.sources.tables import create_local_dataframe
from tests.support import MATCHES_SCHEMA, random_matches, collect_sorted_rows, run_sql


def compute_sequential_elo(matches):
    rating = defaultdict(lambda: 1500.0)
    peak = defaultdict(lambda: 1500.0)
    played = Counter()
    sorted_matches = sorted(matches, key=lambda match: (match[2], match[0]))
    for _, competition, _, *teams, home_goals, away_goals in sorted_matches:
        home, away = ((competition, team) for team in teams)
        actual_score = (
            0.5 if home_goals == away_goals else float(home_goals > away_goals)
        )
        home_delta = 20 * (
            actual_score - 1 / (1 + 10 ** ((rating[away] - rating[home]) / 400))
        )
        for key, delta in ((home, home_delta), (away, -home_delta)):
            rating[key] += delta
            peak[key] = max(peak[key], rating[key])
            played[key] += 1
    return sorted((*key, played[key], rating[key], peak[key]) for key in played)


def assert_close(actual, expected, tolerance):
    def approx_if_float(value):
        return (
            pytest.approx(value, abs=tolerance) if isinstance(value, float) else value
        )

    assert actual == [tuple(map(approx_if_float, row)) for row in expected]


@pytest.mark.parametrize("slice_rows", [MAX_GROUP_ROWS, 25])
def test_elo_matches_sequential_reference_regardless_of_slice_size(spark, slice_rows):
    matches = random_matches(900, teams=60, competitions=2, days=90)
    matches += [(10_000, 7, date(1960, 1, 1), "Team 00", "Ясень", 0, 0)]
    ratings_df = compute_elo_ratings(
        create_local_dataframe(spark, matches, MATCHES_SCHEMA), slice_rows=slice_rows
    )
    assert_close(collect_sorted_rows(ratings_df), compute_sequential_elo(matches), 1e-8)


def exact_ratings(matches):
    expected = []
    for season in sorted({m[2].year - (m[2].month < 8) for m in matches}):
        season_matches = [m for m in matches if m[2].year - (m[2].month < 8) == season]
        teams = sorted({team for match in season_matches for team in match[3:5]})
        design = np.array(
            [
                [(t == match[3]) - (t == match[4]) for t in teams]
                for match in season_matches
            ]
        )
        goal_diffs = design.T @ [match[5] - match[6] for match in season_matches]
        solution = np.linalg.solve(
            design.T @ design + 5 * np.eye(len(teams)), goal_diffs + 500
        )
        played = abs(design).sum(axis=0)
        expected += zip(itertools.repeat(season), teams, played, goal_diffs, solution)
    return expected


def exact_win_ranks(matches):
    teams = sorted({team for match in matches for team in match[3:5]})
    wins = np.zeros((len(teams), len(teams)))
    for *_, home, away, home_goals, away_goals in matches:
        wins[teams.index(home), teams.index(away)] += home_goals > away_goals
        wins[teams.index(away), teams.index(home)] += home_goals < away_goals
    losses = wins.sum(axis=0)
    transition_matrix = np.where(
        losses > 0, wins / np.maximum(losses, 1), 1 / len(teams)
    )
    scores = np.full(len(teams), 1 / len(teams))
    for _ in range(20):
        scores = 0.15 / len(teams) + 0.85 * transition_matrix @ scores
    return zip(teams, wins.sum(axis=1), losses, scores)


def test_schedule_adjusted_ratings_solve_normal_equations(spark):
    matches = random_matches(150, teams=6)
    ratings_df = ratings.compute_schedule_adjusted_ratings(
        create_local_dataframe(spark, matches, MATCHES_SCHEMA), links_per_shard=2
    )
    assert_close(collect_sorted_rows(ratings_df), exact_ratings(matches), 1e-6)


def test_win_pagerank_matches_twenty_power_iterations(spark):
    matches = random_matches(60, teams=12)
    matches += [(900, 0, date(2021, 1, 1), "Unbeaten", "Team 01", 1, 0)]
    matches += [(901, 0, date(2021, 1, 1), "Only", "Draws", 1, 1)]
    ranks_df = ratings.compute_win_pagerank(
        create_local_dataframe(spark, matches, MATCHES_SCHEMA), links_per_shard=3
    )
    assert_close(collect_sorted_rows(ranks_df), exact_win_ranks(matches), 1e-12)


@pytest.mark.parametrize(
    ("query", "exact", "tolerance"),
    [
        (queries.schedule_adjusted_ratings, exact_ratings, 1e-6),
        (queries.win_graph_rank, exact_win_ranks, 1e-12),
    ],
)
def test_rating_queries_match_reference_on_full_history(
    spark, medium_tables, query, exact, tolerance
):
    columns = ", ".join(column.split()[0] for column in MATCHES_SCHEMA.split(", "))
    history = run_sql(
        medium_tables, with_shared_sql(f"SELECT {columns} FROM history_matches")
    )
    matches = [tuple(row.values()) for row in history.to_pylist()]
    assert_close(
        collect_sorted_rows(query(spark, medium_tables)), exact(matches), tolerance
    )


def test_team_pools_include_transitively_connected_teams(spark):
    chain = [f"Link {n:03d}" for n in range(300)]
    star = [f"Ray {n:02d}" for n in range(50)]
    pairs = [
        *itertools.pairwise(chain),
        *(("Sun", leaf) for leaf in star),
        ("b", "B"),
        ("B", "b"),
    ]
    matches = [(n, 1, date(2020, 1, 1), *pair, 0, 0) for n, pair in enumerate(pairs)]
    expected = [(team, "Link 000", 300, 299) for team in chain]
    expected += [(team, "Ray 00", 51, 50) for team in (*star, "Sun")]
    expected += [(team, "B", 2, 2) for team in "Bb"]
    assert collect_sorted_rows(
        ratings.find_team_pools(create_local_dataframe(spark, matches, MATCHES_SCHEMA))
    ) == sorted(expected)


def test_connected_components_are_labelled_by_min_node_id(spark):
    edges = [(n, n + 3) for n in range(60)] + [(500, 500), (-1, 400), (400, -1)]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == [
        (-1, -1),
        *((n, n % 3) for n in range(63)),
        (400, -1),
        (500, 500),
    ]
