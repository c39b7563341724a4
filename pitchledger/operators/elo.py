"""Elo ratings per competition.

Elo is sequential: each match depends on the ratings after the previous one. A competition of
typical size is replayed in a single task. A larger one is split into slices of consecutive matches
that are replayed in parallel, each from an estimate of its teams' opening ratings. The estimates
are then corrected from the preceding slices, and this repeats until each slice's opening ratings
match the previous closing ratings. Slice n is exact after at most n iterations; in practice the
ratings converge in about 10 to 20 iterations regardless of the number of slices.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchledger.operators.match_graph import (
    Arrays,
    open_graph,
    add_scope_prefix,
    split_scope_prefix,
)
from pitchledger.operators.skew import MAX_GROUP_ROWS, apply_by_group_size
from pitchledger.schema import FIXTURE_KEY, SCORE_COLUMNS, SIDES
from pitchledger.sources.storage import materialize

_MATCH_ORDER = ("match_date", "line_id")
_RATINGS_SCHEMA = "competition_id bigint, team string, played bigint, rating double, peak_rating double"
# Residuals below this are floating-point noise.
_CONVERGENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class EloConfig:
    """Elo parameters: initial rating, maximum change per match and rating lead for 10:1 odds."""

    start: float = 1500.0
    k_factor: float = 20.0
    scale: float = 400.0


def compute_elo_ratings(
    matches: DataFrame,
    config: EloConfig = EloConfig(),
    slice_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute each team's match count, final rating and peak rating per competition.

    No task holds more than ``slice_rows`` matches at a time.
    """
    return apply_by_group_size(
        materialize(matches.select(*FIXTURE_KEY, "line_id", *SCORE_COLUMNS)),
        ["competition_id"],
        lambda small_groups: _compute_elo_single_slice(small_groups, config),
        lambda large_groups: _compute_elo_multi_slice(large_groups, config, slice_rows),
        slice_rows,
        stored=True,
    )


def _compute_elo_single_slice(matches: DataFrame, config: EloConfig) -> DataFrame:
    def compute_group_ratings(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in _MATCH_ORDER])
        team_names = pa.concat_arrays(
            table["home_team"].chunks + table["away_team"].chunks
        )
        team_names = team_names.dictionary_encode()
        teams = team_names.dictionary
        team_indices = team_names.indices.to_numpy()
        match_arrays = dict(zip(SIDES, np.split(team_indices, 2))) | {
            c: table[c].to_numpy() for c in SCORE_COLUMNS
        }
        rating, peak, _ = _replay_matches(
            match_arrays, np.full(len(teams), float(config.start)), config
        )
        return pa.table(
            {
                "competition_id": pa.repeat(key[0], len(teams)),
                "team": teams,
                "played": np.bincount(team_indices),
                "rating": rating,
                "peak_rating": peak,
            }
        )

    return matches.groupBy("competition_id").applyInArrow(
        compute_group_ratings, _RATINGS_SCHEMA
    )


def _compute_elo_multi_slice(
    matches: DataFrame, config: EloConfig, slice_rows: int
) -> DataFrame:
    """Replay slices until each team's opening ratings converge to its previous closing ratings."""
    initial_rating = float(config.start)

    def update_estimates(teams: Arrays, slice_results: np.ndarray) -> Arrays:
        (closing, peak, sensitivity), prev_opening = slice_results.T, teams["opening"]
        rating, peak_rating, estimate = np.full(
            (3, len(teams["played"])), initial_rating
        )
        opening, residuals = np.empty((2, len(prev_opening)))
        for bounds in pairwise([*teams["starts"], len(prev_opening)]):
            span = slice(*bounds)
            team_indices = teams["seats"][span]
            residuals[span], opening[span] = (
                rating[team_indices] - prev_opening[span],
                estimate[team_indices],
            )
            rating[team_indices] = closing[span]
            peak_rating[team_indices] = np.maximum(
                peak_rating[team_indices], peak[span]
            )
            # First-order correction: scale the change in opening rating by ``sensitivity``.
            estimate[team_indices] = closing[span] + sensitivity[span] * (
                opening[span] - prev_opening[span]
            )
        max_residual = np.abs(residuals).max()
        return {
            "opening": opening,
            "rating": rating,
            "peak_rating": peak_rating,
            "gap": max_residual,
        }

    matches = add_scope_prefix(matches, "competition_id")
    order = ["competition_id", *_MATCH_ORDER]
    with open_graph(
        matches, order, slice_rows, played=lambda goals, _: np.ones(len(goals))
    ) as graph:
        state = graph.teams.mapValues(
            lambda t: t | {"opening": np.full(len(t["seats"]), initial_rating)}
        )
        max_residual = math.inf
        while max_residual > _CONVERGENCE_TOLERANCE:
            state = graph.visit(
                state,
                lambda teams: teams["opening"],
                lambda match_arrays, opening: _replay_matches(
                    match_arrays, opening, config
                ).T,
                update_estimates,
            )
            max_residual = graph.advance(state, lambda teams: teams["gap"]).max()
        ratings = graph.table(
            state, played="bigint", rating="double", peak_rating="double"
        )
    return split_scope_prefix(ratings, "competition_id", "bigint")


def _replay_matches(
    matches: Arrays, opening: np.ndarray, config: EloConfig
) -> np.ndarray:
    """Apply Elo updates in order; return each team's closing rating, peak and sensitivity.

    Sensitivity approximates the change in closing rating per unit change in opening rating.
    """
    k_factor, scale = config.k_factor, config.scale
    slope = k_factor * math.log(10) / scale
    rating = opening.tolist()
    peak = opening.tolist()
    sensitivity = [1.0] * len(opening)
    outcomes = (np.sign(matches["home_goals"] - matches["away_goals"]) + 1) / 2
    for home, away, actual in zip(
        *(c.tolist() for c in (matches["home"], matches["away"], outcomes))
    ):
        expected = 1 / (1 + 10 ** ((rating[away] - rating[home]) / scale))
        delta = k_factor * (actual - expected)
        decay = 1 - slope * expected * (1 - expected)
        rating[home] += delta
        rating[away] -= delta
        sensitivity[home] *= decay
        sensitivity[away] *= decay
        gaining_team = home if delta > 0 else away
        if rating[gaining_team] > peak[gaining_team]:
            peak[gaining_team] = rating[gaining_team]
    return np.array([rating, peak, sensitivity])
