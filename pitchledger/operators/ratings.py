"""Team strength ratings computed over the whole match graph."""

from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from pitchledger.functions.periods import season_year
from pitchledger.operators.graphs import connected_components
from pitchledger.operators.match_graph import (
    MATCHES_PER_SHARD,
    Arrays,
    MatchGraph,
    open_graph,
    add_scope_prefix,
    split_scope_prefix,
)
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.skew import with_group_totals
from pitchledger.schema import TEAM_COLUMNS
from pitchledger.sources.storage import materialize


def find_team_pools(matches: DataFrame) -> DataFrame:
    """Return each team's pool (connected component), named after the team that sorts first."""
    edges = materialize(
        matches.groupBy(
            least(*TEAM_COLUMNS).alias("a"), greatest(*TEAM_COLUMNS).alias("b")
        ).count()
    )
    # Attribute each match to only one of its teams to avoid double counting within a pool.
    match_counts = edges.groupBy(col("a").alias("node")).agg(*sum_columns("count"))
    teams = materialize(connected_components(edges).join(match_counts, "node", "left"))
    totals = {
        "pool": F.min("node"),
        "pool_teams": count("*"),
        "pool_matches": F.sum("count"),
    }
    team_pools = with_group_totals(teams, ["component"], **totals)
    return team_pools.select(col("node").alias("team"), *totals)


def compute_win_pagerank(
    matches: DataFrame,
    num_iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = MATCHES_PER_SHARD,
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, so beating a strong team is worth more.

    An unbeaten team is a dangling node whose score is shared among all teams. Scores sum to 1.
    """

    def compute_contributions(teams: Arrays) -> np.ndarray:
        return damping * teams["score"] / np.maximum(teams["losses"], 1)

    def get_winner_masks(edges: Arrays) -> tuple:
        return (
            edges["home_goals"] > edges["away_goals"],
            edges["home_goals"] < edges["away_goals"],
        )

    def update_scores(base_score: float, teams: Arrays) -> Arrays:
        return teams | {
            "score": teams.get("received", np.zeros(len(teams["wins"]))) + base_score
        }

    totals = {"wins": np.greater, "losses": np.less}
    with open_graph(matches, matches_per_shard=links_per_shard, **totals) as graph:
        num_teams = max(
            graph.teams.values().map(lambda teams: len(teams["wins"])).sum(), 1
        )
        state = graph.teams.mapValues(partial(update_scores, 1 / num_teams))
        for _ in range(num_iterations):
            state = graph.exchange(state, compute_contributions, get_winner_masks)
            propagated_mass = graph.advance(
                state, lambda teams: teams["received"].sum()
            ).sum()
            # Redistribute the remaining mass (teleportation and dangling nodes) uniformly.
            state = state.mapValues(
                partial(update_scores, (1 - propagated_mass) / num_teams)
            )
        ranked = graph.table(state, wins="bigint", losses="bigint", score="double")
    return ranked.withColumnRenamed("key", "team")


def compute_schedule_adjusted_ratings(
    matches: DataFrame,
    average: float = 100.0,
    prior_matches: float = 5.0,
    tolerance: float = 1e-6,
    links_per_shard: int = MATCHES_PER_SHARD,
) -> DataFrame:
    """Fit per-season ratings whose differences best explain the goal margins of all matches.

    This is ridge regression: each team is regularized toward ``average`` as if it had drawn
    ``prior_matches`` times with an average team. Every rating is within ``tolerance`` of the exact
    solution. All seasons are solved together as one distributed graph.
    """
    scoped_matches = add_scope_prefix(
        matches.withColumn("season_year", season_year()), "season_year"
    )
    totals = {
        "played": lambda scored, _: np.ones(len(scored)),
        "goal_difference": np.subtract,
    }
    with open_graph(
        scoped_matches, matches_per_shard=links_per_shard, **totals
    ) as graph:
        solution = _solve_ridge(graph, prior_matches, tolerance)
        teams = graph.table(
            solution, played="bigint", goal_difference="bigint", offset="double"
        )
    ratings = teams.withColumn("rating", average + col("offset")).drop("offset")
    return split_scope_prefix(ratings, "season_year", "int")


def _solve_ridge(graph: MatchGraph, reg_param: float, tolerance: float) -> RDD:
    """Solve ``(played + reg_param) * offset - opponents' offsets = goal_difference`` for all nodes.

    Uses the Chronopoulos-Gear conjugate gradient method with a Jacobi (diagonal) preconditioner,
    which needs one pass over the edges and one reduction per iteration. The matrix is diagonally
    dominant by ``reg_param``, so each offset's error is at most the maximum absolute residual
    divided by ``reg_param``. The stopping criterion therefore guarantees ``tolerance``.
    """

    def precondition_residual(teams: Arrays) -> np.ndarray:
        return teams["residual"] / (teams["played"] + reg_param)

    def apply_matrix(teams: Arrays) -> np.ndarray:
        """Apply the matrix to the preconditioned residual, after receiving opponents' values."""
        return teams["residual"] - teams["received"]

    def init_state(teams: Arrays) -> Arrays:
        zeros = np.zeros(len(teams["played"]))
        zero_vectors = dict.fromkeys(("offset", "direction", "direction_effect"), zeros)
        return teams | zero_vectors | {"residual": teams["goal_difference"]}

    def update_state(step_size: float, momentum: float, teams: Arrays) -> Arrays:
        direction = precondition_residual(teams) + momentum * teams["direction"]
        direction_matvec = apply_matrix(teams) + momentum * teams["direction_effect"]
        return teams | {
            "offset": teams["offset"] + step_size * direction,
            "residual": teams["residual"] - step_size * direction_matvec,
            "direction": direction,
            "direction_effect": direction_matvec,
        }

    state = graph.teams.mapValues(init_state)
    prev_norm_sq, step_size = float("inf"), 1.0
    while True:
        state = graph.exchange(state, precondition_residual)
        max_residuals, norm_terms, curvatures = graph.advance(
            state,
            lambda teams: np.abs(teams["residual"]).max(),
            lambda teams: (teams["residual"] * precondition_residual(teams)).sum(),
            lambda teams: (apply_matrix(teams) * precondition_residual(teams)).sum(),
        )
        if max_residuals.max(initial=0) <= tolerance * reg_param:
            return state
        norm_sq = norm_terms.sum()
        momentum = norm_sq / prev_norm_sq
        step_size = norm_sq / (curvatures.sum() - momentum * norm_sq / step_size)
        prev_norm_sq = norm_sq
        state = state.mapValues(partial(update_state, step_size, momentum))
