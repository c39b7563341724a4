"""Model expected goals as venue average * attack strength * opponent's defence strength.

This is Maher's Poisson model ("Modelling association football scores", 1982) with a gamma prior
that shrinks every strength toward 1. A defence above 1 concedes more than the average.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, lit, log, percentile

from pitchledger.errors import ModelLoadError
from pitchledger.functions.validity import MAX_SCORE
from pitchledger.operators.match_graph import Arrays, MatchGraph, open_graph
from pitchledger.operators.skew import broadcast_if_small
from pitchledger.schema import SCORE_COLUMNS, SIDES
from pitchledger.sources import storage
from pitchledger.sources.files import read_parquet, write_parquet

ROLES = ("attack", "defence")


@dataclass(frozen=True)
class GoalsModel:
    """Each team's ``attack`` and ``defence`` strengths, and the mean home and away goals."""

    strengths: DataFrame
    venue_goals: dict[str, float]

    @classmethod
    def fit(
        cls, matches: DataFrame, prior_goals: float = 30.0, tolerance: float = 1e-4
    ) -> "GoalsModel":
        """Fit by alternating updates: attacks with defences fixed, then the reverse.

        A strength is the ratio of observed goals to the goals expected of an average team against
        the same opponents, with ``prior_goals`` added to both. Iteration stops when every strength
        is within the relative ``tolerance`` of that ratio.
        """
        totals = {
            "scored": lambda scored, _: scored,
            "conceded": lambda _, conceded: conceded,
        }
        with open_graph(matches, **totals) as graph:
            venue_goals = _mean_goals_by_venue(graph)
            # A league's attacks can all scale up while its defences scale down, so plain
            # alternating updates converge more slowly the more the goals outweigh the prior.
            # Use Young's optimal successive over-relaxation (SOR) factor to speed this up.
            weighted_median = percentile("scored", 0.5, col("scored"))
            goals = (
                graph.table(graph.teams, scored="bigint")
                .agg(weighted_median)
                .first()[0]
                or 0
            )
            over_relaxation = (
                2 / (1 + math.sqrt(1 - (goals / (goals + prior_goals)) ** 2)) - 1
            )
            state = graph.teams.mapValues(
                lambda teams: teams
                | dict.fromkeys(ROLES, np.ones(len(teams["scored"])))
            )
            residuals = dict.fromkeys(ROLES, math.inf)
            while max(residuals.values()) > tolerance:
                for role in ROLES:
                    state = _update_strengths(
                        graph, state, role, venue_goals, prior_goals, over_relaxation
                    )
                    residuals[role] = graph.advance(
                        state, lambda teams: teams["gap"]
                    ).max(initial=0)
            strengths = graph.table(state, **dict.fromkeys(ROLES, "double"))
        return cls(
            broadcast_if_small(strengths.withColumnRenamed("key", "team")), venue_goals
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``expected_home_goals`` and ``expected_away_goals``. Unseen teams get strength 1."""
        joined = pairs
        for side in SIDES:
            prefixed = (col(name).alias(f"{side}_{name}") for name in ("team", *ROLES))
            joined = joined.join(
                self.strengths.select(*prefixed), f"{side}_team", "left"
            )

        def expected_goals(side: str, opponent: str) -> Column:
            attack = coalesce(f"{side}_attack", lit(1.0))
            defence = coalesce(f"{opponent}_defence", lit(1.0))
            return (self.venue_goals[side] * attack * defence).alias(
                f"expected_{side}_goals"
            )

        return joined.select(
            *pairs.columns,
            expected_goals("home", "away"),
            expected_goals("away", "home"),
        )

    def with_score_probability(self, matches: DataFrame) -> DataFrame:
        """Run :meth:`predict` on valid matches and add the ``probability`` of their exact score."""
        log_factorials = lit([math.lgamma(goals + 1) for goals in range(MAX_SCORE + 1)])

        def log_poisson(side: str) -> Column:
            goals = col(f"{side}_goals")
            expected = col(f"expected_{side}_goals")
            return goals * log(expected) - expected - log_factorials[goals]

        return self.predict(matches).withColumn(
            "probability", exp(sum(map(log_poisson, SIDES)))
        )

    def save(self, path: str) -> None:
        """Save the strengths and venue averages, overwriting any existing model."""
        write_parquet(self.strengths, f"{path}/strengths")
        spark = self.strengths.sparkSession
        storage.write_json_file(
            spark, f"{path}/venue_goals.json", self.venue_goals, replace=True
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GoalsModel":
        """Load a model written by :meth:`save`."""
        if not (
            venue_goals := storage.read_json_file(spark, f"{path}/venue_goals.json")
        ):
            raise ModelLoadError(f"no goals model at {path}")
        return cls(read_parquet(spark, f"{path}/strengths"), venue_goals)


def _mean_goals_by_venue(graph: MatchGraph) -> dict[str, float]:
    def compute_totals(matches: Arrays) -> np.ndarray:
        return np.array(
            [len(matches["home"]), *(matches[name].sum() for name in SCORE_COLUMNS)]
        )

    # Add one synthetic 1-1 draw to keep both averages positive.
    played, *goals = (
        np.ones(3) + graph.shards.values().map(compute_totals).sum()
    ).tolist()
    return {side: scored / played for side, scored in zip(SIDES, goals)}


def _update_strengths(
    graph: MatchGraph,
    state: RDD,
    role: str,
    venue_goals: dict[str, float],
    prior_goals: float,
    over_relaxation: float,
) -> RDD:
    """Update ``role`` strengths with opponents fixed, storing the maximum residual as ``gap``."""
    home, away = (venue_goals[side] for side in SIDES)
    goals_key, opponent_role, averages = {
        "attack": ("scored", "defence", (home, away)),
        "defence": ("conceded", "attack", (away, home)),
    }[role]

    def apply_update(teams: Arrays) -> Arrays:
        estimate = (teams[goals_key] + prior_goals) / (teams["received"] + prior_goals)
        # Without a prior, a team with no goals has strength 0; treat its residual as 0.
        ratio = np.divide(
            estimate, teams[role], out=np.ones(len(estimate)), where=estimate > 0
        )
        residual = np.log(ratio)
        updated = estimate * np.exp(over_relaxation * np.tanh(residual))
        return teams | {role: updated, "gap": np.abs(residual).max()}

    return graph.exchange(
        state, lambda teams: teams[opponent_role], lambda _: averages
    ).mapValues(apply_update)
