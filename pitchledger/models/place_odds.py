"""Estimate final league position probabilities by Monte Carlo simulation of remaining fixtures."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
)

from pitchledger.functions.outcomes import (
    DRAW_POINTS,
    LABELS,
    PROBABILITIES,
    WIN_POINTS,
    outcome_counts,
    score_label,
)
from pitchledger.models.encoding import join_side_lookup
from pitchledger.operators.leagues import MIN_MEMBER_MATCHES, find_unplayed_pairings
from pitchledger.operators.matches import explode_team_mentions
from pitchledger.operators.skew import Lookup
from pitchledger.operators.standings import compute_team_records
from pitchledger.schema import TEAM_COLUMNS
from pitchledger.sources.storage import materialize

# Split a league's simulations into tasks that each sample about this many results, in batches.
RESULTS_PER_TASK = 50_000_000
_SIMULATED_RESULTS_PER_BATCH = 500_000

_PLACE_PROBABILITY_SCHEMA = (
    "competition_id bigint, team string, place int, points bigint, probability double"
)


def estimate_place_probabilities(
    matches: DataFrame,
    num_simulations: int = 10_000,
    min_matches: int = MIN_MEMBER_MATCHES,
    seed: int = 0,
) -> DataFrame:
    """Return each league member's current points and ``probability`` per ``place`` for one season.

    Assumes a double round-robin. An outcome's probability is proportional to 1 plus its counts in
    the home team's home matches and the away team's away matches. Ties on points are broken at
    random. The standard error is at most ``0.5 / sqrt(num_simulations)``, and results are
    deterministic for a given seed.
    """
    matches = materialize(matches)
    members = compute_team_records(matches, ["competition_id"]).where(
        col("played") >= min_matches
    )
    members = materialize(members.select("competition_id", "team", "points"))
    record = array(*outcome_counts(score_label())).alias("record")
    records = Lookup.of(
        explode_team_mentions(matches)
        .groupBy("competition_id", "side", "team")
        .agg(record)
    )
    weights = [
        1 + col("home_record")[i] + col("away_record")[i] for i in range(len(LABELS))
    ]
    remaining = find_unplayed_pairings(matches, min_matches)
    fixtures = join_side_lookup(remaining, records, "record", "competition_id")
    probs = (
        (weight / sum(weights)).alias(name)
        for weight, name in zip(weights, PROBABILITIES)
    )

    target_tasks = ceil(count("*") ** 2 * num_simulations / RESULTS_PER_TASK)
    task_counts = Lookup.of(
        members.groupBy("competition_id").agg(
            least(target_tasks, lit(num_simulations)).alias("tasks")
        )
    )

    def replicate_per_task(df: DataFrame) -> GroupedData:
        joined = task_counts.join_onto(df, ["competition_id"])
        # Re-alias the columns to avoid ambiguous references when both cogroup sides share lineage.
        joined = joined.toDF(*joined.columns)
        replicated = joined.withColumn("task", explode(sequence(lit(1), "tasks")))
        return replicated.groupBy("competition_id", "task", "tasks")

    def simulate_group(key, table, remaining):
        competition_id, task_id, num_tasks = (part.as_py() for part in key)
        rng = np.random.default_rng([seed, competition_id % 2**64, task_id])
        table, num_teams = table.sort_by("team"), table.num_rows
        place_probs = _simulate_final_standings(
            table, remaining, math.ceil(num_simulations / num_tasks), rng
        )
        rows = table.take(np.repeat(np.arange(num_teams), num_teams))
        places = np.tile(np.arange(1, num_teams + 1, dtype=np.int32), num_teams)
        columns = {name: rows[name] for name in ("competition_id", "team", "points")}
        return pa.table(columns | {"place": places, "probability": place_probs})

    return (
        replicate_per_task(members)
        .cogroup(
            replicate_per_task(fixtures.select("competition_id", *TEAM_COLUMNS, *probs))
        )
        .applyInArrow(simulate_group, _PLACE_PROBABILITY_SCHEMA)
        .groupBy("competition_id", "team", "place", "points")
        .agg(F.round(avg("probability"), 12).alias("probability"))
    )


def _simulate_final_standings(
    table: pa.Table, remaining: pa.Table, num_simulations: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the fraction of simulations per team and final place, flattened by team then place."""
    num_teams, remaining = table.num_rows, remaining.sort_by(
        [(name, "ascending") for name in TEAM_COLUMNS]
    )
    home_idx, away_idx = (
        pc.index_in(remaining[name], table["team"]).to_numpy() for name in TEAM_COLUMNS
    )
    p_home = remaining["p_home"].to_numpy()
    p_draw = remaining["p_draw"].to_numpy()
    label_points = np.array([WIN_POINTS, DRAW_POINTS, 0.0])
    max_batch_size = _SIMULATED_RESULTS_PER_BATCH // (len(home_idx) + num_teams) + 1

    counts = np.zeros(num_teams * num_teams)
    for batch_start in range(0, num_simulations, max_batch_size):
        batch_size = min(max_batch_size, num_simulations - batch_start)
        samples = rng.random((batch_size, len(home_idx)))
        labels = (samples >= p_home).astype(np.intp) + (samples >= p_home + p_draw)
        # Add a random fraction of a point to break ties.
        points = table["points"].to_numpy() + rng.random((batch_size, num_teams))
        row_offsets = np.arange(batch_size)[:, None] * num_teams
        for team_idx, match_points in (
            (home_idx, label_points[labels]),
            (away_idx, label_points[2 - labels]),
        ):
            np.add.at(
                points.reshape(-1),
                (row_offsets + team_idx).ravel(),
                match_points.ravel(),
            )
        team_place_idx = np.argsort(-points) * num_teams + np.arange(num_teams)
        counts += np.bincount(team_place_idx.ravel(), minlength=len(counts))
    return counts / num_simulations
