"""Iterative message passing on the match graph, without reshuffling matches or team names.

Matches (edges) are sorted and split into shards once and are not shuffled between iterations. Teams
(vertices) are hash-partitioned into blocks, which store their state as arrays. In each iteration a
block sends each shard one value per team they share and receives one back. Sorting by competition
keeps a team's matches in few shards, so the messages are much smaller than the match data. Shard
and block sizes are bounded regardless of team or competition skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    floor,
    inline,
    posexplode,
    split,
    zeroifnull,
)

from pitchledger.schema import TEAM_COLUMNS, SCORE_COLUMNS, SIDES
from pitchledger.sources.storage import materialize, materialize_with_metrics

MATCHES_PER_SHARD = 500_000
SHARD_ORDER = ("competition_id", *TEAM_COLUMNS)

# A seat is a vertex replica: one (team, shard) pair.
SEATS_PER_BLOCK = 250_000

_CHECKPOINT_INTERVAL = 10
_HASH_COLUMNS = ("home_hash", "away_hash")

Arrays = dict[str, np.ndarray]


@dataclass
class MatchGraph:
    """A partitioned graph with integer-indexed teams as vertices and matches as edges.

    Attributes:
        shards: per shard, the ``home`` and ``away`` seat indices and both scores of its matches,
            in the requested sort order.
        teams: per block, the team totals and routing table. ``seats`` holds team indices grouped
            by shard, ``shards`` the shard ids, and ``starts`` each shard's offset into ``seats``.
        names: per ``block``, the ``keys`` of its teams.
    """

    shards: RDD
    teams: RDD
    names: DataFrame
    _held: list[RDD] = field(default_factory=list)
    _steps: int = 0

    def visit(
        self,
        state: RDD,
        send_fn: Callable[[Arrays], np.ndarray],
        compute_fn: Callable[[Arrays, np.ndarray], np.ndarray],
        receive_fn: Callable[[Arrays, np.ndarray], Arrays],
    ) -> RDD:
        """Run one scatter-gather round and return the updated state.

        ``send_fn`` emits one value per seat from each block, ``compute_fn`` processes the values
        on each shard, and ``receive_fn`` turns the replies into updates to the block's state.
        """

        def scatter(entry):
            block_id, teams = entry
            chunks = np.split(send_fn(teams), teams["starts"][1:])
            return (
                (shard_id, (block_id, chunk))
                for shard_id, chunk in zip(teams["shards"].tolist(), chunks)
            )

        def process_shard(entry):
            shard_id, ((matches,), messages) = entry
            block_ids, chunks = _sort_by_sender(messages)
            end_offsets = np.cumsum([len(chunk) for chunk in chunks])
            replies = np.split(
                compute_fn(matches, np.concatenate(chunks)), end_offsets[:-1]
            )
            return (
                (block_id, (shard_id, chunk))
                for block_id, chunk in zip(block_ids, replies)
            )

        def gather(group):
            (teams,), messages = group
            return teams | receive_fn(
                teams, np.concatenate(_sort_by_sender(messages)[1])
            )

        replies = _join_messages(state.flatMap(scatter), self.shards).flatMap(
            process_shard
        )
        return _join_messages(replies, state).mapValues(gather)

    def exchange(
        self,
        state: RDD,
        value_fn: Callable[[Arrays], np.ndarray],
        weights: Callable[[Arrays], tuple] = lambda matches: (1, 1),
    ) -> RDD:
        """Add ``received``, the weighted sum of opponent values over each team's matches.

        ``weights`` returns the home-team and away-team weights for a shard.
        """

        def sum_opponent_values(matches: Arrays, values: np.ndarray) -> np.ndarray:
            (home_weights, away_weights), home, away = (
                weights(matches),
                matches["home"],
                matches["away"],
            )
            return _sum_per_team(
                matches,
                home_weights * values[away],
                away_weights * values[home],
                len(values),
            )

        return self.visit(
            state,
            lambda teams: value_fn(teams)[teams["seats"]],
            sum_opponent_values,
            lambda teams, sums: {"received": np.bincount(teams["seats"], sums)},
        )

    def advance(self, state: RDD, *metric_fns: Callable[[Arrays], float]) -> np.ndarray:
        """Compute and persist ``state``, unpersist the previous one and return per-block metrics."""
        self._steps += 1
        state.persist()
        if self._steps % _CHECKPOINT_INTERVAL == 0:
            state.checkpoint()
        metrics = (
            state.values().map(lambda teams: [fn(teams) for fn in metric_fns]).collect()
        )
        self.release()
        self._held.append(state)
        return np.reshape(metrics, (-1, len(metric_fns))).T

    def release(self) -> None:
        """Unpersist the most recent state."""
        while self._held:
            self._held.pop().unpersist()

    def table(self, state: RDD, **column_types: str) -> DataFrame:
        """Materialize one row per team, with its ``key`` and the named state arrays as columns."""
        schema = ", ".join(
            ["block bigint", *(f"{name} array<double>" for name in column_types)]
        )
        block_rows = state.map(
            lambda e: (
                e[0],
                *(e[1][name].astype(float).tolist() for name in column_types),
            )
        )
        blocks = self.names.sparkSession.createDataFrame(
            block_rows, schema, verifySchema=False
        )
        num_partitions = state.getNumPartitions()
        names = self.names.repartition(num_partitions, "block").hint("shuffle_hash")
        teams = blocks.repartition(num_partitions, "block").join(names, "block")
        teams = teams.select(inline(arrays_zip("keys", *column_types)))
        typed_columns = (
            col(name).cast(data_type) for name, data_type in column_types.items()
        )
        return materialize(teams.select(col("keys").alias("key"), *typed_columns))


@contextmanager
def open_graph(
    matches: DataFrame,
    order: Sequence[str] | None = None,
    matches_per_shard: int = MATCHES_PER_SHARD,
    **totals: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[MatchGraph]:
    """Build a graph from valid matches and unpersist it on exit. A team's name is its ``key``.

    The default ``order`` co-locates each competition's matches. Each of the ``totals`` is a function
    of the goals scored and conceded, summed over each team's matches.
    """
    order = order or [name for name in SHARD_ORDER if name in matches.columns]
    shards, metrics = materialize_with_metrics(
        _build_shards(matches.orderBy(*order), matches_per_shard, totals),
        matches=zeroifnull(F.sum("matches")),
        seats=zeroifnull(F.sum(F.size("keys"))),
    )
    num_shard_partitions = max(math.ceil(metrics["matches"] / MATCHES_PER_SHARD), 1)
    num_blocks = max(math.ceil(metrics["seats"] / SEATS_PER_BLOCK), 1)
    blocks = materialize(_build_blocks(shards, num_blocks, list(totals)))
    routing_dtypes = {"seats": np.int32, "shards": np.int64, "starts": np.int64}
    graph = MatchGraph(
        _to_array_rdd(
            shards,
            "shard",
            dict.fromkeys((*SIDES, *SCORE_COLUMNS), np.int32),
            num_shard_partitions,
        ),
        _to_array_rdd(
            blocks,
            "block",
            routing_dtypes | dict.fromkeys(totals, np.float64),
            num_blocks,
        ),
        blocks.select("block", "keys"),
    )
    try:
        graph.shards.persist()
        yield graph
    finally:
        graph.shards.unpersist()
        graph.release()


def add_scope_prefix(matches: DataFrame, scope: str) -> DataFrame:
    """Prefix both team names with the numeric ``scope`` column, so teams are distinct per scope."""
    return matches.withColumns(
        {name: concat_ws(":", scope, name) for name in TEAM_COLUMNS}
    )


def split_scope_prefix(teams: DataFrame, scope: str, kind: str) -> DataFrame:
    """Split each ``key`` built by :func:`add_scope_prefix` into its scope value and ``team``."""
    parts = split("key", ":", 2)
    key_columns = parts[0].cast(kind).alias(scope), parts[1].alias("team")
    return teams.select(*key_columns, *teams.drop("key").columns)


def _build_shards(
    ordered: DataFrame, size: int, totals: dict[str, Callable]
) -> DataFrame:
    """Build one row per shard, with seats sorted by name hash so they are contiguous per block."""

    def encode_shard(shard_id: int, rows: pa.Table) -> pa.RecordBatch:
        names = pa.concat_arrays(
            rows[TEAM_COLUMNS[0]].chunks + rows[TEAM_COLUMNS[1]].chunks
        ).dictionary_encode()
        team_indices = names.indices.to_numpy()
        hashes = np.empty(len(names.dictionary), np.int32)
        hashes[team_indices] = np.concatenate(
            [rows[name].to_numpy() for name in _HASH_COLUMNS]
        )
        hash_order = np.argsort(hashes, kind="stable")
        goals = [rows[name].to_numpy() for name in SCORE_COLUMNS]
        matches = dict(
            zip(
                (*SIDES, *SCORE_COLUMNS),
                (*np.split(np.argsort(hash_order)[team_indices], 2), *goals),
            )
        )
        list_columns = {
            "keys": names.dictionary.take(hash_order),
            "hashes": hashes[hash_order],
        } | {
            name: _sum_per_team(
                matches, total_fn(*goals), total_fn(*goals[::-1]), len(hashes)
            )
            for name, total_fn in totals.items()
        }
        return pa.record_batch(
            {"shard": [shard_id], "matches": [len(rows)]}
            | {
                name: [values.astype(np.int32).tobytes()]
                for name, values in matches.items()
            }
            | {
                name: _to_single_list_array(values)
                for name, values in list_columns.items()
            }
        )

    def split_into_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Use a prime multiplier so shard ids distribute evenly over any number of partitions.
        first_shard_id = TaskContext.get().partitionId() * (2**31 - 1)
        for shard_id, rows in enumerate(
            _rechunk_batches(batches, size), first_shard_id
        ):
            yield encode_shard(shard_id, rows)

    schema_fields = [
        "shard bigint, matches bigint",
        *(f"{name} binary" for name in (*SIDES, *SCORE_COLUMNS)),
        "keys array<string>, hashes array<int>",
        *(f"{name} array<double>" for name in totals),
    ]
    team_hashes = (
        F.hash(team).alias(name) for team, name in zip(TEAM_COLUMNS, _HASH_COLUMNS)
    )
    return ordered.select(*TEAM_COLUMNS, *SCORE_COLUMNS, *team_hashes).mapInArrow(
        split_into_shards, ", ".join(schema_fields)
    )


def _build_blocks(shards: DataFrame, num_blocks: int, totals: list[str]) -> DataFrame:
    """Build one row per block, holding the teams in one hash range and their routing table."""

    def encode_block(key: tuple, seats: pa.Table) -> pa.Table:
        seats = seats.sort_by([("shard", "ascending"), ("pos", "ascending")])
        names = seats["keys"].combine_chunks().dictionary_encode()
        team_indices = names.indices.to_numpy()
        routing_table = team_indices, *np.unique(
            seats["shard"].to_numpy(), return_index=True
        )
        arrays = dict(zip(("seats", "shards", "starts"), routing_table))
        arrays |= {
            name: np.bincount(team_indices, seats[name].to_numpy()) for name in totals
        }
        binary_columns = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.table(
            {"block": [key[0].as_py()], "keys": _to_single_list_array(names.dictionary)}
            | binary_columns
        )

    block_id = floor((col("col.hashes") / 2**32 + 0.5) * num_blocks).alias("block")
    binary_fields = (
        f"{name} binary" for name in ("seats", "shards", "starts", *totals)
    )
    return (
        shards.select("shard", posexplode(arrays_zip("keys", "hashes", *totals)))
        .select(
            block_id, "shard", "pos", *(f"col.{name}" for name in ("keys", *totals))
        )
        .groupBy("block")
        .applyInArrow(
            encode_block,
            ", ".join(["block bigint, keys array<string>", *binary_fields]),
        )
    )


def _to_array_rdd(
    rows: DataFrame, key: str, dtypes: dict[str, type], num_partitions: int
) -> RDD:
    def decode_row(row):
        return row[key], {
            name: np.frombuffer(row[name], dtype) for name, dtype in dtypes.items()
        }

    return rows.select(key, *dtypes).rdd.map(decode_row).partitionBy(num_partitions)


def _join_messages(messages: RDD, recipients: RDD) -> RDD:
    """Cogroup recipients with their messages, co-partitioning so only messages are shuffled."""
    num_partitions = recipients.getNumPartitions()
    return recipients.cogroup(messages.partitionBy(num_partitions), num_partitions)


def _sort_by_sender(messages: Iterable[tuple]) -> tuple:
    return tuple(zip(*sorted(messages, key=lambda message: message[0])))


def _sum_per_team(
    matches: Arrays, home_values: np.ndarray, away_values: np.ndarray, seats: int
) -> np.ndarray:
    home_sums = np.bincount(matches["home"], home_values, seats)
    return home_sums + np.bincount(matches["away"], away_values, seats)


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, size)
            buffer = table.slice(size).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _to_single_list_array(values) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
