"""Approximate nearest neighbour search over an inverted file (IVF) index, with early pruning.

Distances are accumulated one block of dimensions at a time. After a random rotation, the partial
distance gives a good estimate of the full one. A candidate is pruned as soon as that estimate
rejects the hypothesis that it is nearer than the query's current k-th neighbour (Gao and Long,
"High-dimensional approximate nearest neighbor search", 2023). The remaining candidates are reranked
by exact distance on the original vectors.

The inverted lists are concatenated and split into equal-sized shards, so a large list spans several
shards. Queries are shuffled in blocks to the shards that hold their lists; neither side is broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from pitchledger.llm.sampling import by_lot
from pitchledger.llm.words import concat_ranges, to_struct_array
from pitchledger.operators.skew import Lookup, top_n_per_group
from pitchledger.sources.storage import materialize
from pitchledger.sources.tables import create_local_dataframe

# Approximate number of vector components per task, for indexed vectors and queries each.
TASK_VALUES = 2**21

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for training and searching an index.

    Attributes:
        sample_rows: maximum number of vectors to sample. Half are used to fit the centroids, and
            the rest to measure recall against brute-force search.
        recall: target fraction of true neighbours contained in the probed lists.
        block: number of dimensions processed between pruning tests.
        margin: confidence margin of a pruning test; its error rate is about ``exp(-margin ** 2)``.
    """

    sample_rows: int = 40_000
    recall: float = 0.98
    block: int = 16
    margin: float = 2.1
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index that stores each valid vector in the inverted list of its nearest centroid.

    Attributes:
        entries: ``vec_id``, ``embedding`` and ``list``, materialized in shared storage.
        sizes: number of vectors per list.
        probes: number of lists to probe per query.
    """

    entries: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    probes: int
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "VectorIndex":
        """Build an index from rows of ``vec_id`` and ``embedding``.

        Rows with a null id are dropped, as are vectors that are null, all zero, contain a null or
        non-finite component, or differ from the most common length. Duplicate ids are resolved by
        keeping the lexicographically smallest vector.
        """
        valid_df = materialize(_clean_vectors(vectors))
        length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        dimensions, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_df = valid_df.where(size("embedding") == dimensions)
        row_hash = xxhash64("vec_id", lit(settings.seed))
        sampled_ids = by_lot(
            valid_df.select("vec_id"), row_hash, num_vectors, settings.sample_rows
        )
        sample = (
            valid_df.join(broadcast(sampled_ids), "vec_id")
            .withColumn("lot", row_hash)
            .toArrow()
        )
        sample = _to_matrix(sample.sort_by("lot")["embedding"], dimensions)

        centroids = _fit_k_means(
            sample[::2], max(min(math.isqrt(num_vectors), len(sample) // 40), 1)
        )
        probes = _probes_for_recall(sample[1::2], centroids, settings.recall)

        @arrow_udf("bigint")
        def assign_list(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                _nearest_centroids(_to_matrix(embeddings, dimensions), centroids)
            )

        entries = materialize(valid_df.withColumn("list", assign_list("embedding")))
        list_counts = dict(entries.groupBy("list").count().collect())
        sizes = np.array(
            [list_counts.get(list_id, 0) for list_id in range(len(centroids))]
        )
        return cls(entries, centroids, sizes, probes, settings)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return ``k`` approximate nearest neighbours per query, or all if the index has fewer.

        Queries have the same schema as the indexed vectors, and invalid ones return no rows. A
        vector with the same id as the query is excluded. Ties are broken by the smaller id.

        Returns:
            ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the Euclidean distance).
        """
        spark = queries.sparkSession
        dimensions = self.centroids.shape[1]
        rows_per_task = max(TASK_VALUES // dimensions, 1)
        rows_per_core = (
            int(self.sizes.sum()) // spark.sparkContext.defaultParallelism + 1
        )
        rows_per_shard = min(rows_per_task, rows_per_core)
        list_offsets = np.cumsum(self.sizes) - self.sizes
        # One row per list, so the size of this table is bounded by the sample size.
        layout = zip(
            range(len(list_offsets)), list_offsets.tolist(), self.sizes.tolist()
        )
        layout = create_local_dataframe(
            spark, list(layout), "list bigint, first bigint, size bigint"
        )
        position = col("first") + pmod(xxhash64("vec_id"), "size")
        sharded_entries = self.entries.join(broadcast(layout), "list").select(
            *self.entries.columns, floor(position / rows_per_shard).alias("shard")
        )

        queries = materialize(
            _clean_vectors(queries).where(size("embedding") == dimensions)
        )
        routed_queries = self._visits(queries, list_offsets, rows_per_shard, k)
        num_blocks = ceil(count("*") / rows_per_task).alias("blocks")
        blocks_per_shard = Lookup.of(routed_queries.groupBy("shard").agg(num_blocks))
        grouped_queries, grouped_entries = (
            blocks_per_shard.join_onto(df, ["shard"])
            .withColumn("block", block)
            .groupBy("shard", "block")
            for df, block in (
                (routed_queries, pmod(xxhash64("vec_id"), "blocks")),
                (sharded_entries, explode(sequence(lit(0), col("blocks") - 1))),
            )
        )
        settings = self.settings

        def scan_shard(queries, entries):
            return _ShardScan(queries, dimensions, k, settings).through(entries)

        candidates = grouped_queries.cogroup(grouped_entries).applyInArrow(
            scan_shard, _NEIGHBOURS_SCHEMA
        )
        return top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k).select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )

    def _visits(
        self, queries: DataFrame, firsts: np.ndarray, rows_per_shard: int, k: int
    ) -> DataFrame:
        """Return one row per query and target ``shard``, with ``lists`` to probe, nearest first."""
        centroids = self.centroids
        sizes = self.sizes
        probes = self.probes
        shard_bounds = zip(
            firsts // rows_per_shard, (firsts + sizes - 1) // rows_per_shard + 1
        )
        shards_by_list = [range(*bounds) for bounds in shard_bounds]

        @arrow_udf("lists array<bigint>, shards array<bigint>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            lists = []
            for _, distances in _distance_blocks(
                _to_matrix(embeddings, len(centroids.T)), centroids
            ):
                for order in np.argsort(distances, kind="stable"):
                    # Probe enough lists to return k results, even if one contains the query itself.
                    min_probes = np.searchsorted(np.cumsum(sizes[order]), k + 1) + 1
                    probed = order[: max(probes, min_probes)]
                    lists.append(probed[sizes[probed] > 0])
            shards = [
                sorted(set().union(*(shards_by_list[list_id] for list_id in probed)))
                for probed in lists
            ]
            array_type = pa.list_(pa.int64())
            return to_struct_array(
                lists=pa.array(lists, array_type), shards=pa.array(shards, array_type)
            )

        return queries.withColumn("route", route_queries("embedding")).select(
            "vec_id", "embedding", "route.lists", explode("route.shards").alias("shard")
        )


class _ShardScan:
    """A scan of one shard for a block of queries, tracking each query's current top k neighbours."""

    def __init__(
        self, queries: pa.Table, dimensions: int, k: int, settings: IndexSettings
    ):
        self.ids = queries["vec_id"].to_numpy()
        self.lists = queries["lists"].combine_chunks()
        self.vectors = _to_matrix(queries["embedding"], dimensions)
        self.settings = settings
        gaussian = np.random.default_rng(settings.seed).normal(
            size=(dimensions, dimensions)
        )
        self.rotation = np.linalg.qr(gaussian).Q
        self.blocks = self._column_blocks(self.vectors)
        # Allow for floating-point error in the rotation so that tied candidates are not pruned.
        self.slack = 1e-12 * (self.vectors**2).sum(axis=1)
        self.scores = np.full((len(self.ids), k), np.inf)
        self.found = np.zeros((len(self.ids), k), np.int64)

    def through(self, entries: pa.Table) -> pa.Table:
        """Scan the shard's lists, starting with each query's nearest to tighten its pruning bound."""
        entries = entries.sort_by("list")
        entry_list_ids = entries["list"].to_numpy()
        ids = entries["vec_id"].to_numpy()
        vectors = _to_matrix(entries["embedding"], len(self.rotation))
        blocks = self._column_blocks(vectors)
        for queries, list_id in self._appointments(entry_list_ids):
            start, end = np.searchsorted(entry_list_ids, [list_id, list_id + 1])
            for offset in range(start, end, _BLOCK_ROWS):
                batch = slice(offset, min(offset + _BLOCK_ROWS, end))
                query_idx, row_idx = self._survivors(
                    queries, [block[batch] for block in blocks]
                )
                self._admit(query_idx, ids[batch][row_idx], vectors[batch][row_idx])
        query_idx, rank = np.nonzero(self.scores < np.inf)
        columns = (
            self.ids[query_idx],
            self.found[query_idx, rank],
            self.scores[query_idx, rank],
        )
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    def _appointments(
        self, entry_list_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int]]:
        lists = self.lists.flatten().to_numpy()
        in_shard = np.isin(lists, entry_list_ids)
        queries = self.lists.value_parent_indices().to_numpy()[in_shard]
        lists = lists[in_shard]
        probe_keys = np.column_stack([np.diff(queries, prepend=-1) == 0, lists])
        probe_keys, key_idx, counts = np.unique(
            probe_keys, axis=0, return_inverse=True, return_counts=True
        )
        query_groups = np.split(
            queries[np.argsort(key_idx, kind="stable")], np.cumsum(counts)
        )
        for (_, list_id), query_group in zip(probe_keys, query_groups):
            for start in range(0, len(query_group), _BLOCK_ROWS):
                yield query_group[start : start + _BLOCK_ROWS], list_id

    def _column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        split_points = range(
            self.settings.block, len(self.rotation), self.settings.block
        )
        return [
            vectors @ columns
            for columns in np.split(self.rotation, split_points, axis=1)
        ]

    def _survivors(
        self, queries: np.ndarray, blocks: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) index pairs that pass the pruning test for every block."""
        num_rows = len(blocks[0])
        dimensions = len(self.rotation)
        query_idx = np.repeat(queries, num_rows)
        row_idx = np.tile(np.arange(num_rows), len(queries))
        partial_sq_dist = _squared_distances(self.blocks[0][queries], blocks[0]).ravel()
        dims_seen = 0
        for query_block, entry_block in zip(self.blocks, blocks):
            if dims_seen:
                diffs = query_block.take(query_idx, axis=0) - entry_block.take(
                    row_idx, axis=0
                )
                partial_sq_dist += np.einsum("ij,ij->i", diffs, diffs)
            dims_seen += query_block.shape[1]
            bound_scale = min(
                dims_seen
                / dimensions
                * (1 + self.settings.margin / dims_seen**0.5) ** 2,
                1 + 1e-9,
            )
            within_bound = (
                partial_sq_dist
                <= bound_scale * self.scores[query_idx, -1] ** 2 + self.slack[query_idx]
            )
            query_idx = query_idx[within_bound]
            row_idx = row_idx[within_bound]
            partial_sq_dist = partial_sq_dist[within_bound]
        return query_idx, row_idx

    def _admit(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Compute exact distances to the candidates and update each query's top k."""
        scores = np.sqrt(((self.vectors[query_idx] - vectors) ** 2).sum(axis=1))
        scores[ids == self.ids[query_idx]] = np.inf
        k = self.scores.shape[1]
        unique_queries, candidate_counts = np.unique(query_idx, return_counts=True)
        scores = np.concatenate([scores, self.scores[unique_queries].ravel()])
        ids = np.concatenate([ids, self.found[unique_queries].ravel()])
        order = np.lexsort(
            [ids, scores, np.concatenate([query_idx, np.repeat(unique_queries, k)])]
        )
        top_k = order[concat_ranges(candidate_counts + k) < k].reshape(-1, k)
        self.scores[unique_queries], self.found[unique_queries] = (
            scores[top_k],
            ids[top_k],
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_non_zero = exists("embedding", lambda value: value != 0)
    return (
        vectors.where(col("vec_id").isNotNull() & is_finite & is_non_zero)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values = pa.chunked_array(embeddings).combine_chunks().flatten()
    return values.to_numpy().astype(float).reshape(-1, dimensions)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _distance_blocks(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(left), _BLOCK_ROWS):
        batch = slice(start, start + _BLOCK_ROWS)
        yield batch, _squared_distances(left[batch], right)


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.zeros(len(vectors), np.int64)
    for batch, distances in _distance_blocks(vectors, centroids):
        nearest[batch] = distances.argmin(axis=1)
    return nearest


def _fit_k_means(
    shuffled: np.ndarray, num_clusters: int, iterations: int = 10
) -> np.ndarray:
    centroids = np.resize(shuffled[:num_clusters], (num_clusters, shuffled.shape[1]))
    for _ in range(iterations):
        assignments = _nearest_centroids(shuffled, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, shuffled)
        sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _probes_for_recall(
    sample: np.ndarray,
    centroids: np.ndarray,
    recall: float,
    num_queries: int = 500,
    k: int = 10,
) -> int:
    """Estimate how many lists must be probed to reach the target ``recall`` on the sample."""
    if len(centroids) == 1:
        return 1
    list_ids = _nearest_centroids(sample, centroids)
    required_probes = []
    for batch, distances in _distance_blocks(sample[:num_queries], sample):
        np.fill_diagonal(distances[:, batch], np.inf)
        neighbours = np.argpartition(distances, k)[:, :k]
        ranks = (
            _squared_distances(sample[:num_queries][batch], centroids)
            .argsort(stable=True)
            .argsort()
        )
        required_probes.append(
            np.take_along_axis(ranks, list_ids[neighbours], axis=1) + 1
        )
    return int(np.quantile(np.concatenate(required_probes), recall, method="higher"))
