"""Near-duplicate detection using LSH banding, exact Jaccard verification and connected components.

Documents that share an LSH bucket are candidates, but a bucket's pairs are never materialized:

1. Each bucket votes for its shortest document, and each document is compared with the one that most
   of its buckets vote for. This merges a group of copies of any size with one comparison per member.
2. Only buckets that still span several groups remain unresolved. A document is pruned from them if
   its group shares too few shingles with all other groups combined to reach the threshold, which
   clears the hot buckets caused by boilerplate text.
3. The remaining documents are keyed by the largest group in their bucket and compared exactly, in
   tiles (pairs of blocks) of bounded size. Each tile emits only the edges needed to connect its
   matches.

No step loses a match between two documents that share a bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from pitchledger.llm.sketches import band_keys, shingle_sets, compute_sketches
from pitchledger.llm.words import map_texts, run_start_mask, to_struct_array
from pitchledger.operators.graphs import connected_components, map_nodes_to_components
from pitchledger.operators.skew import (
    Lookup,
    Transform,
    broadcast_if_small,
    with_group_totals,
)
from pitchledger.sources.storage import materialize, scratch_tables

# Approximate limits on the number of documents and shingles on each side of a tile.
BLOCK_DOCUMENTS = 100
BLOCK_SHINGLES = 200_000

_MATRIX_COLUMNS = 8192


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with a probability of about
    ``(1 - s ** band_size) ** bands``. With the defaults that is one in a million at 0.75, and one
    in 600 million at 0.8.

    Attributes:
        words: number of words per shingle.
        percent: minimum Jaccard similarity for two documents to match, as a percentage.
    """

    words: int = 5
    percent: int = 75
    bands: int = 51
    band_size: int = 5


def find_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Assign each document to its connected component in the near-duplicate graph.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields
    one shingle. A null or blank text has no shingles and matches nothing. Texts are never
    truncated. Rows with the same ``doc_id`` are treated as one document, with the matches of all
    its texts and the size of the largest. Rows with a null ``doc_id`` are dropped.

    Returns:
        ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group), ``kept``
        (whether the document has that id) and ``n_rows``.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), "text"
    )
    with scratch_tables(docs.sparkSession) as checkpoint:
        sketches = checkpoint(
            texts.select("doc_id", _sketch_column(settings)).select(
                "doc_id", "sketch.*"
            )
        )
        candidates = Lookup.of(_find_candidate_ids(sketches))
        texts = checkpoint(candidates.join_onto(texts, ["doc_id"]))
        banded = _explode_buckets(candidates.join_onto(sketches, ["doc_id"]))
        shortest_doc_id = min_by("doc_id", _sort_key("size", "doc_id"))
        members = checkpoint(
            with_group_totals(banded, ["bucket"], count("*") > 1, host=shortest_doc_id)
        )

        first_pass = _merge_linked_groups(
            _assign_hosts(members), texts, settings, among_guests=False
        )
        members = map_nodes_to_components(
            members.drop("host").withColumn("group", col("doc_id")), "group", first_pass
        )
        second_pass = _merge_linked_groups(
            _find_unresolved_members(members, texts, settings, checkpoint),
            texts,
            settings,
            True,
        )

        groups = sketches.groupBy("doc_id").agg(F.max("size"), count("*"))
        groups = groups.toDF("doc_id", "n_shingles", "n_rows").withColumn(
            "group", col("doc_id")
        )
        return materialize(
            map_nodes_to_components(
                map_nodes_to_components(groups, "group", first_pass),
                "group",
                second_pass,
            ).select(
                "doc_id",
                "n_shingles",
                col("group").alias("component_id"),
                (col("doc_id") == col("group")).alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row with the smallest id in each group from :func:`find_duplicate_groups`."""
    representatives = find_duplicate_groups(docs, settings).where("kept")
    unique_id_docs, duplicate_id_docs = (
        docs.join(
            broadcast_if_small(representatives.where(condition).select("doc_id")),
            "doc_id",
            "left_semi",
        )
        for condition in ("n_rows = 1", "n_rows > 1")
    )
    return unique_id_docs.union(duplicate_id_docs.dropDuplicates(["doc_id"]))


def _sketch_column(settings: SimilaritySettings) -> Column:
    def sketch_batch(texts: list[bytes]) -> pa.Array:
        sets = shingle_sets(texts, settings.words)
        sizes = np.array(list(map(len, sets)))
        keys = band_keys(
            compute_sketches(sets, settings.bands * settings.band_size), settings.bands
        )
        offsets = np.cumsum([0, *(sizes > 0) * settings.bands])
        buckets = pa.ListArray.from_arrays(offsets, keys[sizes > 0].ravel())
        return to_struct_array(size=sizes, buckets=buckets)

    return map_texts(sketch_batch, "size bigint, buckets array<bigint>").alias("sketch")


def _explode_buckets(sketches: DataFrame) -> DataFrame:
    return sketches.select("doc_id", "size", explode("buckets").alias("bucket"))


def _find_candidate_ids(sketches: DataFrame) -> DataFrame:
    """Return the ids of documents that share at least one bucket. Most documents share none."""
    buckets = (
        _explode_buckets(sketches)
        .groupBy("bucket")
        .agg(F.min("doc_id"), count("*").alias("n"))
    )
    singletons = buckets.where("n = 1").select("min(doc_id)", lit(-1))
    bucket_counts = sketches.select("doc_id", size("buckets").alias("shared"))
    shared_counts = (
        bucket_counts.union(singletons)
        .groupBy("doc_id")
        .agg(F.sum("shared").alias("shared"))
    )
    return shared_counts.where("shared > 0").select("doc_id")


def _assign_hosts(members: DataFrame) -> DataFrame:
    """Assign each document to the most frequent ``host`` of its buckets, and each host to itself."""
    votes = members.where("doc_id != host").groupBy("doc_id", "size", "host").count()
    top_host = max_by("host", _sort_key("count", "host")).alias("host")
    assignments = votes.groupBy("doc_id", "size").agg(top_host)
    # A host always occupies a single block, regardless of its size.
    hosts = assignments.select(
        "host", col("host").alias("doc_id"), lit(0).alias("size")
    ).distinct()
    return assignments.unionByName(hosts).withColumn("group", col("doc_id"))


def _sort_key(order_by: str, name: str) -> Column:
    """Build a numeric key that sorts by ``order_by`` and breaks ties consistently across buckets."""
    return col(order_by) * 2**24 + pmod(F.hash(name), lit(2**24))


def _find_unresolved_members(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings, keep: Transform
) -> DataFrame:
    """Return members that could still match another group, with their bucket's largest group."""
    has_multiple_groups = F.min("group") != F.max("group")
    members = keep(with_group_totals(members, ["bucket"], has_multiple_groups))
    documents = Lookup.of(members.select("doc_id", "group").distinct())
    shared_counts = _count_shared_shingles(
        documents.join_onto(texts, ["doc_id"]), settings.words
    )
    groups = Lookup.of(
        shared_counts.join(documents.table.groupBy("group").count(), "group")
    )
    groups = groups.view(lambda df: df.withColumnRenamed("count", "documents"))
    candidates = groups.join_onto(members, ["group"]).where(
        100 * col("common") >= settings.percent * col("size")
    )
    largest_group = max_by("group", _sort_key("documents", "group"))
    return with_group_totals(
        candidates, ["bucket"], has_multiple_groups, host=largest_group
    )


def _count_shared_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Count the distinct shingles that each ``group`` shares with any other, as ``common``."""

    def shingle_batch(batch: list[bytes]) -> pa.Array:
        sets = [
            shingles.view(np.int64) for shingles in shingle_sets(batch, shingle_size)
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    # Unlike explode, explode_outer does not evaluate the UDF a second time to filter out empty sets.
    shingle = explode_outer(map_texts(shingle_batch, "array<bigint>")).alias("shingle")
    group_shingles = texts.select("group", shingle).distinct()
    shingle_counts = group_shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), count("*").alias("n")
    )
    unshared = shingle_counts.where("n = 1").select("group", lit(-1))
    deltas = group_shingles.select("group", lit(1).alias("change")).union(unshared)
    return deltas.groupBy("group").agg(F.sum("change").alias("common"))


def _merge_linked_groups(
    members: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
    among_guests: bool,
) -> Lookup:
    """Verify candidate pairs and return the connected components of the matching groups.

    Each ``host`` covers the documents in its own group and those assigned from other groups
    (guests). Guests are compared with the host group, and with each other if ``among_guests``.
    """

    def verify_tile(key, tile):
        sets = shingle_sets(tile["text"].to_pylist(), settings.words)
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block_id.as_py())
            for block_id in key[1:]
        )
        sizes = np.array(list(map(len, sets)))
        intersection = _intersection_sizes(
            [sets[row] for row in left], [sets[row] for row in right]
        )
        union = sizes[left, None] + sizes[right] - intersection
        a, b = np.nonzero(
            (100 * intersection >= settings.percent * union) & (union > 0)
        )
        groups, group_indices = np.unique(tile["group"].to_numpy(), return_inverse=True)
        roots = groups[
            _label_components(
                len(groups), group_indices[left[a]], group_indices[right[b]]
            )
        ]
        return pa.table({"a": groups[roots != groups], "b": roots[roots != groups]})

    block_assignments = broadcast_if_small(_assign_blocks(members, among_guests))
    tiles = texts.join(block_assignments, "doc_id").select(
        "host",
        "group",
        "block",
        col("text").cast("binary"),
        explode("meets").alias("other"),
    )
    tile_keys = {"left": least("block", "other"), "right": greatest("block", "other")}
    by_tile = tiles.withColumns(tile_keys).drop("other").groupBy("host", *tile_keys)
    return Lookup.of(
        connected_components(by_tile.applyInArrow(verify_tile, "a bigint, b bigint"))
    )


def _assign_blocks(members: DataFrame, among_guests: bool) -> DataFrame:
    """Hash each host's documents into blocks, and list the blocks to compare with in ``meets``.

    Blocks of the host's own group are numbered from -1 down, and all others from 0 up.
    """
    assignments = materialize(
        members.select("host", "doc_id", "group", "size").distinct()
    )
    is_guest = col("group") != col("host")
    block_fraction = greatest(col("size") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS))
    block_counts = {
        name: ceil(F.sum(when(condition, least(block_fraction, lit(1.0)))))
        for name, condition in (("guest_blocks", is_guest), ("own_blocks", ~is_guest))
    }
    guest_blocks, own_blocks = map(col, block_counts)
    doc_hash = xxhash64("doc_id")
    block = when(is_guest, pmod(doc_hash, guest_blocks)).otherwise(
        -1 - pmod(doc_hash, own_blocks)
    )
    guest_targets = sequence(-own_blocks, guest_blocks - 1 if among_guests else lit(-1))
    target_blocks = when(is_guest, guest_targets).otherwise(
        sequence(lit(0), guest_blocks - 1)
    )
    return with_group_totals(assignments, ["host"], **block_counts).select(
        "doc_id", "host", "group", block.alias("block"), target_blocks.alias("meets")
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each left and right set, using indicator matrix products."""
    counts = np.zeros((len(left), len(right)))
    shingles = np.concatenate(left + right)
    order = np.argsort(shingles, kind="stable")
    rows = np.repeat(np.arange(len(left + right)), list(map(len, left + right)))[order]
    columns = np.cumsum(run_start_mask(shingles[order])) - 1
    left_counts = np.bincount(columns, rows < len(left))
    in_both = ((left_counts > 0) & (left_counts < np.bincount(columns)))[columns]
    rows = rows[in_both]
    columns = np.cumsum(run_start_mask(columns[in_both])) - 1
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        matrix = np.zeros(
            (len(left + right), columns[chunk][-1] - start + 1), np.float32
        )
        matrix[rows[chunk], columns[chunk] - start] = 1
        counts += matrix[: len(left)] @ matrix[len(left) :].T
    return counts


def _label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given the edges ``(a, b)``."""
    labels = np.arange(num_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, np.concatenate([a, b]), labels[np.concatenate([b, a])])
        labels = labels[labels]
    return labels
