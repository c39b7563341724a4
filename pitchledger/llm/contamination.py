"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of positional shingles. A document span that contains ``k``
of a window's ``n`` shingles must contain at least one of any ``n - k + 1`` of them, so only that
prefix is joined, ordered by ascending corpus frequency (Chaudhuri, Ganti and Kaushik, 2006). The
position of the joined shingle determines the window's alignment. Candidates that extend beyond the
document are dropped, and the rest are verified by exact word comparison.

The corpus is scanned twice and never shuffled. A fixed-size Bloom filter discards almost all of its
shingles during the scan, and the benchmark can be of any size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pitchledger.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    map_text_chunks,
    map_texts,
    to_struct_array,
)
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.skew import Lookup, broadcast_if_small
from pitchledger.sources.storage import materialize

# 8 MB, giving a false positive rate of about 1/64 per million shingles in the filter.
SIEVE_BITS = 2**26

_PROBES = "n_words bigint, probes array<struct<token bigint, position bigint, context binary>>"


@dataclass(frozen=True)
class OverlapSettings:
    """Criteria for matching a benchmark item in a document.

    Attributes:
        window: number of consecutive item words to search for. A shorter item is one window.
        shingle: number of words per shingle. A shorter window is one shingle.
        percent: percentage of a window's shingles that must match by position; 100 requires an
            exact match.
    """

    window: int = 10
    shingle: int = 4
    percent: int = 100

    @property
    def reach(self) -> int:
        """The maximum word offset of a shingle within a window."""
        return max(self.window - self.shingle, 0)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Locate windows of the benchmark items (``item_id``, ``text``) in each row of ``docs``.

    Words are split on non-alphanumeric ASCII characters, with A-Z lowercased. Null and empty texts
    have no words, and texts are never truncated. Each row of ``docs`` gets the result for its own
    text, even if its id is null or duplicated. Duplicate items count once. An item with a null id
    still produces matches but is omitted from ``item_ids``.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit`` (number of words inside a match), ``spans`` (those words
        as disjoint, half-open ranges of zero-based word indices) and sorted ``item_ids``.
    """
    windows = Lookup.of(_build_benchmark_windows(benchmark, settings.window))
    prefixes = Lookup.of(
        _select_prefix_shingles(windows.table.select("window"), docs, settings)
    )
    # Wrap the join key in a struct so that null ids compare equal.
    row_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("row")
    probed = _extract_probes(_Sieve.of(prefixes.table), settings).alias("probed")
    scanned = materialize(docs.select(row_key, probed).select("row", "probed.*"))

    probes = scanned.select("row", "n_words", inline("probes"))
    occurrences = _verify_candidates(prefixes.join_onto(probes, ["token"]), settings)
    matches = (
        windows.join_onto(occurrences, ["window"])
        .groupBy("row")
        .agg(
            _union_arrays("hit").alias("hit"),
            _union_arrays("item_ids").alias("item_ids"),
        )
        .select(
            "row",
            size("hit").alias("n_hit"),
            _collapse_to_ranges("hit").alias("spans"),
            "item_ids",
        )
    )
    return (
        Lookup.of(matches)
        .join_onto(scanned.drop("probes"), ["row"], "left")
        .select(
            "row.doc_id",
            "n_words",
            zeroifnull("n_hit").cast("bigint").alias("n_hit"),
            *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Drop all rows for any ``doc_id`` with a text that matches a benchmark window."""
    contaminated = find_contamination(docs, benchmark, settings).where("n_hit > 0")
    ids = broadcast_if_small(contaminated.select("doc_id").distinct()).alias("found")
    same_id = col("docs.doc_id").eqNullSafe(col("found.doc_id"))
    return docs.alias("docs").join(ids, same_id, "left_anti")


@dataclass(frozen=True)
class _Sieve:
    """Single-hash Bloom filter over shingles, with few false positives and no false negatives."""

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_Sieve":
        bit_index = pmod("token", lit(SIEVE_BITS))
        mask = bit_or(expr("shiftleft(1L, int(token & 63))")).alias("mask")
        cell_masks = (
            shingles.groupBy(shiftright(bit_index, 6).alias("cell")).agg(mask).toArrow()
        )
        bitset = np.zeros(SIEVE_BITS // 64, np.int64)
        bitset[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
        return cls(bitset, shingles.agg(collect_set("width")).first()[0] or [1])

    def sift(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes and starting word indices of shingles that pass, sorted by position."""
        tokens, starts = [], []
        for width in self.widths:
            hashes = words.runs(width).view(np.int64)
            in_filter = self.bits[(hashes >> 6) % len(self.bits)] >> (hashes & 63) & 1
            starts.append(np.flatnonzero(in_filter & (words.remaining >= width)))
            tokens.append(hashes[starts[-1]])
        order = np.argsort(np.concatenate(starts), kind="stable")
        return np.concatenate(tokens)[order], np.concatenate(starts)[order]


def _build_benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Return each distinct ``window`` (space-joined words) and the ``item_ids`` containing it."""

    def extract_windows(texts: list[bytes]) -> pa.Array:
        items = (text.translate(PUNCTUATION_TRANSLATION).split() for text in texts)
        windows = [
            [
                b" ".join(words[i : i + length])
                for i in range(max(len(words) - length, 0) + 1)
            ]
            for words in items
        ]
        return pa.array(windows, pa.list_(pa.binary()))

    return (
        benchmark.select(
            "item_id", explode_outer(map_texts(extract_windows, "array<binary>"))
        )
        .groupBy(col("col").cast("string").alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .where("window != ''")
    )


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Select each window's rarest shingles, so that any match must contain at least one."""

    def hash_shingles(texts: list[bytes]) -> pa.Array:
        hashes = TokenizedTexts(texts, PUNCTUATION_TRANSLATION).shingles(
            settings.shingle
        )
        return pa.array(
            [tokens.view(np.int64) for tokens in hashes], pa.list_(pa.int64())
        )

    length = size(split("window", " "))
    shingles = materialize(
        windows.select(
            "window",
            length.alias("length"),
            least(length, lit(settings.shingle)).alias("width"),
            posexplode_outer(map_texts(hash_shingles, "array<bigint>", "window")),
        ).withColumnsRenamed({"pos": "offset", "col": "token"})
    )
    bloom_filter = _Sieve.of(shingles)

    def count_shingles(texts: list[bytes]) -> pa.RecordBatch:
        tokens, _ = bloom_filter.sift(TokenizedTexts(texts, PUNCTUATION_TRANSLATION))
        return pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["token", "frequency"]
        )

    partial_counts = map_text_chunks(
        docs, count_shingles, "token bigint, frequency bigint"
    )
    frequencies = Lookup.of(
        partial_counts.groupBy("token").agg(*sum_columns("frequency"))
    )
    # Shingles absent from the corpus rank as rarest, then are dropped because they cannot match.
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "token", "offset"
    )
    return (
        frequencies.join_onto(shingles, ["token"], "left")
        .withColumn("rank", row_number().over(rarest_first))
        .where(
            (col("rank") <= _max_missing_shingles(settings) + 1)
            & col("frequency").isNotNull()
        )
        .select(shingles.columns)
    )


def _max_missing_shingles(settings: OverlapSettings) -> Column:
    """Return the maximum number of a window's shingles that can be missing from a match."""
    return floor((col("length") - col("width") + 1) * (100 - settings.percent) / 100)


def _extract_probes(bloom_filter: _Sieve, settings: OverlapSettings) -> Column:
    """Return each text's word count and candidate prefix shingles with their surrounding words."""

    def build_probes(texts: list[bytes]) -> pa.Array:
        words = TokenizedTexts(texts, PUNCTUATION_TRANSLATION)
        tokens, indices = bloom_filter.sift(words)
        first = indices - np.minimum(words.positions[indices], settings.reach)
        last = indices + np.minimum(words.remaining[indices], settings.window) - 1
        byte_ranges = zip(words.starts[first], words.starts[last] + words.lengths[last])
        contexts = pa.array(
            [words.folded[start:end] for start, end in byte_ranges], pa.binary()
        )
        probes = to_struct_array(
            token=tokens, position=words.positions[indices], context=contexts
        )
        probes_per_row = pa.ListArray.from_arrays(
            np.searchsorted(indices, words.bounds), probes
        )
        return to_struct_array(n_words=words.counts, probes=probes_per_row)

    return map_texts(build_probes, _PROBES)


def _verify_candidates(candidates: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Keep candidates whose aligned window fits in the document and meets the overlap threshold."""
    start = col("position") - col("offset")
    length = col("length")
    width = col("width")
    context_offset = least("position", lit(settings.reach)).cast("int") - col("offset")
    aligned = candidates.where(
        (start >= 0) & (start + length <= col("n_words"))
    ).withColumns(
        {
            "seen": F.slice(
                split(col("context").cast("string"), " +"), context_offset + 1, length
            ),
            "wanted": split("window", " "),
        }
    )
    missing = F.filter(
        sequence(lit(1), length - width + 1),
        lambda pos: F.slice("seen", pos, width) != F.slice("wanted", pos, width),
    )
    # Spark may reorder predicates, and a slice starting before the first word would fail.
    is_match = when(start >= 0, size(missing) <= _max_missing_shingles(settings))
    hit_positions = sequence(start, start + length - 1).alias("hit")
    return aligned.where(is_match).select("row", "window", hit_positions)


def _union_arrays(lists: str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(lists))))


def _collapse_to_ranges(ordered: str) -> Column:
    """Collapse sorted, distinct integers into the fewest half-open ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            ordered, lambda n, i: ~get(ordered, i + step).eqNullSafe(n + step)
        )

    def to_range(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last + 1).alias("end"))

    return zip_with(find_boundaries(-1), find_boundaries(1), to_range)
