"""An unpruned, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Each order is counted in one pass over the corpus, from highest to lowest. Lower orders need
continuation counts: the number of distinct longer n-grams with a given suffix or prefix. Every
occurrence of a longer n-gram seen ``c`` times contributes ``1 / c``, which turns these distinct
counts into plain sums. Words are not shuffled with the hashes, and no group-by on context is needed.

Scoring needs no shuffle: workers memory-map the model's files and search them. If the files are too
large for that, blocks of deduplicated texts shuffle their n-grams to the shards, with identical
results.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from pitchledger.errors import ModelLoadError
from pitchledger.llm.examples import segment_sums
from pitchledger.llm.hash_arrays import (
    RUNS_SCHEMA,
    ShardedCountTable,
    shuffle_lookup,
    fits_on_one_worker,
)
from pitchledger.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    mix64,
    map_text_chunks,
    map_texts,
    concat_ranges,
    iter_cache_blocks,
    to_struct_array,
)
from pitchledger.operators.shaping import sum_columns
from pitchledger.operators.skew import Lookup
from pitchledger.sources import storage

# Each order gets at least one shard per this many bytes of text.
SHARD_BYTES = 8 * 2**20

# Columns stored per n-gram: the adjusted count used for discounting; as a context, the sum of the
# adjusted counts of its continuations and how many of them are 1, 2 and 3+; and the raw occurrence
# count. The highest order stores a single column, which is both the adjusted and the raw count.
_COUNT = 0
_TOTAL = 1
_FOLLOWERS = slice(2, 5)
_OCCURRENCES = -1
_WIDTH = 6

_COUNT_STATS = ("kinds", "total", "occurrences", "ones", "twos", "threes", "fours")
_SCORE_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}

# Start-of-text and end-of-text tokens, which cannot collide with any word.
_START, _END = 1, 2


@dataclass(frozen=True)
class KneserNey:
    """A Kneser-Ney language model backed by shared storage.

    Attributes:
        tallies: count statistics per order, starting at unigrams: the number of distinct n-grams
            (``kinds``), the ``total`` of their adjusted counts, their raw ``occurrences``, and how
            many have each adjusted count from one to four.
    """

    folder: str
    shard_bits: int
    tallies: list[dict[str, int]]

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, folder: str | None = None
    ) -> "KneserNey":
        """Count all n-grams and write them to ``folder``, by default a new one in shared storage.

        Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Null
        is treated as empty text, and duplicate rows are counted each time.

        Raises:
            FileExistsError: if the folder is not empty.
        """
        spark = docs.sparkSession
        folder = storage.qualify_path(
            spark, folder or storage.new_workspace(spark, "language-model")
        )
        if storage.list_names(spark, folder):
            raise FileExistsError(folder)
        parallelism = spark.sparkContext.defaultParallelism
        shard_bits = max(
            _total_text_bytes(docs) // SHARD_BYTES, parallelism - 1
        ).bit_length()
        tables = _ngram_tables(folder, shard_bits, order)
        stats = [
            _write_ngram_counts(docs, n, tables[n], tables.get(n + 1))
            for n in reversed(tables)
        ][::-1]
        metadata = {"shard_bits": shard_bits, "tallies": stats}
        storage.write_json_file(spark, f"{folder}/model.json", metadata)
        return cls(folder, shard_bits, stats)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNey":
        """Load a model written by :meth:`fit`.

        Raises:
            ModelLoadError: if the folder has no complete model.
        """
        if not (metadata := storage.read_json_file(spark, f"{folder}/model.json")):
            raise ModelLoadError(f"no complete language model at {folder}")
        return cls(storage.qualify_path(spark, folder), **metadata)

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training corpus."""
        return self.tallies[0]["occurrences"]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, a text's log10 probability, and its per-token ``perplexity``.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10
        probability under a unigram baseline with add-0.5 smoothing. All out-of-vocabulary words
        share one vocabulary entry. Null and empty texts consist of only the end token. A model
        trained on no rows scores every text 0. Texts are never truncated, and each row is scored
        independently.
        """
        tables = _ngram_tables(self.folder, self.shard_bits, len(self.tallies))
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_TYPES.items())

        def score_chunk(texts: list[bytes]) -> pa.Array:
            tokens = _Tokens(texts)
            return self._score(
                tokens, (tables[n].look_up(tokens.keys(n)) for n in tables)
            )

        def score_block(
            block: pa.Table, tokens: _Tokens, counts: Iterable[np.ndarray]
        ) -> pa.Table:
            return pa.table(
                {"digest": block["digest"], "scored": self._score(tokens, counts)}
            )

        if fits_on_one_worker(docs.sparkSession, list(tables.values())):
            return docs.withColumns(_score_columns(map_texts(score_chunk, schema)))
        scores = _map_blocks(
            docs, tables, score_block, f"digest binary, scored struct<{schema}>"
        )
        rows = docs.select(struct("*").alias("row"), _text_digest())
        row = F.col("row")
        for name, value in _score_columns(F.col("scored")).items():
            row = row.withField(name, value)
        joined = Lookup.of(scores).join_onto(rows, ["digest"])
        return joined.select(row.alias("row")).select("row.*")

    def _score(
        self, tokens: "_Tokens", counts_by_order: Iterable[np.ndarray]
    ) -> pa.Array:
        unigrams = self.tallies[0]
        vocab_size = unigrams["kinds"] + 1
        n_rare = [unigrams["ones"], unigrams["twos"]]
        empty_context = np.array(
            [0, unigrams["total"], *n_rare, unigrams["kinds"] - sum(n_rare)], float
        )
        probs = np.full(len(tokens.depths), 1 / vocab_size)
        contexts = np.broadcast_to(
            empty_context[:, None], (len(empty_context), len(probs) - 1)
        )
        for order, (counts, stats) in enumerate(zip(counts_by_order, self.tallies), 1):
            # Skip the initial start token. Each later token's context is the preceding n-gram.
            _interpolate(
                probs[1:], counts[_COUNT, 1:], contexts, estimate_discounts(stats)
            )
            contexts = counts[:, :-1]
            if order == 1:
                token_counts = counts[_OCCURRENCES].copy()

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return segment_sums(np.where(tokens.depths > 0, values, 0.0), tokens.bounds)

        return to_struct_array(
            n_tokens=np.diff(tokens.bounds) - 1,
            n_known=sum_per_text(token_counts > 0).astype(np.int64),
            base_score=sum_per_text(
                np.log10((token_counts + 0.5) / (self.train_tokens + 0.5 * vocab_size))
            ),
            score=sum_per_text(np.log10(probs)),
        )


def estimate_discounts(stats: dict[str, int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+, using fixed values if data is too sparse."""
    count_of_counts = np.array(
        [stats[name] for name in ("ones", "twos", "threes", "fours")], float
    )
    counts = np.arange(1, 4)
    if count_of_counts.all():
        ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        discounts = (
            counts - (counts + 1) * ratio * count_of_counts[1:] / count_of_counts[:-1]
        )
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.array([0, *counts / 2])


def _interpolate(
    probs: np.ndarray, counts: np.ndarray, contexts: np.ndarray, discounts: np.ndarray
) -> None:
    """Interpolate ``probs`` with the next order in place, leaving unseen contexts unchanged."""
    for span in iter_cache_blocks(len(probs)):
        count = counts[span]
        total = contexts[_TOTAL, span]
        discounted = count - discounts.take(np.minimum(count, 3).astype(int))
        backoff_mass = sum(
            d * n for d, n in zip(discounts[1:], contexts[_FOLLOWERS, span])
        )
        interpolated = (discounted + backoff_mass * probs[span]) / np.maximum(total, 1)
        probs[span] = np.where(total > 0, interpolated, probs[span])


class _Tokens:
    """Concatenated token hashes, with each text wrapped in start and end tokens.

    ``depths`` holds each token's position within its text, where the start token is 0.
    """

    def __init__(self, texts: list[bytes]):
        words = TokenizedTexts(texts)
        self.bounds = words.bounds + 2 * np.arange(len(words.bounds))
        self.depths = concat_ranges(words.counts + 2)
        self.hashes = np.where(self.depths == 0, np.uint64(_START), np.uint64(_END))
        self.hashes[np.arange(len(words.rows)) + 2 * words.rows + 1] = words.hashes
        self._keys = [self.hashes]

    def keys(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, clipped to the start of its text."""
        while len(self._keys) < order:
            keys = mix64(np.roll(self._keys[-1], 1))
            keys[self.bounds[:-1]] = 0
            keys += self.hashes
            self._keys.append(keys)
        return self._keys[order - 1]


def _ngram_tables(
    folder: str, shard_bits: int, order: int
) -> dict[int, ShardedCountTable]:
    widths = enumerate([_WIDTH] * (order - 1) + [1], 1)
    return {
        n: ShardedCountTable(f"{folder}/order-{n}", shard_bits, width)
        for n, width in widths
    }


def _text() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _text_digest() -> Column:
    return unhex(sha2(_text(), 256)).alias("digest")


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def _score_columns(scored: Column) -> dict[str, Column]:
    perplexity = F.pow(10.0, -scored["score"] / scored["n_tokens"])
    return {name: scored[name] for name in _SCORE_TYPES} | {"perplexity": perplexity}


def _map_blocks(
    docs: DataFrame,
    tables: dict[int, ShardedCountTable],
    compute: Callable[[pa.Table, _Tokens, Iterable[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each block of deduplicated texts, its tokens and its counts per order.

    A block has the columns ``text``, ``digest`` and ``copies`` (the number of rows with that text).
    """

    def get_keys(block: pa.Table) -> Iterable[np.ndarray]:
        return map(_Tokens(block["text"].to_pylist()).keys, tables)

    def process_block(block: pa.Table, responses: list[pa.Table]) -> pa.Table:
        tokens = _Tokens(block["text"].to_pylist())
        counts = (
            tables[n].read_answers(tokens.keys(n), r) for n, r in zip(tables, responses)
        )
        return compute(block, tokens, counts)

    block_id = pmod(xxhash64("digest"), lit(_total_text_bytes(docs) // CHUNK_BYTES + 1))
    texts = docs.groupBy(_text().alias("text"), _text_digest()).agg(
        F.count("*").alias("copies")
    )
    blocks = texts.withColumn("block", block_id)
    return shuffle_lookup(
        blocks, list(tables.values()), get_keys, process_block, schema
    )


def _count_increments(
    tokens: _Tokens, order: int, higher_counts: np.ndarray | None
) -> list[np.ndarray]:
    """Return count increments for the n-gram ending at each token, given next-order counts."""
    occurrences = (tokens.depths > 0).astype(float)
    if higher_counts is None:
        return [occurrences]
    weights = (tokens.depths >= order) / np.maximum(higher_counts[_OCCURRENCES], 1)
    # An n-gram beginning with the start token has no left context, so it keeps its raw count.
    counts = np.where(tokens.depths >= order, weights, occurrences)
    next_weight = np.roll(weights, -1)
    next_count = np.roll(higher_counts[_COUNT], -1)
    followers = (
        next_weight * (np.minimum(next_count, 3) == count) for count in (1, 2, 3)
    )
    return [counts, next_weight * next_count, *followers, occurrences]


def _write_ngram_counts(
    docs: DataFrame,
    order: int,
    table: ShardedCountTable,
    higher_table: ShardedCountTable | None,
) -> dict[str, int]:
    """Write the count table for one n-gram order and return its count statistics."""

    def build_runs(tokens: _Tokens, columns: Iterable[np.ndarray]) -> pa.RecordBatch:
        is_complete = tokens.depths >= order - 1
        return table.runs(
            tokens.keys(order)[is_complete], [col[is_complete] for col in columns]
        )

    def count_chunk(texts: list[bytes]) -> pa.RecordBatch:
        tokens = _Tokens(texts)
        columns = _count_increments(
            tokens, order, higher_table and higher_table.look_up(tokens.keys(order + 1))
        )
        return build_runs(tokens, columns)

    def count_block(
        block: pa.Table, tokens: _Tokens, counts: Iterable[np.ndarray]
    ) -> pa.Table:
        copies = np.repeat(block["copies"].to_numpy(), np.diff(tokens.bounds))
        columns = (col * copies for col in _count_increments(tokens, order, *counts))
        return pa.table(build_runs(tokens, columns))

    def write_shard(key, runs):
        columns = table.write(key[0].as_py(), runs).T
        counts = columns[_COUNT]
        terms = (
            counts > 0,
            counts,
            columns[_OCCURRENCES],
            *(counts == n for n in range(1, 5)),
        )
        return pa.table(
            {name: [int(term.sum())] for name, term in zip(_COUNT_STATS, terms)}
        )

    spark = docs.sparkSession
    storage.make_folder(spark, table.folder)
    if higher_table is None or fits_on_one_worker(spark, [higher_table]):
        runs = map_text_chunks(docs, count_chunk, RUNS_SCHEMA, 2 * CHUNK_BYTES)
    else:
        runs = _map_blocks(docs, {order + 1: higher_table}, count_block, RUNS_SCHEMA)
    # Add an empty run for every shard, so a missing file always indicates a corrupt model.
    empty_runs = spark.range(2**table.shard_bits).selectExpr("int(id)", "0", "X''")
    stats_rdd = (
        runs.union(empty_runs)
        .repartitionById(2**table.shard_bits, "shard")
        .groupBy("shard")
        .applyInArrow(write_shard, ", ".join(f"{name} bigint" for name in _COUNT_STATS))
        .agg(*sum_columns(*_COUNT_STATS))
        .rdd
    )
    (stats,) = stats_rdd.collect()
    # The shuffle files are as large as the table and would accumulate if left to garbage collection.
    stats_rdd.cleanShuffleDependencies(blocking=True)
    return stats.asDict()
