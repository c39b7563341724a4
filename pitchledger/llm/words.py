"""Vectorized tokenization and word hashing with NumPy, over bounded-size chunks of text.

Texts are passed as UTF-8 bytes. Separators and case folding are ASCII-only, so no text has to be
decoded. Words and n-grams are identified by 64-bit hashes.
"""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from pitchledger.functions import ColumnOrName, as_column

# Target bytes of text that a task processes at a time. Longer texts are never split.
CHUNK_BYTES = 2**21

SPACE = ord(" ")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_CACHE_BLOCK_SIZE = 2**14


def make_translation_table(separators: Iterable[str]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    separator_bytes = "".join(separators).encode()
    return bytes.maketrans(separator_bytes, b" " * len(separator_bytes)).lower()


WHITESPACE_TRANSLATION = make_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = make_translation_table(
    char for char in map(chr, range(128)) if not char.isalnum()
)


class TokenizedTexts:
    """A batch of texts tokenized into words, stored as flat arrays.

    Attributes:
        source: the texts, joined by spaces.
        folded: ``source`` with the translation table applied.
        starts, lengths: the byte offset and length of each word in both buffers.
        bounds: text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
        counts: the number of words in each text.
    """

    def __init__(self, texts: list[bytes], translation: bytes = WHITESPACE_TRANSLATION):
        self.source = b" ".join([b"", *texts, b" " * 8])
        self.folded = self.source.translate(translation)
        is_word_byte = np.frombuffer(self.folded, np.uint8) != SPACE
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = edges[::2] + 1
        self.lengths = edges[1::2] - edges[::2]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return concat_ranges(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.counts, self.counts) - self.positions

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word, computed in 8-byte blocks."""
        hashes = mix64(
            self.read(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * (concat_ranges(extra_blocks) + 1)
        tail_blocks = self.read(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            hashes, word_indices, mix64(tail_blocks ^ mix64(offsets.view(np.uint64)))
        )
        return hashes

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes of ``folded`` at each start offset as a little-endian uint64."""
        sliding_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=1)
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def runs(self, width: int, tokens: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text.

        ``tokens`` optionally provides a value per word to use instead of its hash.
        """
        tokens = self.hashes if tokens is None else tokens
        totals = tokens.copy()
        for offset, multiplier in enumerate(
            mix64(np.arange(1, width, dtype=np.uint64)) | 1, 1
        ):
            totals[:-offset] += (
                tokens[offset:] * multiplier * (self.remaining[:-offset] > offset)
            )
        return mix64(totals)

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return each text's shingle hashes in order. Texts of 1 to ``width`` words yield one."""
        ngram_hashes = self.runs(width)
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return [
            ngram_hashes[start : start + count]
            for start, count in zip(self.bounds, counts)
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    flat_values = values.ravel()
    mixed = np.empty(values.size, np.uint64)
    for block_slice in iter_cache_blocks(values.size):
        block = np.bitwise_xor(
            flat_values[block_slice],
            flat_values[block_slice] >> 30,
            out=mixed[block_slice],
        )
        block *= np.uint64(0xBF58476D1CE4E5B9)
        block ^= block >> 27
        block *= np.uint64(0x94D049BB133111EB)
        block ^= block >> 31
    return mixed.reshape(values.shape)


def iter_cache_blocks(count: int) -> Iterator[slice]:
    """Split a range into slices small enough to stay in the CPU cache between operations."""
    return (
        slice(start, start + _CACHE_BLOCK_SIZE)
        for start in range(0, count, _CACHE_BLOCK_SIZE)
    )


def hashes_to_bins(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    """Map hashes uniformly to ``num_bins`` bins, preserving their sort order."""
    return ((hashes >> 32) * np.uint64(num_bins) >> 32).view(np.int64)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each of ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def chunks(
    texts: Iterable[bytes | None], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield the texts in order, in chunks of about ``chunk_bytes``. Nulls become empty texts."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or b"")
        # Add a per-row overhead, since even an empty text takes up space in the output.
        size += len(chunk[-1]) + 256
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text_col: ColumnOrName = "text",
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF, giving one ``return_type`` value per text."""

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in chunks(t.as_py() for t in texts)]
        )

    return process_batch(as_column(text_col).cast("binary"))


def map_text_chunks(
    docs: DataFrame,
    func: Callable[[list[bytes]], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of texts in ``docs`` and return its rows, e.g. partial counts."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() for batch in batches for text in batch[0])
        yield from map(func, chunks(texts, chunk_bytes))

    return docs.select(col("text").cast("binary")).mapInArrow(process_partition, schema)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()
