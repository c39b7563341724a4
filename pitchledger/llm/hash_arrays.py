"""Counts per 64-bit key, aggregated by Spark into sorted arrays that workers memory-map.

The hashed key space is range-partitioned into shards of one Arrow file each. Tasks pre-aggregate
their counts and send each shard one compressed sorted run, so a hot key costs one entry per run.

Tables too large for one worker are queried by shuffling the lookup keys to their shards.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from pitchledger.llm.words import mix64, run_start_mask
from pitchledger.sources.storage import get_size_bytes

RUNS_SCHEMA = "shard int, entries bigint, run binary"

# Per-worker size limits for memory-mapping from mounted storage and fetching from remote storage.
MAX_MAPPED_BYTES = 32 * 2**30
MAX_FETCHED_BYTES = 128 * 2**20
# Half of Linux's default per-process limit on memory mappings (vm.max_map_count).
MAX_OPEN_SHARDS = 2**15

_KEYS_PER_SLOT = 16
_ROUTED_RUNS_SCHEMA = f"{RUNS_SCHEMA}, table bigint, block bigint"


@dataclass(frozen=True)
class ShardedCountTable:
    """A table of ``width`` counts per key, in ``2 ** shard_bits`` files on shared storage.

    The leading bits of a key's hash select its shard, the next bits select its slot, and the
    following 32 are stored in sorted order as its fingerprint. A slot holds at most 16 keys on
    average, so the false positive rate is about one in 250 million. Most keys share a few distinct
    rows of counts, so rows are dictionary-encoded using the smallest integer type that fits.
    """

    folder: str
    shard_bits: int
    width: int
    _opened: dict = field(default_factory=dict, compare=False, repr=False)

    def runs(self, keys: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
        """Sum a task's counts per key and pack them into one compressed run per shard."""
        keys, counts = _sum_by_key(mix64(keys), columns)
        return self._per_shard(keys, lambda span: _pack_run(keys[span], counts[span]))

    def write(self, shard: int, runs: pa.Table) -> np.ndarray:
        """Merge a shard's runs, then write and return the summed counts, rounded to whole numbers.

        The write is atomic and idempotent, so task retries are safe.
        """
        packed = zip(runs["run"].to_pylist(), runs["entries"].to_pylist())
        keys, counts = zip(
            *(_unpack_run(run, entries, self.width) for run, entries in packed)
        )
        columns = (
            np.concatenate([part[:, i] for part in counts]) for i in range(self.width)
        )
        keys, counts = _sum_by_key(np.concatenate(keys), columns)
        np.rint(counts, out=counts)

        encoded = pa.Array.from_buffers(
            pa.binary(8 * self.width), len(keys), [None, pa.py_buffer(counts.ravel())]
        ).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        slot_bits = (len(keys) // _KEYS_PER_SLOT).bit_length()
        slots, fingerprints = self._split(keys, slot_bits)
        arrays = {
            "firsts": np.searchsorted(slots, np.arange(2**slot_bits + 1)).astype(
                np.int32
            ),
            "remainders": fingerprints,
            "codes": codes,
            "rows": np.frombuffer(b"".join(encoded.dictionary.to_pylist())),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )

        store, path = self._locate(shard)
        tmp_path = f"{path}.{uuid.uuid4().hex}"
        with store.open_output_stream(tmp_path) as f, pa.ipc.new_file(
            f, batch.schema
        ) as writer:
            writer.write(batch)
        store.move(tmp_path, path)
        return counts

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return counts with shape ``(width, len(keys))``, using zeros for missing keys."""
        # Deduplicate and sort so each key is searched once and the files are read sequentially.
        hashes, inverse = _unique_with_inverse(mix64(keys))
        counts = np.zeros((len(hashes), self.width))
        for shard, span in self._by_shard(hashes):
            if shard not in self._opened:
                self._opened[shard] = self._open(shard)
            self._search(self._opened[shard], hashes[span], counts[span])
        return counts.take(inverse, axis=0).T

    def questions(self, keys: np.ndarray) -> pa.RecordBatch:
        """Build lookup requests: one run of distinct key hashes for each shard the keys map to."""
        hashes, _ = _unique_with_inverse(mix64(keys))
        return self._per_shard(hashes, lambda span: hashes[span].tobytes())

    def answer(
        self, shard: int, requests: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replace the hashes from :meth:`questions` with their counts, opening only ``shard``."""
        arrays = self._open(shard)
        for batch in requests:
            hashes = np.frombuffer(b"".join(batch["run"].to_pylist()), np.uint64)
            counts = np.zeros((len(hashes), self.width))
            self._search(arrays, hashes, counts)
            parts = np.split(counts, np.cumsum(batch["entries"].to_numpy()))[:-1]
            runs = pa.array(
                [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in parts]
            )
            yield batch.set_column(batch.schema.get_field_index("run"), "run", runs)

    def read_answers(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode the full set of responses for ``keys`` into the same result as :meth:`look_up`."""
        responses = responses.sort_by("shard")
        packed = zip(responses["run"].to_pylist(), responses["entries"].to_pylist())
        data = b"".join(
            pa.decompress(run, 8 * self.width * size, "zstd") for run, size in packed
        )
        _, inverse = _unique_with_inverse(mix64(keys))
        return np.frombuffer(data).reshape(-1, self.width).take(inverse, axis=0).T

    def _search(
        self, arrays: list[np.ndarray], wanted: np.ndarray, counts: np.ndarray
    ) -> None:
        """Look up the ``wanted`` hashes in one shard's arrays and fill ``counts`` in place."""
        offsets, stored, codes, dictionary = arrays
        if not len(stored):
            return
        slots, fingerprints = self._split(wanted, (len(offsets) - 2).bit_length())
        start = offsets.take(slots).astype(np.intp)
        end = offsets.take(slots + 1)
        indices = _bisect(stored, fingerprints, start, end)
        count_rows = dictionary.reshape(-1, self.width)
        count_rows.take(
            codes.take(indices, mode="clip"), axis=0, out=counts, mode="clip"
        )
        counts[(stored.take(indices, mode="clip") != fingerprints) | (start == end)] = 0

    def _per_shard(
        self, ordered: np.ndarray, pack: Callable[[slice], bytes]
    ) -> pa.RecordBatch:
        shard_spans = self._by_shard(ordered)
        rows = [
            (shard, span.stop - span.start, pack(span)) for shard, span in shard_spans
        ]
        row_type = pa.struct(
            {"shard": pa.int32(), "entries": pa.int64(), "run": pa.binary()}
        )
        return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    def _split(self, keys: np.ndarray, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
        shifted = keys << self.shard_bits >> 32 - slot_bits
        return (shifted >> 32).view(np.int64), shifted.astype(np.uint32)

    def _by_shard(self, ordered: np.ndarray) -> list[tuple[int, slice]]:
        shards = ordered >> 32 >> 32 - self.shard_bits
        starts = np.flatnonzero(run_start_mask(shards)).tolist()
        ends = [*starts[1:], len(ordered)]
        return [
            (int(shards[start]), slice(start, end)) for start, end in zip(starts, ends)
        ]

    def _open(self, shard: int) -> list[np.ndarray]:
        """Load a shard's arrays, memory-mapping mounted files and fetching remote ones."""
        store, path = self._locate(shard)
        is_local = isinstance(store, fs.LocalFileSystem)
        with pa.memory_map(path) if is_local else store.open_input_file(path) as f:
            batch = pa.ipc.open_file(f.read_buffer()).get_batch(0)
        return [column.values.to_numpy() for column in batch.columns]

    def _locate(self, shard: int) -> tuple[fs.FileSystem, str]:
        folder = quote(self.folder.replace("s3a://", "s3://", 1), safe=":/@")
        return fs.FileSystem.from_uri(f"{folder}/shard-{shard}.arrow")


def fits_on_one_worker(spark: SparkSession, tables: list[ShardedCountTable]) -> bool:
    """Return whether the stored tables are small enough for every task to open all their shards."""
    all_local = all(table.folder.startswith("file:") for table in tables)
    max_bytes = MAX_MAPPED_BYTES if all_local else MAX_FETCHED_BYTES
    return (
        sum(2**table.shard_bits for table in tables) <= MAX_OPEN_SHARDS
        and sum(get_size_bytes(spark, table.folder) for table in tables) <= max_bytes
    )


def shuffle_lookup(
    rows: DataFrame,
    tables: list[ShardedCountTable],
    get_keys: Callable[[pa.Table], Iterable[np.ndarray]],
    compute: Callable[[pa.Table, list[pa.Table]], pa.Table],
    schema: str,
) -> DataFrame:
    """Look up keys via a shuffle, so a task holds only one ``block`` of ``rows`` or one shard.

    ``get_keys`` returns a block's lookup keys for each table. ``compute`` receives the same block
    and each table's responses, to be decoded with :meth:`ShardedCountTable.read_answers`, and
    returns rows matching ``schema``.
    """

    def build_requests(key, block):
        batches = [
            table.questions(keys) for table, keys in zip(tables, get_keys(block))
        ]
        table_ids = np.repeat(np.arange(len(batches)), list(map(len, batches)))
        requests = pa.Table.from_batches(batches).append_column("table", [table_ids])
        return requests.append_column("block", pa.repeat(key[0], len(table_ids)))

    def query_shard(
        key: tuple[pa.Scalar, ...], requests: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return tables[key[0].as_py()].answer(key[1].as_py(), requests)

    def process_block(block, responses):
        table_ids = responses["table"].to_numpy()
        return compute(
            block, [responses.filter(table_ids == i) for i in range(len(tables))]
        )

    requests = rows.groupBy("block").applyInArrow(build_requests, _ROUTED_RUNS_SCHEMA)
    responses = requests.groupBy("table", "shard").applyInArrow(
        query_shard, _ROUTED_RUNS_SCHEMA
    )
    return (
        rows.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _bisect(
    stored: np.ndarray, wanted: np.ndarray, at: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Binary search each range ``[at, end)`` for the index of the last value <= ``wanted``."""
    remaining, at = end - at, at.copy()
    for _ in range(int(remaining.max() - 1).bit_length()):
        step = remaining >> 1
        remaining -= step
        step *= stored.take(at + step, mode="clip") <= wanted
        at += step
    return at


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    # sort is several times faster than argsort, so pack the indices into the low bits and sort the
    # values. A stable argsort then fixes the order of the few keys that differ only in those bits.
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        permutation = np.argsort(sorted_keys, stable=True)
        order = order.take(permutation)
        sorted_keys = sorted_keys.take(permutation)
    is_first = run_start_mask(sorted_keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys.compress(is_first), inverse.astype(np.intp)


def _sum_by_key(
    keys: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = _unique_with_inverse(keys)
    sums = [np.bincount(inverse, column, len(unique_keys)) for column in columns]
    return unique_keys, np.stack(sums, axis=1, dtype=float)


def _pack_run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress a run, delta-encoding and byte-shuffling its sorted keys for a better ratio."""
    deltas = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    byte_planes = np.ascontiguousarray(deltas.T)
    return pa.compress(
        b"".join([byte_planes, np.ascontiguousarray(counts)]), "zstd", asbytes=True
    )


def _unpack_run(run: bytes, entries: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    size = 8 * entries * (1 + width)
    data = np.frombuffer(
        pa.decompress(run, size, "zstd", asbytes=True) if size else b"", np.uint8
    )
    deltas = data[: 8 * entries].reshape(8, entries).T.copy().view(np.uint64)
    return np.cumsum(deltas), data[8 * entries :].view(float).reshape(entries, width)
