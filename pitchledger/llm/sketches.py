"""Fast similarity sketches of shingle sets (Dahlgaard, Knudsen and Thorup, 2017) and LSH banding.

Two sketches match in each coordinate with probability equal to the Jaccard similarity of their sets,
and the match count has the same concentration bounds as independent MinHashes. A set of ``n``
shingles costs about ``n + t log t`` hashes for ``t`` coordinates instead of ``n t``.
"""

import numpy as np

from pitchledger.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    mix64,
    run_start_mask,
    hashes_to_bins,
)

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 48


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text."""
    sorted_shingles = map(np.sort, TokenizedTexts(texts).shingles(width))
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def compute_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute one sketch of ``size`` coordinates per set. Only empty sets leave bins unfilled.

    Each round hashes every shingle to a bin and a value, and a bin keeps the minimum value from the
    earliest round that hit it. After ``size`` rounds the bins are targeted sequentially, so all are
    filled within ``2 * size`` rounds. A set is skipped once it has no empty bins.
    """
    sketches = np.full((len(sets), size), _EMPTY)
    shingles = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    for round_index, salt in enumerate(
        np.arange(1, 2 * size + 1, dtype=np.uint64) * HASH_MULTIPLIER
    ):
        hashes = mix64(shingles + salt)
        bins = (
            hashes_to_bins(hashes, size) if round_index < size else round_index - size
        )
        values = (hashes * HASH_MULTIPLIER >> 64 - _VALUE_BITS) | np.uint64(
            round_index << _VALUE_BITS
        )
        np.minimum.at(sketches.reshape(-1), rows * size + bins, values)
        # Later rounds cannot change a full sketch, so only check for completion occasionally.
        if (round_index + 1).bit_count() <= 2:
            has_empty_bins = (sketches.max(axis=1) == _EMPTY)[rows]
            shingles = shingles[has_empty_bins]
            rows = rows[has_empty_bins]
            if not len(rows):
                break
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per sketch and band. Keys match when all coordinates in the band match."""
    coordinate_hashes = mix64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * HASH_MULTIPLIER
    )
    return (
        coordinate_hashes.reshape(len(sketches), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
