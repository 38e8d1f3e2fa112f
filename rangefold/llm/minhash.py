"""Executor-side helpers for shingling, circulant MinHash and exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_UNIVERSE_BITS = 21
_SHINGLES_PER_BATCH = 2048
# 2 ** 64 divided by the golden ratio: an odd multiplier that mixes all bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bands_needed(
    similarity: float, rows_per_band: int, false_negative_rate: float
) -> int:
    """Return the minimum number of LSH bands to meet `false_negative_rate` at `similarity`."""
    collision_prob = similarity**rows_per_band
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
    )


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the `width`-word shingles in a UTF-8 text.

    Shorter text yields one shingle. ASCII-only `lower` and `split` on bytes is intentional.
    """
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = max(len(words) - width + 1, 1)
    shingles = hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _HASH_MULTIPLIER + hashes[offset : offset + n_shingles]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which builds a signature of any length from two permutations.

    The first permutation maps a set to random positions in the universe. Element k of the signature
    is the minimum over those positions of the second permutation, circularly shifted by k. All hash
    values for one shingle therefore form a contiguous slice of the second permutation.
    """

    def __init__(self, bands: int, rows_per_band: int, seed: int):
        # The legacy RandomState is frozen, so permutations are reproducible across NumPy versions.
        rng = np.random.RandomState(seed)
        self.scatter = rng.permutation(2**_UNIVERSE_BITS).astype(np.int32)
        self.ranks = rng.permutation(2**_UNIVERSE_BITS).astype(np.int32)
        n_hashes = bands * rows_per_band
        self._shifts = sliding_window_view(
            np.append(self.ranks, self.ranks[: n_hashes - 1]), n_hashes
        )
        self._mixers = rng.randint(2**64, size=(bands, rows_per_band), dtype=np.uint64)

    def places(self, shingles: np.ndarray) -> np.ndarray:
        return self.scatter[shingles >> np.uint64(64 - _UNIVERSE_BITS)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        positions = self.places(shingles)
        min_hashes = self._shifts[positions[0]]
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            batch_hashes = self._shifts[positions[start : start + _SHINGLES_PER_BATCH]]
            min_hashes = np.minimum(min_hashes, batch_hashes.min(axis=0))
        return min_hashes

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        band_rows = (
            self.signature(shingles).astype(np.uint64).reshape(self._mixers.shape)
        )
        return (band_rows * self._mixers).sum(axis=1).view(np.int64)


def spanning_links(
    shingle_sets: Sequence[np.ndarray], components: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge components connected by sets with a Jaccard similarity of at least `min_percent`.

    Returns two rows: the relabeled component ids, and the smallest id each is connected to.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitsets = _build_shared_shingle_bitsets(shingle_sets, sizes)
    labels = components.copy()
    for i in range(len(shingle_sets)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        overlaps = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = 100 * overlaps >= min_percent * (
            sizes[candidates] + sizes[i] - overlaps
        )
        if is_similar.any():
            labels_to_merge = labels[np.append(candidates[is_similar], i)]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return np.unique(np.stack([components, labels])[:, components != labels], axis=1)


def _build_shared_shingle_bitsets(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Build one bitset per set, with a bit for each shingle that appears in at least two sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    row_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[shingle_ids]]
    bit_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (row_idx, bit_idx // 64),
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )
    return bitsets
