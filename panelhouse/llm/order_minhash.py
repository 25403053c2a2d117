"""Order MinHash sketches of word shingles (Marçais et al., 2019).

Repeated shingles are labelled with their occurrence index so that each occurrence counts. Each
hash function selects the few labelled shingles with the smallest hashes, preserving text order.
Two texts match on a hash function only if they contain those shingles in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelhouse.llm.batches import slice_bounds
from panelhouse.llm.hashing import (
    SPLIT_ON_WHITESPACE,
    TextBuffer,
    mix64,
    shingle_hashes,
)

_HASHES_PER_STEP = 1 << 17


def shingle_sequences(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the hashes of each text's lowercased word shingles, in order.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    for row_slice in slice_bounds(texts):
        buffer = TextBuffer(pc.utf8_lower(texts[row_slice]))
        starts, ends, bounds = buffer.words(SPLIT_ON_WHITESPACE)
        word_hashes = buffer.hashes(starts, ends)
        shingles = shingle_hashes(word_hashes, shingle_size)
        for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
            if stop - start >= shingle_size:
                yield shingles[start : stop - shingle_size + 1]
            else:
                yield shingle_hashes(word_hashes[start:stop], stop - start)


def disambiguate_repeats(shingles: np.ndarray) -> np.ndarray:
    """Give each repeat of a shingle a distinct hash, leaving the first occurrence unchanged."""
    ordered = np.sort(shingles)
    if (ordered[1:] != ordered[:-1]).all():
        return shingles
    occurrence_idx = np.empty(len(shingles), np.int64)
    ranks = np.arange(len(shingles))
    occurrence_idx[np.argsort(shingles, kind="stable")] = ranks - np.searchsorted(
        ordered, ordered
    )
    return shingles + mix64(occurrence_idx)


def sketch(shingles: np.ndarray, n_hashes: int, n_minima: int) -> np.ndarray:
    """Compute one 64-bit value per hash function by combining its minima in text order."""
    labelled = disambiguate_repeats(shingles)
    keys = (labelled >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    multipliers, weights = _hash_multipliers(n_hashes, n_minima)
    k = min(n_minima, len(keys))
    selected_idx = np.empty((n_hashes, k), np.intp)
    batch_size = max(1, _HASHES_PER_STEP // len(keys))
    for start in range(0, n_hashes, batch_size):
        hashes = multipliers[start : start + batch_size] * keys
        rows = np.arange(len(hashes))
        for rank in range(k):
            selected_idx[start : start + batch_size, rank] = min_idx = hashes.argmin(
                axis=1
            )
            hashes[rows, min_idx] = np.iinfo(np.uint32).max
    selected_idx.sort(axis=1)
    return (
        ((labelled[selected_idx] + np.uint64(1)) * weights[:, :k])
        .sum(axis=1)
        .view(np.int64)
    )


@lru_cache(maxsize=1 << 16)
def expected_agreements(
    n_shingles: int, similarity: float, n_hashes: int, n_minima: int, miss_rate: float
) -> int:
    """Return a lower bound on matching sketch values for a worst-case pair at ``similarity``.

    The bound allows a false negative rate of ``miss_rate`` and is clamped to at least 1. A hash
    function matches when its minima over both texts' shingles all lie in their alignment.
    """
    n_aligned = math.ceil(similarity * n_shingles - 1e-9)
    union_size = n_shingles + math.floor(n_aligned / similarity + 1e-9) - n_aligned
    k = min(n_minima, n_aligned)
    p_match = math.comb(n_aligned, k) / math.comb(union_size, k)
    cdf = 0.0
    for count in range(n_hashes):
        cdf += (
            math.comb(n_hashes, count)
            * p_match**count
            * (1 - p_match) ** (n_hashes - count)
        )
        if cdf > miss_rate:
            return max(count, 1)
    return n_hashes


@lru_cache
def _hash_multipliers(n_hashes: int, n_minima: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate odd multipliers per hash function: one to rank shingles, and one per minimum."""
    draws = mix64(np.arange(1, n_hashes * (n_minima + 1) + 1)).reshape(
        n_hashes, -1
    ) | np.uint64(1)
    return draws[:, :1].astype(np.uint32), draws[:, 1:]
