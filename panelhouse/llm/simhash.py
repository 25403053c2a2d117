"""Sliding-window SimHash fingerprints and exact search within a Hamming radius."""

from __future__ import annotations

import numpy as np

from panelhouse.llm.hashing import concat_ranges

_BITS = 64
_BLOCKS = 4
_BLOCK_VALUES = 1 << (_BITS // _BLOCKS)
# Number of entries per block above which a bitmap prefilter is worth its cost.
_DENSE_THRESHOLD = _BLOCK_VALUES // 2
# Number of fingerprints that fit in a cache line.
_MAX_ROW_WIDTH = 8


class RollingSimHash:
    """Rolling SimHash (Charikar, 2002) based on per-bit prefix sums of word hashes.

    Several counters are packed into one machine word. They may overflow into each other, but the
    difference of two rows is exact as long as a counter can hold ``max_size``.
    """

    def __init__(self, word_hashes: np.ndarray, max_size: int) -> None:
        self._counter = np.min_scalar_type(max_size)
        bits = np.zeros((len(word_hashes) + 1, _BITS), self._counter)
        bits[1:] = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, _BITS)
        self._sums = np.cumsum(bits.view(np.uint64), axis=0)

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the bitwise majority fingerprint of every window of ``window_size`` words."""
        bit_counts = (self._sums[window_size:] - self._sums[:-window_size]).view(
            self._counter
        )
        return np.packbits(bit_counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over four 16-bit blocks.

    Fingerprints within the radius differ by at most ``radius // 4`` bits in some block. Each is
    indexed under all block values within that distance, so there are no false negatives. In a
    dense index, a bitmap filter with wider keys rejects queries before any posting list is read.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._radius = radius
        masks = _bit_flip_masks(_BLOCK_VALUES, radius // _BLOCKS)
        blocks = _split_into_blocks(fingerprints)
        self._lists = [_PostingLists(fingerprints, block, masks) for block in blocks]
        is_dense = len(fingerprints) * len(masks) > _DENSE_THRESHOLD
        self._sieves = [
            _BitmapFilter(blocks, i, radius) for i in range(_BLOCKS) if is_dense
        ]

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices of all pairs within the radius; pairs may repeat."""
        matches, blocks = [], _split_into_blocks(queries)
        for i, postings in enumerate(self._lists):
            block = blocks[i].astype(np.intp)
            is_candidate = (
                self._sieves[i].admits(blocks)
                if self._sieves
                else postings.used.take(block)
            )
            query_idx = np.flatnonzero(is_candidate)
            hits, entry_idx = postings.within(
                block.take(query_idx), queries.take(query_idx), self._radius
            )
            matches.append((query_idx.take(hits), entry_idx))
        query_idx, entry_idx = map(np.concatenate, zip(*matches))
        return query_idx, entry_idx


class _PostingLists:
    """Contiguous posting lists of fingerprints, keyed by the value of one block.

    Long lists are read several fingerprints at a time; a list's last row is padded with duplicates.
    """

    def __init__(
        self, fingerprints: np.ndarray, block: np.ndarray, masks: np.ndarray
    ) -> None:
        keys = (block[:, None] ^ masks).ravel()
        counts = np.bincount(keys, minlength=_BLOCK_VALUES)
        self.used = counts > 0
        width = min(max(len(keys) // _BLOCK_VALUES, 1), _MAX_ROW_WIDTH)
        self._n_rows = (-(-counts // width)).astype(np.int32)
        self._firsts = np.cumsum(self._n_rows, dtype=np.int32) - self._n_rows
        n_slots = self._n_rows * width
        stops = np.cumsum(counts)
        indices = np.minimum(
            concat_ranges(stops - counts, n_slots), np.repeat(stops - 1, n_slots)
        )
        entries = np.argsort(keys, kind="stable")[indices] // len(masks)
        self._entries = entries.astype(np.int32).reshape(-1, width)
        self._fingerprints = fingerprints[self._entries]

    def within(
        self, keys: np.ndarray, queries: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return query and fingerprint indices of pairs within ``radius``."""
        n_rows = self._n_rows.take(keys)
        width = self._entries.shape[1]
        rows = concat_ranges(self._firsts.take(keys), n_rows)
        diff_bits = self._fingerprints.take(rows, axis=0).ravel()
        diff_bits ^= np.repeat(queries, n_rows * width)
        hit_rows, hit_cols = np.divmod(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius), width
        )
        query_idx = np.searchsorted(np.cumsum(n_rows), hit_rows, "right")
        return query_idx, self._entries[rows[hit_rows], hit_cols]


class _BitmapFilter:
    """Bitmap prefilter on 24-bit keys: a block's value plus either byte of its sibling block.

    Sibling blocks form one 32-bit half of a fingerprint. A match differs by at most half the
    radius in some half. After subtracting the closer block's distance, the remaining budget is
    split between the sibling's two bytes, so one of them uses at most half of it.
    """

    def __init__(self, blocks: np.ndarray, number: int, radius: int) -> None:
        self._number, self._tables = number, []
        masks = _bit_flip_masks(_BLOCK_VALUES, radius // _BLOCKS).tolist()
        for byte_idx, keys in enumerate(self._keys(blocks)):
            bitmap = np.zeros(_BLOCK_VALUES << 8, bool)
            keys = np.unique(keys)
            for mask in masks:
                byte_radius = (radius // 2 - mask.bit_count() - byte_idx) // 2
                bitmap[
                    keys[:, None] ^ (mask << 8) ^ _bit_flip_masks(256, byte_radius)
                ] = True
            self._tables.append(np.packbits(bitmap, bitorder="little"))

    def admits(self, blocks: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the queries that need a lookup in this block's posting lists."""
        low, high = (
            bitmap.take(keys >> 3) >> (keys.astype(np.uint8) & 7)
            for bitmap, keys in zip(self._tables, self._keys(blocks))
        )
        return ((low | high) & 1).view(bool)

    def _keys(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        block, sibling = blocks[[self._number, self._number ^ 1]].astype(np.int32)
        return block << 8 | sibling & 255, block << 8 | sibling >> 8


def _bit_flip_masks(n_values: int, max_bits: int) -> np.ndarray:
    """Return all values below ``n_values`` with at most ``max_bits`` bits set."""
    values = np.arange(n_values, dtype=np.uint16)
    return values[np.bitwise_count(values) <= max_bits]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
