"""Divide-and-conquer byte-pair encoding (BPE) with an associative join.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
that pair's bytes (Berglund and van der Merwe, 2023): the first merge to cross the boundary between
two tokens would also cross it if the pair were encoded in isolation.

Two encodings can therefore be joined by re-encoding a window around their boundary. If the window's
first and last tokens are unchanged, every adjacent pair comes from one of three valid encodings, so
the tokens outside the window remain valid. Otherwise the window doubles on the side that changed.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping, Sized

TokenIds = tuple[int, ...]

_MAX_CACHE_ENTRIES = 340_000
_MAX_CACHE_KEY_LENGTH = 32
_MISSES_PER_ENTRY = 8


class BoundedCache(dict):
    """Size-limited cache that memoizes a function's results for short keys.

    A full cache does not evict entries, since frequent keys tend to appear early. It is cleared
    when the miss count reaches a multiple of its capacity, so it adapts when the input changes.
    """

    __slots__ = ("_compute", "_max_entries", "_misses")

    def __init__(
        self, compute: Callable, max_entries: int = _MAX_CACHE_ENTRIES
    ) -> None:
        self._compute = compute
        self._max_entries = max_entries
        self._misses = 0

    def __missing__(self, key: Sized):
        value = self._compute(key)
        self._misses = (self._misses + 1) % (_MISSES_PER_ENTRY * self._max_entries)
        if not self._misses:
            self.clear()
        if len(self) < self._max_entries and len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class MergeTree:
    """BPE encoder for the given merge ``ranks``. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._halves = BoundedCache(self.encode)
        self._windows = BoundedCache(self._encode_again)

    def encode(self, data: bytes) -> TokenIds:
        """Encode bytes as token ids, merging the lowest-ranked pair first (leftmost on ties)."""
        if len(data) <= 1:
            return (self._ranks[data],) if data else ()
        # Split at the power of two nearest the middle, where repeated-byte tokens tend to end.
        middle = 1 << (2 * len(data) // 3).bit_length() - 1
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Encode the concatenated bytes of two encodings. Associative, with identity ``()``."""
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            reencoded = self._windows[window]
            left_changed = n_left < len(left) and reencoded[0] != window[0]
            right_changed = n_right < len(right) and reencoded[-1] != window[-1]
            if not (left_changed or right_changed):
                return left[:-n_left] + reencoded + right[n_right:]
            n_left = n_left << left_changed
            n_right = n_right << right_changed

    def _encode_again(self, window: TokenIds) -> TokenIds:
        """Re-encode a window from its raw bytes. The token at ``start`` ends at ``ends[start]``."""
        data = b"".join(map(self._tokens.__getitem__, window))
        get_rank = self._ranks.get
        size = len(data)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heap.sort()
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends[:size]) if end]
        )
