"""Mergeable Misra-Gries heavy-hitter summaries (Misra and Gries, 1982; Agarwal et al., 2012).

A summary with ``capacity`` counters undercounts each key by at most ``error``, which is bounded by
``total_count / (capacity + 1)`` regardless of merge order. If the capacity exceeds
``total_count / threshold``, every key that reaches the threshold is retained.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Doubling the minimum capacity halves the error bound, which reduces false positives.
_HEADROOM = 2


class FrequencySummary(NamedTuple):
    """Lower bounds on the counts of tracked keys. Counts are exact when ``error`` is zero."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def survivors(self, threshold: int) -> np.ndarray:
        """Return the keys whose true count may reach the threshold."""
        return self.keys[self.counts + self.error >= threshold]


def required_capacity(total_count: int, threshold: int) -> int:
    """Return a capacity that retains every key occurring at least ``threshold`` times."""
    return _HEADROOM * total_count // threshold + 1


def merge(summaries: Sequence[FrequencySummary], capacity: int) -> FrequencySummary:
    """Sum the counters by key, then decrement them all until at most ``capacity`` remain."""
    keys = np.concatenate([summary.keys for summary in summaries])
    counts = np.concatenate([summary.counts for summary in summaries], dtype=np.int64)
    order = np.argsort(keys)
    keys = keys.take(order)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_first)
    counts = np.add.reduceat(counts.take(order), group_starts)
    cutoff = (
        int(np.partition(counts, ~capacity)[~capacity]) if len(counts) > capacity else 0
    )
    top_indices = np.flatnonzero(counts > cutoff)
    error = cutoff + sum(summary.error for summary in summaries)
    return FrequencySummary(
        keys.take(group_starts[top_indices]), counts[top_indices] - cutoff, error
    )


def merge_stream(
    summaries: Iterable[FrequencySummary], capacity: int
) -> FrequencySummary:
    """Merge a non-empty stream of summaries, buffering only a small multiple of ``capacity``."""
    buffer, n_buffered_keys = [], 0
    for summary in summaries:
        buffer.append(summary)
        n_buffered_keys += len(summary.keys)
        if n_buffered_keys > 2 * capacity:
            buffer = [merge(buffer, capacity)]
            n_buffered_keys = 0
    return merge(buffer, capacity)
