"""Minimizer-based sampling of the suffixes needed to locate long duplicate substrings.

A *window* is a substring of the threshold length. Its *anchor* is its half-length substring with
the smallest hash (a minimizer; Schleimer et al., 2003), so equal windows have equal anchors at
equal *offsets*. A window whose anchor occurs only once is unique. Among the remaining windows, a
duplicate span is identified by:

- enough interior windows to cover it: those whose smallest s-mer (short substring) is at either
  end (closed syncmers; Edgar, 2021), which occur at least once per window length;
- its first and last window. There the span stops matching its duplicate, so the contexts beside
  the anchor *diverge* exactly at the window boundary. Sorting an anchor's contexts gives every
  depth at which they diverge.

Both criteria depend only on a window's contents, so its duplicates are always selected with it.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from panelhouse.llm.hashing import TextBuffer, concat_ranges

# Padding for positions outside a text; this byte never occurs in valid UTF-8.
_OUT_OF_BOUNDS_BYTE = 0xFF
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SHORT_BYTES = 8


def max_anchor_offset(window_size: int) -> int:
    """Return the maximum offset of an anchor within its window."""
    return window_size // 2


class Anchors:
    """Minimizer anchors for a batch of texts.

    Anchor ``i`` is at ``positions[i]`` in text ``rows[i]`` and is shared by the windows starting at
    ``firsts[i]`` through ``lasts[i]``. Positions are byte offsets from the start of the batch.
    """

    def __init__(self, texts: pa.Array, window_size: int) -> None:
        self.texts = buffer = TextBuffer(texts)
        self.window = window_size
        self.reach = max_anchor_offset(window_size)
        self.length = window_size - self.reach
        # Contexts need one extra byte to detect a divergence at the window boundary.
        self._sight = self.reach + 1
        minimizers = _sliding_argmin(buffer.rolling_hashes(self.length), self.reach + 1)

        # Find runs of windows sharing an anchor, split where windows start or stop fitting in a text.
        is_run_boundary = np.ones(len(minimizers) + 1, bool)
        is_run_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        split_points = np.concatenate([buffer.bounds, buffer.bounds - window_size + 1])
        is_run_boundary[np.clip(split_points, 0, len(minimizers))] = True
        run_bounds = np.flatnonzero(is_run_boundary)
        rows = buffer.owners(run_bounds[:-1])
        in_bounds = run_bounds[:-1] + window_size <= buffer.bounds[rows + 1]
        self.rows = rows[in_bounds]
        self.firsts = run_bounds[:-1][in_bounds]
        self.lasts = run_bounds[1:][in_bounds] - 1
        self.positions = minimizers[self.firsts]
        self.keys = buffer.hashes(self.positions, self.positions + self.length).view(
            np.int64
        )

    def context_hashes(self) -> np.ndarray:
        """Hash each anchor together with its left and right contexts."""
        starts = np.maximum(self.positions - self._sight, self.texts.bounds[self.rows])
        stops = np.minimum(
            self.positions + self.window + 1, self.texts.bounds[self.rows + 1]
        )
        return self.texts.hashes(starts, stops).view(np.int64) + (
            self.positions - starts
        )

    def contexts(self, selection: np.ndarray, leftward: bool) -> pa.Array:
        """Return the bytes on one side of each selected anchor, ordered outward from the anchor."""
        positions = self.positions[selection]
        rows = self.rows[selection]
        if leftward:
            contexts = self._runs[positions][:, ::-1].copy()
            available_bytes = positions - self.texts.bounds[rows]
        else:
            contexts = self._runs[positions + self.length + self._sight]
            available_bytes = self.texts.bounds[rows + 1] - positions - self.length
        contexts[np.arange(self._sight) >= available_bytes[:, None]] = (
            _OUT_OF_BOUNDS_BYTE
        )
        buffers = [None, pa.py_buffer(contexts)]
        return pa.Array.from_buffers(pa.binary(self._sight), len(rows), buffers).cast(
            pa.binary()
        )

    def match(self, key_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Join anchors to their own text's key list, returning anchor and flattened key indices."""
        key_rows = np.repeat(
            np.arange(len(key_lists)), key_lists.value_lengths().fill_null(0).to_numpy()
        )
        lookup_keys = key_lists.flatten().to_numpy() + key_rows
        anchor_keys = self.keys + self.rows
        order = np.argsort(lookup_keys)
        starts, stops = (
            np.searchsorted(lookup_keys[order], anchor_keys, side)
            for side in ("left", "right")
        )
        counts = stops - starts
        return (
            np.repeat(np.arange(len(anchor_keys)), counts),
            order[concat_ranges(starts, counts)],
        )

    def windows(self, selection: np.ndarray, offsets: np.ndarray | int) -> np.ndarray:
        """Return the start positions of windows with the selected anchors at the given offsets."""
        starts = self.positions[selection] - offsets
        return starts[
            (self.firsts[selection] <= starts) & (starts <= self.lasts[selection])
        ]

    def covering_windows(self, selection: np.ndarray) -> np.ndarray:
        """Return the selected anchors' window starts for closed syncmers and text boundaries."""
        smer_length = min(_SHORT_BYTES, self.length)
        min_offsets = _sliding_argmin(
            self.texts.rolling_hashes(smer_length), self.window - smer_length + 1
        )
        min_offsets -= np.arange(len(min_offsets))
        syncmers = np.flatnonzero(
            (min_offsets == 0) | (min_offsets == self.window - smer_length)
        )
        starts = np.searchsorted(syncmers, self.firsts[selection])
        interior = syncmers[
            concat_ranges(
                starts,
                np.searchsorted(syncmers, self.lasts[selection], "right") - starts,
            )
        ]
        rows = self.rows[selection]
        positions = self.positions[selection]
        bounds = self.texts.bounds
        boundary_offsets = (
            positions - bounds[rows],
            positions - bounds[rows + 1] + self.window,
        )
        return np.concatenate(
            [
                interior,
                *(self.windows(selection, offsets) for offsets in boundary_offsets),
            ]
        )

    @cached_property
    def _runs(self) -> np.ndarray:
        """Sliding window view whose row ``p`` holds the context bytes just before position ``p``."""
        return sliding_window_view(np.pad(self.texts.data, self._sight), self._sight)


def adjacent_lcp_lengths(contexts: pa.Array) -> np.ndarray:
    """Return the longest common prefix length of each context and the next, or -1 if equal."""
    byte_matrix = TextBuffer(contexts).data.reshape(len(contexts), -1)
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), -1)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum hash in each window of ``width``, leftmost on ties."""
    hashes &= ~_POSITION_MASK
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        current_width += step
    return (hashes & _POSITION_MASK).view(np.int64)
