"""Vectorised tokenization and hashing of text batches, operating directly on Arrow buffers."""

from __future__ import annotations

import string
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelhouse.llm.batches import slice_bounds

_BASE = 0x9E3779B97F4A7C15
# Hashing uses 24 bytes of memory per byte of text, so long texts are processed in chunks.
_CHUNK_BYTES = 1 << 19


def build_byte_classes(separators: str, marks: str = "") -> bytes:
    """Build a table for ``TextBuffer.words`` that drops separators and tokenizes runs of marks."""
    return bytes(
        0 if chr(b) in separators else 2 if chr(b) in marks else 1 for b in range(256)
    )


SPLIT_ON_WHITESPACE = build_byte_classes(string.whitespace)
DROP_PUNCTUATION = build_byte_classes(string.whitespace + string.punctuation)
ISOLATE_PUNCTUATION = build_byte_classes(string.whitespace, string.punctuation)


class WordSpans(NamedTuple):
    """Byte ranges of the words in a batch; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class TextBuffer:
    """Non-null texts stored in one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def words(self, class_table: bytes) -> WordSpans:
        """Split each text into maximal runs of bytes of the same class, dropping separators."""
        byte_classes = np.frombuffer(
            self.data.tobytes().translate(class_table), np.uint8
        )
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return WordSpans(
            starts, boundaries[word_runs + 1], np.searchsorted(starts, self.bounds)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit fingerprint of each byte range, based only on its contents."""
        lengths = (ends - starts).astype(np.uint64)
        if len(self.data) < _CHUNK_BYTES:
            sums, (_, inverses) = self._sums, _powers(_CHUNK_BYTES)
            return mix64((sums[ends] - sums[starts]) * inverses[starts] + lengths)
        return mix64(_chunked_polynomials(self.data, starts, ends) + lengths)

    def rolling_hashes(self, length: int) -> np.ndarray:
        """Hash every window of ``length`` bytes. Only the high bits are well distributed."""
        size = max(_CHUNK_BYTES, 2 * length)
        _, inverses = _powers(size)
        hashes = np.empty(max(len(self.data) - length + 1, 0), np.uint64)
        for start in range(0, len(hashes), size - length):
            out = hashes[start : start + size - length]
            chunk = self.data[start : start + size - 1]
            sums = (
                self._sums
                if len(self.data) < _CHUNK_BYTES
                else _prefix_sums(chunk, size)
            )
            np.subtract(sums[length:], sums[:-length], out=out)
            out *= inverses[: len(out)]
        return hashes

    @cached_property
    def _sums(self) -> np.ndarray:
        return _prefix_sums(self.data, _CHUNK_BYTES)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return the fingerprint of each full text."""
    buffers = (TextBuffer(texts[rows]) for rows in slice_bounds(texts))
    hashes = [
        buffer.hashes(buffer.bounds[:-1], buffer.bounds[1:]) for buffer in buffers
    ]
    return np.concatenate([np.zeros(0, np.uint64), *hashes])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that mixes each input bit into all 64 bits."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-sensitive hash for each run of ``size`` consecutive words."""
    count = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        hashes *= np.uint64(_BASE)
        hashes += word_hashes[offset : offset + count]
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def _prefix_sums(data: np.ndarray, size: int) -> np.ndarray:
    """Return exclusive prefix sums of ``data[i] * base ** (i + 1)`` for at most ``size`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, _powers(size)[0][: len(data)], out=sums[1:])
    return np.cumsum(sums, out=sums)


def _chunked_polynomials(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the polynomial hash of each range, computing prefix sums one chunk at a time."""
    chunk_offsets = range(0, len(data) + 1, _CHUNK_BYTES)

    def group_by_chunk(positions: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(positions, kind="stable")
        return np.split(
            order, np.searchsorted(positions, chunk_offsets[1:], sorter=order)
        )

    values = np.zeros(len(starts), np.uint64)
    carry = np.uint64(0)
    scales = _powers(_CHUNK_BYTES)[1][starts % _CHUNK_BYTES]
    for offset, start_idx, end_idx in zip(
        chunk_offsets, group_by_chunk(starts), group_by_chunk(ends)
    ):
        sums = _prefix_sums(data[offset : offset + _CHUNK_BYTES], _CHUNK_BYTES)
        sums *= np.uint64(pow(_BASE, offset, 1 << 64))
        sums += carry
        carry = sums[-1]
        values[end_idx] += sums[ends[end_idx] - offset]
        values[start_idx] -= sums[starts[start_idx] - offset]
        scales[start_idx] *= np.uint64(pow(_BASE, -offset, 1 << 64))
    return values * scales


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return arrays of ``base ** (i + 1)`` and ``base ** -i`` modulo 2 ** 64."""
    inverses = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    inverses[0] = 1
    return np.cumprod(np.full(size, _BASE, np.uint64)), np.cumprod(inverses)
