from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from panelhouse.llm import hashing
from panelhouse.llm.hashing import TextBuffer, hash_texts


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 128, 1000])
def test_hashes_are_independent_of_chunk_boundaries(monkeypatch, size):
    rng = np.random.default_rng(size)
    data = rng.bytes(size)
    starts, ends = np.sort(
        [[0, size], [size, size], *rng.integers(size + 1, size=(500, 2))]
    ).T
    slice_hashes = hash_texts(
        pa.array([data[start:end] for start, end in zip(starts, ends)])
    )
    rolling_hashes = {
        n: TextBuffer(pa.array([data])).rolling_hashes(n)
        for n in (1, 7, 32, 63, 64, 200)
    }

    monkeypatch.setattr(hashing, "_CHUNK_BYTES", 64)
    buffer = TextBuffer(pa.array([data]))
    np.testing.assert_array_equal(buffer.hashes(starts, ends), slice_hashes)
    assert len(buffer.hashes(starts[:0], ends[:0])) == 0
    for length, expected in rolling_hashes.items():
        assert len(expected) == max(size - length + 1, 0)
        np.testing.assert_array_equal(buffer.rolling_hashes(length), expected)


def test_peak_memory_stays_below_input_size_for_long_text():
    data = np.random.default_rng(0).bytes(1000) * 40_000
    buffer = TextBuffer(pa.array([data]))
    starts = np.arange(0, len(data), 1000)
    tracemalloc.start()
    try:
        hashes = buffer.hashes(starts, starts + 1000)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert set(hashes) == set(hash_texts(pa.array([data[:1000]])))
    assert peak < len(data)
