"""Vectorised CRC-32 over many overlapping spans of one buffer.

A CRC is linear: each byte's contribution depends only on its value and its distance from the end,
so it can be read from a lookup table. The initial value contributes a constant for each length.
Spans too long for the table are split into blocks, and each block's partial CRC is shifted by the
number of blocks that follow it.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from panelhouse.llm.hashing import concat_ranges

BLOCK_BYTES = 64

# The CRC-32 (IEEE 802.3) generator polynomial in reflected form, and the initial register value.
_POLYNOMIAL = np.uint32(0xEDB88320)
_INITIAL_VALUE = np.uint32(0xFFFFFFFF)
_SPANS_PER_STEP = 4096


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the unsigned CRC-32 of each ``data[start:end]``. Spans must be non-empty."""
    n_blocks = (ends - starts - 1) // BLOCK_BYTES
    head_lengths = ends - starts - n_blocks * BLOCK_BYTES
    crcs = _xor_table_entries(
        data, starts + head_lengths, head_lengths
    ) ^ _length_constants().take(head_lengths)

    long_spans = np.flatnonzero(n_blocks)
    n_blocks = n_blocks[long_spans]
    shifts = concat_ranges(np.zeros_like(n_blocks), n_blocks)
    block_ends = np.repeat(ends[long_spans], n_blocks) - shifts * BLOCK_BYTES
    block_crcs = _xor_table_entries(data, block_ends, np.full_like(shifts, BLOCK_BYTES))
    tail_crcs = np.bitwise_xor.reduceat(
        _carried(block_crcs, shifts), np.cumsum(n_blocks) - n_blocks
    )
    crcs[long_spans] = _carried(crcs[long_spans], n_blocks) ^ tail_crcs
    return ~crcs


def _xor_table_entries(
    data: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """XOR the lookup table entries for each span's bytes. Spans must fit in one block."""
    table = _position_table().ravel()
    crcs = np.empty(len(ends), np.uint32)
    for offset in range(0, len(ends), _SPANS_PER_STEP):
        batch = slice(offset, offset + _SPANS_PER_STEP)
        stops = np.cumsum(lengths[batch])
        distances = np.repeat(stops - 1, lengths[batch]) - np.arange(stops[-1])
        values = data.take(np.repeat(ends[batch] - 1, lengths[batch]) - distances)
        entries = table.take(distances << 8 | values)
        crcs[batch] = np.bitwise_xor.reduceat(entries, stops - lengths[batch])
    return crcs


def _carried(crcs: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    """Shift each partial CRC by ``n_blocks`` blocks, with one power-of-two shift per set bit."""
    crcs = crcs.copy()
    for power in range(int(n_blocks.max(initial=0)).bit_length()):
        to_shift = np.flatnonzero(n_blocks >> power & 1)
        crcs[to_shift] = _shift_by_blocks(crcs[to_shift], power)
    return crcs


def _shift_by_blocks(crcs: np.ndarray, power: int) -> np.ndarray:
    table = _block_shift_table(power)
    return np.bitwise_xor.reduce(
        [row[crcs >> 8 * i & 0xFF] for i, row in enumerate(table)]
    )


@cache
def _block_shift_table(power: int) -> np.ndarray:
    """Build the table that shifts each of a CRC's four bytes by ``2 ** power`` blocks."""
    return (
        _shift_by_blocks(_block_shift_table(power - 1), power - 1)
        if power
        else _position_table()[:-5:-1]
    )


@cache
def _position_table() -> np.ndarray:
    """Build the table whose row ``d`` holds each byte's contribution when ``d`` bytes follow it."""
    return _shift_by_zero_bytes(np.arange(256, dtype=np.uint32))[1:]


@cache
def _length_constants() -> np.ndarray:
    """Return the initial value's contribution to the CRC, indexed by span length in bytes."""
    return _shift_by_zero_bytes(_INITIAL_VALUE)


def _shift_by_zero_bytes(registers: np.ndarray) -> np.ndarray:
    """Return the register states after processing 0 through ``BLOCK_BYTES`` zero bytes."""
    states = [registers]
    for _ in range(BLOCK_BYTES):
        for _ in range(8):
            registers = registers >> 1 ^ (registers & 1) * _POLYNOMIAL
        states.append(registers)
    return np.array(states)
