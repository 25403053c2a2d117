"""Bit-parallel banded sequence alignment, storing a dynamic programming row as an integer."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

_INITIAL_BAND_WIDTH = 64
_ROWS_PER_STEP = 512


def has_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable], min_length: int
) -> bool:
    """Check whether the sequences have a common subsequence of at least ``min_length`` elements.

    Such an alignment skips at most ``len - min_length`` elements on either side, which bounds the
    band width. Narrower bands are tried first, since most duplicates align close to the diagonal.
    """
    if min_length > min(len(left), len(right)):
        return False
    max_band_width = max(len(left), len(right)) - min_length
    band_width = _INITIAL_BAND_WIDTH
    while banded_lcs_length(left, right, min(band_width, max_band_width)) < min_length:
        if band_width >= max_band_width:
            return False
        band_width *= 8
    return True


def banded_lcs_length(
    left: Sequence[Hashable], right: Sequence[Hashable], band_width: int
) -> int:
    """Return a lower bound on the length of the longest common subsequence (LCS).

    The result is at least the length of any common subsequence within ``band_width`` of the
    diagonal. A zero bit in ``row`` marks a column where the length increases (Hyyrö, 2004). The
    window of active columns slides forward with the rows; columns behind it are final.
    """
    finalised_length = row = low = high = 0
    for start in range(0, len(left), _ROWS_PER_STEP):
        chunk = left[start : start + _ROWS_PER_STEP]
        shift = min(max(start - band_width, 0), high) - low
        finalised_length += shift - (row & ((1 << shift) - 1)).bit_count()
        low = low + shift
        next_high = min(start + len(chunk) + band_width, len(right))
        window_mask = (1 << (next_high - low)) - 1
        row = (row >> shift) | (window_mask >> (high - low) << (high - low))
        high = next_high

        match_masks = dict.fromkeys(chunk, 0)
        for offset, element in enumerate(right[low:high]):
            if element in match_masks:
                match_masks[element] |= 1 << offset
        for element in chunk:
            matches = row & match_masks[element]
            row = (row + matches) | (row - matches)
        row &= window_mask
    return finalised_length + high - low - row.bit_count()
