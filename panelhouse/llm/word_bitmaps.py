"""Bitmap filter that prunes alignment candidates without reading the text (Sandes et al., 2020).

Each word occurrence sets one bit. A bit set in only one of two bitmaps represents a word that no
alignment of the two texts can match. The resulting overlap bound has no false negatives: hash
collisions only loosen it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from panelhouse.llm.hashing import mix64
from panelhouse.llm.order_minhash import disambiguate_repeats

_MIN_BITS_PER_WORD = 4


def word_bitmap(words: np.ndarray) -> bytes:
    """Build a bitmap with four to eight bits per word.

    The width is a power of two so that wider bitmaps can be OR-folded to match narrower ones.
    """
    width = max(1 << (_MIN_BITS_PER_WORD * len(words) - 1).bit_length(), 64)
    bits = np.zeros(width, bool)
    bits[mix64(disambiguate_repeats(words)) & np.uint64(width - 1)] = True
    return np.packbits(bits).tobytes()


def compute_min_overlap(
    sizes: np.ndarray, probe_size: int, threshold: float
) -> np.ndarray:
    """Return how many words must align between texts of ``probe_size`` and ``sizes`` words."""
    return np.ceil(threshold * np.maximum(sizes, probe_size) - 1e-9).astype(int)


def find_candidate_pairs(
    bitmaps: Sequence[bytes],
    sizes: np.ndarray,
    is_probe: np.ndarray,
    is_member: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with its candidate members. Pairs are unique, but a probe may repeat.

    Each pair is compared at the width of its narrower bitmap.
    """
    widths = np.array([len(bitmap) // 8 for bitmap in bitmaps])

    def fold_bitmap(row: int, width: int) -> np.ndarray:
        return np.bitwise_or.reduce(
            np.frombuffer(bitmaps[row], np.uint64).reshape(-1, width)
        )

    for width in np.unique(widths).tolist():
        at_width = widths == width
        is_eligible = (widths >= width) & (
            compute_min_overlap(sizes, 0, threshold) <= sizes[at_width].max()
        )
        members = np.flatnonzero(is_eligible & is_member)
        if not len(members):
            continue
        member_bits = np.stack(
            [fold_bitmap(member, width) for member in members], axis=1
        )
        member_sizes = sizes[members]
        member_at_width = at_width[members]
        member_collisions = member_sizes - np.bitwise_count(member_bits).sum(
            axis=0, dtype=np.int32
        )
        for probe in np.flatnonzero(is_eligible & is_probe).tolist():
            probe_bits = fold_bitmap(probe, width)
            n_shared = np.bitwise_count(member_bits & probe_bits[:, None]).sum(
                axis=0, dtype=np.int32
            )
            # Words that collided with a set bit may also match, so include them in the bound.
            n_collisions = np.minimum(
                member_collisions,
                sizes[probe] - int(np.bitwise_count(probe_bits).sum()),
            )
            is_candidate = n_shared + n_collisions >= compute_min_overlap(
                member_sizes, sizes[probe], threshold
            )
            yield probe, members[is_candidate & (member_at_width | at_width[probe])]
