from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from panelhouse.llm.prefix_doubling import prefix_lengths, seed_offsets
from panelhouse.llm.repeats import find_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    replace_words,
    generate_text,
)


def reference_repeats(texts: list[str | None], window_size: int) -> list[tuple]:
    """Return each text's repeated spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_size]
        for data in encoded
        for i in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                repeat_mask[start : start + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", repeat_mask)], kept_bytes)
        )
    return results


def run_find_repeats(spark, texts: list[str | None], *args: int) -> list[tuple]:
    rows = sort_by_doc_id(find_repeats(documents(spark, texts), *args))
    return [(list(map(tuple, row.repeated_spans)), row.kept_bytes) for row in rows]


def test_prefix_lengths_double_to_threshold_and_seeds_cover_window():
    assert prefix_lengths(200, 25) == [25, 50, 100, 200]
    assert prefix_lengths(13, 4) == [4, 7, 13]
    assert seed_offsets([4, 7, 13]).tolist() == [0, 3, 6, 9]


def test_removes_exact_repeated_bytes_within_and_across_documents(spark, scattered):
    base = generate_text("base", 700)
    passage = generate_text("passage", 60)
    digits = "".join(random.Random(1).choices("0123456789", k=600))
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        *(replace_words(base, 12, seed) for seed in range(20)),
        *(
            f"{generate_text(i, i % 40)} {passage} {generate_text(-i, i % 7)}".strip()
            for i in range(400)
        ),
        *(f"{delimiter}{digits[:199]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{digits[200:400]}{delimiter}" for delimiter in "<>"),
        digits[400:500],
        digits[500:],
        digits[400:],
        "z" * 200,
        "y" * 201,
        f"{generate_text('a', 40)} {'tick tock ' * 90}{generate_text('b', 40)}",
        f"{generate_text('long', 80_000)} {passage}",
    ]
    assert run_find_repeats(spark, texts) == reference_repeats(texts, 200)


def test_repeat_end_offset_is_exact_for_any_last_anchor_position(spark):
    # About 1% of span ends are at the maximum distance from their anchor that a window allows.
    texts = [
        f"{delimiter}{generate_text(seed, 60)}{delimiter}"
        for seed in range(600)
        for delimiter in "<>"
    ]
    assert run_find_repeats(spark, texts) == reference_repeats(texts, 200)


@pytest.mark.parametrize(
    ("size", "alphabet"), [(17, "ab"), (12, "abé"), (2, "abcdefghij")]
)
def test_repeats_in_random_texts_match_reference(spark, scattered, size, alphabet):
    rng = random.Random(size)
    lengths = [rng.randrange(size * size) for _ in range(12 * size)]
    texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    expected = reference_repeats(texts, size)
    assert any(spans for spans, _ in expected) and any(
        kept_bytes for _, kept_bytes in expected
    )
    assert run_find_repeats(spark, texts, size, 5) == expected


def test_kept_text_drops_partial_utf8_characters(spark):
    rows = sort_by_doc_id(
        find_repeats(documents(spark, ["1 shared run é.", "2 shared run è!"]), 8)
    )
    assert [(row.kept_bytes, row.kept_text) for row in rows] == [
        (b"1\xa9.", "1."),
        (b"2\xa8!", "2!"),
    ]
