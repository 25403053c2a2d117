from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from panelhouse.llm.decontamination import (
    BenchmarkMatcher,
    find_contamination,
    window_sizes,
)
from panelhouse.llm.hashing import DROP_PUNCTUATION, TextBuffer, mix64
from panelhouse.llm.simhash import HammingIndex, RollingSimHash
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    sort_by_doc_id,
    documents,
    replace_words,
    generate_text,
)

BENCHMARK_DDL = "item_id long, text string"
ITEMS = [generate_text(f"item {n}", n) for n in (5, 14, 15, 16, 30, 33, 59, 70, 400)]


def reference_similarity(item: str, text: str) -> float:
    """Return the fraction of the item's shingles found in the text, weighted by byte length."""

    def get_shingles(content: str) -> list[tuple]:
        words = content.lower().replace(".", "").encode().split()
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    text_shingles = set(get_shingles(text))
    weights = [
        (len(b"".join(shingle)), shingle in text_shingles)
        for shingle in get_shingles(item)
    ]
    return sum(weight for weight, found in weights if found) / sum(
        w for w, _ in weights
    )


def has_near_window(item: str, text: str) -> bool:
    """Return whether any text window and item window have SimHashes within Hamming distance 7."""

    def compute_simhash_bits(content: str, size: int) -> np.ndarray:
        buffer = TextBuffer(pa.array([content.lower()]))
        hashes = buffer.hashes(*buffer.words(DROP_PUNCTUATION)[:2])
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        bit_counts = [
            bits[i : i + size].sum(axis=0) for i in range(len(bits) - size + 1)
        ]
        return 2 * np.reshape(bit_counts, (-1, 64)) > size

    return any(
        (
            (
                compute_simhash_bits(text, size)[:, None]
                != compute_simhash_bits(item, size)
            ).sum(axis=2)
            <= 7
        ).any()
        for size in window_sizes(len(item.split()), 0.8, 1.2)
    )


def make_item_finder(item: str) -> BenchmarkMatcher:
    return BenchmarkMatcher(pa.table({"item_id": [0], "text": [item]}), 0.8, 5, 7, 1.2)


def assert_matches_brute_force(item: str, quotes: list[list[str]]) -> None:
    """Check each quote against brute force at 12 offsets, using a separate batch for each text."""
    matcher, n_matches = make_item_finder(item), 0
    for quote, offset in itertools.product(quotes, range(12)):
        text = " ".join(
            [generate_text("before", offset), *quote, generate_text("after", 12)]
        )
        similarity = reference_similarity(item, text)
        expected = (
            [similarity] if similarity >= 0.8 and has_near_window(item, text) else []
        )
        (matches,) = matcher.matches(pa.array([text])).to_pylist()
        assert [match["similarity"] for match in matches] == expected
        n_matches += len(expected)
    assert n_matches


@pytest.mark.parametrize("size", [1, 8, 255, 300])
def test_fingerprint_is_bitwise_majority_of_window_hashes(size):
    hashes = mix64(np.arange(900))
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[i : i + size].sum(axis=0) > size for i in range(900 - size + 1)
    ]
    expected = np.packbits(majority_bits).view(np.uint64)
    np.testing.assert_array_equal(
        RollingSimHash(hashes, size).fingerprints(size), expected
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 8, 13])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    stored = mix64(np.arange(200))
    flip_masks = np.packbits(
        np.random.default_rng(0).random((4000, 64)) < radius / 64
    ).view(np.uint64)
    queries = np.tile(stored, 20) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ stored) <= radius)
    assert set(zip(*HammingIndex(stored, radius).search(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize(
    "radius, n_stored", [(3, 40_000), (4, 2500), (7, 12_000), (9, 4000)]
)
def test_large_hamming_index_is_exact_at_radius_boundary(radius, n_stored):
    rng = np.random.default_rng(radius)
    stored = rng.integers(1 << 64, size=n_stored, dtype=np.uint64)
    stored[:50] = stored[50]
    ranks = rng.random((6000, 64)).argsort(axis=1)
    flip_masks = np.packbits(ranks < radius + np.arange(6000)[:, None] % 2).view(
        np.uint64
    )
    queries = rng.choice(stored, 6000) ^ flip_masks
    expected = {
        (query_idx, stored_idx)
        for query_idx, query in enumerate(queries)
        for stored_idx in np.flatnonzero(np.bitwise_count(query ^ stored) <= radius)
    }
    assert set(zip(*HammingIndex(stored, radius).search(queries))) == expected


def test_window_sizes_are_close_to_item_length():
    assert [window_sizes(n, 0.8, 1.2) for n in (5, 40, 57)] == [
        [4, 5],
        [32, 39],
        [39, 47, 57],
    ]
    assert window_sizes(10, 0.8, 1) == [8, 9, 10]


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    halves = ITEMS[6].split()[:30], ITEMS[6].split()[30:]
    texts = [
        *EDGE_CASE_TEXTS,
        *ITEMS,
        *(
            f"{generate_text(i, 8190 - i)} {item.upper()} {generate_text(-i, 9)}"
            for i, item in enumerate(ITEMS)
        ),
        *(f"{generate_text(i, 20)} {replace_words(ITEMS[8], 2, i)}" for i in range(5)),
        f"{ITEMS[1]} {generate_text('long', 100_000)} {ITEMS[4]} {ITEMS[1]}",
        " ".join(ITEMS[7].split()[4:]),
        " ".join(reversed(ITEMS[5].split())),
        *map(" ".join, halves),
    ]
    edge_case_items = [(0, ITEMS[0]), (90, None), (91, ""), (92, "one")]
    benchmark = make_df(spark, BENCHMARK_DDL, [*enumerate(ITEMS), *edge_case_items])
    rows = sort_by_doc_id(
        find_contamination(
            documents(spark, texts, 1), benchmark, block_bytes=block_bytes
        )
    )
    for text, row in zip(texts, rows, strict=True):
        similarities = [
            (i, reference_similarity(item, text or "")) for i, item in enumerate(ITEMS)
        ]
        similarities.append((92, float(text == "one")))
        actual = [(match.item_id, match.similarity) for match in row.benchmark_matches]
        assert actual == [pair for pair in similarities if pair[1] >= 0.8]
    assert [match.first_word for match in rows[-5].benchmark_matches] == [0, 100_014]


@pytest.mark.parametrize("length", range(15, 60))
def test_finds_edited_and_truncated_quotes_at_every_offset(length):
    item = generate_text(f"quoted {length}", length)
    words, n_trimmed = item.split(), (length - 4) // 6
    # The edits to the quotes are synthetic test data.
    edited_quotes = [
        [*words[:pos], *["changed"] * n, *words[pos + n :]]
        for n in (1, 3)
        for pos in (0, length // 2, length - n)
    ]
    assert_matches_brute_force(
        item, [*edited_quotes, words[n_trimmed:], words[:-n_trimmed]]
    )


@pytest.mark.parametrize("n_inserted", [1, 3, 5, 200])
def test_inserted_words_do_not_truncate_match(n_inserted):
    # The insertions are synthetic test data.
    words = ITEMS[6].split()
    inserted_words = generate_text("aside", n_inserted).split()
    quotes = [[*words[:pos], *inserted_words, *words[pos:]] for pos in (10, 15, 30, 45)]
    assert_matches_brute_force(ITEMS[6], quotes)


def test_match_reports_start_offset_and_does_not_span_documents():
    words = ITEMS[6].split()
    parts = " ".join(words[:47]), " ".join(words[47:])
    assert has_near_window(ITEMS[6], parts[0])
    texts = [
        *parts,
        f"{generate_text('before', 7)} {parts[0]} {generate_text('aside', 30)} {parts[1]}",
    ]
    results = make_item_finder(ITEMS[6]).matches(pa.array(texts)).to_pylist()
    assert [[match["first_word"] for match in matches] for matches in results] == [
        [],
        [],
        [7],
    ]


def test_handles_empty_benchmark_and_null_item_id(spark):
    def find_matches(items: list[tuple]) -> list[tuple]:
        result_df = find_contamination(
            documents(spark, ITEMS[:1]), make_df(spark, BENCHMARK_DDL, items)
        )
        return list(map(tuple, result_df.first().benchmark_matches))

    assert find_matches([]) == []
    assert find_matches([(None, ITEMS[0])]) == [(None, 0, 1.0)]


@pytest.mark.parametrize("min_words", [1, 3])
def test_items_shorter_than_shingle_match_as_exact_phrases(spark, min_words):
    rng = random.Random(0)
    items = [" ".join(rng.choices(WORDS[:6], k=1 + idx % 4)) for idx in range(40)]
    texts = [" ".join(rng.choices(WORDS[:9], k=idx % 30)) for idx in range(200)]
    benchmark = make_df(spark, BENCHMARK_DDL, enumerate(items))
    rows = sort_by_doc_id(
        find_contamination(documents(spark, texts), benchmark, min_words=min_words)
    )
    eligible_items = [
        (i, item) for i, item in enumerate(items) if len(item.split()) >= min_words
    ]
    for text, row in zip(texts, rows, strict=True):
        expected_ids = [i for i, item in eligible_items if f" {item} " in f" {text} "]
        assert [match.item_id for match in row.benchmark_matches] == expected_ids


@pytest.mark.parametrize(
    "item", ["谁写了这本很长的书？", "これは何ですか", "ภาษาไทยไม่เว้นวรรค", "北京"]
)
def test_finds_items_without_spaces_embedded_in_text(item):
    texts = [
        item,
        f"他问：{item}没有人回答。",
        f"quiz{item.rstrip('？')}?",
        item[::-1],
        item[:1],
    ]
    results = make_item_finder(item).matches(pa.array(texts)).to_pylist()
    assert [[match["similarity"] for match in matches] for matches in results] == [
        [1],
        [1],
        [1],
        [],
        [],
    ]
