from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelhouse.llm.collocations import mine_collocations, score_phrases
from panelhouse.llm.misra_gries import (
    FrequencySummary,
    required_capacity,
    merge,
    merge_stream,
)
from panelhouse.llm.phrases import count_frequent_phrases
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, generate_text

DDL = "lang string, text string"


def generate_phrase_text(seed: int) -> str:
    """Generate text mixing common words, rare words, fixed phrases and varied separators."""
    rng = random.Random(seed)
    common_terms = [
        *WORDS[:12],
        "New York",
        "new york\tCITY hall",
        "ÅN ån",
        "ha ha ha",
        "￿ 😀",
    ]
    separators = [*" " * 20, "  ", "\t", "\xa0", *".,;:!?\n\x0b\x0c\r", " - "]
    terms = (
        rng.choice(common_terms if rng.random() < 0.8 else WORDS)
        for _ in range(seed % 90)
    )
    return "".join(term + rng.choice(separators) for term in terms)


ROWS = [
    *(
        (["en", "de", None, "und", ""][seed % 5], generate_phrase_text(seed))
        for seed in range(400)
    ),
    *(("en", text) for text in EDGE_CASE_TEXTS),
    *[("fr", "one whole line that is copied")] * 200,
    ("en", generate_text("long", 60_000)),
    ("silent", None),
]


def reference_counts(rows: list[tuple]) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            ngrams = (
                words[i : i + n]
                for n in range(5)
                for i in range(len(words) - max(n, 1) + 1)
            )
            counts["und" if lang is None else lang].update(ngrams)
    return counts


def reference_collocations(
    rows: list[tuple], top_k: int, min_count: int
) -> list[tuple]:
    collocations = []
    for lang, counts in reference_counts(rows).items():
        frequent = {
            ngram: n for ngram, n in counts.items() if len(ngram) > 1 and n >= min_count
        }
        padded = {ngram: b" %b " % b" ".join(ngram) for ngram in frequent}
        scored = []
        for ngram, n in frequent.items():
            containing_counts = (
                m
                for other, m in frequent.items()
                if other != ngram and padded[ngram] in padded[other]
            )
            if 100 * max(containing_counts, default=0) < 80 * n:
                splits = [
                    (counts[ngram[:k]], counts[ngram[k:]]) for k in range(1, len(ngram))
                ]
                split = min(splits, key=lambda pair: 2_000_000 * n // sum(pair))
                scored.append(
                    (-(2_000_000 * n // sum(split)), -n, b" ".join(ngram), *split)
                )
        for rank, (score, n, phrase, *split) in enumerate(sorted(scored)[:top_k], 1):
            collocations.append(
                (lang, rank, phrase.decode(), -n, *split, -score, counts[()])
            )
    return sorted(collocations)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    parts=st.lists(
        st.lists(st.integers(0, 3) | st.integers(0, 300), max_size=80), min_size=2
    ),
    threshold=st.integers(1, 40),
)
def test_merge_retains_frequent_keys_in_any_order(parts, threshold):
    exact_counts = Counter(key for part in parts for key in part)
    capacity = required_capacity(exact_counts.total(), threshold)
    leaves = [
        FrequencySummary(np.array(part, np.uint32), np.ones(len(part), np.uint8))
        for part in parts
    ]
    partial_summaries = [merge_stream(leaves[offset::2], capacity) for offset in (0, 1)]
    for summary in (merge_stream(leaves, capacity), merge(partial_summaries, capacity)):
        estimates = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
        assert (
            len(estimates) <= capacity
            and summary.error <= exact_counts.total() / (capacity + 1) < threshold
        )
        assert all(
            0 <= n - estimates.get(key, 0) <= summary.error
            for key, n in exact_counts.items()
        )
        frequent = {key for key, n in exact_counts.items() if n >= threshold}
        assert frequent <= set(summary.survivors(threshold).tolist())


@pytest.mark.parametrize("min_count", [1, 30, 300])
def test_frequent_phrases_match_reference_counts(spark, scattered, min_count):
    rows = ROWS[:40] if min_count == 1 else ROWS
    docs = make_df(spark, DDL, rows).repartition(3)
    assert collect_sorted_rows(
        count_frequent_phrases(docs, min_count, block_bytes=20_000)
    ) == sorted(
        (lang, b" ".join(ngram).decode(), n)
        for lang, counts in reference_counts(rows).items()
        for ngram, n in counts.items()
        if n >= min_count or not ngram
    )


def test_collocations_match_reference_with_conflicting_column_names(spark):
    conflicting_cols = [
        f"'mine' AS {name}" for name in ("phrase", "count", "block", "row_no", "rank")
    ]
    actual = collect_sorted_rows(
        mine_collocations(
            make_df(spark, DDL, ROWS).selectExpr("*", *conflicting_cols), 40, 4
        )
    )
    assert actual == reference_collocations(ROWS, 40, 4)
    assert [row[2] for row in actual if row[0] == "fr"] == [
        "line that is copied",
        "one whole line that",
        "whole line that is",
    ]


def test_scores_avoid_64_bit_overflow_and_ties_use_first_split(spark):
    large_count = 2**61
    word_counts = {"a": large_count + 9, "b": 3 * large_count, "c": large_count}
    counts = {
        **word_counts,
        "a b": 2 * large_count + 99,
        "b c": 2 * large_count,
        "a b c": large_count,
    }
    counts_df = make_df(spark, "phrase string, count long", counts.items()).selectExpr(
        "'' AS lang", "*"
    )
    assert (
        "",
        "a b c",
        large_count,
        large_count + 9,
        2 * large_count,
        666_666,
    ) in collect_sorted_rows(score_phrases(counts_df))


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " ., ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(make_df(spark, DDL, rows)).collect() == []
