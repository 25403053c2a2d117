from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from panelhouse.llm.crc import BLOCK_BYTES, crc32_of_spans
from panelhouse.llm.resampling import (
    HashedFeatures,
    sample_documents,
    fit_importance_model,
    add_importance_weights,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, generate_text

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")
TARGET_TEXTS = [None, *(generate_text(f"item {i % 9}", 40) for i in range(10))]


def reference_gumbel_noise(doc_id: int | str) -> int:
    hash_value = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 4294967296)))


def reference_resample(
    texts: dict[int, str | None], target: list[str | None]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text: str | None) -> list[int]:
        tokens = tokenize(text)
        ngrams = (
            tokens[i : i + n] for n in (1, 2, 3) for i in range(len(tokens) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]

    features = {doc_id: hash_ngrams(text) for doc_id, text in texts.items()}
    source_counts = Counter(
        bucket for buckets in features.values() for bucket in buckets
    )
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[b] + 1) * source_total / ((source_counts[b] + 1) * target_total)
        for b in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    weights = {
        doc_id: sum(log_ratios[bucket] for bucket in buckets)
        for doc_id, buckets in features.items()
    }
    scores = {
        doc_id: weight + reference_gumbel_noise(doc_id)
        for doc_id, weight in weights.items()
    }
    candidates = sorted(
        (-scores[i], i) for i, text in texts.items() if len(tokenize(text)) >= 20
    )
    ranks = {
        i: rank
        for rank, (_, i) in enumerate(candidates[: 5 * len(candidates) // 100], 1)
    }
    return [
        (i, len(features[i]), weights[i], scores[i], ranks.get(i))
        for i in sorted(texts)
    ]


def test_crc32_of_short_and_multi_block_spans_matches_zlib():
    rng = random.Random(0)
    data = rng.randbytes(400_000)
    lengths = np.array([*range(1, 5 * BLOCK_BYTES + 2), 4096, 300_001] + [7] * 9000)
    starts = np.array([rng.randrange(len(data) - length + 1) for length in lengths])
    actual = crc32_of_spans(np.frombuffer(data, np.uint8), starts, starts + lengths)
    assert actual.tolist() == [
        zlib.crc32(data[s : s + n]) for s, n in zip(starts, lengths)
    ]


@pytest.mark.parametrize("target", [TARGET_TEXTS, []], ids=["target", "no target"])
def test_weights_scores_and_ranks_match_reference(spark, scattered, target):
    similar_texts = [
        replace_words(text, 3, seed) for seed, text in enumerate(TARGET_TEXTS[1:])
    ]
    unrelated_texts = [generate_text(seed, seed % 60) for seed in range(400)]
    texts = [
        *similar_texts,
        *EDGE_CASE_TEXTS,
        *unrelated_texts,
        generate_text("long", 70_000),
        "under_score [a]{b}`c`~9\x7fé",
    ]
    docs = documents(spark, texts)
    sampled_df = sample_documents(
        add_importance_weights(
            docs, fit_importance_model(docs, documents(spark, target))
        )
    )
    actual = collect_sorted_rows(sampled_df, *COLUMNS)
    assert actual == reference_resample(dict(enumerate(texts)), target)
    assert not target or all(row[-1] for row in actual[: len(similar_texts)])


@pytest.mark.parametrize("percent", [0, 30, 100])
def test_breaks_ties_by_smallest_id_and_samples_duplicate_rows_separately(
    spark, percent
):
    ids = [None, 0, 0, *range(1, 98)]
    rows = [(i, 20, -reference_gumbel_noise("" if i is None else i)) for i in ids] + [
        (-1, 19, 10**6)
    ]
    sampled_df = sample_documents(
        make_df(spark, "doc_id long, n_words long, weight long", rows), percent
    )
    ranked = [
        row
        for row in collect_sorted_rows(sampled_df, "rank", "doc_id", "score")
        if row[0]
    ]
    assert ranked == [(rank, doc_id, 0) for rank, doc_id in enumerate(ids[:percent], 1)]
    assert sampled_df.count() == len(rows)


def test_rejects_bucket_count_above_broadcast_limit():
    with pytest.raises(ValueError, match="buckets"):
        HashedFeatures(n_buckets=1 << 30)
