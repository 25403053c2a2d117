from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
import pytest

from panelhouse.llm.hashing import mix64, hash_texts
from panelhouse.llm.network import fit_calibrated, fit_temperature, sigmoid
from panelhouse.llm.quality_classifier import score_quality, train_classifier
from panelhouse.llm.random_indexing import learn_word_vectors, pool_documents
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    generate_text,
    corrupt_text,
)

LABELS_DDL = "doc_id long, quality int"


def test_words_in_same_context_have_similar_vectors(spark):
    texts = ["the cat sat", "the dog sat", "green ideas sleep", None] * 5
    vectors = learn_word_vectors(documents(spark, texts))
    cat, dog, ideas = pool_documents(pa.array(["cat", "dog", "ideas"]), vectors)
    assert cat @ dog > 0.5 * cat @ cat > 2 * abs(cat @ ideas)
    np.testing.assert_array_equal(
        vectors, learn_word_vectors(documents(spark, texts, 1))
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_calibrated(points[:1000], labels[:1000], n_hidden=16, seed=0)
    assert ((network.probabilities(points[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def test_classifies_held_out_documents_despite_noisy_labels(spark):
    is_clean = [i % 5 != 0 for i in range(600)]
    texts = [generate_text(i, 40 + i % 200) for i in range(600)]
    texts = [
        text if is_clean[i] else corrupt_text(text, i // 5)
        for i, text in enumerate(texts)
    ]
    labels = [(i, int(is_clean[i])) for i in range(400)]
    labels += [(1, 1), (2, 0), (None, 1), (3, None), (4, 7), (10**6, 0)]
    docs = documents(spark, [*texts, generate_text("long", 200_000), *EDGE_CASE_TEXTS])
    model = train_classifier(docs, make_df(spark, LABELS_DDL, labels), max_examples=350)
    scores = [row.score for row in sort_by_doc_id(score_quality(docs, model))]
    assert [score >= 0.3 for score in scores[400:601]] == [*is_clean[400:], True]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[601] == pytest.approx(scores[602]) == pytest.approx(scores[603])


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = train_classifier(docs, make_df(spark, LABELS_DDL, []))
    assert {row.score for row in score_quality(docs, model).collect()} == {0.5}


def test_vectors_pooling_and_scores_match_per_token_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            corrupt_text(generate_text(i, 30), i) if i % 2 else generate_text(i, 30)
            for i in range(24)
        ),
    ]
    docs = documents(spark, texts)
    labels = make_df(spark, LABELS_DDL, [(i, 1 - i % 2) for i in range(34)])
    n_vectors = 500
    dimensions = 96
    model = train_classifier(docs, labels, n_vectors=n_vectors)
    punctuation = re.escape(string.punctuation).encode()
    tokenized = [
        re.findall(rb"[%b]+|[^\s%b]+" % (punctuation, punctuation), (t or "").encode())
        for t in texts
    ]
    hashes = [hash_texts(pa.array(tokens, pa.binary())) for tokens in tokenized]
    buckets = [
        [(int(value) >> 32) * n_vectors >> 32 for value in doc_hashes]
        for doc_hashes in hashes
    ]

    vectors = np.zeros((n_vectors, dimensions))
    for doc_buckets, doc_hashes in zip(buckets, hashes):
        for position, bucket in enumerate(doc_buckets):
            for hash_bits in (
                mix64(doc_hashes[max(position - 1, 0) : position + 2])
                .view(np.uint16)
                .tolist()
            ):
                vectors[bucket, hash_bits // 2 % dimensions] += (
                    1 if hash_bits % 2 else -1
                )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    np.testing.assert_allclose(model.vectors.value, vectors, atol=1e-6)

    net = model.network
    for tokens, doc_buckets, actual in zip(
        tokenized, buckets, sort_by_doc_id(score_quality(docs, model)), strict=True
    ):
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        repeat_buckets = [
            doc_buckets[i + 2]
            for i, trigram in enumerate(trigrams)
            if trigram in trigrams[:i]
        ]
        pooled = np.append(
            vectors[doc_buckets].sum(0), (vectors[repeat_buckets] ** 2).sum(0)
        )
        inputs = (pooled / (len(tokens) + 5) - net.center) / net.scale
        hidden = np.maximum(inputs @ net.hidden_weights + net.hidden_bias, 0)
        logit = (hidden @ net.output_weights + net.output_bias) / net.temperature
        assert actual.score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-4)
