from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from panelhouse.llm.language_model import ModelShape, score_texts, train_language_model
from panelhouse.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from panelhouse.llm.vocabulary import SMOOTHING, assign_word_classes, tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORDS,
    sort_by_doc_id,
    documents,
    generate_text,
)

SHAPE = ModelShape(input_words=60, output_words=40, n_classes=8)


def generate_predictable_text(seed: int) -> str:
    """Generate text in which each word has only two possible successors."""
    rng = random.Random(seed)
    indices = np.cumsum([rng.randrange(30), *rng.choices([1, 2], k=300)])
    return " ".join(WORDS[idx % 30] for idx in indices)


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_predictable_text(i) for i in range(600)),
    *(generate_text(i, 50) for i in range(30)),
]


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, TRAINING_TEXTS), SHAPE, max_common_words=2000
    )


def test_counts_and_base_scores_match_unigram_reference(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "ångström unseen",
        "flood " * 20_000,
        generate_text("long", 400_000),
        generate_predictable_text(-1),
    ]
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))
    assert len(model.scorer.value.common.words) < len(counts) / 10
    for text, row in zip(
        texts, sort_by_doc_id(score_texts(documents(spark, texts), model)), strict=True
    ):
        token_counts = [counts[token] for token in tokens(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_score_equals_sum_of_per_token_log_softmax(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    ranked_words = sorted(counts, key=lambda word: (-counts[word], word))
    inputs, positions, outputs = (
        t.astype(float) for t in model.scorer.value.network.tables()
    )

    def get_symbol(word: bytes, vocab_size: int) -> int:
        if word in ranked_words[:vocab_size]:
            return SHAPE.n_classes + ranked_words.index(word)
        return assign_word_classes(pa.array([word]), SHAPE.n_classes)[0]

    n_common = sum(count >= counts.total() / 2000 for count in counts.values())
    n_input_words = min(SHAPE.input_words, n_common)
    n_output_words = min(SHAPE.output_words, n_common)
    masses = np.append(np.full(SHAPE.n_classes, 0.1), np.zeros(n_output_words))
    for word, count in counts.items():
        masses[get_symbol(word, n_output_words)] += count + 0.1
    texts = [
        *EDGE_CASE_TEXTS,
        generate_predictable_text(-2),
        generate_text("unseen", 5000),
    ]
    for text, row in zip(
        texts, sort_by_doc_id(score_texts(documents(spark, texts), model)), strict=True
    ):
        context = [SHAPE.n_classes + SHAPE.input_words] * SHAPE.order
        total = 0
        for word in tokens(text):
            exp_logits = np.exp(outputs @ (inputs[context] * positions).sum(axis=0))
            probability = (
                exp_logits[get_symbol(word, n_output_words)]
                * (counts[word] + 0.1)
                / (exp_logits @ masses)
            )
            context = [get_symbol(word, n_input_words), *context[:-1]]
            total = total + math.log10(probability)
        assert row.score == pytest.approx(total, rel=1e-5)


def test_probabilities_stay_normalised_with_large_logits():
    network = LogBilinear(np.ones(70), 4, 2, 4, seed=0)
    network.weights = (
        np.random.default_rng(0).normal(0, 9, network.weights.shape).astype("f")
    )
    log_probs = network.log_probabilities(np.ones((2, 70), int), np.arange(70))
    assert log_probs.min() < -1000 and np.exp(log_probs).sum() == pytest.approx(
        1, abs=1e-2
    )


@pytest.mark.parametrize("n_groups", [1, 7, 300])
def test_grouped_outputs_match_two_level_softmax(n_groups):
    rng = np.random.default_rng(0)
    network = LogBilinear(rng.integers(1, 99, 300), 9, 3, 4, seed=0)
    network.weights = rng.normal(size=network.weights.shape)
    network.group_outputs(n_groups)
    (inputs, positions, outputs), frequencies = network.tables(), network.frequencies
    groups = [np.flatnonzero(network.groups == group) for group in range(n_groups)]
    centroids = [np.average(outputs[group], 0, frequencies[group]) for group in groups]
    contexts = np.repeat(rng.integers(9, size=(3, 4)), 300, axis=1)
    actual = np.exp(
        network.log_probabilities(contexts, np.tile(np.arange(300), 4))
    ).reshape(4, 300)
    for context, probabilities in zip(contexts.T[::300], actual, strict=True):
        predicted = (inputs[context] * positions).sum(axis=0)
        group_scores = np.exp(centroids @ predicted) * [
            frequencies[group].sum() for group in groups
        ]
        symbol_scores = np.exp(outputs @ predicted) * frequencies
        for group, group_prob in zip(groups, group_scores / group_scores.sum()):
            np.testing.assert_allclose(
                probabilities[group],
                group_prob * symbol_scores[group] / symbol_scores[group].sum(),
            )
        assert probabilities.sum() == pytest.approx(1)


def test_identical_vectors_share_one_group_and_preserve_frequencies():
    network = LogBilinear(np.arange(1, 21), 4, 2, 4, seed=0)
    network.group_outputs(5)
    log_probs = network.log_probabilities(np.ones((2, 20), int), np.arange(20))
    assert not network.groups.any()
    np.testing.assert_allclose(np.exp(log_probs), network.frequencies, rtol=1e-5)


def test_grouping_preserves_held_out_gain(spark, model):
    grouped_model = train_language_model(
        documents(spark, TRAINING_TEXTS),
        replace(SHAPE, n_groups=24),
        max_common_words=2000,
    )
    assert 1 < len(set(grouped_model.scorer.value.network.groups)) <= 24
    held_out_df = documents(spark, [generate_predictable_text(10_000)], 1)
    ungrouped, grouped = (
        score_texts(held_out_df, lm).first() for lm in (model, grouped_model)
    )
    assert (
        grouped.score - grouped.base_score
        > 0.9 * (ungrouped.score - ungrouped.base_score)
        > 0
    )


def test_token_probabilities_sum_to_one_over_known_and_unknown_words(model):
    scorer = model.scorer.value
    counts = model.counts.toArrow()
    words = counts["word"].cast(pa.string()).combine_chunks()
    known_symbols = scorer.common.symbols(
        words, scorer.common.ranks(words), SHAPE.output_words
    )
    symbols = np.append(known_symbols, np.arange(SHAPE.n_classes))
    smoothed_counts = np.append(counts["count"], np.zeros(SHAPE.n_classes)) + SMOOTHING
    for context in ([9, 10, 11], [0, 68, 68]):
        contexts = np.tile(np.array(context)[:, None], len(symbols))
        symbol_probs = np.exp(scorer.network.log_probabilities(contexts, symbols))
        assert (
            symbol_probs * smoothed_counts / scorer.masses[symbols]
        ).sum() == pytest.approx(1, abs=1e-5)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    words = generate_predictable_text(10_000).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    ordered, shuffled = sort_by_doc_id(score_texts(documents(spark, texts, 1), model))
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > 0.4 * ordered.base_score
        and shuffled.score < shuffled.base_score
    )
    (isolated,) = score_texts(documents(spark, texts[1:]), model).collect()
    assert isolated.score == pytest.approx(shuffled.score)


def test_held_out_gain_is_stable_across_partition_counts(spark):
    def compute_held_out_gain(partitions: int) -> float:
        model = train_language_model(
            documents(spark, TRAINING_TEXTS, partitions), SHAPE
        )
        (row,) = score_texts(
            documents(spark, [generate_predictable_text(10_000)], 1), model
        ).collect()
        return row.score - row.base_score

    assert (
        0
        < compute_held_out_gain(32)
        == pytest.approx(compute_held_out_gain(1), rel=0.1)
    )


def test_word_outside_top_2000_predicts_its_successor(spark):
    # All words share a spelling class, so only per-word embeddings can distinguish them.
    words = [f"w{i}x" for i in range(2406)]
    frequent = words[:300]
    successors = words[300:302]
    mid_frequency = words[302:-4]
    context_words = words[-4:]
    bigrams = [f"{word} {successors[i % 2]}" for i, word in enumerate(context_words)]
    texts = [" ".join(frequent)] * 120 + [" ".join(mid_frequency)] * 60 + bigrams * 50
    model = train_language_model(documents(spark, texts, 1))
    scorer = model.scorer.value
    tokenized = tokenize(
        pa.array([f"{context_words[0]} {successor}" for successor in successors])
    )
    examples = scorer.examples(tokenized, scorer.common.ranks(tokenized.words))
    seen_log_prob, unseen_log_prob = scorer.network.log_probabilities(*examples)[
        tokenized.bounds[:-1] + 1
    ]
    assert seen_log_prob > unseen_log_prob + math.log(2)


def test_sparse_update_matches_dense_update():
    rng = np.random.default_rng(0)
    network = LogBilinear(np.ones(1), 50, 2, 4, seed=0)
    network.weights = rng.normal(size=network.weights.shape)
    contexts = rng.integers(50, size=(2, 20))
    targets = np.zeros(20, int)
    trainer = NoiseContrastiveTrainer(network, np.ones_like(network.weights), [0])
    gradient = trainer.gradient(contexts, targets, np.zeros(16, int))
    expected = network.weights - 0.1 * gradient / np.sqrt(1 + gradient**2)
    trainer.train(contexts, targets)
    np.testing.assert_allclose(network.weights, expected)
    np.testing.assert_allclose(trainer.squares, 1 + gradient**2)


def test_noise_contrastive_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    network = LogBilinear(np.ones(5), 6, 2, 3, seed=0)
    network.weights = rng.normal(size=network.weights.shape)
    contexts = rng.integers(6, size=(2, 9))
    targets = rng.integers(5, size=9)
    noise = np.array([0, 3, 3])
    step = rng.normal(size=network.weights.shape) * 1e-6

    def compute_loss(weights: np.ndarray) -> float:
        inputs, positions, outputs = network.tables(weights)
        logits = (inputs[contexts] * positions[:, None]).sum(0) @ outputs.T - math.log(
            len(noise)
        )
        target_logits = logits[np.arange(9), targets]
        noise_logits = logits[:, noise]
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        )

    trainer = NoiseContrastiveTrainer(network, np.ones_like(step), [0])
    loss_delta = (
        compute_loss(network.weights + step) - compute_loss(network.weights - step)
    ) / 2
    assert (trainer.gradient(contexts, targets, noise) * step).sum() == pytest.approx(
        loss_delta, 1e-4
    )
