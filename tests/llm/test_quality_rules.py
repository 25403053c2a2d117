from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from panelhouse.llm.quality_rules import (
    BAD,
    GOOD,
    LabelingRule,
    fit_label_model,
    judge_documents,
)
from tests.building import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    generate_text,
    corrupt_text,
)

WORD_PATTERN = re.compile("[^ \t-\r]+")


def reference_signals(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_signals_match_reference(spark):
    unique_words = " ".join(f"w{i}" for i in range(30))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c 1 a b c\x01 a b c 10 a b cd",
        "x\n\n \nx\nx\r\n \n<#>",
        f"{unique_words} {'r ' * 30}",
        f"{unique_words} {'r ' * 31}",
        generate_text("long", 60_000),
        *(corrupt_text(generate_text(kind, 80), kind) for kind in range(4)),
    ]
    for text, row in zip(
        texts, sort_by_doc_id(judge_documents(documents(spark, texts))), strict=True
    ):
        expected = reference_signals(text or "")
        assert {name: row[name] for name in expected} == expected
        assert not (row.kept and row.base_failed)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.6}
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(
        rng.random((20_000, 4)) < list(accuracies.values()), true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.3] = 0
    rules = [
        LabelingRule(name, bad=f"{name} < 0", good=f"{name} > 0") for name in accuracies
    ]
    model = fit_label_model(
        make_df(spark, "a int, b int, c int, d int", votes.tolist()), rules
    )
    assert model.prior == pytest.approx(0.7, abs=0.03)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert (
        model.posterior([GOOD, 0, BAD, BAD]) > 0.5 > model.posterior([BAD, 0, 0, GOOD])
    )


def test_rejects_corrupted_text_but_keeps_prose_failing_one_rule(spark):
    clean = [generate_text(i, 120) for i in range(200)]
    unpunctuated = [generate_text(-i, 120).replace(".", "") for i in range(1, 21)]
    corrupted = [corrupt_text(generate_text(i + 0.5, 120), i) for i in range(40)]
    rows = sort_by_doc_id(
        judge_documents(documents(spark, clean + unpunctuated + corrupted))
    )
    assert [row.kept for row in rows] == [True] * 220 + [False] * 40
    assert all(BAD in row.votes for row in rows[200:220])
