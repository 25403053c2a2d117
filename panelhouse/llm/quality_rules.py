"""Combine quality rules with weak supervision rather than requiring every rule to pass.

Each rule votes good, votes bad or abstains. Expectation-maximisation uses agreement between rules
to estimate each rule's vote distribution on good and bad documents, without any labels
(Dawid and Skene, 1979). A document's votes then give the posterior probability that it is good.

Text signals are computed with built-in expressions in one scan. Fitting needs only the document
count for each vote pattern, and there are at most ``3 ** len(rules)`` patterns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from panelhouse.llm.batches import sanitize_text
from panelhouse.llm.shuffles import pack_columns, unpack_columns
from panelhouse.runtime import materialize

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

_MAX_RULES = 12
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Vote pseudocounts for good documents, mirrored for bad ones. They keep every rate above zero and
# prevent label switching between the two classes.
_PRIOR_VOTES = {BAD: 0.1, ABSTAIN: 0.5, GOOD: 1.0}


@dataclass(frozen=True)
class LabelingRule:
    """SQL predicates on the signals: vote BAD if ``bad``, else GOOD if ``good``, else ABSTAIN."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote as a column. Null predicates are treated as false."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


LABELING_RULES = (
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "repeated_words",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.15 * n_words",
    ),
    LabelingRule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    LabelingRule(
        "capitals", "n_capitals > 0.2 * word_chars", "n_capitals < 0.1 * word_chars"
    ),
    LabelingRule("punctuation", "n_marks > 0.5 * n_words", "n_marks < 0.3 * n_words"),
    LabelingRule(
        "line_ends", "n_ended_lines < 0.3 * n_lines", "n_ended_lines > 0.7 * n_lines"
    ),
    LabelingRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words OR n_words = 0",
    ),
)

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
"""Documents too short or too repetitive to keep, whatever the rules say."""


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's class-conditional vote rates."""

    rules: Sequence[LabelingRule]
    prior: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        accuracy_by_rule = {}
        for rule, good_rates, bad_rates in zip(self.rules, self.on_good, self.on_bad):
            p_correct = (
                self.prior * good_rates[GOOD] + (1 - self.prior) * bad_rates[BAD]
            )
            p_incorrect = (
                self.prior * good_rates[BAD] + (1 - self.prior) * bad_rates[GOOD]
            )
            accuracy_by_rule[rule.name] = p_correct / (p_correct + p_incorrect)
        return accuracy_by_rule

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a document is good, given its votes."""
        p_good = self.prior * math.prod(
            rates[v] for rates, v in zip(self.on_good, votes)
        )
        p_bad = (1 - self.prior) * math.prod(
            rates[v] for rates, v in zip(self.on_bad, votes)
        )
        return p_good / (p_good + p_bad)

    def posterior_column(self, votes: Column) -> Column:
        """Build a column expression that computes ``posterior`` from an array of votes."""
        odds = lit(self.prior / (1 - self.prior))
        for i, (good_rates, bad_rates) in enumerate(zip(self.on_good, self.on_bad)):
            odds *= lit([good_rates[vote] / bad_rates[vote] for vote in VOTES])[
                votes[i] - BAD
            ]
        return odds / (1 + odds)


def judge_documents(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_probability: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Compute text signals, fit the label model on all documents, and classify each one.

    The text column is replaced by the columns from ``text_signals`` and ``apply_label_model``.
    Null and empty texts have all-zero signals and fail the base rule; long texts are not truncated.
    Duplicate rows are each counted and preserved, other columns pass through, and empty input
    produces empty output.
    """
    signals = materialize(text_signals(docs, text_col).drop(text_col))
    return apply_label_model(signals, fit_label_model(signals, rules), min_probability)


def text_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the count columns used by the rules. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars`` (total code points in those words);
    - ``n_symbols`` (``#*$%&|<>``), ``n_marks`` (all ASCII punctuation) and ``n_capitals``;
    - ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and
      ``n_ended_lines`` (lines ending in a single sentence terminator);
    - ``n_repeat_words``: words in any trigram that occurs more than once in the text.
    """
    df = docs.select(pack_columns(docs), sanitize_text(text_col).alias("text"))
    df = df.withColumns(
        {
            "words": array_remove(split("text", f"[{_WHITESPACE_CHARS}]+"), ""),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
            ),
        }
    )
    end_pattern = rf"(?<![.!?])[.!?。][\"')”’]?[{_WHITESPACE_CHARS}]*\z"
    signals = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_marks": _count_characters(r"\p{Punct}"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_ended_lines": size(
            F.filter("lines", lambda line: line.substr(-16, 16).rlike(end_pattern))
        ),
        "n_repeat_words": _count_repeat_words(col("words"), 3),
    }
    return unpack_columns(
        df, **{name: value.cast("long") for name, value in signals.items()}
    )


def fit_label_model(
    signals: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    max_iterations: int = 500,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Fit the label model on all rows with EM, initially treating rows with no BAD vote as good."""
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(
            f"give 1 to {_MAX_RULES} rules, so that their vote patterns stay few"
        )
    patterns = (
        signals.groupBy(_build_vote_array(rules).alias("votes")).count().collect()
    )
    counts = dict(sorted((tuple(votes), count) for votes, count in patterns))
    posteriors = {votes: float(BAD not in votes) for votes in counts}
    for _ in range(max(max_iterations, 1)):
        good_weights = {
            votes: count * posteriors[votes] for votes, count in counts.items()
        }
        bad_weights = {
            votes: count - good_weights[votes] for votes, count in counts.items()
        }
        model = LabelModel(
            rules,
            prior=(sum(good_weights.values()) + 1) / (sum(counts.values()) + 2),
            on_good=[
                _vote_rates(good_weights, rule_idx, GOOD)
                for rule_idx in range(len(rules))
            ],
            on_bad=[
                _vote_rates(bad_weights, rule_idx, BAD)
                for rule_idx in range(len(rules))
            ],
        )
        previous, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) <= tolerance for votes in counts
        ):
            break
    return model


def apply_label_model(
    signals: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add ``votes``, ``quality_probability``, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rule and its probability is at least
    ``min_probability``.
    """
    probability = model.posterior_column(col("votes"))
    return (
        signals.withColumn("votes", _build_vote_array(model.rules))
        .withColumns(
            {
                "quality_probability": probability,
                "base_failed": expr(BASE_FAILURE_CONDITION),
            }
        )
        .withColumn("kept", ~col("base_failed") & (probability >= min_probability))
    )


def _build_vote_array(rules: Sequence[LabelingRule]) -> Column:
    return array(*(rule.vote() for rule in rules))


def _vote_rates(
    weights: Mapping[tuple, float], rule_idx: int, true_label: int
) -> dict[int, float]:
    vote_counts = {vote: _PRIOR_VOTES[vote * true_label] for vote in VOTES}
    for votes, weight in weights.items():
        vote_counts[votes[rule_idx]] += weight
    return {
        vote: weight / sum(vote_counts.values()) for vote, weight in vote_counts.items()
    }


def _count_characters(pattern: str) -> Column:
    return regexp_count("text", lit(pattern))


def _count_repeat_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by a repeated n-gram.

    N-grams are encoded as "a b c start" strings and sorted so that duplicates are adjacent.
    """
    n_ngrams = size(words) - ngram_size + 1
    ngrams = transform(
        sequence(lit(0), n_ngrams - 1),
        lambda start: concat_ws(
            " ", *(words[start + i] for i in range(ngram_size)), start
        ),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_next(idx: Column) -> Column:
            current, following = (
                substring_index(sorted_ngrams[i], " ", ngram_size)
                for i in (idx, idx + 1)
            )
            return current == following

        def get_word_positions(idx: Column) -> Column:
            pair = sorted_ngrams[idx], sorted_ngrams[idx + 1]
            starts = (substring_index(ngram, " ", -1).cast("int") for ngram in pair)
            return concat(
                *(sequence(start, start + ngram_size - 1) for start in starts)
            )

        duplicate_idx = F.filter(sequence(lit(0), n_ngrams - 2), equals_next)
        return size(
            array_distinct(flatten(transform(duplicate_idx, get_word_positions)))
        )

    # Bind the sorted n-grams through a single-element array so the lambdas do not re-sort them.
    return when(
        n_ngrams > 1, transform(array(sort_array(ngrams)), count_covered_words)[0]
    ).otherwise(0)
