"""Score texts with a log-bilinear language model trained on the corpus itself.

The network predicts the next symbol: either a frequent word or the spelling class of a rarer word.
A class's probability is divided among its words, plus one unknown word, in proportion to their
smoothed counts. This normalises token probabilities over the whole vocabulary using only two small
softmaxes.

Training is data-parallel, with a few rounds of parameter averaging across replicas. The averaged
model only makes as much progress as a single replica, so small partitions are coalesced to keep
training progress independent of the file count. The vocabulary is counted over all texts and stays
distributed: only a bounded set of common words is broadcast, and the remaining counts are joined.
"""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from panelhouse.llm.batches import (
    Batches,
    list_array,
    apply_text_udf,
    slice_batches,
    struct_array,
    sanitize_text,
)
from panelhouse.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from panelhouse.llm.scratch import ScratchDir
from panelhouse.llm.shuffles import (
    salted_join,
    pack_columns,
    sum_over_partitions,
    unpack_columns,
)
from panelhouse.llm.vocabulary import (
    SLICE_BYTES,
    SMOOTHING,
    CommonWords,
    Tokens,
    select_common_words,
    count_words,
    assign_word_classes,
    tokenize,
)
from panelhouse.runtime import materialize

_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_common long, log_counts double, log_shares double, rare array<string>"
_SKEW_SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class ModelShape:
    """Network dimensions. Scoring a token computes ``n_groups`` logits plus those in one group."""

    order: int = 3
    dimensions: int = 16
    input_words: int = 32768
    output_words: int = 4096
    n_classes: int = 256
    n_groups: int = 64


@dataclass(frozen=True)
class Scorer:
    """Broadcast state for training and scoring. Its size is bounded by the hyperparameters."""

    shape: ModelShape
    common: CommonWords
    masses: np.ndarray
    network: LogBilinear

    def examples(
        self, tokens: Tokens, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context and target symbol. Contexts never cross text boundaries."""
        words, codes, bounds = tokens
        inputs = self.common.symbols(words, ranks, self.shape.input_words)[codes]
        positions = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
        bos_id = self.shape.n_classes + self.shape.input_words
        lags = range(1, self.shape.order + 1)
        contexts = np.stack(
            [np.where(positions < lag, bos_id, np.roll(inputs, lag)) for lag in lags]
        )
        return (
            contexts,
            self.common.symbols(words, ranks, self.shape.output_words)[codes],
        )

    def parts(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's partial natural-log scores, excluding its ``rare`` words' counts."""
        words, codes, bounds = tokens = tokenize(texts)
        ranks = self.common.ranks(words)
        contexts, targets = self.examples(tokens, ranks)
        log_ratios = (
            self.network.log_probabilities(contexts, targets)
            - np.log(self.masses)[targets]
        )
        log_counts = np.append(np.log(self.common.counts + SMOOTHING), 0)[ranks][codes]
        rare_positions = np.flatnonzero((ranks == len(self.common.words))[codes])
        text_indices = np.searchsorted(bounds, rare_positions, "right") - 1
        return struct_array(
            n_tokens=np.diff(bounds),
            n_common=np.diff(bounds) - np.bincount(text_indices, minlength=len(texts)),
            log_counts=np.add.reduceat(log_counts, bounds[:-1]),
            log_shares=np.add.reduceat(log_ratios, bounds[:-1]),
            rare=list_array(
                words.take(codes[rare_positions]), text_indices, len(texts)
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with ``counts`` for ``n_words`` distinct words in ``n_tokens`` tokens."""

    scorer: Broadcast[Scorer]
    counts: DataFrame
    n_tokens: int
    n_words: int


def train_language_model(
    docs: DataFrame,
    shape: ModelShape = ModelShape(),
    n_averagings: int = 3,
    max_common_words: int = 1 << 20,
    seed: int = 0,
    text_col: str = "text",
    tokens_per_replica: int = 3 << 19,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train on them for one epoch.

    Null and empty texts contribute only an end token, and duplicate rows are not removed. With
    empty input, all spelling classes are equally likely. ``max_common_words`` limits the broadcast
    size. When choosing which words get their own embeddings, ties in count are broken by byte order.

    Partitions are coalesced, without a shuffle, so that each replica processes about
    ``tokens_per_replica`` tokens per averaging round.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(sanitize_text(text_col).alias("text"))
    counts = materialize(count_words(texts, shape.n_classes))
    class_stats = counts.groupBy("word_class").agg(F.sum("count"), count("*")).collect()
    n_tokens = sum(row[1] for row in class_stats)
    n_words = sum(row[2] for row in class_stats)
    common = select_common_words(counts, n_tokens, max_common_words, shape.n_classes)

    class_masses = np.full(shape.n_classes, SMOOTHING)
    for word_class, token_count, word_count in class_stats:
        class_masses[word_class] += token_count + SMOOTHING * word_count
    output_word_masses = common.counts[: shape.output_words] + SMOOTHING
    output_word_classes = assign_word_classes(
        common.words[: shape.output_words], shape.n_classes
    )
    np.subtract.at(class_masses, output_word_classes, output_word_masses)
    masses = np.concatenate([class_masses, output_word_masses])

    n_inputs = shape.n_classes + shape.input_words + 1
    network = LogBilinear(masses, n_inputs, shape.order, shape.dimensions, seed)
    initial_scorer = sc.broadcast(Scorer(shape, common, masses, network))
    state = np.stack([network.weights, np.ones_like(network.weights)])
    n_replicas = max(math.ceil(n_tokens / (n_averagings * tokens_per_replica)), 1)
    for round_idx in range(n_averagings):
        # Hash the raw text so that UTF-8 validation only runs on this round's shard.
        shard = docs.filter(pmod(xxhash64(text_col), n_averagings) == round_idx)
        shard = shard.select(sanitize_text(text_col).alias("text")).coalesce(n_replicas)
        state = _train_and_average(shard, initial_scorer, state, [seed, round_idx])
    network.weights = state[0]
    network.group_outputs(shape.n_groups)
    scorer = sc.broadcast(replace(initial_scorer.value, network=network))
    return LanguageModel(scorer, counts, n_tokens, n_words)


def score_texts(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text: ``score`` under the model, and
    ``base_score`` under unigram counts smoothed by 0.1. Null and empty texts are scored as a single
    end token. Duplicate rows and other columns are preserved, and empty input produces empty output.
    """
    scorer = model.scorer
    partial_scores = apply_text_udf(
        lambda texts: scorer.value.parts(texts),
        _PARTIAL_SCORE_SCHEMA,
        sanitize_text(text_col),
        max_bytes=SLICE_BYTES,
    )
    rows = docs.select(
        pack_columns(docs.drop(text_col)), partial_scores.alias("parts")
    ).select("row", "parts.*")
    with ScratchDir(docs.sparkSession, "language-model") as scratch:
        rows = scratch.save(rows.withColumn("row_id", monotonically_increasing_id()))
        rare_totals = _sum_rare_words(
            rows.select("row_id", "rare"), model.counts, scratch
        )
        rows = rows.drop("rare").join(rare_totals, "row_id", "left")
        log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
        log_total = math.log(model.n_tokens + SMOOTHING * (model.n_words + 1))
        scored = unpack_columns(
            rows,
            n_tokens=col("n_tokens"),
            n_known=col("n_common") + coalesce("rare_known", lit(0)),
            base_score=(log_counts - col("n_tokens") * log_total) / math.log(10),
            score=(log_counts + col("log_shares")) / math.log(10),
        )
        return materialize(scored)


def _train_and_average(
    texts: DataFrame,
    initial_scorer: Broadcast[Scorer],
    state: np.ndarray,
    seed: list[int],
) -> np.ndarray:
    """Train a replica per partition and average the weights and Adagrad state by token count."""

    def train_partition(batches: Batches) -> np.ndarray:
        # A plain copy would keep the unpickled dtype, which disables NumPy's scatter-add fast path.
        scorer = initial_scorer.value
        local_state = state.astype(np.float32)
        n_tokens = 0
        network = copy.copy(scorer.network)
        network.weights = local_state[0]
        trainer = NoiseContrastiveTrainer(
            network, local_state[1], [*seed, TaskContext.get().partitionId()]
        )
        for batch in slice_batches(batches, SLICE_BYTES):
            tokens = tokenize(batch["text"])
            trainer.train(*scorer.examples(tokens, scorer.common.ranks(tokens.words)))
            n_tokens += len(tokens.codes)
        return np.append(local_state, 1) * n_tokens

    total = sum_over_partitions(texts, train_partition, state.size + 1)
    return (total[:-1] / total[-1]).reshape(state.shape) if total[-1] else state


def _sum_rare_words(
    rows: DataFrame, counts: DataFrame, scratch: ScratchDir
) -> DataFrame:
    word = explode("rare").alias("word")
    # A word that was rare in training may be a hot key when scoring. Sampling only affects salting.
    key_counts = rows.sample(_SKEW_SAMPLE_FRACTION, seed=0).select(word).groupBy("word")
    key_counts = scratch.save(
        key_counts.agg((count("*") / _SKEW_SAMPLE_FRACTION).alias("n_rows"))
    )
    vocab = counts.select("word", "count")
    tokens = salted_join(
        rows.select("row_id", word), vocab, ["word"], "row_id", "left", key_counts
    )
    return tokens.groupBy("row_id").agg(
        count("count").alias("rare_known"),
        F.sum(ln(coalesce("count", lit(0)) + SMOOTHING)).alias("rare_log_counts"),
    )
