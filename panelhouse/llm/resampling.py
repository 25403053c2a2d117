"""Importance resampling of documents that resemble a target dataset (Xie et al., 2023).

Word n-grams are hashed into buckets with CRC-32. A bucket's *gain* is the log ratio of its target
probability to its corpus probability, and a document's *weight* is the sum of its features' gains.
Adding Gumbel noise and taking the top scores samples without replacement in proportion to
importance. All values are fixed-point integers in thousandths, so sums are order-independent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    percentile_approx,
    sha2,
    substring,
    when,
)

from panelhouse.llm.batches import (
    Batches,
    map_partitions,
    apply_text_udf,
    slice_batches,
    struct_array,
    sanitize_text,
)
from panelhouse.llm.crc import crc32_of_spans
from panelhouse.llm.hashing import TextBuffer, build_byte_classes
from panelhouse.llm.shuffles import pack_columns, unpack_columns
from panelhouse.operators.ordering import with_position
from panelhouse.runtime import materialize

_FIXED_POINT_SCALE = 1000
_MAX_BUCKETS = 1 << 22
_WORDS_PER_STEP = 1 << 16
_QUANTILE_ACCURACY = 10_000
# All ASCII characters except digits and lowercase letters.
_SEPARATORS = "".join(
    c for c in map(chr, range(128)) if not (c.isdigit() or c.islower())
)
_BYTE_CLASSES = build_byte_classes(_SEPARATORS)


@dataclass(frozen=True)
class HashedFeatures:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into ``n_buckets`` buckets."""

    n_buckets: int = 10_000
    max_words: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.n_buckets <= _MAX_BUCKETS or self.max_words < 1:
            raise ValueError(
                f"take 1 to {_MAX_BUCKETS} buckets, and runs of at least one word"
            )

    def count(self, docs: DataFrame, text_col: str = "text") -> np.ndarray:
        """Count features per bucket across all texts, collecting only the totals to the driver."""

        def count_partition(batches: Batches) -> Batches:
            counts = np.zeros(self.n_buckets, np.int64)
            for batch in slice_batches(batches):
                for _, buckets in _SpaceJoinedWords(batch["text"]).buckets(self):
                    np.add.at(counts, buckets, 1)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        texts = docs.select(sanitize_text(text_col).alias("text"))
        totals = (
            map_partitions(texts, count_partition, "bucket long, n long")
            .groupBy("bucket")
            .sum("n")
        )
        buckets, sums = totals.toArrow().columns
        counts = np.zeros(self.n_buckets, np.int64)
        counts[buckets.to_numpy()] = sums.to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-corpus log probability ratios (``gains``) for each feature bucket."""

    features: HashedFeatures
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, feature count and log importance weight."""
        words = _SpaceJoinedWords(texts)
        n_features, weights = np.zeros((2, len(texts)), np.int64)
        for doc_indices, buckets in words.buckets(self.features):
            bounds = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
            n_features += np.diff(bounds)
            weights += np.diff(
                np.append(0, np.cumsum(self.gains.take(buckets)))[bounds]
            )
        return struct_array(
            n_words=words.n_words, n_features=n_features, weight=weights
        )


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    features: HashedFeatures = HashedFeatures(),
    text_col: str = "text",
) -> ImportanceModel:
    """Fit per-bucket log probability ratios of ``target`` to ``docs`` with add-one smoothing.

    All rows are counted, including duplicates. Null and empty texts have no features, and an
    empty table yields a uniform distribution over the buckets.
    """
    corpus_counts, target_counts = (
        features.count(df, text_col) + 1 for df in (docs, target)
    )
    ratios = (
        target_counts
        * float(corpus_counts.sum())
        / (corpus_counts * float(target_counts.sum()))
    )
    # Unlike np.log, math.log is reproducible to the last digit across processors.
    log_ratios = [
        math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios.tolist()
    ]
    return ImportanceModel(features, np.array(log_ratios))


def add_importance_weights(
    docs: DataFrame, model: ImportanceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` columns without a shuffle.

    Words are runs of digits, ASCII letters (lowercased) and non-ASCII characters. Null and empty
    texts get zeros, and long texts are not truncated. Duplicate rows and other columns are
    preserved, and empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    output_cols = ("n_words", "n_features", "weight")
    schema = ", ".join(f"{name} long" for name in output_cols)
    weights = apply_text_udf(
        lambda texts: model_bc.value.weigh(texts), schema, sanitize_text(text_col)
    )
    rows = docs.select(pack_columns(docs), weights.alias("weighed"))
    return unpack_columns(rows, **{name: col("weighed")[name] for name in output_cols})


def sample_documents(
    weighted_docs: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` and a 1-based ``rank`` that is null for unsampled rows.

    Among rows with at least ``min_words`` words, the top ``percent`` by score are sampled, with
    the count rounded down; ties go to the smaller id. The noise depends only on the seed and id,
    so sampling is reproducible. A null id is hashed as an empty string and sorts first. Duplicate
    rows are ranked separately, other columns are preserved, and empty input produces empty output.

    The input is materialized once, so drop the text column first unless the output needs it.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    noise_key = concat(lit(f"{seed}:"), coalesce(col(id_col).cast("string"), lit("")))
    uniform = (
        conv(substring(sha2(noise_key, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    rows = materialize(
        weighted_docs.select(
            pack_columns(weighted_docs),
            col(id_col).alias("id"),
            (col("weight") + floor(-_FIXED_POINT_SCALE * ln(-ln(uniform)))).alias(
                "score"
            ),
            (col("n_words") >= min_words).alias("takes_part"),
        )
    )
    # Sort only rows that reach a cutoff, which is lowered by more than the quantile's error bound.
    quantile = max(1 - percent / 100 - 2 / _QUANTILE_ACCURACY, 0.0)
    cutoff = percentile_approx("score", quantile, _QUANTILE_ACCURACY)
    n_eligible, min_score = (
        rows.filter("takes_part").agg(F.count("score"), cutoff).first()
    )
    is_candidate = (col("takes_part") & (col("score") >= lit(min_score))).eqNullSafe(
        True
    )
    ranked, _ = with_position(
        rows.filter(is_candidate).selectExpr("*", "-score AS lag"), ["lag", "id"]
    )
    rank = when(col("pos") < n_eligible * percent // 100, col("pos") + 1)
    rows = ranked.unionByName(rows.filter(~is_candidate), allowMissingColumns=True)
    return unpack_columns(rows, score=col("score"), rank=rank)


class _SpaceJoinedWords:
    """A batch's words, each followed by one space, so that every n-gram is a contiguous span."""

    def __init__(self, texts: pa.Array) -> None:
        buffer = TextBuffer(pc.ascii_lower(texts))
        words = buffer.words(_BYTE_CLASSES)
        self.n_words = np.diff(words.bounds)
        self._owners = words.owners
        self._bounds = np.append(0, np.cumsum(words.ends - words.starts + 1))
        is_word_byte = np.ones(self._bounds[-1], bool)
        is_word_byte[self._bounds[1:] - 1] = False
        word_bytes = buffer.data.tobytes().translate(None, _SEPARATORS.encode())
        self._data = np.full(len(is_word_byte), ord(" "), np.uint8)
        self._data[is_word_byte] = np.frombuffer(word_bytes, np.uint8)

    def buckets(
        self, features: HashedFeatures
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document index and hash bucket of every n-gram, in chunks of bounded size."""
        for extra_words in range(features.max_words):
            ngram_starts = np.flatnonzero(
                self._owners[extra_words:] == self._owners[: -extra_words or None]
            )
            for offset in range(0, len(ngram_starts), _WORDS_PER_STEP):
                chunk = ngram_starts[offset : offset + _WORDS_PER_STEP]
                starts = self._bounds[chunk]
                ends = self._bounds[chunk + extra_words + 1] - 1
                checksums = crc32_of_spans(self._data, starts, ends)
                yield self._owners[chunk], (checksums % features.n_buckets).astype(
                    np.intp
                )
