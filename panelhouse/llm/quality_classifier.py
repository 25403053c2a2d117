"""Score document quality with a small calibrated network over pooled random-indexing vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from panelhouse.llm.batches import apply_text_udf, sanitize_text
from panelhouse.llm.network import Network, fit_calibrated
from panelhouse.llm.random_indexing import learn_word_vectors, pool_documents


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size broadcast table of word vectors and the network that scores pooled vectors."""

    vectors: Broadcast[np.ndarray]
    network: Network


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    n_hidden: int = 32,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_vectors: int = 1 << 15,
) -> QualityClassifier:
    """Learn word vectors from all of ``docs`` and train the network on the labelled documents.

    The network is fitted on at most ``max_examples`` labelled documents, sampled by id hash.
    Null ids and labels other than 0 or 1 are ignored, conflicting labels for an id are averaged,
    and training examples are deduplicated. With no labels, every text scores 0.5.

    All words are hashed into ``n_vectors`` vectors of 384 bytes, which are broadcast. Increase
    ``n_vectors`` for larger vocabularies to limit hash collisions between unrelated words.
    """
    word_vectors = learn_word_vectors(docs, n_vectors, text_col=text_col)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in pool_documents(texts, broadcast_vectors.value)]
        )

    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    id_hash = xxhash64("id", lit(seed))
    sampled_labels = (
        doc_labels.join(texts.select("id").distinct(), "id")
        .orderBy(id_hash)
        .limit(max_examples)
    )
    examples = (
        texts.join(broadcast(sampled_labels), "id")
        .select(
            "id",
            "label",
            apply_text_udf(extract_features, "binary", col("text")).alias("features"),
        )
        .distinct()
        .orderBy(id_hash, "features")
        .limit(max_examples)
        .collect()
    )
    inputs = np.frombuffer(b"".join(row.features for row in examples), np.float32)
    inputs = inputs.reshape(len(examples), 2 * word_vectors.shape[1])
    targets = np.array([row.label for row in examples])
    return QualityClassifier(
        broadcast_vectors, fit_calibrated(inputs, targets, n_hidden, seed)
    )


def score_quality(
    docs: DataFrame, model: QualityClassifier, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the full text.

    Null and empty texts are scored as texts with no words, and identical texts get the same score.
    Duplicate rows and other columns are preserved, and empty input produces empty output. No
    shuffle is required.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.network.probabilities(pool_documents(texts, model.vectors.value))
        )

    return docs.withColumn(
        "score", apply_text_udf(score_batch, "double", sanitize_text(text_col))
    )
