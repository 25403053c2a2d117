"""Random indexing word vectors and pooled document vectors.

Every token has a fixed, sparse index vector of a few random signs. A word's vector is the sum of
the index vectors in the context windows of all its occurrences (Sahlgren, 2005). Words are hashed
into a fixed number of rows, so the embedding table's size does not depend on the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelhouse.llm.batches import Batches, slice_batches, sanitize_text
from panelhouse.llm.hashing import (
    ISOLATE_PUNCTUATION,
    TextBuffer,
    WordSpans,
    mix64,
    shingle_hashes,
)
from panelhouse.llm.shuffles import sum_over_partitions

_SIGNS_PER_INDEX = 4
_PHRASE_TOKENS = 3
# Pseudocount added to each document's length so that very short texts do not get extreme values.
_PRIOR_TOKENS = 5
_TOKENS_PER_STEP = 4096


def learn_word_vectors(
    docs: DataFrame,
    n_rows: int = 1 << 15,
    dimensions: int = 96,
    window: int = 1,
    text_col: str = "text",
) -> np.ndarray:
    """Learn a table of L2-normalized word vectors from all tokens; unused rows are zero.

    Tokenization is case-sensitive, and a run of punctuation counts as a token. The context window
    covers the token itself and ``window`` tokens on either side, within the same document.
    """

    def accumulate(batches: Batches) -> np.ndarray:
        table = np.zeros(n_rows * dimensions, np.int32)
        for batch in slice_batches(batches):
            hashes, tokens = _tokens(batch["text"])
            row_offsets = _hash_to_row_indices(hashes, n_rows)[:, None] * dimensions
            hash_bits = mix64(hashes).view(np.uint16).reshape(-1, _SIGNS_PER_INDEX)
            columns = (hash_bits >> 1) % dimensions
            signs = (hash_bits & 1).astype(np.int32) * 2 - 1
            np.add.at(table, (row_offsets + columns).ravel(), signs.ravel())
            doc_indices = tokens.owners
            for distance in range(1, window + 1):
                left = slice(None, -distance)
                right = slice(distance, None)
                same_doc = (doc_indices[left] == doc_indices[right])[:, None]
                for word, context in ((left, right), (right, left)):
                    flat_indices = row_offsets[word] + columns[context]
                    np.add.at(
                        table, flat_indices.ravel(), (signs[context] * same_doc).ravel()
                    )
        return table

    texts = docs.select(sanitize_text(text_col).alias("text"))
    table = sum_over_partitions(texts, accumulate, n_rows * dimensions).reshape(
        n_rows, -1
    )
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def pool_documents(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Concatenate each text's mean word vector and the mean squared vector of its repeated phrases.

    Mean pooling alone cannot distinguish prose from a repeated sentence. The second half includes
    only tokens that end a duplicate n-gram, so it sums to the smoothed fraction of such tokens.
    """
    hashes, tokens = _tokens(texts)
    rows = _hash_to_row_indices(hashes, len(vectors))
    shingles = shingle_hashes(hashes, _PHRASE_TOKENS)
    pooled = np.zeros((len(texts), 2, vectors.shape[1]), np.float32)
    for sums, start, stop in zip(pooled, tokens.bounds, tokens.bounds[1:]):
        doc_shingles = shingles[start : max(stop - _PHRASE_TOKENS + 1, start)]
        order = np.argsort(doc_shingles)
        repeats = (
            order[1:][np.diff(doc_shingles[order]) == 0] + start + _PHRASE_TOKENS - 1
        )
        for total, indices, power in (
            (sums[0], rows[start:stop], 1),
            (sums[1], rows[repeats], 2),
        ):
            for offset in range(0, len(indices), _TOKENS_PER_STEP):
                chunk = vectors.take(
                    indices[offset : offset + _TOKENS_PER_STEP], axis=0
                )
                total += np.ones(len(chunk), np.float32) @ (
                    chunk if power == 1 else chunk * chunk
                )
        sums /= stop - start + _PRIOR_TOKENS
    return pooled.reshape(len(texts), -1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, WordSpans]:
    buffer = TextBuffer(texts)
    tokens = buffer.words(ISOLATE_PUNCTUATION)
    return buffer.hashes(tokens.starts, tokens.ends), tokens


def _hash_to_row_indices(hashes: np.ndarray, n_rows: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)).astype(np.int64) * n_rows) >> 32
