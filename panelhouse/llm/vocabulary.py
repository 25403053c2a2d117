"""Corpus vocabulary counts and the mapping from words to a neural model's symbol IDs.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended to
each text. The most frequent tokens get dedicated symbol IDs. All other words, including
out-of-vocabulary words, map to a word class derived from their first and last bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from panelhouse.llm.batches import Batches, map_partitions, slice_batches
from panelhouse.llm.hashing import SPLIT_ON_WHITESPACE, TextBuffer, mix64, hash_texts

END = ""
"""The end-of-text token, which cannot collide with any word."""

SMOOTHING = 0.1
SLICE_BYTES = 2 << 20

_MAX_COMMON_BYTES = 32
_SPACES = bytes(
    byte for byte, byte_class in enumerate(SPLIT_ON_WHITESPACE) if not byte_class
)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    ``codes`` indexes into ``words``, and text ``i`` spans ``codes[bounds[i]:bounds[i + 1]]``.
    """

    words: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class CommonWords:
    """The vocabulary subset available to every task, sorted by descending frequency."""

    words: pa.Array
    counts: np.ndarray
    n_classes: int

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's frequency rank, or ``len(self.words)`` if it is not a common word."""
        if self._index.is_unique:
            hash_matches = self._index.get_indexer(hash_texts(words))
            indices = pa.array(hash_matches, mask=hash_matches < 0)
            indices = pc.if_else(
                pc.equal(self.words.take(indices), words), indices, None
            )
        else:
            indices = pc.index_in(words, value_set=self.words)
        return indices.fill_null(len(self.words)).to_numpy()

    def symbols(
        self, words: pa.Array, ranks: np.ndarray, n_top_words: int
    ) -> np.ndarray:
        """Map words to symbol IDs. The top ``n_top_words`` get dedicated IDs after the classes."""
        is_top_word = ranks < min(n_top_words, len(self.words))
        return np.where(
            is_top_word,
            self.n_classes + ranks,
            assign_word_classes(words, self.n_classes),
        )

    @cached_property
    def _index(self) -> pd.Index:
        """Index of word hashes, cached per worker because Arrow would rebuild it on every call."""
        return pd.Index(hash_texts(self.words))


def tokenize(texts: pa.Array) -> Tokens:
    """Split a batch of texts into dictionary-encoded tokens."""
    buffer = TextBuffer(pc.ascii_lower(texts))
    starts, ends, bounds = buffer.words(SPLIT_ON_WHITESPACE)
    lengths = np.insert(ends - starts, bounds[1:], len(END))
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    token_bytes = buffer.data.tobytes().translate(None, _SPACES)
    tokens = pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(token_bytes)
    )
    encoded = tokens.dictionary_encode()
    return Tokens(
        encoded.dictionary, encoded.indices.to_numpy(), bounds + np.arange(len(bounds))
    )


def assign_word_classes(words: pa.Array, n_classes: int) -> np.ndarray:
    """Hash each word to a class by its first and last bytes, which hint at language and syntax."""
    buffer = TextBuffer(words)
    data = np.append(buffer.data, 0).astype(np.uint64)
    boundary_bytes = (data[buffer.bounds[:-1]] << np.uint64(8)) | data[
        buffer.bounds[1:] - 1
    ]
    boundary_bytes[np.diff(buffer.bounds) == 0] = 0
    return (mix64(boundary_bytes) % np.uint64(n_classes)).astype(np.int32)


def count_words(texts: DataFrame, n_classes: int) -> DataFrame:
    """Return ``word``, ``word_class`` and ``count`` for each distinct token in ``text``."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 * SLICE_BYTES):
            words, codes, _ = tokenize(batch["text"])
            classes = assign_word_classes(words, n_classes)
            yield pa.record_batch(
                {"word": words, "word_class": classes, "n": np.bincount(codes)}
            )

    partial_counts = map_partitions(
        texts, count_partition, "word string, word_class int, n long"
    )
    return partial_counts.groupBy("word", "word_class").agg(F.sum("n").alias("count"))


def select_common_words(
    counts: DataFrame, n_tokens: int, limit: int, n_classes: int
) -> CommonWords:
    """Collect short words with relative frequency >= ``1 / limit`` (at most ``limit`` words)."""
    is_common = (col("count") >= n_tokens / limit) & (
        octet_length("word") <= _MAX_COMMON_BYTES
    )
    table = counts.where(is_common).select("word", "count").toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    words = table["word"].cast(pa.string()).combine_chunks()
    return CommonWords(words, table["count"].to_numpy(), n_classes)
