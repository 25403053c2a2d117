"""Pack tokenized documents into training sequences using minimum bin slack.

Each document is split into full sequences and a remainder. A new sequence starts with the
longest unpacked remainder, and subset-sum over the other lengths selects the best fill
(Gupta and Ho, 1999; Fleszar and Hindi, 2002). Each task packs its own partition one pool at a
time, so tokens are never shuffled and large sources or duplicate groups cannot introduce skew.
"""

from __future__ import annotations

import bisect
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from panelhouse.llm.batches import (
    Batches,
    list_array,
    map_partitions,
    slice_batches,
    sanitize_text,
)
from panelhouse.llm.tokenizer_files import load_tokenizer, read_tokenizer_json

_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 256
_TOKEN_DTYPE = np.dtype("<u4")


class DocumentChunk(NamedTuple):
    """A span of ``length`` tokens from the document at ``row``, beginning at offset ``start``."""

    row: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
    by_word: bool = False,
    pool_bytes: int = 8 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` and ``length`` within the document,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence (chunks are contiguous), and
    ``ids`` as little-endian 32-bit integers. Sequence ids are unique and deterministic across
    task retries, but not consecutive.

    If the best fill leaves more than ``max_slack`` tokens unused, another chunk is split to fill
    the gap. Only the last sequence in each pool of ``pool_bytes`` of text can exceed that slack.
    ``by_word`` encodes each distinct word once; use it with tokenizers that discard whitespace.

    ``eos_token_id`` is appended to every document, so null or empty texts produce only that
    token. Long documents span multiple sequences. Rows with null or duplicate ids are packed
    normally, other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    encoder = (_CachingWordEncoder if by_word else _TextEncoder)(
        read_tokenizer_json(tokenizer_path)
    )
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def pack_partition(batches: Batches) -> Batches:
        n_sequences = 0
        for pool in slice_batches(batches, pool_bytes):
            ids, bounds = broadcast_encoder.value.encode(pool["text"])
            ids = np.insert(ids, bounds[1:], eos_token_id)
            bounds = bounds + np.arange(len(bounds))
            sequences = list(
                pack_lengths(np.diff(bounds).tolist(), capacity, max_slack)
            )
            first_sequence_id = (pool["task"][0].as_py() << 32) + n_sequences
            n_sequences += len(sequences)
            yield _build_chunk_batch(
                pool["doc_id"], ids, bounds, sequences, first_sequence_id
            )

    texts = docs.select(
        col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    # Sort by hash to mix document lengths across pools, independently of the input row order.
    texts = texts.sortWithinPartitions(xxhash64("doc_id"), "doc_id", "text")
    schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, start long, length long,"
        " doc_tokens long, sequence_id long, offset long, ids binary"
    )
    return map_partitions(
        texts.withColumn("task", spark_partition_id()), pack_partition, schema
    )


def pack_lengths(
    lengths: Iterable[int], capacity: int, max_slack: int
) -> Iterator[list[DocumentChunk]]:
    """Pack documents of the given lengths into chunk sequences, using each token exactly once."""
    pool = _ChunkPool()
    for row, length in enumerate(lengths):
        remainder = length % capacity
        for start in range(0, length - remainder, capacity):
            yield [DocumentChunk(row, start, capacity)]
        if remainder:
            pool.put(DocumentChunk(row, length - remainder, remainder))

    while pool.lengths:
        sequence = [pool.take(pool.lengths[-1])]
        slack = capacity - sequence[0].length
        for length, count in solve_subset_sum(pool.counts(slack), slack).items():
            sequence += [pool.take(length) for _ in range(count)]
            slack -= length * count
        if slack > max_slack and pool.lengths:
            row, start, length = pool.take(pool.lengths[-1])
            sequence.append(DocumentChunk(row, start, slack))
            pool.put(DocumentChunk(row, start + slack, length - slack))
        yield sequence


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return how many of each ``(length, count)`` maximise the total within ``capacity``.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Binary splitting divides each
    count into groups of 1, 2, 4 and so on, which can form any count. Ties favour earlier lengths.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = group_size * 2
        if reachable >> capacity:
            break

    total = reachable.bit_length() - 1
    selected_counts = defaultdict(int)
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected_counts[length] += group_size
            total -= length * group_size
    return selected_counts


class _ChunkPool:
    """Chunks waiting to be packed, indexed by length."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[DocumentChunk]] = defaultdict(list)

    def put(self, chunk: DocumentChunk) -> None:
        if not self._pieces[chunk.length]:
            bisect.insort(self.lengths, chunk.length)
        self._pieces[chunk.length].append(chunk)

    def take(self, length: int) -> DocumentChunk:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect.bisect_left(self.lengths, length)]
        return self._pieces[length].pop()

    def counts(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Return ``(length, count)`` pairs for lengths up to ``max_length``.

        Pairs are ordered longest first, so that short chunks remain available for later gaps.
        """
        eligible_lengths = self.lengths[: bisect.bisect_right(self.lengths, max_length)]
        return (
            (length, len(self._pieces[length])) for length in reversed(eligible_lengths)
        )


def _build_chunk_batch(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    bounds: np.ndarray,
    sequences: list[list[DocumentChunk]],
    first_sequence_id: int,
) -> pa.RecordBatch:
    rows, starts, lengths = np.array(
        list(itertools.chain(*sequences)), np.int64
    ).T.copy()
    n_chunks = np.array([len(sequence) for sequence in sequences])
    offsets = np.cumsum(lengths) - lengths
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": np.diff(bounds)[rows],
            "sequence_id": np.repeat(
                first_sequence_id + np.arange(len(n_chunks)), n_chunks
            ),
            "offset": offsets
            - np.repeat(offsets[np.cumsum(n_chunks) - n_chunks], n_chunks),
            "ids": [
                token_ids[i : i + n].tobytes()
                for i, n in zip(bounds[rows] + starts, lengths)
            ],
        }
    )


class _TextEncoder:
    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of text boundaries."""
        encode = self._tokenizer.encode
        ids = [
            np.array(encode(t, add_special_tokens=False).ids, _TOKEN_DTYPE)
            for t in texts.to_pylist()
        ]
        return np.concatenate(ids), np.cumsum([0, *map(len, ids)])


class _CachingWordEncoder(_TextEncoder):
    """An encoder that caches token ids for the first words seen, which cover the frequent ones."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten()
        indices = (
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = indices < 0
        new_words = words.filter(is_cache_miss).dictionary_encode()
        indices[is_cache_miss] = new_words.indices.to_numpy() + len(self._words)
        all_ids = pa.concat_arrays(
            [self._ids, *self._encode_words(new_words.dictionary)]
        )
        if self._words.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words.dictionary]),
                all_ids,
            )
        ids = all_ids.take(indices)
        bounds = ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        return ids.values.to_numpy().astype(_TOKEN_DTYPE, copy=False), bounds.astype(
            np.int64
        )

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            yield list_array(
                np.array(encoded.ids, np.uint32), np.array(encoded.word_ids), len(batch)
            )
