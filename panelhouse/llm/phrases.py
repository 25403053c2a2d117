"""Count frequent phrases exactly, using hashes to avoid building strings for rare ones.

1. Each block of texts hashes its phrases and sends a summary of its keys to each hash partition.
2. Each partition merges these into one Misra-Gries summary, whose capacity exceeds the partition's
   total count divided by the threshold, and returns to each block its remaining candidate keys.
3. Each block recounts only the candidate phrases, this time by their words.

Hash collisions only cause false positives, which the last step filters out. Nothing is broadcast,
and hot keys cause no skew: a phrase making up a third of the corpus needs one counter per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)

from panelhouse.llm.batches import (
    Batches,
    map_partitions,
    slice_bounds,
    slice_batches,
    sanitize_text,
)
from panelhouse.llm.hashing import TextBuffer, build_byte_classes, mix64, hash_texts
from panelhouse.llm.misra_gries import FrequencySummary, required_capacity, merge_stream
from panelhouse.llm.scratch import ScratchDir
from panelhouse.runtime import materialize

UNKNOWN_LANGUAGE = "und"

# Spaces and tabs separate words. Phrases never span a phrase delimiter.
_SPACES = " \t"
_PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_BYTE_CLASSES = build_byte_classes(_SPACES, _PHRASE_DELIMITERS)
_BLOCKS_PER_PARTITION = 4
_WEIGHING, _MERGING, _ANSWERING = range(3)


def count_frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    block_bytes: int = 8 << 20,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times within a language.

    Returns ``lang``, ``phrase`` and ``count``. A phrase is one to ``max_words`` words joined by
    single spaces. ASCII letters are lowercased, and overlapping occurrences are counted. The row
    with an empty phrase holds the total word count for its language.

    Null languages become 'und'. Null and empty texts have no words, long texts are not truncated,
    and duplicate rows are each counted. Other columns are ignored, and empty input produces empty
    output.
    """
    if min(min_count, max_words, block_bytes) < 1:
        raise ValueError("min_count, max_words and block_bytes must be at least 1")
    spark, stats = docs.sparkSession, Observation()
    lang = coalesce(
        make_valid_utf8(col(lang_col).cast("string")), lit(UNKNOWN_LANGUAGE)
    )
    texts = docs.select(lang.alias("lang"), sanitize_text(text_col).alias("text"))
    texts = texts.observe(
        stats, expr("count(*) AS rows"), expr("sum(octet_length(text)) bytes")
    )
    with ScratchDir(spark, "phrases") as scratch:
        # Persist the row numbers so that both passes assign each text to the same block.
        texts = scratch.save(texts.withColumn("row_no", monotonically_increasing_id()))
        n_blocks = math.ceil((stats.get["bytes"] or 1) / block_bytes)
        block_expr = f"row_no div {stats.get['rows'] // n_blocks + 1} AS block"
        texts = texts.selectExpr(block_expr, "lang", "text")
        n_parts = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            n_blocks // _BLOCKS_PER_PARTITION,
        )
        counter = _PhraseCounter(min_count, max_words, n_parts)
        candidates = scratch.save(_find_candidates_by_block(texts, counter))

        # Candidate rows have a null language, so they sort before their block's texts.
        rows = candidates.unionByName(texts, allowMissingColumns=True).repartition(
            n_parts, "block"
        )
        rows = rows.sortWithinPartitions("block", isnotnull("lang"))
        counts = map_partitions(
            rows, counter.recount, "lang string, phrase string, count long"
        )
        totals = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        return materialize(totals.filter(f"count >= IF(phrase = '', 1, {min_count})"))


def _find_candidates_by_block(texts: DataFrame, counter: _PhraseCounter) -> DataFrame:
    schema = "part int, block long, mass long, keys binary, counts binary"
    summaries = map_partitions(texts, counter.summarise, schema)
    # Each task makes three passes over its partition. Rows are replicated after the shuffle.
    phase_rows = summaries.repartitionById(counter.n_parts, "part").selectExpr(
        "part",
        "block",
        "mass",
        f"""stack(3, {_WEIGHING}, NULL, NULL, {_MERGING}, keys, counts, {_ANSWERING}, keys, NULL)
            AS (turn, keys, counts)""",
    )
    phase_rows = phase_rows.sortWithinPartitions("part", "turn")
    return map_partitions(phase_rows, counter.sift, "block long, keys binary")


class _EncodedWords:
    """A batch's words, dictionary-encoded as ``codes`` into ``words``, with their languages."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        buffer = TextBuffer(pc.ascii_lower(batch["text"]))
        spans = buffer.words(_BYTE_CLASSES)
        word_idx = np.flatnonzero(
            np.frombuffer(_BYTE_CLASSES, np.uint8)[buffer.data[spans.starts]] == 1
        )
        row_idx = spans.owners[word_idx]
        self.continues = np.append(
            (np.diff(word_idx) == 1) & (np.diff(row_idx) == 0), False
        )
        word_bytes = buffer.data.tobytes().translate(
            None, (_SPACES + _PHRASE_DELIMITERS).encode()
        )
        bounds = np.append(0, np.cumsum((spans.ends - spans.starts)[word_idx]))
        encoded = _to_binary_column(
            np.frombuffer(word_bytes, np.uint8), bounds
        ).dictionary_encode()
        self.words = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.hashes = hash_texts(self.words)
        langs = batch["lang"].dictionary_encode()
        self.langs = langs.dictionary
        self.lang_codes = langs.indices.to_numpy()[row_idx]
        self.lang_hashes = mix64(hash_texts(self.langs))

    def phrase_hashes(self, max_words: int) -> Iterator[np.ndarray]:
        """For each phrase length, yield a hash of the language and words of every occurrence."""
        end_idx = np.arange(len(self.codes))
        hashes = self.lang_hashes[self.lang_codes]
        word_hashes = self.hashes.take(self.codes)
        for _ in range(max_words):
            hashes = mix64(hashes + word_hashes.take(end_idx))
            yield hashes
            extendable = np.flatnonzero(self.continues.take(end_idx))
            end_idx = end_idx.take(extendable) + 1
            hashes = hashes.take(extendable)

    def count(self, max_words: int, candidate_keys: pa.Array) -> Batches:
        """Yield exact counts for the empty phrase and candidates, grouped by words, not hashes.

        Each phrase is built from a prefix plus one word. Only candidates are extended, because
        every prefix of a frequent phrase is also frequent.
        """
        end_idx = np.arange(len(self.codes))
        prefix_codes = self.lang_codes
        langs, hashes = self.langs, self.lang_hashes
        phrases = pa.repeat(b"", len(langs))
        yield _build_counts_batch(
            langs, phrases, np.bincount(prefix_codes, minlength=len(langs))
        )
        for length in range(max_words):
            pair_keys = prefix_codes.astype(np.int64) * len(
                self.words
            ) + self.codes.take(end_idx)
            encoded = pa.array(pair_keys).dictionary_encode()
            phrase_codes = encoded.indices.to_numpy()
            prefix, word = np.divmod(encoded.dictionary.to_numpy(), len(self.words))
            hashes = mix64(hashes[prefix] + self.hashes[word])
            is_candidate = pc.is_in(hashes.astype(np.uint32), candidate_keys).to_numpy(
                False
            )
            prefix = prefix[is_candidate]
            word = word[is_candidate]
            hashes = hashes[is_candidate]
            langs = langs.take(prefix)
            sep = b" " if length else b""
            phrases = pc.binary_join_element_wise(
                phrases.take(prefix), self.words.take(word), sep
            )
            yield _build_counts_batch(
                langs, phrases, np.bincount(phrase_codes)[is_candidate]
            )
            extendable = np.flatnonzero(
                is_candidate.take(phrase_codes) & self.continues.take(end_idx)
            )
            end_idx = end_idx[extendable] + 1
            prefix_codes = (np.cumsum(is_candidate) - 1)[phrase_codes[extendable]]


@dataclass(frozen=True)
class _PhraseCounter:
    """The three counting steps: summarise blocks, select candidates and recount them.

    The high 32 bits of a hash determine its partition, and the low 32 bits are its key.
    """

    min_count: int
    max_words: int
    n_parts: int

    def summarise(self, batches: Batches) -> Batches:
        """Yield a row per block and partition with its keys, their counts and the total count."""
        for (block,), block_batches in _group_consecutive_rows(batches, "block"):
            for batch in _limit_batch_size(block_batches):
                hashes = np.concatenate(
                    [*_EncodedWords(batch).phrase_hashes(self.max_words)]
                )
                hashes, counts = np.unique(hashes, return_counts=True)
                # Cap counts at the threshold, since any excess would only inflate the total.
                counts = np.minimum(counts, self.min_count)
                part_ids = (hashes >> np.uint64(32)) * np.uint64(
                    self.n_parts
                ) >> np.uint64(32)
                part_starts = np.flatnonzero(
                    np.diff(part_ids.view(np.int64), prepend=-1)
                )
                bounds = np.append(part_starts, len(part_ids))
                yield pa.record_batch(
                    {
                        "part": part_ids[part_starts].astype(np.int32),
                        "block": np.full(len(part_starts), block),
                        "mass": np.add.reduceat(counts, part_starts),
                        "keys": _to_binary_column(hashes.astype(np.uint32), bounds),
                        "counts": _to_binary_column(
                            counts.astype(self._count_type), bounds
                        ),
                    }
                )

    def sift(self, batches: Batches) -> Batches:
        """Merge each partition's summaries, then filter each summary to the candidate keys."""
        for (_, phase), group in _group_consecutive_rows(batches, "part", "turn"):
            if phase == _WEIGHING:
                total_count = sum(batch["mass"].sum().as_py() for batch in group)
                continue
            group = (
                batch[rows] for batch in group for rows in slice_bounds(batch["keys"])
            )
            if phase == _MERGING:
                merged = merge_stream(
                    map(self._summary, group),
                    required_capacity(total_count, self.min_count),
                )
                candidate_keys = pa.array(merged.survivors(self.min_count))
            else:
                yield from (_filter_by_keys(batch, candidate_keys) for batch in group)

    def recount(self, batches: Batches) -> Batches:
        """Yield exact counts per block. A block's candidate keys must precede its texts."""
        for _, block_batches in _group_consecutive_rows(batches, "block"):
            keys = [np.zeros(0, np.uint32)]
            for batch in block_batches:
                n_key_rows = batch["text"].null_count
                keys.append(_from_binary_column(batch["keys"][:n_key_rows], np.uint32))
                for texts in _limit_batch_size([batch[n_key_rows:]]):
                    yield from _EncodedWords(texts).count(
                        self.max_words, pa.array(np.concatenate(keys))
                    )

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.min_count)

    def _summary(self, batch: pa.RecordBatch) -> FrequencySummary:
        return FrequencySummary(
            _from_binary_column(batch["keys"], np.uint32),
            _from_binary_column(batch["counts"], self._count_type),
        )


def _filter_by_keys(batch: pa.RecordBatch, candidate_keys: pa.Array) -> pa.RecordBatch:
    """Return each row's block and its keys in ``candidate_keys``, dropping rows with no match."""
    buffer = TextBuffer(batch["keys"])
    keys = buffer.data.view(np.uint32)
    match_idx = np.flatnonzero(pc.is_in(keys, candidate_keys).to_numpy(False))
    bounds = np.searchsorted(match_idx, buffer.bounds // keys.itemsize)
    matches = pa.record_batch(
        {"block": batch["block"], "keys": _to_binary_column(keys[match_idx], bounds)}
    )
    return matches.filter(np.diff(bounds) > 0)


def _group_consecutive_rows(
    batches: Batches, *key_cols: str
) -> Iterator[tuple[tuple, Batches]]:
    """Group consecutive rows by ``key_cols``, yielding each key and an iterator of its batches."""

    def split_on_key_change() -> Batches:
        for batch in filter(len, batches):
            key_changed = np.any(
                [np.diff(batch[name].to_numpy()) for name in key_cols], axis=0
            )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            ):
                yield batch[start:stop]

    return groupby(
        split_on_key_change(),
        lambda run: tuple(run[name][0].as_py() for name in key_cols),
    )


def _limit_batch_size(batches: Batches) -> Batches:
    """Limit batch size in bytes, since blocks are sized by row count and may hold long texts."""
    return slice_batches(batches, 12 << 20)


def _to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column where row ``i`` is the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _from_binary_column(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    return TextBuffer(column).data.view(dtype)


def _build_counts_batch(
    langs: pa.Array, phrases: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"lang": langs, "phrase": phrases.cast(pa.string()), "count": counts}
    )
