"""Detect benchmark contamination in documents.

Each text is scanned with sliding windows sized to the benchmark items. A window whose SimHash is
within a Hamming radius of an item's is a candidate, which is verified by weighted shingle overlap.

Window sizes grow in steps of 20% so that a few sizes cover all items. Each item is indexed by all
its windows at the two or three sizes closest to its length, down to its shortest possible match.
Candidates are verified against the whole text, because insertions can move part of a quote
arbitrarily far from the matching window.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from panelhouse.llm.batches import (
    text_digest,
    list_array,
    apply_text_udf,
    slice_bounds,
    struct_array,
    sanitize_text,
)
from panelhouse.llm.hashing import DROP_PUNCTUATION, TextBuffer, shingle_hashes
from panelhouse.llm.shuffles import salted_join, pack_columns, unpack_columns
from panelhouse.llm.simhash import HammingIndex, RollingSimHash
from panelhouse.runtime import materialize, union_all

_WINDOWS_PER_STEP = 8192
# Scripts that are written without spaces, and the ideographic and full-width punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_FULLWIDTH_PUNCTUATION_PATTERN = (
    "[\u3000-\u3003\u3008-\u3011\uff01-\uff0f\uff1a-\uff20]"
)
# These characters all take three or more bytes in UTF-8, so their lead byte is at least this value.
_MIN_LEAD_BYTE = 0xE0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    size_ratio: float = 1.2,
    block_bytes: int = 4 << 20,
    min_words: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``benchmark_matches``: the items of ``benchmark(item_id, text)`` found in each text.

    Each match has an ``item_id`` and a ``similarity``: the fraction of the item's shingles present
    in the text, weighted by length so that runs of short common words count less. ``first_word``
    is the word offset of the shared shingle that starts the best item-length window (the earliest
    on ties). Case and ASCII punctuation are ignored. Exact copies are always detected; edited
    copies are detected if any window's 64-bit SimHash stays within Hamming distance ``radius``.
    ``size_ratio`` is the growth factor between window sizes; 1 gives every length its own size.

    In scripts without spaces, each character counts as a word. An item shorter than a shingle is
    treated as a single shingle and matches only where its words are contiguous. Increase
    ``min_words`` if the benchmark has answers such as "yes" that could appear in any text.

    The benchmark is broadcast in blocks of about ``block_bytes``. A single block needs no shuffle.
    With multiple blocks, only the matches are materialized, then joined back with a join salted by
    id. Null or empty texts and items never match, and items are deduplicated. Long texts are
    searched in full, duplicate rows and other columns are preserved, and empty input produces
    empty output.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    return_type = (
        f"array<struct<item_id: {id_type}, first_word: long, similarity: double>>"
    )

    text = sanitize_text(text_col)

    def broadcast_matcher(block: int) -> Broadcast[BenchmarkMatcher]:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow()
        matcher = BenchmarkMatcher(
            block_items, min_similarity, shingle_words, radius, size_ratio, min_words
        )
        return docs.sparkSession.sparkContext.broadcast(matcher)

    def find_block_matches(block: int) -> DataFrame:
        matcher = broadcast_matcher(block)
        matches = docs.select(
            text_digest(text).alias("digest"), _find_matches(matcher, return_type, text)
        )
        matches = materialize(
            matches.filter("size(matches) > 0").groupBy("digest", "matches").count()
        )
        matcher.unpersist()
        return matches

    if n_blocks == 1:
        return docs.withColumn(
            "benchmark_matches", _find_matches(broadcast_matcher(0), return_type, text)
        )
    matches = union_all(map(find_block_matches, range(n_blocks))).groupBy("digest")
    matches = matches.agg(
        expr("max(count) n_rows"), expr("flatten(collect_list(matches)) matches")
    )
    rows = docs.select(
        pack_columns(docs), col(id_col).alias("id"), text_digest(text).alias("digest")
    )
    rows = salted_join(rows, matches, ["digest"], "id", "left")
    return unpack_columns(
        rows, benchmark_matches=sort_array(coalesce("matches", array()))
    )


def window_sizes(length: int, min_fraction: float, size_ratio: float) -> list[int]:
    """Return an item's index window sizes. The smallest fits in ``min_fraction`` of its words."""
    sizes = [1]
    while (size := max(int(sizes[-1] * size_ratio), sizes[-1]) + 1) <= length:
        sizes = [size] if size <= math.ceil(min_fraction * length) else [*sizes, size]
    return sizes


def _find_matches(
    matcher: Broadcast[BenchmarkMatcher], return_type: str, text: Column
) -> Column:
    matches = apply_text_udf(
        lambda texts: matcher.value.matches(texts), return_type, text
    )
    return sort_array(matches).alias("matches")


def _normalise_texts(texts: pa.Array) -> TextBuffer:
    """Lowercase the texts and add spaces around each character of an unspaced script."""
    texts = pc.utf8_lower(texts)
    if TextBuffer(texts).data.max(initial=0) >= _MIN_LEAD_BYTE:
        texts = pc.replace_substring_regex(
            texts,
            f"({_UNSPACED_SCRIPT_PATTERN})|{_FULLWIDTH_PUNCTUATION_PATTERN}",
            r" \1 ",
        )
    return TextBuffer(texts)


class _TokenizedTexts:
    """Word hashes for a batch of texts; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        chunks = [(np.zeros(0, np.uint64), [0], [0])]
        for rows in slice_bounds(texts):
            buffer = _normalise_texts(texts[rows])
            starts, ends, bounds = buffer.words(DROP_PUNCTUATION)
            chunks.append((buffer.hashes(starts, ends), ends - starts, np.diff(bounds)))
        self.hashes, lengths, counts = map(np.concatenate, zip(*chunks))
        self.bounds = np.cumsum(counts)
        self._letters = np.cumsum(lengths)
        self._by_size: dict[int, _ShingledTexts] = {}

    def shingled(self, size: int) -> _ShingledTexts:
        """Return the shingles of ``size`` words, cached per size."""
        if size not in self._by_size:
            self._by_size[size] = _ShingledTexts(self.hashes, self._letters, size)
        return self._by_size[size]


class _ShingledTexts:
    """The shingle at each word position, weighted by its length in bytes."""

    def __init__(
        self, hashes: np.ndarray, cumulative_bytes: np.ndarray, size: int
    ) -> None:
        self._size = size
        self._shingles = shingle_hashes(hashes, size)
        self._weights = cumulative_bytes[size:] - cumulative_bytes[:-size]

    def shingles(self, start: int, stop: int) -> list[int]:
        """Return the shingles fully contained in the word range ``start:stop``."""
        return self._shingles[start : max(stop - self._size + 1, start)].tolist()

    def weights(self, start: int, stop: int) -> Counter:
        """Return the total weight of each distinct shingle in the word range ``start:stop``."""
        return self.weights_at(np.arange(start, stop - self._size + 1))

    def weights_at(self, positions: np.ndarray) -> Counter:
        """Return the total weight of each distinct shingle starting at the given word positions."""
        totals = Counter()
        for shingle, weight in zip(
            self._shingles[positions].tolist(), self._weights[positions].tolist()
        ):
            totals[shingle] += weight
        return totals

    def places(self, targets: Counter, start: int, stop: int) -> np.ndarray:
        """Return the positions of target shingles fully contained in words ``start:stop``."""
        shingles = self._shingles[start : max(stop - self._size + 1, start)]
        return start + np.flatnonzero(
            np.isin(shingles, np.fromiter(targets, np.uint64))
        )

    def best_window(self, targets: Counter, positions: np.ndarray, length: int) -> int:
        """Return the first position whose ``length``-word window covers the most target weight."""
        shingles = self._shingles[positions].tolist()
        weights = self._weights[positions].tolist()
        stops = np.searchsorted(
            positions, positions + length - self._size, "right"
        ).tolist()
        remaining = targets.copy()
        overlap = 0
        prev_stop = 0
        overlaps = []
        for start, stop in enumerate(stops):
            for shingle, weight in zip(
                shingles[prev_stop:stop], weights[prev_stop:stop]
            ):
                overlap += weight * (remaining[shingle] > 0)
                remaining[shingle] -= weight
            overlaps.append(overlap)
            prev_stop = stop
            remaining[shingles[start]] += weights[start]
            overlap -= weights[start] * (remaining[shingles[start]] > 0)
        return int(positions[np.argmax(overlaps)])


class _WindowIndex(NamedTuple):
    """A Hamming index over item windows of one size, with the item each window belongs to."""

    size: int
    index: HammingIndex
    items: np.ndarray


class BenchmarkMatcher:
    """Searches batches of texts for one block of items. Each worker builds the index once."""

    def __init__(
        self,
        items: pa.Table,
        min_similarity: float,
        shingle_words: int,
        radius: int,
        size_ratio: float,
        min_words: int = 1,
    ) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._items = _TokenizedTexts(items["text"].combine_chunks())
        self._min_similarity = min_similarity
        self._shingle_words = shingle_words
        self._radius = radius
        self._ratio = size_ratio
        self._min_words = max(min_words, 1)

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's best match for every benchmark item it contains."""
        words, best_matches = _TokenizedTexts(texts), {}
        sizes = np.minimum(np.diff(self._items.bounds), self._shingle_words)
        candidates = sorted(
            (row, sizes[item], item) for row, item in set(self._candidates(words))
        )
        for (row, size), group in groupby(candidates, itemgetter(0, 1)):
            text_shingles = words.shingled(size)
            item_shingles = self._items.shingled(size)
            text_bounds = words.bounds[row : row + 2].tolist()
            text_shingle_set = set(text_shingles.shingles(*text_bounds))
            for *_, item in group:
                start, stop = self._items.bounds[item : item + 2].tolist()
                if text_shingle_set.isdisjoint(item_shingles.shingles(start, stop)):
                    continue
                targets = item_shingles.weights(start, stop)
                positions = text_shingles.places(targets, *text_bounds)
                similarity = (
                    targets & text_shingles.weights_at(positions)
                ).total() / targets.total()
                if similarity >= self._min_similarity:
                    match_start = text_shingles.best_window(
                        targets, positions, stop - start
                    )
                    best_matches[row, item] = (similarity, match_start - text_bounds[0])
        rows, items = np.array(list(best_matches), int).reshape(-1, 2).T
        matches = struct_array(
            item_id=self._ids.take(items),
            first_word=pa.array(
                [start for _, start in best_matches.values()], pa.int64()
            ),
            similarity=pa.array(
                [similarity for similarity, _ in best_matches.values()], pa.float64()
            ),
        )
        return list_array(matches, rows, len(texts))

    def _candidates(self, words: _TokenizedTexts) -> Iterator[tuple[int, int]]:
        """Yield (text, item) pairs with windows within the Hamming radius. May yield duplicates."""
        max_size = max((window_index.size for window_index in self._scales), default=1)
        for start in range(0, len(words.hashes), _WINDOWS_PER_STEP):
            stop = start + _WINDOWS_PER_STEP + max_size - 1
            hasher = RollingSimHash(words.hashes[start:stop], max_size)
            positions = np.arange(start, min(stop, len(words.hashes)))
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            words_left = words.bounds[text_indices + 1] - positions
            pairs = [np.zeros(0, np.int64)]
            for size, index, items in self._scales:
                starts, neighbours = index.search(hasher.fingerprints(size))
                packed_pairs = text_indices.take(starts) << 32 | items.take(neighbours)
                pairs.append(packed_pairs[words_left.take(starts) >= size])
            # Deduplicate pairs: a repetitive text and item can match in thousands of windows.
            rows, items = np.divmod(
                pc.unique(np.concatenate(pairs)).to_numpy(), 1 << 32
            )
            yield from zip(rows.tolist(), items.tolist())

    @cached_property
    def _scales(self) -> list[_WindowIndex]:
        hashes = self._items.hashes
        bounds = self._items.bounds
        lengths = np.diff(bounds)
        items_by_size = defaultdict(list)
        indexes = []
        for item in np.flatnonzero(lengths >= self._min_words).tolist():
            length = int(lengths[item])
            sizes = window_sizes(length, self._min_similarity, self._ratio)
            for size in sizes if length >= self._shingle_words else [length]:
                items_by_size[size].append(item)
        for size, items in items_by_size.items():
            hashers = (
                RollingSimHash(hashes[bounds[item] : bounds[item + 1]], size)
                for item in items
            )
            fingerprints = np.concatenate(
                [hasher.fingerprints(size) for hasher in hashers]
            )
            index = HammingIndex(fingerprints, self._radius)
            indexes.append(
                _WindowIndex(size, index, np.repeat(items, lengths[items] - size + 1))
            )
        return indexes
