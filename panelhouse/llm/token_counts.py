"""Exact byte-pair encoding (BPE) token counts, computed without materializing the tokens.

Each pre-tokenized piece starts as a linked list of bytes. A min-heap selects the lowest-ranked
adjacent pair to merge until no ranked pair remains. The token count is the number of bytes minus
the number of merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Mapping
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from panelhouse.llm.batches import apply_text_udf, sanitize_text
from panelhouse.llm.tokenizer_files import load_tokenizer, read_tokenizer_json

# The characters with Unicode's White_Space property.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A byte-level piece never spans a word and its trailing whitespace, so words can be counted
# independently.
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 24


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` using a byte-level BPE tokenizer's JSON file.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null and
    empty texts count as 0, and long texts are not truncated. Equally ranked pairs merge left to
    right. Duplicate rows and other columns are preserved, and empty input returns no rows.
    Does not trigger a shuffle.
    """
    counter_bc = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(read_tokenizer_json(tokenizer_path))
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter_bc.value.count, texts.to_pylist()), pa.int64())

    text = sanitize_text(text_col)
    return docs.withColumns(
        {
            "n_bytes": octet_length(text).cast("long"),
            "n_tokens": apply_text_udf(count_batch, "long", text),
        }
    )


def count_bpe_tokens(piece: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of symbols left in ``piece`` after applying all BPE merges."""
    length = len(piece)
    # The trailing None is a sentinel for both ends: index -1 also precedes the first symbol.
    symbols: list[str | None] = [*piece, None]
    next_idx = list(range(1, length + 2))
    prev_idx = list(range(-1, length))
    get_rank = ranks.get
    pair_ranks = enumerate(map(get_rank, zip(piece, piece[1:])))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue  # Stale heap entry: an earlier merge consumed one of the symbols.
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        n_merges += 1
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heapq.heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heapq.heappush(heap, (rank, left))
    return length - n_merges


class TokenCounter:
    """Token counter for a single tokenizer, with a bounded cache of per-word counts."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        self._definition = tokenizer_json
        added_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        parts = self._added.split(text)
        get_count = self._word_counts.__getitem__
        n_bpe_tokens = sum(
            sum(map(get_count, _WORD_PATTERN.findall(part))) for part in parts
        )
        return n_bpe_tokens + len(parts) - 1

    @cached_property
    def _word_counts(self) -> _WordCountCache:
        return _WordCountCache(self._definition)


class _WordCountCache(dict):
    def __init__(self, tokenizer_json: str) -> None:
        merges = json.loads(tokenizer_json)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._split = load_tokenizer(tokenizer_json).pre_tokenizer.pre_tokenize_str

    def __missing__(self, word: str) -> int:
        count = sum(
            count_bpe_tokens(piece, self._ranks) for piece, _ in self._split(word)
        )
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE tokenizers can be counted by merging"
        )
