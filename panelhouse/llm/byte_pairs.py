"""Byte-level BPE encoding and decoding of a text column, using a ``.tiktoken`` rank file.

Each match of the split pattern (a piece) is encoded by ``merge_tree``. Tokens never span pieces, so
the results are simply concatenated. Decoding also uses a tree, concatenating bytes level by level.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Mapping
from functools import cache, cached_property
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from panelhouse.llm.batches import apply_text_udf, struct_array, sanitize_text
from panelhouse.llm.hashing import concat_ranges
from panelhouse.llm.merge_tree import BoundedCache, MergeTree
from panelhouse.llm.shuffles import pack_columns, unpack_columns

# Pre-tokenization pattern used by public byte-level vocabularies: English contractions, then runs
# of letters, digits or other symbols, each with an optional leading space, then runs of whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHED_PIECES = 690_000
_FAN_IN = 16
# A code point that Unicode will never assign.
_NONCHARACTER = 0xFDD0


class BytePairCodec:
    """Encodes text to token IDs and decodes IDs to bytes. Each worker caches its recent pieces."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        if len(set(ranks.values())) < len(ranks) or min(ranks.values()) < 0:
            raise ValueError("every token needs a rank of its own, of 0 or more")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._too_new = _find_unsupported_code_points()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a codec from a file with a base64-encoded token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        encode_piece = self._pieces.__getitem__
        has_unsupported = pc.match_substring_regex(
            texts, self._too_new_class
        ).to_pylist()
        pieces_per_text = map(self._split, texts.to_pylist(), has_unsupported)
        encoded = [b"".join(map(encode_piece, pieces)) for pieces in pieces_per_text]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        offsets = np.cumsum([0, *map(len, encoded)]) // ids.itemsize
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs to bytes, concatenating adjacent nodes in a tree reduction."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        nodes = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        node_counts = ids.value_lengths().to_numpy()
        while (node_counts != 1).any():
            parent_counts = np.maximum(-(-node_counts // _FAN_IN), 1)
            group_starts = np.repeat(
                np.cumsum(node_counts) - node_counts, parent_counts
            )
            group_starts += _FAN_IN * concat_ranges(
                np.zeros_like(parent_counts), parent_counts
            )
            groups = pa.ListArray.from_arrays(
                np.append(group_starts, len(nodes)), nodes
            )
            nodes = pc.binary_join(groups, b"")
            node_counts = parent_counts
        return nodes

    def _split(self, text: str, has_unsupported: bool) -> list[str]:
        if not (has_unsupported or self._pattern.groups):
            # concurrent=False avoids releasing and reacquiring the GIL for every match.
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(text.translate(self._stand_ins))
        return [text[match.start() : match.end()] for match in matches]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        # A piece already in the vocabulary is emitted as one token, even if no merges produce it.
        token_id = self._ranks.get(data)
        return array(
            "i", self._tree.encode(data) if token_id is None else [token_id]
        ).tobytes()

    @cached_property
    def _tree(self) -> MergeTree:
        return MergeTree(self._ranks)

    @cached_property
    def _pieces(self) -> BoundedCache:
        return BoundedCache(self._encode_piece, _MAX_CACHED_PIECES)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @cached_property
    def _stand_ins(self) -> dict[int, int]:
        return {
            code_point: _NONCHARACTER for run in self._too_new for code_point in run
        }

    @cached_property
    def _too_new_class(self) -> str:
        runs = [*self._too_new, [_NONCHARACTER]]
        return f"[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"


def encode_texts(
    docs_df: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add a column of token IDs, matching ``tiktoken`` output without special tokens.

    Null and empty texts produce an empty array, invalid UTF-8 is read as U+FFFD, and long texts and
    pieces are encoded in full. Among pairs of equal rank, the leftmost merges first. Duplicate rows
    and other columns are preserved, and empty input produces empty output. Only the vocabulary is
    broadcast; there is no shuffle.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)
    ids = apply_text_udf(
        lambda texts: broadcast_codec.value.encode(texts),
        "array<int>",
        sanitize_text(text_col),
    )
    return docs_df.withColumn(ids_col, ids)


def decode_ids(
    docs_df: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Add a column of bytes decoded from token IDs; a truncated list may end mid-character.

    Null and empty lists decode to empty bytes, and a list with a null or unknown ID decodes to null.
    Long lists are decoded in full. Duplicate rows and other columns are preserved, and empty input
    produces empty output.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)
    ids = coalesce(col(ids_col), F.array())
    return docs_df.withColumn(
        bytes_col,
        apply_text_udf(
            lambda id_lists: broadcast_codec.value.decode(id_lists), "binary", ids
        ),
    )


def encode_and_decode(
    docs_df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Add ``ids`` and ``decoded`` columns in a single UDF, for round-trip checks of an encoding.

    Chaining ``encode_texts`` and ``decode_ids`` gives the same result, but needs two Python workers
    per task and sends all IDs back to the second.
    """
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = broadcast_codec.value.encode(texts)
        return struct_array(ids=ids, decoded=broadcast_codec.value.decode(ids))

    result = apply_text_udf(
        round_trip, "ids array<int>, decoded binary", sanitize_text(text_col)
    )
    packed_df = docs_df.select(pack_columns(docs_df), result.alias("coded"))
    return unpack_columns(packed_df, ids=col("coded.ids"), decoded=col("coded.decoded"))


@cache
def _find_unsupported_code_points() -> list[range]:
    """Return code point ranges assigned in the Unicode tables of ``regex`` but not ``tiktoken``.

    ``tiktoken`` treats them as neither letters nor digits, which changes the splits around them.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned_chars = regex.sub(r"[\p{Cn}\p{Cs}\p{Co}]+", "", all_chars)
    ranks = {bytes([byte]): byte for byte in range(256)}
    unassigned_filter = tiktoken.Encoding(
        "sieve", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    code_points = enumerate(
        map(
            ord,
            unassigned_filter.decode(unassigned_filter.encode_ordinary(assigned_chars)),
        )
    )
    runs = (
        list(run) for _, run in groupby(code_points, lambda entry: entry[1] - entry[0])
    )
    return [range(run[0][1], run[-1][1] + 1) for run in runs]
