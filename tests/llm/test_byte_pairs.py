from __future__ import annotations

import base64
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelhouse.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from panelhouse.llm.merge_tree import BoundedCache, MergeTree
from panelhouse.llm.queries import ENCODING_RANKS
from panelhouse.llm.tokenizer_files import get_tokenizer_path
from tests.building import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_doc_id, documents, generate_text

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_library_encoder(ranks: dict[bytes, int] | str, pattern: str = SPLIT_PATTERN):
    if isinstance(ranks, str):
        lines = map(
            bytes.split, Path(get_tokenizer_path(ranks)).read_bytes().splitlines()
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def reference_bpe_merge(data: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    tokens = [bytes([byte]) for byte in data]
    while True:
        pairs = [left + right for left, right in pairwise(tokens)]
        if not (mergeable_pairs := [pair for pair in pairs if pair in ranks]):
            return tuple(ranks[token] for token in tokens)
        index = pairs.index(min(mergeable_pairs, key=ranks.get))
        tokens[index : index + 2] = [pairs[index]]


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file(get_tokenizer_path(ENCODING_RANKS))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    tokens=st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=5, max_size=40
    ),
    texts=st.lists(st.text("ab", max_size=30), min_size=3, max_size=3),
)
def test_join_is_associative_and_matches_reference_bpe_for_any_ranks(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    tree = MergeTree(ranks)
    first, second, third = (tree.encode(text.encode()) for text in texts)
    expected = reference_bpe_merge("".join(texts).encode(), ranks)
    assert tree.join(tree.join(first, second), third) == expected
    assert tree.join(first, tree.join(second, third)) == expected


def test_join_cascades_merges_on_either_side_of_boundary():
    data = bytes(range(200))
    for pairs in (list(pairwise(data)), list(pairwise(data))[::-1]):
        ranks = BYTE_RANKS | {bytes(pair): rank for rank, pair in enumerate(pairs, 256)}
        tree = MergeTree(ranks)
        for boundary in (1, 2, 99, 199):
            joined = tree.join(
                tree.encode(data[:boundary]), tree.encode(data[boundary:])
            )
            assert joined == reference_bpe_merge(data, ranks)


@pytest.mark.parametrize("name", [ENCODING_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng = random.Random(0)
    code_points = [cp for cp in range(0x34000) if not 0xD800 <= cp < 0xE000]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 100_000),
        "".join(rng.choices("etaoinshr", k=50_000)),
        *(f" {unit * 3001}x" for unit in (" ", "\n", "=", "ab", "0", "한")),
        "".join(f"{chr(cp)}'s 1" for cp in rng.sample(code_points, 20_000)),
    ]
    codec = BytePairCodec.from_file(get_tokenizer_path(name))
    reference_encode = make_library_encoder(name)
    rows = sort_by_doc_id(
        decode_ids(encode_texts(documents(spark, texts), codec), codec)
    )
    for text, row in zip(texts, rows, strict=True):
        assert row.ids == reference_encode(text or "")
        assert row.decoded == (text or "").encode()


def test_vocabulary_match_skips_merges_and_pattern_allows_capture_groups():
    ranks = BYTE_RANKS | {b"abc": 256}
    pattern = r"(\w)(\w*)|\s"
    text = "abc abcabc"
    (ids,) = BytePairCodec(ranks, pattern).encode(pa.array([text])).to_pylist()
    assert ids == make_library_encoder(ranks, pattern)(text) == [256, *b" abcabc"]


def test_decode_treats_null_list_as_empty_and_returns_null_for_unknown_ids(
    spark, codec
):
    partial_char_ids = codec.encode(pa.array(["한"]))[0].as_py()[:1]
    id_lists = [
        None,
        [],
        [64, None],
        [-1],
        [64] * 99 + [2**40],
        [64] * 5000,
        partial_char_ids,
    ]
    rows = sort_by_doc_id(
        decode_ids(
            make_df(spark, "doc_id long, ids array<long>", enumerate(id_lists)), codec
        )
    )
    assert [row.decoded for row in rows] == [
        b"",
        b"",
        None,
        None,
        None,
        b"a" * 5000,
        b"\xed\x95",
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})


def test_bounded_cache_keeps_first_short_keys_and_resets_after_miss_limit():
    cache = BoundedCache(len, max_entries=10)
    words = ["x" * 33, *map(str, range(99))]
    assert [cache[word] for word in words[:79]] == list(map(len, words[:79]))
    assert list(cache) == words[1:11]
    assert [cache[word] for word in words[79:]] == list(map(len, words[79:]))
    assert list(cache) == words[79:89]
