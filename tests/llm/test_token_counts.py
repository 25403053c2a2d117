from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelhouse.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from panelhouse.llm.token_counts import TokenCounter, count_bpe_tokens, count_tokens
from panelhouse.llm.tokenizer_files import read_tokenizer_json, get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_doc_id, documents, generate_text

FRAGMENTS = st.sampled_from(
    [*" \n\t\xa0\x1c 'sa1.é", "the", "'ll", "  ", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def library_count():
    encode = Tokenizer.from_file(get_tokenizer_path(COUNTING_TOKENIZER)).encode
    return lambda text: len(encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(read_tokenizer_json(get_tokenizer_path(COUNTING_TOKENIZER)))


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert count_bpe_tokens("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 3
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_bpe_tokens("", {}) == 0


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(FRAGMENTS | st.text(max_size=3), max_size=20).map("".join))
def test_token_count_matches_tokenizers_library(counter, library_count, text):
    assert counter.count(text) == library_count(text)


def test_counts_edge_case_and_long_texts_without_truncation(spark, library_count):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 100_000), "ab" * 50_000]
    counts_df = count_tokens(
        documents(spark, texts), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    assert [(row.n_bytes, row.n_tokens) for row in sort_by_doc_id(counts_df)] == [
        (len((text or "").encode()), library_count(text)) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(read_tokenizer_json(get_tokenizer_path(PACKING_TOKENIZER)))
