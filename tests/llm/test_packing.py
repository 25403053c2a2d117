from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelhouse.llm.packing import solve_subset_sum, pack_documents, pack_lengths
from panelhouse.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from panelhouse.llm.tokenizer_files import get_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 5), max_size=5),
    st.integers(0, 90),
)
def test_subset_sum_matches_brute_force_optimum(available, capacity):
    combinations = itertools.product(
        *(range(count + 1) for count in available.values())
    )
    totals = (
        sum(n * length for n, length in zip(counts, available))
        for counts in combinations
    )
    selected = solve_subset_sum(available.items(), capacity)
    assert all(0 < count <= available[length] for length, count in selected.items())
    assert sum(length * n for length, n in selected.items()) == max(
        t for t in totals if t <= capacity
    )


def test_finds_perfect_packing_where_first_fit_decreasing_fails():
    sequences = list(pack_lengths([5, 4, 4, 3, 2, 2], capacity=10, max_slack=10))
    assert [sorted(segment.length for segment in s) for s in sequences] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_splits_documents_too_long_to_share_a_sequence():
    sequence_lengths = [
        sum(segment.length for segment in s)
        for s in pack_lengths([60] * 50, capacity=100, max_slack=2)
    ]
    assert sum(sequence_lengths) == 3000 and min(sequence_lengths[:-1]) >= 98


@pytest.mark.parametrize(
    ("name", "by_word"), [(PACKING_TOKENIZER, True), (COUNTING_TOKENIZER, False)]
)
def test_segments_reconstruct_documents_and_are_contiguous_in_sequences(
    spark, name, by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        *(generate_text(i, 1 + i * 7 % 150) for i in range(300)),
    ]
    path = get_tokenizer_path(name)
    packed_df = pack_documents(
        documents(spark, texts), path, 1, 256, 4, by_word, pool_bytes=20_000
    )
    tokens = defaultdict(list)
    sequence_lengths = Counter()
    segments = packed_df.collect()
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.length * 4) == (
            len(tokens[segment.doc_id]),
            len(segment.ids),
        )
        tokens[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        assert segment.doc_tokens == len(tokens[segment.doc_id])
        sequence_lengths[segment.sequence_id] += segment.length

    encode = Tokenizer.from_file(path).encode
    assert tokens == {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in enumerate(texts)
    }
    assert max(
        sequence_lengths.values()
    ) == 256 and sequence_lengths.total() >= 0.98 * 256 * len(sequence_lengths)


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs = documents(
        spark, [generate_text(i, 20 + i % 5) for i in range(40)], partitions=1
    )
    path = get_tokenizer_path(PACKING_TOKENIZER)
    sorted_dfs = (
        docs.orderBy("doc_id", ascending=ascending).coalesce(1).checkpoint()
        for ascending in (True, False)
    )
    forward, backward = (
        collect_sorted_rows(pack_documents(df, path, 1, 128)) for df in sorted_dfs
    )
    assert forward == backward
