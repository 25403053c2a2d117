"""Tests for the built-in corpus queries, run against the sample tables."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelhouse.llm import queries, statements
from panelhouse.llm.tokenizer_files import get_tokenizer_path
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.test_byte_pairs import make_library_encoder
from tests.llm.test_repeats import reference_repeats
from tests.llm.test_resampling import reference_resample


@pytest.fixture(scope="module")
def texts(tiny_landing) -> pd.Series:
    return pd.read_parquet(f"{tiny_landing}/documents.parquet").set_index("doc_id").text


@pytest.fixture
def run(spark, tiny_landing, texts):
    """Return a function that runs a query and sorts its rows in input document order."""
    return (
        lambda query: query(spark, tiny_landing)
        .toPandas()
        .set_index("doc_id")
        .loc[texts.index]
    )


def token_ids(tokenizer_name: str, texts: pd.Series) -> pd.Series:
    encode = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode
    return texts.map(lambda text: encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.archived_pages, statements.ARCHIVED_PAGES_SQL, id="archives"
        ),
        pytest.param(queries.rule_verdicts, statements.TEXT_STATISTICS_SQL, id="rules"),
        pytest.param(
            queries.language_model_scores, statements.UNIGRAM_SCORES_SQL, id="unigrams"
        ),
        pytest.param(
            queries.top_collocations, statements.TOP_COLLOCATIONS_SQL, id="collocations"
        ),
    ],
)
def test_query_matches_reference_sql(spark, tiny_landing, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{tiny_landing}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(sql))
    assert expected.num_rows > 0
    assert_same_rows(query(spark, tiny_landing).select(expected.column_names), expected)


def test_packed_chunk_checksums_match_document_token_ids(run, texts):
    ids = token_ids(queries.PACKING_TOKENIZER, texts)
    chunks = run(queries.packed_sequences)
    for chunk in chunks.itertuples():
        expected_ids = np.array([*ids[chunk.Index], 1], "<u4")[
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(expected_ids)
    assert chunks.sequence_id.nunique() <= (ids.map(len) + 1).sum() // 2048 + 2


def test_token_counts_flag_documents_over_limit(run, texts):
    counts = token_ids(queries.COUNTING_TOKENIZER, texts).map(len)
    actual = run(queries.token_counts)
    assert actual.n_tokens.equals(counts) and actual.over_limit.equals(counts > 1024)


def test_repeated_passages_match_reference(run, texts):
    sizes = texts.str.encode("utf-8").map(len)
    assert run(queries.repeated_passages).values.tolist() == [
        [
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        for size, (spans, kept_bytes) in zip(sizes, reference_repeats(texts, 200))
    ]


def test_quality_scores_predict_held_out_labels(spark, small_landing):
    scores = queries.quality_scores(spark, small_landing).toPandas()
    held_out = scores.merge(pd.read_parquet(f"{small_landing}/labels.parquet")).query(
        "held_out"
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scores.doc_id
    ]
    assert (held_out.predicted == held_out.quality).mean() >= 0.97


def test_identical_texts_share_class_keyed_by_min_doc_id(run, texts):
    actual = run(queries.duplicate_classes)
    assert (actual.class_id.groupby(texts).nunique() == 1).all()
    assert (actual.class_id <= actual.index).all()
    assert actual.class_id.nunique() == (~actual.is_duplicate).sum() < texts.nunique()


def test_detects_license_declarations(run, texts):
    has_license = texts.str.contains(
        "(?i)licensed under|released under|all rights reserved"
    )
    assert has_license.any() and list(
        run(queries.declared_licenses).has_license
    ) == list(has_license)


def test_detects_benchmark_contamination(run, texts, tiny_landing):
    benchmark_texts = pd.read_parquet(f"{tiny_landing}/benchmark.parquet").text
    is_contaminated = texts.map(
        lambda text: any(item in text for item in benchmark_texts)
    )
    assert is_contaminated.any() and list(
        run(queries.benchmark_leaks).contaminated
    ) == list(is_contaminated)


def test_encoded_document_digests_match_token_ids_and_text(run, texts):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    ids_by_doc = texts.map(make_library_encoder(queries.ENCODING_RANKS))
    assert run(queries.encoded_documents).values.tolist() == [
        [len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text)]
        for ids, text in zip(ids_by_doc, texts)
    ]


def test_resampling_with_benchmark_target_matches_reference(spark, texts, tiny_landing):
    benchmark_texts = pd.read_parquet(f"{tiny_landing}/benchmark.parquet").text
    sampled_df = queries.resampled_documents(spark, tiny_landing)
    assert collect_sorted_rows(sampled_df) == reference_resample(
        texts.to_dict(), list(benchmark_texts)
    )
    assert {dtype for _, dtype in sampled_df.dtypes} == {"bigint"}
