from __future__ import annotations

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from panelhouse.llm.queries import PACKING_TOKENIZER
from panelhouse.llm.tokenizer_files import get_tokenizer_path
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import replace_words, generate_text, corrupt_text

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = {i: generate_text(i, 150) for i in range(200)}
LOW_QUALITY_DOCS = {i: corrupt_text(generate_text(i, 150), i) for i in range(200, 260)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: replace_words(CLEAN_DOCS[1], 2, 0)}
REPEATED_PASSAGE_DOCS = {
    400: f"{generate_text(400, 90)}[{PASSAGE}]",
    401: f"{generate_text(401, 90)}({PASSAGE})",
    402: PASSAGE,
}
CONTAMINATED_DOCS = {500: f"{generate_text(500, 90)} {ITEM}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    tables = {
        "documents": (
            DOCUMENTS_DDL,
            [(i, text, "xx", None, len(text)) for i, text in texts.items()],
        ),
        "labels": (
            "doc_id long, quality int",
            [(i, int(i in CLEAN_DOCS)) for i in CLEAN_DOCS | LOW_QUALITY_DOCS],
        ),
        "benchmark": ("item_id long, text string", [(0, ITEM)]),
    }
    for name, (ddl, rows) in tables.items():
        make_df(spark, ddl, rows).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_removes_injected_bad_data_and_packs_remaining_text(spark, folder):
    encode = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER)).encode
    expected_texts = CLEAN_DOCS | {
        i: REPEATED_PASSAGE_DOCS[i].replace(PASSAGE, "") for i in (400, 401)
    }
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    ) == [
        (i, len(encode(text, add_special_tokens=False)) + 1)
        for i, text in expected_texts.items()
    ]


def test_stages_preserve_columns_with_conflicting_names_and_edge_case_rows(
    spark, folder
):
    long_text = generate_text("long", 100_000)
    edge_case_rows = [
        (600, None, None, None, None),
        *[(None, long_text, "xx", "a", len(long_text))] * 2,
    ]
    docs = spark.read.parquet(f"{folder}/documents.parquet").union(
        make_df(spark, DOCUMENTS_DDL, edge_case_rows)
    )
    conflicting_cols = [
        "score",
        "row",
        "class_size",
        "kept_text",
        "benchmark_matches",
        "has_text",
    ]
    docs = input_df = docs.withColumns({name: lit("mine") for name in conflicting_cols})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.dtypes == input_df.dtypes
    assert set(collect_sorted_rows(docs, *conflicting_cols)) == {
        ("mine",) * len(conflicting_cols)
    }
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    assert collect_sorted_rows(docs.filter("doc_id IS NULL"), "text") == [(long_text,)]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [1, 2, 3, 3, None]),
        ("near_dedup", [1, 3]),
        ("suffix_array_dedup", [1, 2, None]),
        ("decontamination", [1, 2, 3, 3, None]),
    ],
)
def test_stage_keeps_or_drops_null_empty_and_duplicate_rows_unmodified(
    spark, folder, name, kept
):
    texts = {1: None, 2: "", 3: CLEAN_DOCS[0], None: None}
    docs = make_df(
        spark,
        DOCUMENTS_DDL,
        [(i, texts[i], None, None, None) for i in (1, 2, 3, 3, None)],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert collect_sorted_rows(result_df) == [
        (i, texts[i], None, None, None) for i in kept
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, make_df(spark, DOCUMENTS_DDL, []), folder).collect() == []


def test_packing_emits_eos_token_for_null_empty_and_duplicate_rows(spark, folder):
    rows = [
        (i, text, None, None, None)
        for i, text in [(1, None), (2, ""), (2, ""), (None, None)]
    ]
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_df(spark, DOCUMENTS_DDL, rows), folder
    )
    assert collect_sorted_rows(packed_df, "doc_id", "length") == [
        (row[0], 1) for row in rows
    ]
