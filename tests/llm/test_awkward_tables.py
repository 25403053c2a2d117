"""Operator contract tests for empty input, null and duplicate IDs, and passthrough columns."""

from __future__ import annotations

import contextlib
import io
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from panelhouse.llm.byte_pairs import (
    BytePairCodec,
    decode_ids,
    encode_texts,
    encode_and_decode,
)
from panelhouse.llm.decontamination import find_contamination
from panelhouse.llm.language_model import score_texts, train_language_model
from panelhouse.llm.licenses import scan_licenses
from panelhouse.llm.near_duplicates import find_near_duplicates
from panelhouse.llm.packing import pack_documents
from panelhouse.llm.quality_classifier import score_quality, train_classifier
from panelhouse.llm.quality_rules import judge_documents, text_signals
from panelhouse.llm.queries import COUNTING_TOKENIZER, ENCODING_RANKS, PACKING_TOKENIZER
from panelhouse.llm.repeats import find_repeats
from panelhouse.llm.resampling import (
    sample_documents,
    fit_importance_model,
    add_importance_weights,
)
from panelhouse.llm.scratch import ScratchDir
from panelhouse.llm.shuffles import salted_join
from panelhouse.llm.token_counts import count_tokens
from panelhouse.llm.tokenizer_files import get_tokenizer_path
from panelhouse.runtime import get_checkpoint_dir
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, generate_text

TEXT = f"{generate_text('shared', 80)} Released under the MIT License."
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, generate_text("other", 60)),
    (2, None),
    (None, TEXT),
    (None, ""),
]
INTERNAL_COLUMN_NAMES = (
    "row id digest key n_rows words spans parts row_id matches _lane a.b".split()
)


def classify(docs):
    labels_df = docs.selectExpr("doc_id", "1 AS quality")
    return score_quality(docs, train_classifier(docs, labels_df))


def decontaminate(docs):
    return find_contamination(
        docs, make_df(docs.sparkSession, "item_id long, text string", ROWS[:1])
    )


def codec() -> BytePairCodec:
    return BytePairCodec.from_file(get_tokenizer_path(ENCODING_RANKS))


def resample(docs):
    return sample_documents(
        add_importance_weights(docs, fit_importance_model(docs, docs.limit(0)))
    )


# Operators that return one row per input row, keyed by one of their output columns.
OPERATORS = {
    "kept": judge_documents,
    "repeated_spans": find_repeats,
    "score": classify,
    "n_known": lambda docs: score_texts(
        docs, train_language_model(docs, n_averagings=1)
    ),
    "n_tokens": lambda docs: count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER)),
    "class_size": find_near_duplicates,
    "licenses": scan_licenses,
    "benchmark_matches": decontaminate,
    "ids": lambda docs: encode_and_decode(docs, codec()),
    "decoded": lambda docs: decode_ids(encode_texts(docs, codec()), codec()),
    "weight": resample,
}


@pytest.mark.parametrize("output", OPERATORS)
def test_empty_input_returns_no_rows(spark, output):
    assert OPERATORS[output](documents(spark, [])).select(output).collect() == []


@pytest.mark.parametrize("output", OPERATORS)
def test_preserves_rows_and_extra_columns_and_overwrites_output_column(spark, output):
    docs = make_df(spark, "doc_id long, text string", ROWS)
    docs = docs.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, output.upper())}
    )
    rows = OPERATORS[output](docs.withColumn("shared", col("text") == TEXT)).collect()
    assert sorted(str(row.doc_id) for row in rows) == [
        str(doc_id) for doc_id, _ in ROWS
    ]
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}
    assert output.upper() not in rows[0].asDict()
    first, *duplicates = (row[output] for row in rows if row.shared)
    assert first and first != "mine"
    assert duplicates == [pytest.approx(first) if output == "score" else first] * 2


def test_packing_includes_all_rows_and_ignores_extra_columns(spark):
    docs = make_df(spark, "doc_id long, text string", ROWS).selectExpr(
        "*", "'x' task", "'y' start"
    )
    path = get_tokenizer_path(PACKING_TOKENIZER)
    first_chunks_df = pack_documents(docs, path, 1, by_word=True).where("start = 0")
    assert collect_sorted_rows(first_chunks_df, "doc_id") == [row[:1] for row in ROWS]
    assert pack_documents(documents(spark, []), path, 1, by_word=True).collect() == []


@pytest.mark.parametrize("operator", [text_signals, scan_licenses])
def test_rules_and_licenses_avoid_python_udfs_and_tokenize_once(
    spark, tmp_path, operator
):
    documents(spark, [TEXT]).write.parquet(str(tmp_path / "docs"))
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        operator(spark.read.parquet(str(tmp_path / "docs"))).explain()
    plan = stdout.getvalue()
    assert not re.search("Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", plan)
    documents_plan = plan.split("BroadcastExchange")[0]
    assert (
        len(
            re.findall(r"regexp_extract_all\(lower|array_remove\(split", documents_plan)
        )
        == 1
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, scattered):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(
        skewed_df,
        skewed_df.groupBy("key").agg(count("*").alias("n_rows")),
        ["key"],
        "id",
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 2000


def test_scratch_tables_are_cleaned_up_on_exception(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), ScratchDir(spark, "test") as scratch:
        assert scratch.save(spark.range(3)).count() / 0
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_overlapping_scratch_contexts_restore_session_config(spark):
    def get_cleanup_conf() -> str:
        return spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")

    first = contextlib.ExitStack()
    second = contextlib.ExitStack()
    for stack in (first, second):
        stack.enter_context(ScratchDir(spark, "test"))
    assert [stack.close() or get_cleanup_conf() for stack in (first, second)] == [
        "true",
        "false",
    ]
