"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``labels`` and ``benchmark``.
All stages except the last preserve the input columns, whatever their names. Null text is treated
as empty, long text is not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnotnull, length, size, when

from panelhouse.llm.decontamination import find_contamination
from panelhouse.llm.near_duplicates import drop_near_duplicates
from panelhouse.llm.packing import pack_documents
from panelhouse.llm.quality_classifier import score_quality
from panelhouse.llm.queries import (
    END_OF_DOCUMENT,
    MIN_QUALITY,
    PACKING_TOKENIZER,
    quality_classifier,
    read_table,
)
from panelhouse.llm.repeats import find_repeats
from panelhouse.llm.shuffles import pack_columns
from panelhouse.llm.tokenizer_files import get_tokenizer_path
from panelhouse.runtime import new_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3. Without labels, all documents are kept.

    A score of exactly 0.3 passes, and duplicate rows get the same result. Null and empty texts are
    scored as text with no words, so they are kept unless the labels penalize such texts.
    """
    scored = score_quality(
        _pack_metadata(docs), quality_classifier(spark, docs, sf_dir)
    )
    return _unpack_metadata(scored.filter(col("score") >= MIN_QUALITY), docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping the lowest id per group.

    Null ids sort last. Ties between different texts with the same id go to the lowest digest.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans of 200 bytes or more, update ``n_chars``, and drop emptied documents.

    Every occurrence is removed, so duplicate rows of that length would all be dropped. The
    previous stage has already deduplicated them.
    """
    has_repeats = size("repeated_spans") > 0
    df = find_repeats(_pack_metadata(docs), id_col="row.doc_id")
    df = df.filter(~has_repeats | (col("kept_text") != ""))
    df = df.withColumn("text", when(col("has_text"), col("kept_text")))
    if "n_chars" in docs.columns:
        n_chars = when(has_repeats, length("text")).otherwise(col("row.n_chars"))
        df = df.withColumn("row", col("row").withField("n_chars", n_chars))
    return _unpack_metadata(df, docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote any benchmark item. Duplicate rows get the same result."""
    flagged = find_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged.filter(size("benchmark_matches") == 0), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning chunks and their token ids.

    Duplicate rows are packed separately. Null or empty text yields only the end-of-document token.
    """
    chunks = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each output to the shared directory."""
    output_dir = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a struct so operator output cannot overwrite them."""
    return docs.select(
        pack_columns(docs.drop("text")), "text", isnotnull("text").alias("has_text")
    )


def _unpack_metadata(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` in their original order."""
    row_struct = col("row").withField("text", col("text"))
    return packed.select(*(row_struct[name].alias(name) for name in docs.columns))
