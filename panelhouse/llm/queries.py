"""Predefined queries that run the corpus operators on the Parquet tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, octet_length, sha2, size

from panelhouse.llm.batches import sanitize_text
from panelhouse.llm.byte_pairs import BytePairCodec, encode_and_decode
from panelhouse.llm.collocations import mine_collocations
from panelhouse.llm.decontamination import find_contamination
from panelhouse.llm.language_model import score_texts, train_language_model
from panelhouse.llm.licenses import scan_licenses
from panelhouse.llm.near_duplicates import find_near_duplicates
from panelhouse.llm.packing import pack_documents
from panelhouse.llm.quality_classifier import (
    QualityClassifier,
    score_quality,
    train_classifier,
)
from panelhouse.llm.quality_rules import judge_documents
from panelhouse.llm.repeats import find_repeats
from panelhouse.llm.resampling import (
    sample_documents,
    fit_importance_model,
    add_importance_weights,
)
from panelhouse.llm.token_counts import count_tokens
from panelhouse.llm.tokenizer_files import get_tokenizer_path
from panelhouse.llm.warc import index_pages, read_archives, write_archives
from panelhouse.runtime import new_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 1024
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return a boolean column marking one of ``n_folds`` hash-based folds as the holdout set.

    The result is null for a null ``doc_id``, so such documents are excluded from training.
    """
    return (crc32(col("doc_id").cast("string")) % n_folds == 0).alias("held_out")


def quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Train a quality classifier on ``docs`` using 80% of the labels in ``data_dir``."""
    return train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(5))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's location and checksum."""
    path = get_tokenizer_path(PACKING_TOKENIZER)
    chunks = pack_documents(
        _read_texts(spark, data_dir), path, END_OF_DOCUMENT, by_word=True
    )
    return chunks.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = judge_documents(_read_texts(spark, data_dir))
    return evaluated.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality_probability"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in shared storage, then read them back and index them."""
    archive_dir = new_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return index_pages(read_archives(spark, archive_dir)).selectExpr(
        "CAST(page_id AS long)",
        "payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "CAST(refers_to AS long)",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeats of 200+ bytes and a hash of the remaining bytes."""
    return find_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        expr(
            "aggregate(repeated_spans, 0L, (n, s) -> n + s.stop - s.start) AS n_removed"
        ),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and predicted label at a threshold of 0.3."""
    docs = _read_texts(spark, data_dir)
    scored = score_quality(docs, quality_classifier(spark, docs, data_dir))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(5), "score", predicted)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 90% of the corpus."""
    docs = _read_texts(spark, data_dir)
    model = train_language_model(docs.filter(~held_out(10)))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out(10),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over 1,024 tokens."""
    counts = count_tokens(
        _read_texts(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.drop("text").withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its smallest document id."""
    clusters = find_near_duplicates(_read_texts(spark, data_dir))
    is_duplicate = "NOT doc_id <=> class_id AS is_duplicate"
    return clusters.selectExpr("doc_id", "class_id", "class_size", is_duplicate)


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and its highest license notice containment score."""
    return scan_licenses(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "size(licenses) > 0 AS has_license",
        "array_join(licenses, ', ') AS licenses",
        "array_max(license_matches.containment) AS containment",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and best-matching item.

    Ties in similarity go to the item with the largest id.
    """
    matches = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    best_match = (
        "array_max(transform(benchmark_matches, m -> struct(m.similarity, m.item_id)))"
    )
    return matches.selectExpr(
        "doc_id",
        "size(benchmark_matches) > 0 AS contaminated",
        "CAST(size(benchmark_matches) AS long) AS n_items",
        f"{best_match}.item_id AS item_id",
        f"coalesce({best_match}.similarity, 0) AS similarity",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with the counts used to score them."""
    count_exprs = ["count AS a", "left_count AS l", "right_count AS r", "n_words AS n"]
    collocations = mine_collocations(read_table(spark, data_dir, "documents"))
    return collocations.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec.from_file(get_tokenizer_path(ENCODING_RANKS))
    return encode_and_decode(_read_texts(spark, data_dir), codec).selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark and rank those selected in a 5% sample."""
    docs = _read_texts(spark, data_dir)
    model = fit_importance_model(docs, read_table(spark, data_dir, "benchmark"))
    sampled = sample_documents(add_importance_weights(docs, model).drop("text"))
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
