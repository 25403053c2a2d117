"""Collocation mining: find frequent phrases whose subphrases rarely occur independently.

The ``phrases`` module computes exact counts for all frequent phrases. Every subphrase of a
frequent phrase is also frequent, so that table contains all the counts needed for scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from panelhouse.llm.phrases import count_frequent_phrases
from panelhouse.llm.shuffles import salted_join
from panelhouse.operators.ordering import OrderedScan
from panelhouse.runtime import materialize

MAX_SCORE = 1_000_000
"""The score of a phrase whose subphrases occur nowhere else."""


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2000,
    min_count: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    block_bytes: int = 8 << 20,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``top_k`` rows of ``score_phrases`` per language, with ``rank`` and ``n_words``.

    Ranks start at 1 and are ordered by score descending, count descending, then the phrase's UTF-8
    bytes. ``n_words`` is the language's total word count. Languages with no collocations are
    omitted. Nulls, long texts, duplicate rows, extra columns and empty input are handled as in
    ``count_frequent_phrases``.
    """
    counts = count_frequent_phrases(
        docs, min_count, max_words, block_bytes, lang_col, text_col
    )
    scored = materialize(score_phrases(counts, nested_percent))
    with_sort_keys = scored.selectExpr("*", "-score AS looseness", "-count AS rarity")
    # Phrases may be skewed toward one language, so rank in slices instead of a single window.
    ranking = OrderedScan(
        ["lang"], ["looseness", "rarity", "phrase"], sums={"rank": "1L"}
    )
    top_phrases = ranking.sliced(with_sort_keys).filter(col("rank") <= top_k)
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n_words")
    return top_phrases.join(totals, "lang").select(
        "lang", "rank", *scored.columns[1:], "n_words"
    )


def score_phrases(counts: DataFrame, nested_percent: int = 80) -> DataFrame:
    """Return frequent multi-word phrases with ``left_count``, ``right_count`` and ``score``.

    The score is the minimum Dice coefficient over all two-way splits of the phrase, in millionths
    and rounded down. Ties go to the earliest split. A phrase is excluded if a longer frequent
    phrase contains it and has at least ``nested_percent`` percent of its count.
    """
    phrases = counts.selectExpr("*", "split(phrase, ' ') AS words").filter(
        "size(words) > 1"
    )
    subphrases = (
        phrases.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(0, size(words) - length)) AS start")
        .selectExpr(
            "lang",
            "phrase",
            "count",
            "array_join(slice(words, start + 1, length), ' ') AS part",
            "start = 0 AS is_left",
            "CASE start WHEN 0 THEN length WHEN size(words) - length THEN start END AS cut",
        )
    )
    # Aggregate to one row per subphrase. Partial aggregation reduces hot keys before the shuffle.
    outer_counts = subphrases.selectExpr("lang", "part", "count AS outer_count")
    part_stats = materialize(
        counts.selectExpr("lang", "phrase AS part", "count AS part_count")
        .unionByName(outer_counts, allowMissingColumns=True)
        .groupBy("lang", "part")
        .agg(
            F.max("part_count").alias("part_count"),
            F.max("outer_count").alias("outer_count"),
            count("outer_count").alias("n_rows"),
        )
        .filter("n_rows > 0")
    )
    is_nested = f"100 * {_cast_to_decimal('outer_count')} >= {nested_percent} * {_cast_to_decimal('part_count')}"
    nested = part_stats.filter(is_nested).selectExpr("lang", "part AS phrase")
    split_parts = salted_join(
        subphrases.filter("cut IS NOT NULL"), part_stats, ["lang", "part"], "phrase"
    )
    dice = f"{2 * MAX_SCORE} * {_cast_to_decimal('count')} div ({_cast_to_decimal('left_count')} + right_count)"
    return (
        split_parts.repartition("lang", "phrase")
        .join(nested.hint("shuffle_hash"), ["lang", "phrase"], "left_anti")
        .groupBy("lang", "phrase", "count", "cut")
        .agg(
            expr("max(part_count) FILTER (WHERE is_left) AS left_count"),
            expr("max(part_count) FILTER (WHERE NOT is_left) AS right_count"),
        )
        .groupBy("lang", "phrase", "count")
        .agg(
            expr(
                f"min(struct({dice} AS score, cut, left_count, right_count)) AS weakest"
            )
        )
        .selectExpr("*", "weakest.*")
        .select("lang", "phrase", "count", "left_count", "right_count", "score")
    )


def _cast_to_decimal(col_name: str) -> str:
    return f"CAST({col_name} AS DECIMAL(19, 0))"
