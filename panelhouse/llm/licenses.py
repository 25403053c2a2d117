"""License notice detection using only built-in Spark expressions.

Texts and templates are split into word shingles. MinHash LSH over a text's sliding windows finds
candidate templates, which are verified by containment: the fraction of the template's shingles
found at that position. Templates are broadcast, so matching runs map-side and only matches are
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from panelhouse.functions.sql import literal
from panelhouse.llm.batches import sanitize_text
from panelhouse.llm.license_templates import EXTENSIONS, TEMPLATES
from panelhouse.llm.shuffles import pack_columns, unpack_columns

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

_WINDOW = 6
_STRIDE = 3
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_MAX_INDEX_ROWS = 2_000_000
# Maximum distance in words between the end of a notice and a clause that extends it.
_MAX_CLAUSE_DISTANCE = 100


class Banding(NamedTuple):
    """LSH parameters: window ``width`` and ``stride`` in shingles, and ``n_bands`` per window."""

    width: int
    stride: int
    n_bands: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
    max_miss_rate: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``license_matches`` and ``licenses`` columns by matching ``(license, text)`` templates.

    Case and punctuation are ignored. A template matches when at least ``min_containment`` of its
    three-word shingles occur in one region of the text. LSH misses such a notice with probability
    at most ``max_miss_rate``. Each match reports the ``license``, ``containment`` and word span
    of the template's best occurrence, with ties going to the earliest.

    ``licenses`` lists the matches that are not overlapped by a better one. Matches containing all
    of their template's required phrases (marked with braces) rank first, then those with higher
    containment. Ties are all listed. If a required phrase is missing, only the license family is
    reported, such as 'GPL'. An extension clause, such as BSD's third, supersedes the notice
    before it.

    Null, empty and unmatched texts get empty arrays, and long texts are not truncated. Rows with
    null or duplicate ids are matched on their own text. Other columns are preserved, and empty
    input produces empty output.
    """
    if not (0 < min_containment <= 1 and 0 < max_miss_rate < 1):
        raise ValueError("min_containment and max_miss_rate are shares above 0")
    sizes = [
        len(regex.findall(_WORD_PATTERN, text.lower())) - SHINGLE_WORDS + 1
        for _, text in templates
    ]
    if min(sizes, default=0) < 1:
        raise ValueError(
            f"give one or more templates, each of at least {SHINGLE_WORDS} words"
        )
    bandings = plan_bands(sizes, min_containment, max_miss_rate)
    if (
        sum(size * banding.n_bands for size, banding in zip(sizes, bandings))
        > _MAX_INDEX_ROWS
    ):
        raise ValueError(
            "too many templates to broadcast; scan for them in several runs"
        )

    templates_df = _build_template_df(docs.sparkSession, templates, bandings)
    # The id avoids skew from duplicate texts; the text hash distinguishes rows that share an id.
    key = struct(xxhash64(id_col).alias("id"), xxhash64(text_col).alias("text")).alias(
        "key"
    )
    texts_df = _with_shingles(docs.select(key, sanitize_text(text_col).alias("text")))
    matches_df = _verify_candidates(
        _find_candidates(texts_df, templates_df, set(bandings)),
        templates_df,
        min_containment,
    )

    matches = coalesce("matches", array())
    best_matches = F.filter(
        matches,
        lambda match: ~exists(matches, lambda other: _is_better_match(other, match)),
    )
    joined_df = docs.select(pack_columns(docs), key).join(
        matches_df.hint("shuffle_hash"), "key", "left"
    )
    return unpack_columns(
        joined_df,
        licenses=sort_array(
            array_distinct(transform(best_matches, _resolve_license_name))
        ),
        license_matches=transform(
            matches, lambda match: match.dropFields("is_decided")
        ),
    )


def plan_bands(
    sizes: Sequence[int], min_containment: float, max_miss_rate: float
) -> list[Banding]:
    """Choose LSH parameters that meet ``max_miss_rate`` for each template size, in shingles.

    Windows with Jaccard similarity J collide in at least one of b bands of r rows with probability
    1 - (1 - J ** r) ** b. Templates shorter than the stride are looked up by single shingles.
    """
    long_sizes = [size for size in sizes if size >= _STRIDE]
    min_similarity = min(
        min_window_similarity(size, min_containment) for size in long_sizes or [_STRIDE]
    )
    n_bands = math.ceil(
        math.log(max_miss_rate) / math.log(1 - min_similarity**ROWS_PER_BAND)
    )
    windowed = Banding(_WINDOW, _STRIDE, n_bands)
    per_shingle = Banding(1, 1, 1)
    return [windowed if size >= _STRIDE else per_shingle for size in sizes]


def min_window_similarity(size: int, min_containment: float) -> float:
    """Return a lower bound on the best window Jaccard similarity of a template and an edited copy.

    An edit inside the notice breaks at least two shingles, which limits the number of intact
    runs. The longest run, capped at the window overlap plus one, fits in a single text window.
    """
    n_intact = math.ceil(min_containment * size - 1e-9)
    max_runs = (size - n_intact) // (SHINGLE_WORDS - 1) + 1
    n_shared = min(math.ceil(n_intact / max_runs), _WINDOW - _STRIDE + 1)
    return n_shared / (_WINDOW + min(size, _WINDOW) - n_shared)


def _build_template_df(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    bandings: Sequence[Banding],
) -> DataFrame:
    rows = [
        _struct_literal(
            template=i,
            license=name,
            text=text,
            decisive=_find_distinguishing_shingles(text),
            **banding._asdict(),
        )
        for i, ((name, text), banding) in enumerate(zip(templates, bandings))
    ]
    return _with_shingles(
        spark.sql(f"SELECT inline(array({', '.join(rows)})) FROM range(0, 1, 1, 1)")
    )


def _find_distinguishing_shingles(template_text: str) -> list[int]:
    """Return the positions of the template shingles enclosed in braces."""
    positions = []
    for phrase in regex.finditer(r"\{.*?\}", template_text):
        start, stop = (
            len(regex.findall(_WORD_PATTERN, template_text[:end]))
            for end in phrase.span()
        )
        if stop - start < SHINGLE_WORDS:
            raise ValueError(f"{phrase[0]} must have at least {SHINGLE_WORDS} words")
        positions += range(start, stop - SHINGLE_WORDS + 1)
    return positions


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``shingles`` array of hashes, or null if it has too few words."""
    words = col("words")
    n_shingles = F.size(words) - SHINGLE_WORDS + 1
    hashes = transform(
        sequence(lit(0), n_shingles - 1),
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(SHINGLE_WORDS))
        ),
    )
    df = df.withColumn(
        "words", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    )
    return df.withColumn("shingles", when(n_shingles > 0, hashes)).drop("text", "words")


def _explode_bands(df: DataFrame) -> DataFrame:
    """Explode to one row per window ``start`` and band, with its LSH ``bucket``."""
    n_shingles = F.size("shingles")
    width = col("width")
    stride = col("stride")
    last_start = greatest(n_shingles - width + stride - 1, lit(0))
    starts = when(n_shingles > 0, sequence(lit(0), last_start, stride))
    df = df.withColumn("start", explode(starts))
    # Pad short windows by repeating the last shingle, which does not affect the MinHash.
    last_index = least(col("start") + width, n_shingles) - 1
    shingle_cols = {
        f"member_{offset}": col("shingles")[least(col("start") + offset, last_index)]
        for offset in range(_WINDOW)
    }
    bands = sequence(lit(1), col("n_bands"))
    df = df.withColumns(shingle_cols).withColumn("band", explode(bands))
    seeds = [
        (col("band") * ROWS_PER_BAND + row).cast("long") for row in range(ROWS_PER_BAND)
    ]
    minhashes = [
        least(*(xxhash64(seed.bitwiseXOR(col(c))) for c in shingle_cols))
        for seed in seeds
    ]
    return df.withColumn("bucket", xxhash64(width, *minhashes)).drop(*shingle_cols)


def _find_candidates(
    texts_df: DataFrame, templates_df: DataFrame, bandings: set[Banding]
) -> DataFrame:
    """Join texts to templates on LSH bucket and estimate each candidate's starting shingle."""
    index_df = _explode_bands(templates_df.withColumn("stride", lit(1)))
    index_df = index_df.selectExpr("bucket", "template", "start AS offset")
    all_bandings = array(
        *(expr(_struct_literal(**banding._asdict())) for banding in sorted(bandings))
    )
    candidates_df = _explode_bands(texts_df.select("*", inline(all_bandings))).join(
        broadcast(index_df), "bucket"
    )
    return candidates_df.selectExpr(
        "key", "shingles", "template", "start - offset AS origin"
    )


def _verify_candidates(
    candidates_df: DataFrame, templates_df: DataFrame, min_containment: float
) -> DataFrame:
    """Filter by containment and collect ``matches`` per ``key``, keeping the best per template."""
    lookup_df = templates_df.selectExpr(
        "template",
        "license",
        "array_distinct(shingles) AS wanted",
        "size(shingles) AS length",
        "transform(decisive, place -> shingles[place]) AS required",
    )
    # The origin is only accurate to within a window, and insertions shift the rest of a notice.
    padding = _WINDOW + ceil(col("length") * (1 - min_containment)).cast("int")
    region_start = greatest(col("origin") - padding, lit(0))
    region = F.slice("shingles", region_start + 1, col("length") + 2 * padding)
    df = candidates_df.join(broadcast(lookup_df), "template")
    df = df.withColumns({"first": region_start, "region": region})
    df = df.withColumn("shared", array_intersect("region", "wanted")).selectExpr(
        "key",
        "template",
        "license",
        "size(shared) / size(wanted) AS containment",
        "size(array_except(required, shared)) = 0 AS is_decided",
        "first + array_position(region, get(shared, 0)) - 1 AS first_word",
        "first + array_position(region, try_element_at(shared, -1)) - 1"
        f" + {SHINGLE_WORDS - 1} AS last_word",
    )
    best = expr(
        "max(struct(is_decided, containment, -first_word AS earliness, last_word)) best"
    )
    best = (
        df.filter(col("containment") >= min_containment)
        .groupBy(*df.columns[:3])
        .agg(best)
    )
    match = """struct(license, best.containment, -best.earliness AS first_word, best.last_word,
                      best.is_decided)"""
    return best.groupBy("key").agg(
        expr(f"sort_array(collect_list({match})) AS matches")
    )


def _is_better_match(match: Column, other: Column) -> Column:
    overlaps = (match["first_word"] <= other["last_word"]) & (
        other["first_word"] <= match["last_word"]
    )
    score, other_score = (
        struct(m["is_decided"], m["containment"]) for m in (match, other)
    )
    follows = (match["first_word"] - other["last_word"]).between(
        0, _MAX_CLAUSE_DISTANCE
    )
    pair = concat_ws(" ", match["license"], other["license"])
    return overlaps & (score > other_score) | follows & pair.isin(
        *map(" ".join, EXTENSIONS.items())
    )


def _resolve_license_name(match: Column) -> Column:
    family = substring_index(match["license"], "-", 1)
    return when(match["is_decided"], match["license"]).otherwise(family)


def _struct_literal(**fields: int | str | list[int]) -> str:
    def to_sql(value: int | str | list[int]) -> str:
        if isinstance(value, list):
            return f"CAST(array({', '.join(map(str, value))}) AS array<int>)"
        return literal(value)

    return f"struct({', '.join(f'{to_sql(value)} AS {name}' for name, value in fields.items())})"
