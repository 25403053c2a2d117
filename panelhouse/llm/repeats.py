"""Exact substring deduplication using a sparse suffix array.

Ranking a suffix for every byte would shuffle many times the corpus size. Instead, ``anchors``
selects a subset of suffixes sufficient to find every repeat. ``prefix_doubling`` then ranks them
up to the length threshold, and the bytes covered by non-unique prefixes are removed.

Identical texts, and identical windows within a text, are collapsed into one weighted suffix.
Anchors and initial ranks are 64-bit fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from panelhouse.llm.anchors import Anchors, max_anchor_offset, adjacent_lcp_lengths
from panelhouse.llm.batches import (
    Batches,
    text_digest,
    list_array,
    map_partitions,
    apply_text_udf,
    slice_batches,
    sanitize_text,
)
from panelhouse.llm.prefix_doubling import (
    required_positions,
    prefix_lengths,
    find_repeated_suffixes,
)
from panelhouse.llm.scratch import ScratchDir
from panelhouse.llm.shuffles import salted_join, pack_columns, unpack_columns
from panelhouse.runtime import materialize

_BRANCH_POINT_SCHEMA = "anchor long, leftward boolean, context binary, offset long"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    seed_bytes: int = 25,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find repeated substrings and add ``repeated_spans``, ``kept_bytes`` and ``kept_text``.

    A byte is repeated if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at
    another position, in the same text or another. All occurrences are removed, including the
    first, and matches never cross text boundaries. The ``(start, stop)`` spans are the maximal
    runs of repeated bytes, and ``kept_bytes`` is the remainder. ``kept_text`` also drops partial
    characters at span boundaries. Prefix doubling starts from at most ``seed_bytes`` bytes.

    Texts that are null, empty or shorter than ``min_bytes`` have no spans; long texts are not
    truncated. Duplicate rows count as repeats of each other. Ids are used only for salting and
    may be null. Other columns are preserved, and empty input produces empty output.
    """
    if min_bytes < 2 or seed_bytes < 1:
        raise ValueError("min_bytes must be at least 2 and seed_bytes at least 1")
    text = sanitize_text(text_col)
    columns = text_digest(text).alias("digest"), text.alias("text")
    lengths = prefix_lengths(min_bytes, seed_bytes)
    with ScratchDir(docs.sparkSession, "repeats") as scratch:
        with ScratchDir(docs.sparkSession, "anchors") as anchor_dir:
            candidates = _texts_with_shared_anchors(
                docs.select(*columns), min_bytes, anchor_dir
            )
            branch_points = _find_branch_points(candidates, min_bytes, anchor_dir)
            joined = candidates.join(
                branch_points.hint("shuffle_hash"), "text_id", "left"
            )
            positions = scratch.save(_build_seed_pairs(joined, lengths))
            digests = scratch.save(candidates.select("text_id", "digest", "n_rows"))
        repeated = find_repeated_suffixes(
            positions.filter("roles > 0"), lengths, scratch
        )
        intra_text_repeats = positions.filter("roles = 0").select(repeated.columns)
        spans = _merge_windows(repeated.union(intra_text_repeats), min_bytes)
        spans = materialize(spans.join(digests, "text_id"))

    rows = docs.select(pack_columns(docs), col(id_col).alias("id"), *columns)
    rows = salted_join(rows, spans, ["digest"], "id", "left")
    rows = rows.withColumn("spans", coalesce("spans", array()))
    return unpack_columns(
        rows,
        repeated_spans=col("spans"),
        kept_bytes=_remove_spans(as_text=False),
        kept_text=_remove_spans(as_text=True),
    )


def _texts_with_shared_anchors(
    texts: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Return the distinct texts that contain an anchor occurring more than once in the corpus.

    ``shared`` lists those anchors, and ``mixed`` lists the subset seen in multiple contexts.
    """

    def count_anchors(batch: pa.Array) -> pa.Array:
        anchors = Anchors(batch, window)
        table = {
            "row": anchors.rows,
            "anchor": anchors.keys,
            "context": anchors.context_hashes(),
        }
        grouped = pa.table(table).group_by(list(table), use_threads=False)
        counts = grouped.aggregate([([], "count_all")]).sort_by("row")
        entries = counts.drop_columns("row").rename_columns(["anchor", "context", "n"])
        entries = entries.to_struct_array().combine_chunks()
        return list_array(entries, counts["row"].to_numpy(), len(batch))

    schema = "array<struct<anchor: long, context: long, n: long>>"
    anchor_lists = texts.select(
        "digest", apply_text_udf(count_anchors, schema, col("text")).alias("anchors")
    )
    with ScratchDir(texts.sparkSession, "anchor-counts") as counts_dir:
        anchor_lists = counts_dir.save(
            anchor_lists.withColumn("row_id", monotonically_increasing_id())
        )
        entries = anchor_lists.select("digest", "row_id", inline("anchors"))
        anchor_counts = entries.groupBy("anchor").agg(
            F.sum("n").alias("n_rows"),
            (F.min("context") != F.max("context")).alias("is_mixed"),
        )
        shared_anchors = counts_dir.save(anchor_counts.filter("n_rows > 1"))
        matches = salted_join(entries, shared_anchors, ["anchor"], "row_id")
        matches = scratch.save(
            matches.groupBy("digest").agg(
                collect_set("anchor").alias("shared"),
                collect_set(when(col("is_mixed"), col("anchor"))).alias("mixed"),
            )
        )
    distinct_texts = texts.groupBy("digest").agg(
        F.first("text").alias("text"), count("*").alias("n_rows")
    )
    candidates = distinct_texts.join(matches.hint("shuffle_hash"), "digest")
    return scratch.save(candidates.withColumn("text_id", monotonically_increasing_id()))


def _find_branch_points(
    candidates: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Return ``forks`` per ``text_id``: anchors and the offsets at which their contexts diverge."""

    def extract_contexts(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            anchors = Anchors(batch["text"], window)
            mixed_indices, _ = anchors.match(batch["mixed"])
            dedup_keys = (anchors.context_hashes() + anchors.rows)[mixed_indices]
            mixed_indices = mixed_indices[np.unique(dedup_keys, return_index=True)[1]]
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].take(anchors.rows[mixed_indices]),
                    "anchor": anchors.keys[mixed_indices],
                    "before": anchors.contexts(mixed_indices, leftward=True),
                    "after": anchors.contexts(mixed_indices, leftward=False),
                }
            )

    def find_branches(batches: Batches) -> Batches:
        return _adjacent_branch_points(batches, max_anchor_offset(window))

    mixed_texts = candidates.filter("size(mixed) > 0").select(
        "text_id", "text", "mixed"
    )
    schema = "text_id long, anchor long, before binary, after binary"
    occurrences = scratch.save(map_partitions(mixed_texts, extract_contexts, schema))
    unpivot_expr = "stack(2, true, before, false, after) AS (leftward, context)"
    sort_keys = ["anchor", "leftward", "context"]
    # Range partitioning spreads a hot anchor over tasks; a second pass compares the boundary rows.
    ordered = occurrences.selectExpr("anchor", unpivot_expr, "text_id").orderBy(
        *sort_keys, "text_id"
    )
    first_pass = scratch.save(
        map_partitions(ordered.select(*sort_keys), find_branches, _BRANCH_POINT_SCHEMA)
    )
    boundaries = (
        first_pass.filter("offset IS NULL").select(*sort_keys).repartition("anchor")
    )
    second_pass = map_partitions(
        boundaries.sortWithinPartitions(*sort_keys), find_branches, _BRANCH_POINT_SCHEMA
    )
    offsets = (
        first_pass.union(second_pass)
        .groupBy("anchor")
        .agg(collect_set("offset").alias("offsets"))
    )

    occurrences = occurrences.select("text_id", "anchor").distinct()
    anchor_counts = scratch.save(
        occurrences.groupBy("anchor").agg(count("*").alias("n_rows"))
    )
    branches = salted_join(
        occurrences, offsets, ["anchor"], "text_id", sizes=anchor_counts
    )
    branches = branches.groupBy("text_id").agg(
        collect_list(struct("anchor", "offsets"))
    )
    return scratch.save(branches.toDF("text_id", "forks"))


def _adjacent_branch_points(batches: Batches, max_offset: int) -> Batches:
    """Yield the branch points between adjacent sorted contexts.

    The partition's first and last contexts follow as boundary rows with a null offset.
    """
    first = last = None
    for batch in batches:
        first = batch[:1] if first is None else first
        batch = batch if last is None else pa.concat_batches([last, batch])
        last = batch[-1:]
        anchors = batch["anchor"].to_numpy()
        leftward = batch["leftward"].to_numpy(False)
        lcp_lengths = adjacent_lcp_lengths(batch["context"])
        same_group = (anchors[1:] == anchors[:-1]) & (leftward[1:] == leftward[:-1])
        idx = np.flatnonzero(same_group & (lcp_lengths >= 0))
        offsets = np.where(
            leftward[idx], lcp_lengths[idx], max_offset - lcp_lengths[idx]
        )
        columns = [
            anchors[idx],
            leftward[idx],
            pa.nulls(len(idx), pa.binary()),
            offsets,
        ]
        yield pa.record_batch(columns, [*batch.schema.names, "offset"])
    if first is not None:
        boundaries = pa.concat_batches([first, last])
        columns = [
            *boundaries.columns[:2],
            boundaries["context"].cast(pa.binary()),
            pa.nulls(2, pa.int64()),
        ]
        yield pa.record_batch(columns, [*boundaries.schema.names, "offset"])


def _build_seed_pairs(candidates: DataFrame, lengths: list[int]) -> DataFrame:
    """Build the initial prefix doubling pairs for each text's distinct candidate windows.

    A row with ``roles = 0`` marks the start of a window that occurred earlier in the same text.
    """
    seed_len = lengths[0]
    pair_len = lengths[1]
    window = lengths[-1]

    def build_pairs(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            anchors = Anchors(batch["text"], window)
            texts = anchors.texts
            starts = _select_candidate_windows(anchors, batch)
            rows = texts.owners(starts)
            dedup_keys = texts.hashes(starts, starts + window).view(np.int64) + rows
            _, first_idx, counts = np.unique(
                dedup_keys, return_index=True, return_counts=True
            )
            is_repeated = counts * batch["n_rows"].to_numpy()[rows[first_idx]] > 1
            required, roles = required_positions(
                starts[first_idx], is_repeated, lengths
            )
            positions = np.append(
                required, _prune_redundant_starts(np.delete(starts, first_idx), window)
            )
            rows = texts.owners(positions)
            yield pa.record_batch(
                {
                    "text_id": batch["text_id"].take(rows),
                    "position": positions - texts.bounds[rows],
                    "roles": np.pad(roles, (0, len(positions) - len(required))),
                    "head": texts.hashes(positions, positions + seed_len).view(
                        np.int64
                    ),
                    "tail": texts.hashes(
                        positions + pair_len - seed_len, positions + pair_len
                    ).view(np.int64),
                }
            )

    rows = candidates.selectExpr(
        "text_id",
        "text",
        "n_rows",
        "shared",
        "forks.anchor AS forking",
        "forks.offsets",
    )
    schema = "text_id long, position long, roles long, head long, tail long"
    return map_partitions(rows, build_pairs, schema)


def _select_candidate_windows(anchors: Anchors, batch: pa.RecordBatch) -> np.ndarray:
    shared_indices, _ = anchors.match(batch["shared"])
    branch_indices, entry_indices = anchors.match(batch["forking"])
    offsets = batch["offsets"].flatten().take(entry_indices)
    branch_indices = np.repeat(branch_indices, offsets.value_lengths().to_numpy())
    branch_windows = anchors.windows(branch_indices, offsets.flatten().to_numpy())
    return np.unique(
        np.concatenate([anchors.covering_windows(shared_indices), branch_windows])
    )


def _prune_redundant_starts(starts: np.ndarray, window: int) -> np.ndarray:
    """Keep the first and last sorted start per window-sized bucket, preserving byte coverage."""
    is_boundary = np.diff(starts // window, prepend=-1, append=-1) != 0
    return starts[is_boundary[:-1] | is_boundary[1:]]


def _merge_windows(windows: DataFrame, window: int) -> DataFrame:
    """Merge overlapping or adjacent windows into ``spans`` for each ``text_id``."""
    starts = expr("sort_array(collect_list(position)) AS starts")
    first_starts = f"filter(starts, (start, i) -> coalesce(start - get(starts, i - 1) > {window}, true))"
    last_starts = f"filter(starts, (start, i) -> coalesce(get(starts, i + 1) - start > {window}, true))"
    span = f"named_struct('start', first, 'stop', last + {window})"
    spans = f"zip_with({first_starts}, {last_starts}, (first, last) -> {span}) AS spans"
    by_text = windows.repartition("text_id").groupBy("text_id")
    return by_text.agg(starts).selectExpr("text_id", spans)


def _remove_spans(as_text: bool) -> Column:
    def strip_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        cleaned = []
        for data, span_starts, span_stops in zip(
            texts.to_pylist(), starts.to_pylist(), stops.to_pylist()
        ):
            segments = [
                data[start:stop]
                for start, stop in zip([0, *span_stops], [*span_starts, len(data)])
            ]
            if as_text and span_starts:
                segments = [
                    segment.decode(errors="ignore").encode() for segment in segments
                ]
            cleaned.append(b"".join(segments))
        return pa.array(cleaned, pa.binary())

    # Pass empty bytes for texts without spans to avoid serializing them to Python and back.
    data = col("text").cast("binary")
    no_spans = size("spans") == 0
    inputs = when(no_spans, b"").otherwise(data), col("spans.start"), col("spans.stop")
    cleaned = when(no_spans, data).otherwise(
        apply_text_udf(strip_spans, "binary", *inputs)
    )
    return cleaned.cast("string" if as_text else "binary")
