"""Exact and near-duplicate clustering with Order MinHash and banded alignment.

Two texts are near duplicates if an alignment matches at least ``similarity`` of the longer text's
words in order, so each edit costs one word. Clusters are the connected components of these pairs.

1. Identical texts are deduplicated into one node, and nodes are bucketed by sketch value.
2. Each node is aligned with the most central members of its buckets, which resolves most clusters
   in linear time.
3. Members still outside their bucket's largest cluster are compared with all other members using
   word bitmaps. Texts are fetched and aligned only for pairs that pass this prefilter. Comparisons
   run in blocks of bounded size.

Texts with ``similarity`` of their shingles in common share many sketch values. If they share k, a
node can skip k - 1 of its oversized buckets and still be paired with every such text, which prunes
buckets caused by boilerplate. It is still compared with the central member of its largest bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from panelhouse.llm.alignment import has_common_subsequence
from panelhouse.llm.batches import (
    text_digest,
    apply_text_udf,
    struct_array,
    sanitize_text,
)
from panelhouse.llm.components import (
    STAR_SCHEMA,
    DisjointSets,
    connected_components,
    relabel_components,
)
from panelhouse.llm.order_minhash import (
    expected_agreements,
    disambiguate_repeats,
    shingle_sequences,
    sketch,
)
from panelhouse.llm.scratch import ScratchDir
from panelhouse.llm.shuffles import salted_join, pack_columns, unpack_columns
from panelhouse.llm.word_bitmaps import (
    find_candidate_pairs,
    word_bitmap,
    compute_min_overlap,
)
from panelhouse.runtime import materialize

# Minimum bytes counted per text, so the block size limit also bounds the row count.
_MIN_WEIGHT = 4096
# Ratio of rows in a bitmap block to rows in a text block.
_BITMAPS_PER_TEXT = 16
# The first pass compares a text with this many leaders, ranked by number of shared buckets.
_INITIAL_LEADERS = 2
_BLOCK_KEYS = ("leader", "probe_block", "member_block")
_TILE_SCHEMA = (
    "leader long, probe_block long, member_block long, node long, component long, "
    "tile long, is_probe boolean, is_member boolean"
)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Candidates are generated from shingles of ``shingle_words`` words. A pair that also shares
    ``similarity`` of its shingles is missed with probability at most ``miss_rate``. Scattered edits
    break more shingles: about 10% of pairs share no sketch value if 20% of the words are replaced
    at random, and almost none if 10% are. A bucket with more than ``crowd`` texts is oversized.
    Each side of a comparison block holds about ``block_bytes``.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 64
    n_minima: int = 2
    miss_rate: float = 0.001
    block_bytes: int = 1 << 20
    crowd: int = 16

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's LSH ``buckets`` and how many of them it may skip (``spare``)."""
        buckets, max_skips = [], []
        settings = (self.similarity, self.n_hashes, self.n_minima, self.miss_rate)
        for shingles in shingle_sequences(texts, self.shingle_words):
            buckets.append(sketch(shingles, self.n_hashes, self.n_minima))
            max_skips.append(expected_agreements(len(shingles), *settings) - 1)
        return struct_array(
            buckets=pa.array(buckets), spare=pa.array(max_skips, pa.int32())
        )

    def bitmaps(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's word count (``n_words``) and word ``bitmap``."""
        sequences = list(shingle_sequences(texts, 1))
        return struct_array(
            n_words=pa.array(map(len, sequences), pa.int64()),
            bitmap=pa.array(map(word_bitmap, sequences), pa.binary()),
        )

    def tiles(self, block: pa.Table) -> pa.Table:
        """Split a block into tiles so that each pair passing the bitmap prefilter shares a tile."""
        columns = ("n_words", "is_probe", "is_member", "component", "weight")
        sizes, is_probe, is_member, components, weights = (
            block[c].to_numpy() for c in columns
        )
        bitmaps = block["bitmap"].to_pylist()
        similarity = self.similarity
        probes = np.flatnonzero(is_probe)
        members = np.flatnonzero(is_member)
        is_candidate = np.zeros((len(probes), len(members)), bool)
        for probe, candidates in find_candidate_pairs(
            bitmaps, sizes, is_probe, is_member, similarity
        ):
            candidates = candidates[components[candidates] != components[probe]]
            is_candidate[
                np.searchsorted(probes, probe), np.searchsorted(members, candidates)
            ] = True

        def chunk_by_size(rows: np.ndarray) -> list[np.ndarray]:
            chunk_ids = np.cumsum(weights[rows], dtype=np.int64) // self.block_bytes
            return np.split(rows, np.flatnonzero(np.diff(chunk_ids)) + 1)

        sides = []
        for probe_chunk in chunk_by_size(probes[is_candidate.any(axis=1)]):
            for candidates in chunk_by_size(
                members[is_candidate[np.searchsorted(probes, probe_chunk)].any(axis=0)]
            ):
                sides += [probe_chunk, candidates]
        side_ids = np.repeat(np.arange(len(sides)), [len(rows) for rows in sides])
        rows = block.select([*_BLOCK_KEYS, "node", "component"]).take(
            np.concatenate(sides)
        )
        tile_cols = {
            "tile": side_ids // 2,
            "is_probe": side_ids % 2 == 0,
            "is_member": side_ids % 2 == 1,
        }
        return pa.table(dict(zip(rows.column_names, rows.columns)) | tile_cols)

    def links(self, block: pa.Table) -> pa.Table:
        """Return edges connecting the components of each near-duplicate probe-member pair."""
        sequences = list(shingle_sequences(block["text"].combine_chunks(), 1))
        sizes = np.array([len(shingles) for shingles in sequences])
        offsets = np.cumsum(sizes) - sizes
        occurrences = np.concatenate(
            [disambiguate_repeats(shingles) for shingles in sequences]
        )
        codes = (
            pa.array(occurrences).dictionary_encode().indices.to_numpy().astype(np.intp)
        )
        components = block["component"].to_pylist()
        is_member = block["is_member"].to_numpy()
        union_find = DisjointSets()
        in_probe = np.zeros(codes.max() + 1, np.int32)
        for probe in np.flatnonzero(block["is_probe"].to_numpy()):
            probe_codes = codes[offsets[probe] : offsets[probe] + sizes[probe]]
            in_probe[probe_codes] = 1
            overlap = np.add.reduceat(in_probe.take(codes), offsets)
            in_probe[probe_codes] = 0
            # Word overlap is an upper bound on the number of words an alignment can match.
            min_overlap = compute_min_overlap(sizes, sizes[probe], self.similarity)
            for member in np.flatnonzero(is_member & (overlap >= min_overlap)).tolist():
                roots = union_find.find(components[probe]), union_find.find(
                    components[member]
                )
                if roots[0] != roots[1] and has_common_subsequence(
                    sequences[probe].tolist(),
                    sequences[member].tolist(),
                    int(min_overlap[member]),
                ):
                    union_find.unite(*roots)
        return pa.Table.from_batches([union_find.stars()])


def find_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the minimum id in the row's cluster) and ``class_size`` (its row count).

    Case and whitespace are ignored. A text shorter than a shingle is only looked up as a whole,
    and null, empty and blank texts form one cluster. Long texts are not truncated. Duplicate rows
    are each counted, and ``class_id`` is null only if every id in the cluster is null. Other
    columns are preserved, and empty input produces empty output.
    """
    clustered_df = _with_clusters(docs, rule, id_col, text_col)
    is_singleton = col("class_size").isNull()
    return unpack_columns(
        clustered_df,
        class_id=when(is_singleton, col("id")).otherwise(col("keeper.id")),
        class_size=coalesce("class_size", lit(1)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: NearDuplicateConfig = NearDuplicateConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster, with the minimum id, even if ids are duplicated or null."""
    clustered_df = _with_clusters(docs, rule, id_col, text_col, one_per_text=True)
    return unpack_columns(
        clustered_df.filter("class_size IS NULL OR digest = keeper.digest")
    )


def _with_clusters(
    docs: DataFrame,
    rule: NearDuplicateConfig,
    id_col: str,
    text_col: str,
    one_per_text: bool = False,
) -> DataFrame:
    """Pack rows and add their cluster's representative (``keeper``) and size, null if singleton."""
    text = sanitize_text(text_col)
    keys = col(id_col).alias("id"), text_digest(text).alias("digest")
    with ScratchDir(docs.sparkSession, "near-duplicates") as scratch:
        clusters = materialize(
            _find_duplicate_clusters(
                docs.select(*keys, text.alias("text")), rule, scratch
            )
        )
    packed_df = docs.select(pack_columns(docs), *keys)
    if not one_per_text:
        return salted_join(packed_df, clusters, ["digest"], "id", "left")
    # Spark also applies the window group limit before the shuffle, so duplicates cause no skew.
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(asc_nulls_last("id"))
    )
    deduplicated_df = packed_df.withColumn("place", row_number).filter("place = 1")
    return deduplicated_df.join(clusters.hint("shuffle_hash"), "digest", "left")


def _find_duplicate_clusters(
    texts: DataFrame, rule: NearDuplicateConfig, scratch: ScratchDir
) -> DataFrame:
    """Return ``digest``, ``n_rows``, ``keeper`` and ``class_size`` for texts with duplicates."""
    nodes = scratch.save(_build_text_nodes(texts, rule))
    members = scratch.save(_bucket_members(nodes, rule.crowd, scratch))
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "digest", "node"
    )
    distinct_texts = texts.select("digest", "text").dropDuplicates(["digest"])
    candidates = scratch.save(
        distinct_texts.join(candidates.hint("shuffle_hash"), "digest").drop("digest")
    )

    labels = nodes.selectExpr("node", "node AS component", "digest", "id", "n_rows")
    blocks = _build_comparison_blocks(members, False, rule.block_bytes, scratch)
    merged = _aligned_components(blocks, _BLOCK_KEYS, candidates, rule, scratch)
    labels = relabel_components(labels, merged, scratch)
    members = relabel_components(members.filter("meets_all"), merged, scratch)
    tiles = _prefilter_tiles(members, candidates, rule, scratch)
    if not tiles.isEmpty():
        merged = _aligned_components(
            tiles, (*_BLOCK_KEYS, "tile"), candidates, rule, scratch
        )
        labels = relabel_components(labels, merged, scratch)

    representative = F.min(struct(isnull("id").alias("unnamed"), "id", "digest")).alias(
        "keeper"
    )
    clusters = labels.groupBy("component").agg(
        representative, F.sum("n_rows").alias("n_rows")
    )
    clusters = scratch.save(clusters.filter("n_rows > 1"))
    lookup_df = clusters.withColumnRenamed("n_rows", "class_size")
    joined_df = salted_join(labels, lookup_df, ["component"], "node", sizes=clusters)
    return joined_df.select("digest", "n_rows", "keeper", "class_size")


def _aligned_components(
    blocks: DataFrame,
    keys: tuple[str, ...],
    texts: DataFrame,
    rule: NearDuplicateConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Align each block's probes with its members and return the merged component mapping."""
    rows = texts.join(blocks.hint("shuffle_hash"), "node")
    return connected_components(
        scratch.save(_apply_per_block(rows, keys, rule.links, STAR_SCHEMA)), scratch
    )


def _prefilter_tiles(
    members: DataFrame, texts: DataFrame, rule: NearDuplicateConfig, scratch: ScratchDir
) -> DataFrame:
    """Return tiles of unresolved pairs that pass the bitmap prefilter, reading each text once."""
    blocks = _build_comparison_blocks(
        members, True, _BITMAPS_PER_TEXT * rule.block_bytes, scratch
    )
    blocks = scratch.save(blocks)
    bitmap = apply_text_udf(rule.bitmaps, "n_words long, bitmap binary", col("text"))
    unresolved_texts = texts.join(
        blocks.select("node").distinct().hint("shuffle_hash"), "node"
    )
    bitmaps = unresolved_texts.select("node", bitmap.alias("of")).select("node", "of.*")
    rows = scratch.save(bitmaps).join(blocks.hint("shuffle_hash"), "node")
    return scratch.save(_apply_per_block(rows, _BLOCK_KEYS, rule.tiles, _TILE_SCHEMA))


def _apply_per_block(
    rows: DataFrame,
    keys: tuple[str, ...],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    # Range partitioning balances tasks; hash partitioning would put several full blocks in a few.
    blocks = rows.repartitionByRange(*keys).groupBy(*keys)
    return blocks.applyInArrow(lambda block: func(block), schema)


def _build_text_nodes(texts: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Assign a ``node`` id to each distinct text, with its sketch, minimum id and ``n_rows``."""
    sketches = apply_text_udf(
        rule.sketches, "buckets array<long>, spare int", col("text")
    )
    weight = greatest(octet_length("text"), lit(_MIN_WEIGHT)).alias("weight")
    return (
        texts.select("id", "digest", weight, sketches.alias("sketch"))
        .groupBy("digest", "weight")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("n_rows"),
            first("sketch").alias("of"),
        )
        .select("*", "of.*", monotonically_increasing_id().alias("node"))
        .drop("of")
    )


def _bucket_members(
    nodes: DataFrame, size_threshold: int, scratch: ScratchDir
) -> DataFrame:
    """Return each node's shared buckets, pruning the oversized ones that it may skip.

    All nodes rank buckets in the same order. ``meets_all`` is false when comparing with the
    central member is enough: in a bucket of two, and in a node's largest bucket if it could have
    been pruned.
    """
    entries = nodes.select(
        "node", "weight", "spare", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("n_rows")).filter("n_rows > 1")
    )
    entries = salted_join(entries, scratch.save(shared_buckets), ["bucket"], "node")
    node_window = Window.partitionBy("node")
    ranked_df = entries.withColumns(
        {
            "centrality": F.sum("n_rows").over(node_window),
            "fullness": F.row_number().over(
                node_window.orderBy(desc("n_rows"), "bucket")
            ),
        }
    )
    is_retained = f"(fullness > spare OR n_rows <= {size_threshold})"
    return ranked_df.filter(f"{is_retained} OR fullness = 1").selectExpr(
        "bucket",
        "node",
        "node AS component",
        "weight",
        "centrality",
        f"{is_retained} AND n_rows > 2 AS meets_all",
    )


def _build_comparison_blocks(
    members: DataFrame, exhaustive: bool, block_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Assign nodes to a grid of blocks so that each probe-member pair is compared once.

    A bucket's ``leader`` is its largest component, with ties broken by centrality. Buckets with
    the same leader are processed together to avoid shuffling a text once per bucket. The probes
    are the leader's nodes, or all other nodes if ``exhaustive``.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"), F.max("centrality").alias("centrality")
    )
    buckets = component_stats.groupBy("bucket").agg(
        expr("max(struct(size, centrality, component)).component AS leader"),
        F.sum("size").alias("n_rows"),
        count("*").alias("n_parties"),
    )
    buckets = scratch.save(buckets.filter("n_parties > 1"))
    nodes = salted_join(members, buckets, ["bucket"], "node")
    is_probe = (col("component") != col("leader")) == lit(exhaustive)
    nodes = nodes.groupBy(
        "leader", "node", "component", "weight", is_probe.alias("probes")
    ).agg(count("*").alias("n_shared"), bool_and("meets_all").alias("meets_all"))
    if not exhaustive:
        # The exhaustive pass covers the remaining leaders that the node has not yet merged with.
        leader_window = Window.partitionBy("node").orderBy(
            "probes", desc("n_shared"), "leader"
        )
        nodes = nodes.withColumn("place", F.row_number().over(leader_window))
        nodes = nodes.filter(f"probes OR NOT meets_all OR place <= {_INITIAL_LEADERS}")
    nodes = scratch.save(
        nodes.select("leader", "node", "component", "weight", "probes")
    )

    # Use smaller blocks for small inputs so that every shuffle partition gets work.
    n_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bytes_per_partition = (nodes.agg(F.sum("weight")).first()[0] or 0) // n_partitions
    block_bytes = min(block_bytes, max(bytes_per_partition, block_bytes // 3, 1))
    grids = nodes.groupBy("leader").agg(
        expr(f"ceil(sum(IF(probes, weight, 0)) / {block_bytes}) AS probe_blocks"),
        expr(f"ceil(sum(weight) / {block_bytes}) AS member_blocks"),
        count("*").alias("n_rows"),
    )
    assignments = salted_join(
        nodes, grids.filter("n_rows > 1"), ["leader"], "node"
    ).selectExpr(
        "*",
        "IF(probes, pmod(xxhash64(node), probe_blocks), -1) AS own_row",
        "pmod(xxhash64(node, 1), member_blocks) AS own_column",
    )
    cell = "named_struct('probe_block', {}, 'member_block', {})"
    column_cells = f"transform(sequence(0L, probe_blocks - 1), i -> {cell.format('i', 'own_column')})"
    row_cells = f"transform(sequence(0L, member_blocks - 1), j -> {cell.format('own_row', 'j')})"
    cells = assignments.selectExpr(
        "*", f"inline(array_union({column_cells}, IF(probes, {row_cells}, array())))"
    )
    return cells.selectExpr(
        "leader",
        "probe_block",
        "member_block",
        "node",
        "component",
        "weight",
        "probe_block = own_row AS is_probe",
        "member_block = own_column AS is_member",
    )
