from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from panelhouse.llm import near_duplicates
from panelhouse.llm.alignment import banded_lcs_length, has_common_subsequence
from panelhouse.llm.components import connected_components
from panelhouse.llm.hashing import mix64
from panelhouse.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from panelhouse.llm.order_minhash import sketch
from panelhouse.llm.scratch import ScratchDir
from panelhouse.llm.word_bitmaps import find_candidate_pairs, word_bitmap
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    replace_words,
    generate_text,
)


def lcs_length(left: list, right: list) -> int:
    """Return the longest common subsequence length using unbanded dynamic programming."""
    row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for element in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == element))
        )
    return int(row[-1])


def reference_clusters(texts: list[str | None]) -> list[int]:
    """Cluster texts by all-pairs word alignment and label each with its cluster's lowest index."""
    words = [
        [*map(hash, (text or "").lower().encode().split())] or [0] for text in texts
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(words), 2):
        if labels[i] != labels[j] and not set(left).isdisjoint(right):
            if 5 * lcs_length(left, right) >= 4 * max(len(left), len(right)):
                new_label, old_label = sorted((labels[i], labels[j]))
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    return labels


@pytest.mark.parametrize("seed", range(12))
def test_banded_lcs_matches_full_lcs(seed):
    rng = random.Random(seed)
    left = rng.choices(range(rng.choice([2, 5, 1000])), k=rng.randrange(1800))
    offset = rng.randrange(len(left) // 2 + 1)
    right = [x if rng.random() < 0.9 else -1 for x in left[offset:]] + left[
        : offset // 2
    ]
    for a, b in ((left, right), (right, left)):
        expected = lcs_length(a, b)
        assert banded_lcs_length(a, b, 2000) == expected >= banded_lcs_length(a, b, 3)
        assert has_common_subsequence(a, b, expected) and not has_common_subsequence(
            a, b, expected + 1
        )


def test_sketch_collision_rate_reflects_overlap_order_and_repetition():
    def collision_rate(left: np.ndarray, right: np.ndarray) -> float:
        return (sketch(left, 2000, 3) == sketch(right, 2000, 3)).mean()

    shingles = mix64(np.arange(1, 1001))
    assert collision_rate(shingles[:900], shingles[100:]) == pytest.approx(
        0.8**3, abs=0.04
    )
    assert collision_rate(shingles, shingles[::-1]) == 0
    assert collision_rate(shingles, np.tile(shingles, 2)) == pytest.approx(
        0.5**3, abs=0.03
    )


def test_clusters_match_all_pairs_alignment(spark, scattered):
    base = generate_text("base", 150)
    passage = generate_text("passage", 80)
    source_words = generate_text("story", 500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        *[base] * 3,
        base.upper().replace(" ", "  "),
        *(replace_words(base, 1 + seed % 10, seed) for seed in range(60)),
        *(
            replace_words(generate_text("no original", 150), 3 + seed % 3, seed)
            for seed in range(30)
        ),
        *(" ".join(source_words[start : start + 200]) for start in range(0, 300, 30)),
        " ".join(source_words[100:200] + source_words[:100]),
        *(f"{passage} {generate_text(i, 5 + i)}" for i in range(50)),
        *("again and " * n for n in (50, 55, 100)),
        *(
            replace_words(generate_text(f"pair {i}", 100), n, i)
            for i in range(12)
            for n in (0, 3 + i)
        ),
    ]
    expected = reference_clusters(texts)
    rows = sort_by_doc_id(
        find_near_duplicates(
            documents(spark, texts), NearDuplicateConfig(block_bytes=60_000)
        )
    )
    assert [(r.class_id, r.class_size) for r in rows] == [
        (c, expected.count(c)) for c in expected
    ]


@pytest.mark.parametrize("similarity", [0.3, 0.8, 1.0])
def test_bitmap_filter_has_no_false_negatives(similarity):
    rng = np.random.default_rng(0)
    source_words = rng.zipf(1.3, 300)
    texts = [
        np.where(
            rng.random(size) < rate,
            rng.integers(1 << 40, size=size),
            source_words[:size],
        )
        for size in (1, 4, 5, 16, 17, 60, 64, 64, 65, 80, 128, 129, 160, 161, 300)
        for rate in (0, 0.1, 0.5)
    ]
    sizes = np.array([len(text) for text in texts])
    all_rows_mask = np.ones(len(texts), bool)
    bitmaps = [word_bitmap(mix64(text)) for text in texts]
    candidates = find_candidate_pairs(
        bitmaps, sizes, all_rows_mask, all_rows_mask, similarity
    )
    pairs = [
        (probe, member) for probe, members in candidates for member in members.tolist()
    ]
    assert len(set(pairs)) == len(pairs) < len(texts) ** 2 / 2
    for i, j in set(itertools.product(range(len(texts)), repeat=2)) - set(pairs):
        assert lcs_length(texts[i], texts[j]) < similarity * max(sizes[i], sizes[j])


def test_tiles_are_bounded_and_cover_each_cross_component_candidate_once():
    texts = [replace_words(generate_text(i % 4 or -i, 100), 2, i) for i in range(40)]
    config = NearDuplicateConfig(block_bytes=5)
    nodes = np.arange(len(texts))
    block = {"leader": 0 * nodes, "probe_block": 0 * nodes, "member_block": 0 * nodes}
    block |= {"node": nodes, "component": nodes % 20, "weight": np.ones_like(nodes)}
    block |= {"is_probe": nodes < 30, "is_member": nodes >= 10}
    block |= dict(zip(("n_words", "bitmap"), config.bitmaps(pa.array(texts)).flatten()))
    pairs = []
    for _, tile in config.tiles(pa.table(block)).to_pandas().groupby("tile"):
        assert len(tile) <= 10 and (tile.node % 4 > 0).all()
        pairs += itertools.product(tile.node[tile.is_probe], tile.node[tile.is_member])
    for i, j in itertools.product(range(30), range(10, 40)):
        if 0 < i % 4 == j % 4 and i % 20 != j % 20:
            assert pairs.count((i, j)) == 1


@pytest.mark.parametrize("n_edits, n_classes", [(8, 1), (40, 4000)])
def test_shuffle_replication_is_bounded_for_templated_pages(
    spark, monkeypatch, n_edits, n_classes
):
    row_counts = []
    original_align = near_duplicates._aligned_components

    def count_and_align(blocks, *args):
        row_counts.append(blocks.count())
        return original_align(blocks, *args)

    monkeypatch.setattr(near_duplicates, "_aligned_components", count_and_align)
    template = " ".join(generate_text("template", 200).split())
    pages = [replace_words(template, n_edits, seed) for seed in range(4000)]
    near_duplicate_pages = [replace_words(page, 2, "twin") for page in pages[:50]]
    rows = sort_by_doc_id(
        find_near_duplicates(documents(spark, pages + near_duplicate_pages))
    )
    assert len({row.class_id for row in rows}) == n_classes
    assert [row.class_id for row in rows[4000:]] == [row.class_id for row in rows[:50]]
    assert sum(row_counts) < 8 * len(pages)


def test_keeps_one_row_per_cluster_for_skewed_long_and_exact_duplicates(spark):
    hot_text = generate_text("hot", 200)
    long_text = generate_text("long", 120_000)
    rows = [
        *((i, replace_words(hot_text, i % 2, i)) for i in range(100, 1100)),
        (None, hot_text),
        (1, long_text),
        (2, generate_text("preface", 2000) + " " + replace_words(long_text, 500, 0)),
        *[(3, "repeated row")] * 2,
        (3, "another text with that id"),
        *[(None, "no id")] * 2,
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string", rows)
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, long_text),
        (3, "another text with that id"),
        (3, "repeated row"),
        (100, hot_text),
        (None, "no id"),
    ]


def test_connected_components_of_path_and_star_graphs(spark, scattered):
    edges = [
        *((i, i + 1) for i in range(40)),
        *((100, i) for i in range(101, 500)),
        (900, 901),
    ]
    random.Random(0).shuffle(edges)
    with ScratchDir(spark, "test") as scratch:
        components_df = connected_components(
            make_df(spark, "node long, peer long", edges), scratch
        )
        groups = (
            components_df.groupBy("component").agg({"node": "collect_list"}).collect()
        )
    assert sorted(sorted(nodes) for _, nodes in groups) == [
        list(range(41)),
        list(range(100, 500)),
        [900, 901],
    ]
