"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, min_by

from panelhouse.llm.batches import Batches, map_partitions
from panelhouse.llm.scratch import ScratchDir
from panelhouse.llm.shuffles import salted_join

STAR_SCHEMA = "node long, peer long, lot long"


class DisjointSets:
    """Union-find over a bounded number of nodes. A set's root is its node with the lowest hash."""

    def __init__(self, seed: int = 0) -> None:
        self._seed = seed
        self._parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the set containing ``node``."""
        while (parent := self._parents.get(node, node)) != node:
            grandparent = self._parents[node] = self._parents.get(parent, parent)
            node = grandparent
        return node

    def unite(self, left: int, right: int) -> None:
        """Merge the sets containing the two nodes."""
        root, child = sorted((self.find(left), self.find(right)), key=self._lot)
        if root != child:
            self._parents[child] = root

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root ``node`` to its root ``peer``, whose hash is ``lot``."""
        nodes = list(self._parents)
        roots = [self.find(node) for node in nodes]
        columns = (nodes, roots, [self._lot(root) for root in roots])
        return pa.record_batch(
            [pa.array(c, pa.int64()) for c in columns], ["node", "peer", "lot"]
        )

    def _lot(self, node: int) -> int:
        return xxhash.xxh64_intdigest(str(node), self._seed) >> 1


def connected_components(
    edges: DataFrame, scratch: ScratchDir, depth: int = 0
) -> DataFrame:
    """Label each ``node`` in the ``(node, peer)`` edges with its ``component``'s representative.

    Each node is merged into its lowest-hash neighbour, unless its own hash is lower, and the
    contracted graph is solved recursively (Łącki et al., 2018). Reseeding the hash shrinks the
    graph by a constant factor per round, so even long chains converge in a few rounds. Skew from
    high-degree nodes is handled by aggregation and salting.
    """

    def build_star_edges(batches: Batches) -> Batches:
        for batch in batches:
            sets = DisjointSets(depth)
            for node, peer in zip(batch["node"].to_pylist(), batch["peer"].to_pylist()):
                sets.unite(node, peer)
            yield sets.stars()

    # Convert each batch to star graphs first so that it contracts in a single round.
    edges = scratch.save(map_partitions(edges, build_star_edges, STAR_SCHEMA))
    if edges.isEmpty():
        return edges.selectExpr("node", "peer AS component")

    by_node = edges.selectExpr(
        "explode(array(node, peer)) AS node", "peer", "lot"
    ).groupBy("node")
    labels = by_node.agg(
        min_by("peer", "lot").alias("component"), count("*").alias("n_rows")
    )
    labels = scratch.save(labels)
    for _ in range(2):
        edges = salted_join(edges, labels, ["node"], "peer")
        edges = edges.selectExpr("peer AS node", "component AS peer")
    mapping = connected_components(
        edges.filter("node != peer").distinct(), scratch, depth + 1
    )
    return relabel_components(labels.drop("n_rows"), mapping, scratch)


def relabel_components(
    labels: DataFrame, mapping: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Update each ``node``'s ``component`` from ``mapping``, leaving unmapped ones unchanged."""
    if mapping.isEmpty():
        return labels
    component_sizes = labels.groupBy("component").agg(count("*").alias("n_rows"))
    lookup = mapping.selectExpr("node AS component", "component AS merged")
    joined = salted_join(labels, lookup, ["component"], "node", "left", component_sizes)
    relabelled = joined.withColumn("component", coalesce("merged", "component"))
    return scratch.save(relabelled.select(*labels.columns))
