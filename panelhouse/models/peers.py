"""Approximate nearest-neighbour search for each stock's most correlated peers.

Symbols are sorted by their nearest pivot series and split into equal-sized blocks, so even many
identical series cannot skew a block. Each block is searched with one matrix multiplication and
emits only the top candidates per symbol. The search repeats with new orderings until recall,
measured against exact results for a sample of symbols, is high enough. If it does not converge
within the pass limit, it falls back to an exact search over every pair of half blocks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.operators.ordering import with_position
from panelhouse.runtime import materialize

log = logging.getLogger(__name__)

_PAIR_SCHEMA = "sym_cd string, peer_cd string, correlation double"
_ORDERINGS_PER_PASS = 3
_MIN_BLOCKS = 4


def find_nearest_peers(
    series: DataFrame,
    n_peers: int = 5,
    tolerance: float = 0.025,
    block_size: int = 2048,
    n_probes: int = 256,
    max_pivots: int = 256,
    min_recall: float = 0.9,
    max_passes: int = 16,
) -> DataFrame:
    """Return ``n_peers`` rows per symbol with ``peer_rank``, ``peer_cd`` and exact ``correlation``.

    The search stops when, on a sample of ``n_probes`` symbols, the mean correlation is within
    ``tolerance`` of the exact result and recall is two standard errors above ``min_recall``.
    More probes make both estimates more precise. Each ordering uses one pivot per block, up to
    ``max_pivots``; more pivots cost more per pass but need fewer passes. Falls back to
    ``find_exact_peers`` after ``max_passes``.
    """
    if block_size < 2 * (n_peers + 1):
        raise ValueError("half a block must hold a symbol and its peers")
    series = materialize(series)
    n_symbols = series.count()
    if n_symbols < 2:
        return _select_top_peers(
            series.sparkSession.createDataFrame([], _PAIR_SCHEMA), n_peers
        )

    probes = _sample(series, n_probes, seed=-1)
    baseline = _select_top_peers(_search_all(series, probes, n_peers), n_peers).groupBy(
        "sym_cd"
    )
    baseline = materialize(
        baseline.agg(expr("min(correlation) bar"), expr("avg(correlation) best"))
    )
    n_blocks = max(
        math.ceil(n_symbols / block_size), min(_MIN_BLOCKS, n_symbols // (n_peers + 1))
    )
    n_pivots = min(max(n_blocks, _MIN_BLOCKS), max_pivots)
    peers = None
    for attempt in range(max_passes):
        blocks = _assign_blocks(series, n_symbols, n_blocks, n_pivots, attempt)
        candidates = _search_blocks(blocks, n_peers)
        if peers is not None:
            candidates = candidates.unionByName(peers.drop("peer_rank"))
        peers = materialize(_select_top_peers(candidates, n_peers))
        correlation_gap, recall = _evaluate_peers(peers, baseline)
        log.info(
            "peer search pass %d: recall %.3f, %.4f short",
            attempt + 1,
            recall,
            correlation_gap,
        )
        if correlation_gap <= tolerance and recall >= min_recall:
            return peers
    return find_exact_peers(series, n_peers, block_size)


def find_exact_peers(
    series: DataFrame, n_peers: int = 5, block_size: int = 2048
) -> DataFrame:
    """Return the exact top peers. Task size is bounded, but task count is quadratic in symbols."""
    indexed, n_symbols = with_position(series, ["sym_cd"])
    n_half_blocks = max(math.ceil(n_symbols / (block_size // 2)), 1)
    block_pairs = indexed.selectExpr(
        "*",
        f"pos % {n_half_blocks} AS own",
        f"explode(sequence(0L, {n_half_blocks - 1})) AS other",
    )
    block_expr = f"least(own, other) * {n_half_blocks} + greatest(own, other) AS block"
    return _select_top_peers(
        _search_blocks(block_pairs.selectExpr("sym_cd", "series", block_expr), n_peers),
        n_peers,
    )


def _sample(series: DataFrame, size: int, seed: int) -> pa.Table:
    return series.orderBy(expr(f"xxhash64({seed}, sym_cd)")).limit(size).toArrow()


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["series"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _evaluate_peers(peers: DataFrame, baseline: DataFrame) -> tuple[float, float]:
    """Return the probes' mean correlation gap and a lower bound on recall. Ties count as hits."""
    probe_peers = peers.join(broadcast(baseline), "sym_cd").groupBy("sym_cd")
    scores = probe_peers.agg(
        expr("avg(best - correlation) AS shortfall"),
        expr("avg(int(correlation >= bar - 1e-9)) AS recall"),
    )
    lower_bound = "avg(recall) - 2 * stddev_pop(recall) / sqrt(count(*))"
    return scores.selectExpr("avg(shortfall)", lower_bound).first()


def _select_top_peers(pairs: DataFrame, n_peers: int) -> DataFrame:
    """Deduplicate candidate pairs and keep the top ``n_peers`` per symbol."""
    rank = "row_number() OVER (PARTITION BY sym_cd ORDER BY correlation DESC, peer_cd)"
    return (
        pairs.repartition("sym_cd")
        .groupBy("sym_cd", "peer_cd")
        .agg(expr("round(max(correlation), 12) AS correlation"))
        .selectExpr("sym_cd", f"{rank} AS peer_rank", "peer_cd", "correlation")
        .filter(f"peer_rank <= {n_peers}")
    )


def _assign_blocks(
    series: DataFrame, n_symbols: int, n_blocks: int, n_pivots: int, seed: int
) -> DataFrame:
    """Return one row per series and ordering, with its assigned ``block`` number."""
    sampled = _to_matrix(_sample(series, n_pivots * _ORDERINGS_PER_PASS, seed))
    pivots = np.resize(sampled, (n_pivots * _ORDERINGS_PER_PASS, sampled.shape[1]))

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = batch["series"].flatten().to_numpy().reshape(-1, pivots.shape[1])
            for ordering_id, similarity in enumerate(
                np.hsplit(matrix @ pivots.T, _ORDERINGS_PER_PASS)
            ):
                nearest = np.argsort(-similarity, axis=1)[:, :4]
                yield pa.record_batch(
                    {
                        "sym_cd": batch["sym_cd"],
                        "line_up": np.full(batch.num_rows, ordering_id),
                        "cell": np.ravel_multi_index(
                            nearest.T, [n_pivots] * nearest.shape[1]
                        ),
                    }
                )

    keyed = series.mapInArrow(
        compute_sort_keys, "sym_cd string, line_up bigint, cell bigint"
    ).selectExpr("*", f"xxhash64({seed}, line_up, sym_cd) AS lot")
    indexed, _ = with_position(materialize(keyed), ["line_up", "cell", "lot", "sym_cd"])
    blocks = indexed.selectExpr("sym_cd", f"pos * {n_blocks} div {n_symbols} AS block")
    # Spark underestimates the size of arrays and might otherwise broadcast all the series.
    return blocks.join(series.hint("merge"), "sym_cd")


def _search_blocks(blocks: DataFrame, n_peers: int) -> DataFrame:
    """Find each symbol's top peers within each of its blocks."""

    def search_block(table: pa.Table) -> pa.Table:
        size = table.num_rows
        top_k = min(n_peers, size - 1)
        table = table.sort_by("sym_cd")
        matrix = table["series"].combine_chunks().flatten().to_numpy().reshape(size, -1)
        correlations = matrix @ matrix.T
        np.fill_diagonal(correlations, -np.inf)
        peer_indices = np.argpartition(-correlations, top_k, axis=1)[:, :top_k].ravel()
        symbol_indices = np.repeat(np.arange(size), top_k)
        return pa.table(
            {
                "sym_cd": table["sym_cd"].take(symbol_indices),
                "peer_cd": table["sym_cd"].take(peer_indices),
                "correlation": correlations[symbol_indices, peer_indices],
            }
        )

    return blocks.groupBy("block").applyInArrow(search_block, _PAIR_SCHEMA)


def _search_all(series: DataFrame, probes: pa.Table, n_peers: int) -> DataFrame:
    """Scan all series once and return a superset of the probes' exact top peers."""
    probe_matrix = _to_matrix(probes)
    probe_codes = probes["sym_cd"].combine_chunks()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = (
                batch["series"].flatten().to_numpy().reshape(-1, probe_matrix.shape[1])
            )
            correlations = probe_matrix @ matrix.T
            top_k = min(n_peers + 1, batch.num_rows)
            peer_indices = np.argpartition(-correlations, top_k - 1, axis=1)[
                :, :top_k
            ].ravel()
            probe_indices = np.repeat(np.arange(len(probe_matrix)), top_k)
            yield pa.record_batch(
                {
                    "sym_cd": probe_codes.take(probe_indices),
                    "peer_cd": batch["sym_cd"].take(peer_indices),
                    "correlation": correlations[probe_indices, peer_indices],
                }
            )

    return series.mapInArrow(search_partition, _PAIR_SCHEMA).filter("sym_cd != peer_cd")
