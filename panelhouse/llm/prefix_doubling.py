"""Prefix doubling (Manber and Myers, 1993) as Spark jobs, stopped at a length threshold.

Positions with the same h-byte prefix have the same rank. Pairing each rank with the one h bytes
later, then sorting and numbering the pairs, gives the ranks for 2h bytes. A position with a unique
rank cannot start a repeated substring, so it is pruned along with everything that depends on it.

Only positions required by the selected suffixes are ranked, once each even where suffixes overlap.
Each position's ``roles`` bitmask has three bits per prefix length describing how its rank is used.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from panelhouse.llm.scratch import ScratchDir
from panelhouse.llm.shuffles import salted_join

# Role flags: first in a pair at the next length; second in a pair; represents multiple occurrences.
_HEAD, _TAIL, _SEVERAL = 1, 2, 4
_ROLE_BITS = 3


def prefix_lengths(threshold: int, seed_bytes: int) -> list[int]:
    """Return prefix lengths that double from at most ``seed_bytes`` up to ``threshold``.

    The two halves of an odd length overlap.
    """
    lengths = [threshold]
    while len(lengths) == 1 or lengths[-1] > seed_bytes:
        lengths.append((lengths[-1] + 1) // 2)
    return lengths[::-1]


def seed_offsets(lengths: list[int]) -> np.ndarray:
    """Return the offsets within a suffix that need initial ranks.

    Offsets are ordered so that adjacent entries form pairs at every prefix length.
    """
    offsets = np.zeros(1, np.int64)
    for length, next_length in zip(lengths, lengths[1:]):
        offsets = np.concatenate([offsets, offsets + next_length - length])
    return offsets


def required_positions(
    starts: np.ndarray, has_duplicates: np.ndarray, lengths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct initial pair positions, with roles, for the suffixes at ``starts``.

    ``has_duplicates`` flags the suffixes that represent more than one occurrence.
    """
    offsets = seed_offsets(lengths)[::2]
    slots = np.arange(len(offsets))[:, None]
    levels = np.arange(len(lengths) - 1)
    # Every second slot at one level advances to the next level.
    shifts = (slots % (1 << levels) == 0) << _ROLE_BITS * levels
    sides = np.where(slots >> levels & 1, _TAIL, _HEAD)
    flags = (sides * shifts).sum(axis=1) + has_duplicates[
        :, None
    ] * _SEVERAL * shifts.sum(axis=1)
    positions, inverse_idx = np.unique(starts[:, None] + offsets, return_inverse=True)
    roles = np.zeros(len(positions), np.int64)
    np.bitwise_or.at(roles, inverse_idx.ravel(), flags.ravel())
    return positions, roles


def find_repeated_suffixes(
    pairs: DataFrame, lengths: list[int], scratch: ScratchDir
) -> DataFrame:
    """Return ``text_id`` and ``position`` of suffixes whose first ``lengths[-1]`` bytes repeat.

    ``pairs`` has one row per position from ``required_positions``, with its ``roles`` and the
    initial ranks of the ``head`` and ``tail`` of its next ``lengths[1]`` bytes.
    """
    for length, next_length in pairwise(lengths[1:]):
        pairs = scratch.save(_pair_ranks(_rerank(pairs, scratch), next_length - length))
        if pairs.isEmpty():
            return pairs.select("text_id", "position")
    return _rerank(pairs, scratch).select("text_id", "position")


def _rerank(pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Drop positions with a unique pair and rank the rest by the sort order of their pair.

    Pairs are aggregated before sorting, so each distinct pair is a single row in the sort
    regardless of how many positions share it.
    """
    weight = expr(f"sum(IF(roles & {_SEVERAL} > 0, 2, 1)) AS n_rows")
    repeated = (
        pairs.groupBy("head", "tail")
        .agg(weight)
        .filter("n_rows > 1")
        .orderBy("head", "tail")
    )
    ranks = scratch.save(repeated.withColumn("rank", monotonically_increasing_id()))
    ranked = salted_join(
        pairs, ranks, ["head", "tail"], xxhash64("text_id", "position")
    )
    return ranked.select("text_id", "position", "roles", "rank")


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each head rank with the tail rank ``offset`` bytes later, if neither is unique."""
    stack_expr = f"""stack(2, roles & {_HEAD}, position, rank, NULL, shiftright(roles, {_ROLE_BITS}),
                         roles & {_TAIL}, position - {offset}, NULL, rank, 0L)
                AS (role, position, head, tail, roles)"""
    # The two halves come from different tasks, so map-side aggregation would not help.
    halves = (
        ranks.repartition("text_id")
        .selectExpr("text_id", stack_expr)
        .filter("role > 0")
    )
    agg_exprs = (F.max(name).alias(name) for name in ("roles", "head", "tail"))
    return halves.groupBy("text_id", "position").agg(*agg_exprs).dropna()
