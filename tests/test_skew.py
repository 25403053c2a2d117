"""Code paths for skewed groups and large lookups return the same results as the default paths."""

from __future__ import annotations

import random

import pytest

from panelhouse.operators.ordering import (
    OrderedScan,
    slice_by_position,
    with_count_below,
)
from panelhouse.operators.skew import lookup_join
from panelhouse.queries.statements import render_query
from tests.building import make_df
from tests.comparing import assert_same_rows, find_query, collect_sorted_rows, run_sql

rng = random.Random(5)
ROWS = [
    (rng.choice(["hot", "hot", f"cold{i % 90}"]), i, rng.choice([0, 0, 0, 1, 2, i]))
    for i in range(600)
]


@pytest.fixture
def rows(spark):
    """Yield a DataFrame with partition coalescing disabled to simulate a large dataset."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield make_df(spark, "g string, i bigint, x bigint", ROWS)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ordered_scan_carries_state_across_partitions(rows, any_group_size):
    nullable_expr = "nullif(x, 0)"
    scan = OrderedScan(
        ["g"],
        ["i"],
        {"total": "x"},
        {"before": nullable_expr},
        {"after": nullable_expr},
    )
    expected = []
    for g, i, x in sorted(ROWS):
        preceding = [value for group, j, value in ROWS if group == g and j < i]
        following = [value for group, j, value in ROWS if group == g and j > i]
        expected.append(
            (
                g,
                i,
                x,
                sum(preceding) + x,
                [0, *preceding][-1] or None,
                [*following, 0][0] or None,
            )
        )
    assert collect_sorted_rows(scan.apply(rows)) == expected


def test_count_below_is_equal_for_tied_values(rows, any_group_size):
    counts_df = with_count_below(rows, ["g"], "x", "i", "below")
    assert collect_sorted_rows(counts_df, "i", "below") == [
        (i, sum(group == g and value < x for group, _, value in ROWS))
        for g, i, x in ROWS
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_does_not_drop_or_duplicate_rows(spark, rows, any_group_size, how):
    lookup_df = make_df(
        spark, "g string, label string", [("hot", "a"), ("cold7", "b"), ("absent", "c")]
    )
    assert_same_rows(
        lookup_join(rows, lookup_df, ["g"], "i", how), rows.join(lookup_df, "g", how)
    )


@pytest.mark.parametrize(
    "bounds", [(None, None), (100, -100), (-1, None), (400, -400), (-999, 3)]
)
def test_slice_by_position_matches_python_slicing(rows, bounds):
    indexed_rows = [(pos, *row) for pos, row in enumerate(sorted(ROWS))]
    sliced_df = slice_by_position(rows, ["g", "i"], *bounds, where="x != 1")
    assert collect_sorted_rows(sliced_df) == [
        row for row in indexed_rows[slice(*bounds)] if row[3] != 1
    ]


def test_slice_by_position_handles_empty_input(rows):
    assert slice_by_position(rows.filter("i < 0"), ["i"], 1, -1).isEmpty()


@pytest.mark.parametrize("any_group_size", ["crowded"], indirect=True)
@pytest.mark.parametrize(
    "name",
    [
        "daily_revision_history",
        "factor_quintile_returns",
        "requested_daily_windows",
        "response_validation",
        "sector_neutral_scores",
    ],
)
def test_queries_match_reference_sql_when_skewed_groups_are_split(
    spark, rough_landing, any_group_size, name
):
    assert_same_rows(
        find_query(name)(spark, rough_landing),
        run_sql(render_query(name), rough_landing),
    )
