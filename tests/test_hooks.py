"""Tests for derivation hooks that declare a lookback window and per-symbol independence."""

from __future__ import annotations

import pytest

from panelhouse import Derivations, MarketRules, looks_back, per_symbol
from panelhouse.analytics.momentum import momentum_factors
from panelhouse.operators.releases import get_due_periods
from panelhouse.periods import month_range, months_earlier
from panelhouse.plans.derived import DerivedTables, read_factor_inputs
from panelhouse.sources.feeds import REPORT_FEEDS
from tests.building import day, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.stopping import corrupt_partitions

DAYS = [day(f"{month}-28") for month in month_range("2023-03", "2024-06")]


def panel(spark, days):
    rows = [(d, "000010", f"{months_earlier(d, -1):%Y-%m}", d.month) for d in days]
    base_df = make_df(
        spark, "base_dt date, sym_cd string, base_mt string, close_px long", rows
    )
    return base_df.selectExpr("*", "true AS sym_obj", "close_px / 100 AS ret")


@pytest.fixture
def filled(spark, store):
    tables = [store[name] for name in ("month_end", "daily", "returns")]
    for table in (*tables, *map(store.versions, REPORT_FEEDS)):
        table.overwrite(panel(spark, DAYS))
    return store


def test_refresh_reads_only_lookback_partitions_and_matches_full_recompute(filled):
    expected = (
        momentum_factors(read_factor_inputs(filled))
        .filter("base_mt = '2024-05'")
        .toArrow()
    )
    for name, start_month in {
        "month_end": "2024-04",
        "daily": "2024-02",
        "returns": "2023-05",
    }.items():
        assert corrupt_partitions(
            filled[name], before=start_month
        ) and corrupt_partitions(filled[name], "2025", since="2024-05")
    assert all(
        corrupt_partitions(filled.versions(feed), before="2025")
        for feed in REPORT_FEEDS
    )
    DerivedTables(filled, Derivations(factors=momentum_factors)).refresh_factors(
        "2024-05"
    )
    assert_same_rows(filled["filter_factors"].read(), expected)
    assert expected["n_months"].to_pylist() == [12]


def test_hook_defaults_to_full_history_and_insufficient_lookback_is_reported(filled):
    def count_lookback_errors(factor_hook) -> int:
        derived = DerivedTables(filled, Derivations(factors=factor_hook))
        return derived.lookback_errors("2024-05").count()

    assert (
        count_lookback_errors(momentum_factors),
        count_lookback_errors(looks_back(returns=11)(momentum_factors)),
    ) == (0, 1)

    def count_returns(inputs, month):
        return (
            inputs.returns.groupBy("sym_cd")
            .count()
            .selectExpr("*", f"'{month}' AS base_mt")
        )

    DerivedTables(filled, Derivations(factors=count_returns)).refresh_factors("2024-07")
    assert collect_sorted_rows(filled["filter_factors"].read("count")) == [(len(DAYS),)]


def test_series_hook_receives_declared_lookback(spark, store):
    quarter_ends = [
        day(f"{month}-28") for month in month_range("2019-12", "2024-03")[::3]
    ]
    for name in ("quarterly", "quarterly_prv", "annual"):
        store[name].overwrite(
            panel(spark, quarter_ends[:: 4 if name == "annual" else 1])
        )
    running_count_expr = "count(*) OVER (PARTITION BY sym_cd ORDER BY base_dt) AS n"

    @looks_back(confirmed=33)
    def derive_quarterly(confirmed, _):
        return confirmed.selectExpr(
            "sym_cd", "date_format(base_dt, 'yyyyMM') AS quarter", running_count_expr
        )

    @looks_back(annual=36)
    def derive_annual(reports, *_):
        return reports.selectExpr(
            "sym_cd", "string(year(base_dt)) AS year", running_count_expr
        )

    assert corrupt_partitions(store["quarterly"], before="2021") and corrupt_partitions(
        store["annual"], before="2020"
    )
    derived = DerivedTables(store, Derivations(derive_quarterly, derive_annual))
    for name in ("quarterly_prep", "annual_prep"):
        derived.refresh_series(name, get_due_periods("2024-05", MarketRules()))
    quarters = store["quarterly_prep"].read(["quarter", "n"])
    assert collect_sorted_rows(quarters) == [("202312", 12), ("202403", 13)]
    assert collect_sorted_rows(store["annual_prep"].read(["year", "n"])) == [
        ("2023", 4)
    ]


def test_hook_decorators_compose_and_invalid_lookbacks_are_rejected():
    hook = per_symbol(looks_back(confirmed=3)(max))
    assert (hook(1, 2), hook.months, hook.is_per_symbol) == (2, {"confirmed": 3}, True)
    with pytest.raises(ValueError, match="not .'returns'."):
        Derivations(quarterly=looks_back(returns=3)(max))
    with pytest.raises(ValueError, match="whole number"):
        looks_back(daily=-1)
