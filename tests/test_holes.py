"""Tests that a backfill finds the missing keys first and deduplicates only their deliveries."""

from __future__ import annotations

from panelhouse import MarketData
from panelhouse.operators.holes import find_missing_keys
from panelhouse.operators.symbol_sets import SymbolSet
from panelhouse.plans.panels import PanelUpdater
from panelhouse.sources.feeds import DAILY
from tests.building import day, make_delivery, make_df, write_landing
from tests.comparing import collect_sorted_rows
from tests.watching import frames_computed, get_physical_plan


def test_finds_distinct_missing_keys_at_month_boundaries(spark):
    month_start, mid_month, month_end, next_year = map(
        day, ["2024-01-01", "2024-01-15", "2024-01-31", "2025-01-31"]
    )
    ddl = "sym_cd string, base_dt date"
    source_df = make_df(
        spark,
        ddl,
        [("A", month_start), ("A", mid_month), ("A", month_end), ("B", mid_month)] * 2,
    )
    stored_df = make_df(
        spark,
        ddl,
        [("A", mid_month), ("A", next_year), ("A", None), (None, month_start)] * 2,
    )
    assert collect_sorted_rows(find_missing_keys(source_df, stored_df)) == [
        ("A", month_start, mid_month, next_year),
        ("A", month_end, mid_month, next_year),
        ("B", mid_month, None, None),
    ]


def test_backfill_excludes_stored_keys_before_deduplicating_deliveries(
    spark, store, tmp_path
):
    days = ["2024-01-30", "2024-01-31", "2024-02-01"]
    rows = [
        make_delivery("A000010", d, f"{d}T1{n}:00", close_px=n)
        for d in days
        for n in (2, 1)
    ]
    market = MarketData(spark, write_landing(tmp_path / "inbox", vendor_daily=rows))
    store["daily"].overwrite(market.clean(DAILY).filter("day(base_dt) != 31"))
    symbols = SymbolSet.of("000010")
    with frames_computed(spark) as computed_dfs:
        backfilled_df = PanelUpdater(market, store, None).fill_history(
            DAILY, symbols, symbols
        )
    assert collect_sorted_rows(backfilled_df, "base_dt", "close_px") == [
        (day("2024-01-31"), 2)
    ]
    (plan,) = [
        get_physical_plan(df, "simple")
        for df in computed_dfs
        if "close_px" in df.columns
    ]
    plan_after_dedup, plan_before_dedup = plan.split("partial_max_by")
    assert "Join" not in plan_after_dedup and "BroadcastHashJoin" in plan_before_dedup
