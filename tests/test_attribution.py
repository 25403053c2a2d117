from __future__ import annotations

import numpy as np
import pytest

from panelhouse.analytics.active_risk import compute_active_risk
from panelhouse.analytics.indices import build_sector_indices
from panelhouse.analytics.portfolio import compute_sector_attribution
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.periods import year_span
from panelhouse.queries import factors
from panelhouse.queries.statements import render_query, prepend_ctes
from tests.building import day, make_df
from tests.comparing import collect_sorted_rows, run_sql

RETURNS_DDL = "sym_cd string, base_dt date, ret double"


def test_active_return_is_split_into_allocation_and_selection(spark):
    # Symbol, sector, market cap and eligibility flag.
    members = [("a", "tech", 30, True), ("b", "tech", 10, True), ("c", None, 60, True)]
    members += [("d", "tech", 99, False), ("e", "oil", 0, True)]
    snapshots = make_df(
        spark,
        "base_mt string, sym_cd string, sec_krx string, mkt_cap long, sym_obj boolean",
        [(month, *member) for month in ("2024-01", "2024-02") for member in members],
    )
    holdings = make_df(
        spark, "base_mt string, sym_cd string, weight double", [("2024-01", "b", 1.0)]
    )
    return_rows = [("b", "2024-01", 0.4), ("c", "2024-01", -0.1)]
    monthly_returns = make_df(
        spark, "sym_cd string, ret_mt string, ret double", return_rows
    )
    assert collect_sorted_rows(
        compute_sector_attribution(holdings, snapshots, monthly_returns)
    ) == [
        pytest.approx(("2024-01", "", 0, 0.6, None, -0.1, 0.048, 0)),
        pytest.approx(("2024-01", "tech", 1, 0.4, 0.4, 0.1, 0.072, 0.3)),
    ]


def test_attribution_effects_sum_to_active_return(spark, small_landing):
    attribution = factors.portfolio_sector_attribution(spark, small_landing).toPandas()
    total_effect = (
        (attribution.allocation + attribution.selection)
        .groupby(attribution.base_mt)
        .sum()
    )
    portfolio_returns = factors.model_portfolio_back_test(
        spark, small_landing
    ).toPandas()
    universe_returns = run_sql(
        render_query("universe_portfolio_returns"), small_landing
    ).to_pandas()
    monthly_returns = portfolio_returns.merge(
        universe_returns, on="base_mt"
    ).sort_values("base_mt")
    assert list(total_effect.index) == list(monthly_returns.base_mt)
    np.testing.assert_allclose(
        total_effect, monthly_returns.gross_ret - monthly_returns.cap_ret, atol=1e-8
    )


def test_active_risk_matches_full_covariance_calculation(spark, small_landing):
    def query_cte(name: str):
        return run_sql(
            prepend_ctes(f"-- uses: {name}\nFROM {name}"), small_landing
        ).to_pandas()

    actual = factors.portfolio_active_risk(spark, small_landing).toPandas()
    holdings = (
        factors.model_portfolio(spark, small_landing)
        .toPandas()
        .set_index(["base_mt", "sym_cd"])
    )
    days = sorted(query_cte("trading_days").cal_dt)
    returns = query_cte("clean_returns").pivot(
        index="base_dt", columns="sym_cd", values="ret"
    )
    universes = (
        query_cte("snapshots").query("sym_obj and mkt_cap > 0").set_index("sym_cd")
    )
    assert set(actual.base_mt) == set(holdings.index.get_level_values(0))
    for month, rows in actual.groupby("base_mt"):
        members = universes[universes.base_mt == month].sort_index()
        active_weights = holdings.weight[month].sub(
            members.mkt_cap / members.mkt_cap.sum(), fill_value=0
        )
        window = days[: days.index(members.base_dt.iloc[0]) + 1][-250:]
        window_returns = (
            returns.reindex(index=window, columns=members.index)
            .dropna(how="all")
            .fillna(0)
        )
        variance_contributions = active_weights * (
            window_returns.cov() @ active_weights
        )
        tracking_error = (
            np.sqrt(variance_contributions.sum())
            if len(window_returns) >= 20
            else np.nan
        )
        rows = rows.sort_values("sym_cd")
        assert list(rows.sym_cd) == list(members.index) and set(rows.n_days) == {
            len(window_returns)
        }
        np.testing.assert_allclose(rows.active_weight, active_weights, atol=1e-12)
        np.testing.assert_allclose(rows.tracking_error, tracking_error)
        np.testing.assert_allclose(
            rows.contribution, variance_contributions / tracking_error, atol=1e-12
        )


def test_tracking_error_is_null_without_returns_or_active_risk(spark):
    calendar = TradingCalendar(spark, year_span(2024), [])
    ddl = "base_mt string, sym_cd string, snapshot_dt date, active_weight double"
    active_weights = [
        ("2024-02", "a", day("2024-01-31"), 0.5),
        ("2024-03", "b", day("2024-02-29"), 0.5),
    ]
    constant_returns = [("a", trading_day, 0.1) for trading_day in calendar.entries()]
    risk = compute_active_risk(
        make_df(spark, ddl, active_weights),
        make_df(spark, RETURNS_DDL, constant_returns),
        calendar,
    )
    assert [row[3:] for row in collect_sorted_rows(risk)] == [
        (23, None, None),
        (0, None, None),
    ]


def test_sector_index_weights_drift_and_levels_chain_across_empty_month(spark):
    ddl = (
        "base_mt string, sym_cd string, sec_krx string, mkt_cap long, float_pct double"
    )
    members = [("2024-01", "a", None, 200, 50.0), ("2024-01", "b", None, 100, 140.0)]
    snapshots = make_df(spark, ddl, [*members, ("2024-03", "a", None, 7, None)])
    return_rows = [
        ("a", "01-02", 1.0),
        ("b", "01-03", -2.0),
        ("a", "03-01", 0.5),
        ("a", "03-04", -1.0),
    ]
    returns = make_df(
        spark,
        RETURNS_DDL,
        [(code, day(f"2024-{d}"), ret) for code, d, ret in return_rows],
    )
    calendar = TradingCalendar(spark, year_span(2024), [day("2024-01-01")])
    levels = collect_sorted_rows(
        build_sector_indices(
            snapshots.selectExpr("*", "true sym_obj"), returns, calendar
        )
    )
    assert len(levels) == 22 + 21 and levels[-1] == ("", day("2024-03-29"), 1, 0, 0)
    expected_changes = [(2, 0.5, 1500), (2, -1 / 3, 1000), (1, 0.5, 1500), (1, -1, 0)]
    np.testing.assert_allclose([row[2:] for row in levels if row[3]], expected_changes)
