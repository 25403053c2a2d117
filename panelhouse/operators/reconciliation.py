"""Reconciliation checks between data sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.functions.dates import year_key
from panelhouse.functions.sql import literal
from panelhouse.operators.splits import with_split_ratio
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.runtime import materialize
from panelhouse.sources.feeds import PANEL_KEY

# Measures that are additive over a year, unlike balance sheet measures.
FLOW_MEASURES = ["revenue", "op_profit", "net_income"]


def reconcile_market_caps(snapshots: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare exchange market caps with the vendor's price times shares on snapshot dates.

    ``status`` is 'match' for caps within 1%, and also flags symbols missing from either source.
    """
    exchange_caps = materialize(snapshots.selectExpr(*PANEL_KEY, "mkt_cap"))
    # Small enough to broadcast: one row per month.
    snapshot_dates = exchange_caps.selectExpr("base_dt").distinct()
    vendor_caps = daily.join(
        broadcast(snapshot_dates), "base_dt", "left_semi"
    ).selectExpr(
        *PANEL_KEY,
        "CAST(CAST(close_px AS DECIMAL(19, 0)) * shares_out AS DECIMAL(38, 0)) AS vendor_cap",
    )
    return exchange_caps.join(vendor_caps, PANEL_KEY, "full").selectExpr(
        "base_dt",
        "sym_cd",
        "mkt_cap",
        "vendor_cap",
        """CASE WHEN mkt_cap IS NULL THEN 'not_listed'
                WHEN vendor_cap IS NULL THEN 'no_vendor_cap'
                WHEN abs(vendor_cap - mkt_cap) <= mkt_cap div 100 THEN 'match'
                ELSE 'differs' END AS status""",
    )


def reconcile_years(annual: DataFrame, quarterly: DataFrame) -> DataFrame:
    """Compare each annual flow measure with the sum of its four confirmed quarters."""
    year_expr = f"{year_key('base_dt')} AS year"
    quarter_sums = quarterly.groupBy("sym_cd", expr(year_expr)).agg(
        *(expr(f"int(count({name})) AS n_{name}") for name in FLOW_MEASURES),
        *(
            expr(f"IF(count({name}) = 4, try_sum({name}), NULL) AS sum_{name}")
            for name in FLOW_MEASURES
        ),
    )
    stack_args = ", ".join(
        f"'{name}', {name}, coalesce(n_{name}, 0), sum_{name}" for name in FLOW_MEASURES
    )
    return (
        annual.selectExpr("sym_cd", year_expr, *FLOW_MEASURES)
        .join(quarter_sums, ["sym_cd", "year"], "left")
        .selectExpr(
            "sym_cd",
            "year",
            f"stack({len(FLOW_MEASURES)}, {stack_args}) AS (measure, annual_value, n_quarters, quarter_sum)",
        )
        .selectExpr("*", "try_subtract(annual_value, quarter_sum) AS difference")
    )


def reconcile_returns(
    daily: DataFrame,
    returns: DataFrame,
    calendar: TradingCalendar,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find days where the vendor's return differs from the split-adjusted close-to-close return.

    ``finding`` is 'write_off' for a delisted stock's total loss, which prices do not reflect.
    Otherwise it is 'differs', usually because an intraday price was never replaced by the close.
    """
    over = "OVER (PARTITION BY sym_cd ORDER BY base_dt)"
    price_return = f"try_divide(close_px * split_ratio, lag(close_px) {over}) - 1"
    return (
        calendar.look_up(with_split_ratio(daily), "base_dt", day_before="prev_trading")
        .selectExpr(
            *PANEL_KEY,
            f"IF(lag(base_dt) {over} = day_before, {price_return}, NULL) AS price_ret",
        )
        .join(returns, PANEL_KEY)
        .filter(f"abs(ret - price_ret) > {literal(float(tolerance))}")
        .selectExpr(
            *PANEL_KEY,
            "ret",
            "price_ret",
            "IF(ret = -1, 'write_off', 'differs') AS finding",
        )
    )
