"""Daily free-float sector indices, reconstituted at every snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, product

from panelhouse.functions.dates import month_key
from panelhouse.operators.trading_calendar import TradingCalendar


def build_sector_indices(
    snapshots: DataFrame,
    returns: DataFrame,
    calendar: TradingCalendar,
    base_level: float = 1000.0,
) -> DataFrame:
    """Compute ``n_symbols``, ``ret`` and ``index_level`` per sector for days with constituents.

    A month's constituents are the eligible snapshot rows with a positive market cap. Each starts at
    its free-float market cap, or its full cap if ``float_pct`` is missing or invalid, and then
    drifts with its cleaned returns. Missing returns count as 0 and losses are capped at 100%.
    Index levels are chain-linked across months, including months in which the sector is empty.
    """
    free_float = "IF(float_pct > 0 AND float_pct <= 100, float_pct, 100)"
    constituents = snapshots.filter("sym_obj AND mkt_cap > 0").selectExpr(
        "base_mt",
        "sym_cd",
        "coalesce(sec_krx, '') AS sec_krx",
        f"mkt_cap * {free_float} / 100 AS start_value",
    )
    trading_days = calendar.table().filter("is_trading")
    trading_days = trading_days.selectExpr(
        f"{month_key('cal_dt')} AS base_mt", "cal_dt AS base_dt"
    )
    # Window partitions stay small: one symbol-month here, and one sector's daily rows below.
    month_window = Window.partitionBy("base_mt", "sym_cd").orderBy("base_dt")
    prior_growth = product("growth").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sector_growth = (
        constituents.join(broadcast(trading_days), "base_mt")
        .join(returns, ["sym_cd", "base_dt"], "left")
        .withColumn("growth", expr("1 + greatest(coalesce(ret, 0), -1)"))
        .withColumn("value", col("start_value") * coalesce(prior_growth, lit(1.0)))
        .groupBy("sec_krx", "base_dt")
        .agg(
            expr("count(*) AS n_symbols"),
            expr("coalesce(try_divide(sum(value * growth), sum(value)), 1) AS growth"),
        )
    )
    level = base_level * product("growth").over(
        Window.partitionBy("sec_krx").orderBy("base_dt")
    )
    return sector_growth.select(
        "sec_krx",
        "base_dt",
        "n_symbols",
        expr("round(growth - 1, 10) AS ret"),
        level.alias("index_level"),
    )
