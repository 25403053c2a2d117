"""Approximate quantiles and distinct counts from fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.functions.dates import last_month_key


def estimate_size_breakpoints(
    snapshots: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate each month's nine market-cap deciles, with a rank error of about ``1 / accuracy``."""
    quantiles = ", ".join(f"0.{decile}D" for decile in range(1, 10))
    return (
        snapshots.filter("sym_obj")
        .groupBy("base_mt")
        .agg(
            expr("count(*) AS n_symbols"),
            expr(
                f"percentile_approx(mkt_cap, array({quantiles}), {accuracy}) AS breakpoints"
            ),
        )
        .selectExpr(
            "base_mt", "n_symbols", "posexplode(breakpoints) AS (place, breakpoint)"
        )
        .selectExpr("base_mt", "place + 1 AS decile", "n_symbols", "breakpoint")
    )


def estimate_return_percentiles(
    returns: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate daily 1st, 50th and 99th percentiles, with a rank error of about ``1 / accuracy``."""
    return (
        returns.filter("ret IS NOT NULL")
        .groupBy("base_dt")
        .agg(
            expr("count(*) AS n_returns"),
            expr(f"percentile_approx(ret, array(0.01D, 0.5D, 0.99D), {accuracy}) AS p"),
        )
        .selectExpr("base_dt", "n_returns", "p[0] AS p01", "p[1] AS p50", "p[2] AS p99")
    )


def estimate_symbol_coverage(
    deliveries: DataFrame, log2_buckets: int = 15
) -> DataFrame:
    """Count rows and approximate distinct symbols per table by month, quarter, year and overall.

    HyperLogLog sketches are built once per ``table_name`` and month, then merged for longer
    periods. The default sketch size has a standard error of 0.6 percent.
    """
    periods = ", ".join(
        f"'{unit}', {last_month_key('month_dt', n_months)}"
        for unit, n_months in (("M", 1), ("Q", 3), ("Y", 12))
    )
    return (
        deliveries.groupBy("table_name", expr("trunc(base_dt, 'month') AS month_dt"))
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"hll_sketch_agg(sym_cd, {log2_buckets}) AS seen"),
        )
        .selectExpr("*", f"stack(4, {periods}, 'ALL', 'ALL') AS (unit, period_mt)")
        .groupBy("table_name", "unit", "period_mt")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(seen)) AS approx_symbols"),
        )
    )
