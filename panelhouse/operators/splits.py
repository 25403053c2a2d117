"""Detect and adjust for stock splits. Vendor prices are unadjusted; vendor returns are adjusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, product

from panelhouse.functions.sql import literal
from panelhouse.sources.feeds import PANEL_KEY


def with_split_ratio(daily: DataFrame, min_ratio: float = 1.5) -> DataFrame:
    """Add ``split_ratio``: new shares per old share on the day of a split, otherwise 1.

    A split or reverse split is detected when shares outstanding change by a factor of at least
    ``min_ratio`` since the last valid row and the price moves roughly inversely. Issuing new
    shares for cash changes the market cap instead, so it is not treated as a split.
    """
    quote = "IF(close_px > 0 AND shares_out > 0, struct(close_px, shares_out), NULL)"
    previous_quote = (
        f"lag({quote}) IGNORE NULLS OVER (PARTITION BY sym_cd ORDER BY base_dt)"
    )
    is_split = f"""greatest(_shares, 1 / _shares) >= {literal(float(min_ratio))}
                   AND abs(ln(_shares * _price)) < abs(ln(_shares)) / 2"""
    return (
        daily.selectExpr("*", f"{quote} AS _now", f"{previous_quote} AS _before")
        .selectExpr(
            "*",
            "_now.shares_out / _before.shares_out AS _shares",
            "_now.close_px / _before.close_px AS _price",
        )
        .selectExpr(*daily.columns, f"IF({is_split}, _shares, 1D) AS split_ratio")
    )


def adjust_for_splits(daily: DataFrame) -> DataFrame:
    """Back-adjust daily prices and volumes for splits so that they are comparable over time."""
    later_days_window = (
        Window.partitionBy("sym_cd")
        .orderBy(desc("base_dt"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_split_ratio(daily)
        .withColumn("later_splits", product("split_ratio").over(later_days_window))
        .selectExpr(
            *PANEL_KEY,
            "split_ratio",
            "close_px / coalesce(later_splits, 1) AS adjusted_close",
            "volume * coalesce(later_splits, 1) AS adjusted_volume",
        )
    )
