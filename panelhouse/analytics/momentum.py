"""A factor derivation with a one-year lookback: momentum, volatility and recent highs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, product

from panelhouse.analytics.factors import FactorInputs
from panelhouse.analytics.returns import monthly_returns
from panelhouse.functions.dates import month_key
from panelhouse.functions.sql import literal
from panelhouse.hooks import looks_back
from panelhouse.periods import month_text

_RETURN_MONTHS = 12
_PRICE_MONTHS = 3
_JOIN_KEYS = ["base_mt", "sym_cd"]


@looks_back(
    snapshots=1, returns=_RETURN_MONTHS, daily=_PRICE_MONTHS, confirmed=0, provisional=0
)
def momentum_factors(inputs: FactorInputs, month: str | None = None) -> DataFrame:
    """Compute momentum and risk factors per eligible symbol, for one application month or all.

    ``n_months`` counts how many of the previous twelve months have returns. ``momentum`` compounds
    those returns, excluding the most recent month because of short-term reversal. ``volatility``
    is the sample standard deviation of all of them. ``near_high`` is the latest closing price
    divided by the highest close of the last three months.
    """
    month_filter = f"base_mt = {literal(month_text(month))}" if month else "true"

    def explode_to_application_months(monthly: DataFrame, n_months: int) -> DataFrame:
        lagged = monthly.selectExpr("*", f"explode(sequence(1, {n_months})) AS age")
        return lagged.selectExpr(
            "*", f"{month_key('add_months(month_dt, age)')} AS base_mt"
        )

    return_factors = (
        explode_to_application_months(monthly_returns(inputs.returns), _RETURN_MONTHS)
        .groupBy(_JOIN_KEYS)
        .agg(
            expr("int(count(*)) AS n_months"),
            (product(expr("IF(age > 1, 1 + ret, NULL)")) - 1).alias("momentum"),
            expr("stddev_samp(ret) AS volatility"),
        )
    )
    prices = (
        inputs.daily.filter("close_px > 0")
        .groupBy("sym_cd", expr("trunc(base_dt, 'month') AS month_dt"))
        .agg(
            expr("max_by(close_px, base_dt) AS last_px"),
            expr("max(close_px) AS high_px"),
        )
    )
    highs = (
        explode_to_application_months(prices, _PRICE_MONTHS)
        .groupBy(_JOIN_KEYS)
        .agg(expr("min_by(last_px, age) / max(high_px) AS near_high"))
    )
    universe = inputs.snapshots.filter(f"sym_obj AND {month_filter}").select(_JOIN_KEYS)
    return (
        universe.join(return_factors, _JOIN_KEYS, "left")
        .join(highs, _JOIN_KEYS, "left")
        .fillna({"n_months": 0})
    )
