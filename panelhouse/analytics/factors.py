"""The monthly factor table: size, value, last month's return and liquidity of each symbol."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.analytics.returns import monthly_returns
from panelhouse.hooks import looks_back
from panelhouse.operators.fundamentals import join_fundamentals_as_of
from panelhouse.periods import previous_month_span

FACTORS = ("log_cap", "earnings_yield", "book_to_price", "ret_1m")

_MONTH_EXPR = "trunc(base_dt, 'month') AS month_dt"


@dataclass(frozen=True)
class FactorInputs:
    """Input tables available to a factor derivation.

    ``confirmed`` and ``provisional`` include ``recv_ts`` and ``delivery_id``, and may contain
    multiple deliveries per quarter. ``returns`` may include indices.
    """

    snapshots: DataFrame
    daily: DataFrame
    returns: DataFrame
    confirmed: DataFrame
    provisional: DataFrame


def factor_values(
    snapshots: DataFrame,
    monthly: DataFrame,
    confirmed: DataFrame,
    provisional: DataFrame,
) -> DataFrame:
    """Compute the four factors for each eligible snapshot row using point-in-time data."""
    universe = snapshots.filter("sym_obj").selectExpr(
        "sym_cd", "base_dt", "base_mt", "sec_krx", "mkt_cap"
    )
    return (
        join_fundamentals_as_of(universe, confirmed, provisional)
        .selectExpr("*", _MONTH_EXPR)
        .join(monthly, ["sym_cd", "month_dt"], "left")
        .selectExpr(
            "base_mt",
            "sym_cd",
            "sec_krx",
            "mkt_cap",
            "ln(mkt_cap) AS log_cap",
            "try_divide(net_income, mkt_cap) AS earnings_yield",
            "try_divide(equity, mkt_cap) AS book_to_price",
            "ret AS ret_1m",
            "month_dt",
        )
    )


@looks_back(snapshots=1, daily=1, returns=1)
def screening_factors(inputs: FactorInputs, month: str | None = None) -> DataFrame:
    """Compute the factors and mean traded value for one application month, or for all months.

    When ``month`` is given, only the preceding month is read from the daily tables.
    """
    date_filter = previous_month_span(month).covers() if month else "true"
    liquidity = (
        inputs.daily.filter(date_filter)
        .groupBy("sym_cd", expr(_MONTH_EXPR))
        .agg(expr("avg(trd_amt) AS avg_trd_amt"))
    )
    monthly = monthly_returns(inputs.returns.filter(date_filter))
    factors = factor_values(
        inputs.snapshots.filter(date_filter),
        monthly,
        inputs.confirmed,
        inputs.provisional,
    )
    return factors.join(liquidity, ["sym_cd", "month_dt"], "left").selectExpr(
        "base_mt", "sym_cd", "sec_krx", "mkt_cap", *FACTORS, "avg_trd_amt"
    )


def unpivot_factors(factors: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot to one row per ``base_mt``, ``sym_cd`` and ``factor``, dropping null values."""
    return factors.unpivot(
        ["base_mt", "sym_cd", *extra_cols], list(FACTORS), "factor", "value"
    ).filter("value IS NOT NULL")
