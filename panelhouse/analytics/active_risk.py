"""Tracking error of a portfolio against its universe, and each symbol's contribution to it.

The covariance matrix is never built. A symbol's contribution needs only its covariance with the
active return series, so the cost is linear rather than quadratic in the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.functions.dates import month_no
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.runtime import materialize

_JOIN_KEYS = ["base_mt", "sym_cd"]


def compute_active_weights(holdings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each eligible symbol's weight minus its market-cap weight, for months with holdings."""
    universe = snapshots.filter("sym_obj AND mkt_cap > 0").selectExpr(
        *_JOIN_KEYS, "base_dt", "mkt_cap"
    )
    universe = universe.join(
        holdings.selectExpr(*_JOIN_KEYS, "weight"), _JOIN_KEYS, "left"
    )
    # One row per month, so small enough to broadcast.
    monthly_totals = universe.groupBy("base_mt").agg(
        expr("sum(double(mkt_cap)) AS total_cap"), expr("count(weight) AS n_held")
    )
    return universe.join(
        broadcast(monthly_totals.filter("n_held > 0")), "base_mt"
    ).selectExpr(
        *_JOIN_KEYS,
        "base_dt AS snapshot_dt",
        "coalesce(weight, 0) - mkt_cap / total_cap AS active_weight",
    )


def compute_active_risk(
    weights: DataFrame,
    returns: DataFrame,
    calendar: TradingCalendar,
    n_days: int = 250,
    min_days: int = 20,
) -> DataFrame:
    """Add ``n_days``, daily ``tracking_error`` and per-symbol ``contribution`` to active weights.

    ``weights`` comes from ``compute_active_weights``. The lookback window is the ``n_days`` trading
    days up to the snapshot. Only days on which at least one symbol has a return are counted, and
    missing returns on those days are treated as 0. A month's contributions sum to its tracking
    error. Both are null if there are fewer than ``min_days`` such days or no active risk.
    """
    weights = calendar.look_up(weights, "snapshot_dt", last_no="trading_no")
    first_day_expr = f"greatest(last_no - {n_days - 1}, 1)"
    weights = materialize(
        calendar.look_up_entry(weights, "'D'", first_day_expr, "first_dt")
    )
    # Join returns to their lookback windows on symbol and month, so they are shuffled only once.
    months_expr = f"explode(sequence({month_no('first_dt')}, {month_no('snapshot_dt')})) AS month_no"
    valid_returns = returns.filter("ret IS NOT NULL").selectExpr(
        "*", f"{month_no('base_dt')} AS month_no"
    )
    weighted_returns = (
        weights.selectExpr("*", months_expr)
        .join(materialize(valid_returns), ["sym_cd", "month_no"])
        .filter("base_dt BETWEEN first_dt AND snapshot_dt")
        .selectExpr(*_JOIN_KEYS, "base_dt", "active_weight * ret AS earned")
    )
    # At most ``n_days`` rows per month, regardless of the number of symbols.
    active_returns = materialize(
        weighted_returns.groupBy("base_mt", "base_dt")
        .agg(expr("sum(earned) AS active_ret"))
        .selectExpr(
            "*", "active_ret - avg(active_ret) OVER (PARTITION BY base_mt) AS deviation"
        )
    )
    monthly_risk = active_returns.groupBy("base_mt").agg(
        expr("int(count(*)) AS n_days"), expr("stddev_samp(active_ret) AS spread")
    )
    comoments = (
        weighted_returns.join(broadcast(active_returns), ["base_mt", "base_dt"])
        .groupBy(_JOIN_KEYS)
        .agg(expr("sum(earned * deviation) AS comovement"))
    )
    tracking_error = (
        f"IF(n_days >= {max(min_days, 2)} AND round(spread, 10) > 0, spread, NULL)"
    )
    return (
        weights.join(comoments, _JOIN_KEYS, "left")
        .join(broadcast(monthly_risk), "base_mt", "left")
        .selectExpr(
            *_JOIN_KEYS,
            "active_weight",
            "coalesce(n_days, 0) AS n_days",
            f"{tracking_error} AS tracking_error",
            f"coalesce(comovement, 0) / ((n_days - 1) * {tracking_error}) AS contribution",
        )
    )
