"""Compounded, rolling and market-relative metrics computed from daily returns.

Inputs are cleaned panels with at most one row per symbol and trading day. An index's row count
is bounded by the calendar regardless of the number of stocks, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, product

from panelhouse.functions.dates import month_key
from panelhouse.functions.sql import variance
from panelhouse.operators.skew import compute_task_count
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.runtime import materialize
from panelhouse.sources.feeds import PANEL_KEY

# Aggregate expressions for holdings with ``mkt_cap`` and ``held_ret`` columns.
EQUAL_WEIGHTED_RETURN = "avg(coalesce(held_ret, 0)) AS equal_ret"
CAP_WEIGHTED_RETURN = (
    "try_divide(sum(coalesce(held_ret, 0) * mkt_cap), sum(double(mkt_cap))) AS cap_ret"
)


def monthly_returns(returns: DataFrame) -> DataFrame:
    """Compound each symbol's daily returns by calendar month, skipping nulls.

    The month is identified by ``ret_mt`` and by its first day, ``month_dt``. The result is already
    partitioned for a join on ``sym_cd`` and ``month_dt``.
    """
    return _aggregate_by_month(
        returns, expr("max(base_dt) AS last_dt"), _compound_returns("ret")
    )


def compute_excess_returns(returns: DataFrame, index: DataFrame) -> DataFrame:
    """Compute monthly symbol, index and excess returns over exactly the same days."""
    joined = returns.join(_broadcast_index_returns(index), "base_dt", "left").fillna(
        {"index_ret": 0.0}
    )
    return _aggregate_by_month(
        joined, _compound_returns("ret"), _compound_returns("index_ret")
    ).selectExpr("* EXCEPT (month_dt)", "ret - index_ret AS excess_ret")


def with_holding_return(holdings: DataFrame, monthly: DataFrame) -> DataFrame:
    """Add ``held_ret``, the symbol's return in the application month, or null if it has none."""
    holding_returns = monthly.selectExpr(
        "sym_cd", "ret_mt AS base_mt", "ret AS held_ret"
    )
    return holdings.join(holding_returns, ["base_mt", "sym_cd"], "left")


def with_index_comparison(
    performance: DataFrame, index: DataFrame, return_col: str, growth_col: str
) -> DataFrame:
    """Add the index return and the cumulative growth factor of ``return_col`` to monthly rows."""
    benchmark = monthly_returns(index).selectExpr(
        "ret_mt AS base_mt", "ret AS index_ret"
    )
    # One row per month, so an unpartitioned window is small.
    cumulative_window = Window.orderBy("base_mt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    growth = product(expr(f"1 + coalesce({return_col}, 0)")).over(cumulative_window)
    return performance.join(broadcast(benchmark), "base_mt", "left").withColumn(
        growth_col, growth
    )


def compute_universe_returns(
    snapshots: DataFrame, returns: DataFrame, index: DataFrame
) -> DataFrame:
    """Compute monthly equal- and cap-weighted returns of the eligible symbols.

    Each symbol is held through its application month. Missing returns count as 0 rather than being
    dropped, so delistings cause no survivorship bias.
    """
    performance = (
        with_holding_return(snapshots.filter("sym_obj"), monthly_returns(returns))
        .groupBy("base_mt")
        .agg(
            expr("count(*) AS n_symbols"),
            expr(EQUAL_WEIGHTED_RETURN),
            expr(CAP_WEIGHTED_RETURN),
        )
    )
    return with_index_comparison(performance, index, "cap_ret", "cap_growth")


def compute_rolling_metrics(
    returns: DataFrame,
    daily: DataFrame,
    calendar: TradingCalendar,
    n_days: int = 60,
    min_returns: int = 20,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute trailing ``n_days`` volatility and mean traded value for each row of ``returns``.

    The window is measured in trading days, not rows, so missing days don't lengthen it.

    Spark recomputes a sliding frame for every row. To avoid that, the calendar is split into blocks
    of ``n_days`` and each day is paired with the same position in the previous block. A window then
    consists of the current block up to that day plus the lagged values of the block's remaining
    days. Both are running aggregates, and their moments combine without subtracting large sums.

    Rows are much larger in those steps than in the shuffle Spark uses to size tasks, so the task
    count is derived from ``n_rows``, the total row count of both inputs. Pass an upper bound to
    avoid counting them.
    """
    n_rows = returns.count() + daily.count() if n_rows is None else n_rows
    block_spec = f"PARTITION BY sym_cd, day_no div {n_days} ORDER BY day_no"
    frames = {
        "own": f"OVER ({block_spec} ROWS UNBOUNDED PRECEDING)",
        "old": f"OVER ({block_spec} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    }
    moments = [
        f"""struct(count({prefix}_ret) {over} AS n, avg({prefix}_ret) {over} AS mean,
                   coalesce(var_pop({prefix}_ret) {over}, 0) AS variance,
                   min({prefix}_ret) {over} AS low, max({prefix}_ret) {over} AS high,
                   count({prefix}_trd_amt) {over} AS n_traded,
                   coalesce(sum({prefix}_trd_amt) {over}, 0) AS traded) AS {prefix}"""
        for prefix, over in frames.items()
    ]
    n = "(own.n + old.n)"
    sum_of_squares = f"""own.n * own.variance + old.n * old.variance
                  + coalesce(pow(own.mean - old.mean, 2), 0) * try_divide(own.n * old.n, {n})"""
    return (
        _build_lagged_metrics(
            returns, daily, calendar, n_days, compute_task_count(returns, n_rows)
        )
        .selectExpr(*PANEL_KEY, *moments)
        .filter("base_dt IS NOT NULL")
        .selectExpr(
            *PANEL_KEY,
            f"int({n}) AS n_returns",
            f"""CASE WHEN {n} < {min_returns} THEN NULL
                     WHEN least(own.low, old.low) = greatest(own.high, old.high) THEN 0
                     ELSE sqrt(try_divide({sum_of_squares}, {n} - 1)) END AS volatility""",
            "try_divide(own.traded + old.traded, own.n_traded + old.n_traded) AS avg_trd_amt",
        )
    )


def fit_market_models(
    snapshots: DataFrame,
    returns: DataFrame,
    index: DataFrame,
    calendar: TradingCalendar,
    n_days: int = 250,
    min_days: int = 60,
) -> DataFrame:
    """Regress each eligible symbol's returns on index returns over the days up to each snapshot."""
    universe = materialize(
        snapshots.filter("sym_obj").selectExpr("base_mt", *PANEL_KEY)
    )
    snapshot_dates = universe.selectExpr("base_mt", "base_dt AS snapshot_dt").distinct()
    lookback_days = calendar.look_up(
        snapshot_dates, "snapshot_dt", end_no="trading_no"
    ).selectExpr(
        "base_mt", f"explode(sequence(end_no - {n_days - 1}, end_no)) AS day_no"
    )
    # ``n_days`` rows per month, so small enough to broadcast.
    index_returns = calendar.look_up_entry(
        lookback_days, "'D'", "day_no", "base_dt"
    ).join(_broadcast_index_returns(index), "base_dt")
    # Each day falls in about twelve lookback windows. Repartitioning by symbol first keeps that
    # join fan-out inside the task that aggregates it.
    moments = (
        returns.filter("ret IS NOT NULL")
        .repartition("sym_cd")
        .join(broadcast(index_returns), "base_dt")
        .groupBy("sym_cd", "base_mt")
        .agg(
            expr("int(count(*)) AS n_days"),
            expr("avg(ret) AS stock_mean"),
            expr("avg(index_ret) AS index_mean"),
            expr(f"{variance('ret')} AS stock_var"),
            expr(f"{variance('index_ret')} AS index_var"),
            expr(
                "IF(min(ret) = max(ret), 0D, covar_pop(ret, index_ret)) AS covariance"
            ),
        )
    )
    slope = f"IF(n_days >= {min_days}, try_divide(covariance, index_var), NULL)"
    fitted = moments.selectExpr("*", f"{slope} AS beta")
    return universe.join(fitted, ["base_mt", "sym_cd"], "left").selectExpr(
        "base_mt",
        "sym_cd",
        "coalesce(n_days, 0) AS n_days",
        "stock_mean - beta * index_mean AS alpha",
        "beta",
        "try_divide(beta * covariance, stock_var) AS r_squared",
    )


def _build_lagged_metrics(
    returns: DataFrame,
    daily: DataFrame,
    calendar: TradingCalendar,
    n_days: int,
    n_partitions: int,
) -> DataFrame:
    """Return current (``own_``) and ``n_days``-lagged (``old_``) metrics per symbol and trading day.

    ``base_dt`` is non-null only on days that have a row in ``returns``.
    """
    combined = returns.selectExpr(*PANEL_KEY, "ret", "base_dt AS asked_dt").unionByName(
        daily.selectExpr(*PANEL_KEY, "trd_amt"), allowMissingColumns=True
    )
    lag_filters = {"own": "shift = 0", "old": "shift > 0"}
    return (
        calendar.look_up(
            combined.repartition(n_partitions, "sym_cd"), "base_dt", day_no="trading_no"
        )
        .selectExpr("*", f"explode(array(0, {n_days})) AS shift")
        .groupBy("sym_cd", expr("day_no + shift AS day_no"))
        .agg(
            expr("max(asked_dt) FILTER (WHERE shift = 0) AS base_dt"),
            *(
                expr(
                    f"double(max({name}) FILTER (WHERE {condition})) AS {prefix}_{name}"
                )
                for prefix, condition in lag_filters.items()
                for name in ("ret", "trd_amt")
            ),
        )
    )


def _compound_returns(return_col: str) -> Column:
    return (product(expr(f"1 + {return_col}")) - 1).alias(return_col)


def _aggregate_by_month(returns: DataFrame, *agg_exprs: Column) -> DataFrame:
    return (
        returns.filter("ret IS NOT NULL")
        .groupBy("sym_cd", expr("trunc(base_dt, 'month') AS month_dt"))
        .agg(expr("int(count(*)) AS n_days"), *agg_exprs)
        .selectExpr("sym_cd", f"{month_key('month_dt')} AS ret_mt", "* EXCEPT (sym_cd)")
    )


def _broadcast_index_returns(index: DataFrame) -> DataFrame:
    return broadcast(
        index.filter("ret IS NOT NULL").selectExpr("base_dt", "ret AS index_ret")
    )
