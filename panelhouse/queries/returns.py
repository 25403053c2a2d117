"""Queries on daily returns: compounding, risk measures and correlation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelhouse.analytics import returns
from panelhouse.analytics.events import build_earnings_events, compute_event_returns
from panelhouse.analytics.indices import build_sector_indices
from panelhouse.analytics.sketches import estimate_return_percentiles
from panelhouse.models.clusters import cluster_series
from panelhouse.models.peers import find_nearest_peers
from panelhouse.models.risk_factors import compute_principal_components
from panelhouse.models.series import build_normalized_series
from panelhouse.operators.splits import adjust_for_splits
from panelhouse.periods import year_span
from panelhouse.queries.workspace import load_study_market
from panelhouse.sources.feeds import DAILY, PROVISIONAL, QUARTERLY, RETURNS

MODEL_YEAR = 2023


def monthly_excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's monthly return with the market return over the same days."""
    market = load_study_market(spark, data_dir)
    index_returns = market.index_returns([market.rules.market_index])
    return returns.compute_excess_returns(market.clean(RETURNS), index_returns)


def universe_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the universe's monthly equal- and cap-weighted returns with the large-cap index."""
    market = load_study_market(spark, data_dir)
    snapshots = market.snapshots()
    index_returns = market.index_returns([market.rules.large_cap_index])
    return returns.compute_universe_returns(
        snapshots, market.clean(RETURNS), index_returns
    )


def sector_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily free-float index for each sector, chain-linked across snapshots."""
    market = load_study_market(spark, data_dir)
    snapshots = market.month_end(columns=["float_pct"])
    return build_sector_indices(snapshots, market.clean(RETURNS), market.calendar)


def rolling_liquidity_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volatility and mean traded value over a rolling 60-trading-day window."""
    market = load_study_market(spark, data_dir)
    traded_value = market.clean(DAILY, ["trd_amt"])
    n_landed_rows = sum(
        market.landing.read(feed.source).count() for feed in (RETURNS, DAILY)
    )
    return returns.compute_rolling_metrics(
        market.clean(RETURNS), traded_value, market.calendar, n_rows=n_landed_rows
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each investable stock's market model on the 250 trading days up to each snapshot."""
    market = load_study_market(spark, data_dir)
    snapshots = market.snapshots()
    index_returns = market.index_returns([market.rules.market_index])
    return returns.fit_market_models(
        snapshots, market.clean(RETURNS), index_returns, market.calendar
    )


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily prices and volumes for stock splits."""
    daily = load_study_market(spark, data_dir).clean(
        DAILY, ["close_px", "volume", "shares_out"]
    )
    return adjust_for_splits(daily)


def earnings_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's excess return before, at and after a quarter's first announcement."""
    market = load_study_market(spark, data_dir)
    events = build_earnings_events(
        market.dated(QUARTERLY), market.dated(PROVISIONAL), market.calendar
    )
    index_returns = market.index_returns([market.rules.market_index])
    return compute_event_returns(
        events, market.clean(RETURNS), index_returns, market.calendar
    )


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of stock returns for each trading day."""
    return estimate_return_percentiles(
        load_study_market(spark, data_dir).clean(RETURNS)
    )


def approx_return_peers(
    spark: SparkSession, data_dir: str, year: int = MODEL_YEAR
) -> DataFrame:
    """Find each stock's five most correlated peers over a year."""
    series, _ = _load_year_series(spark, data_dir, year)
    return find_nearest_peers(series)


def return_clusters(
    spark: SparkSession, data_dir: str, year: int = MODEL_YEAR
) -> DataFrame:
    """Group stocks into twelve clusters by their daily returns over a year."""
    series, _ = _load_year_series(spark, data_dir, year)
    return cluster_series(series)


def statistical_risk_factors(
    spark: SparkSession, data_dir: str, year: int = MODEL_YEAR
) -> DataFrame:
    """Compute the top three principal components of a year of daily stock returns."""
    return compute_principal_components(*_load_year_series(spark, data_dir, year))


def _load_year_series(
    spark: SparkSession, data_dir: str, year: int
) -> tuple[DataFrame, list[date]]:
    market = load_study_market(spark, data_dir)
    span = year_span(year)
    days = market.calendar.entries("D", span)
    return build_normalized_series(market.clean(RETURNS, span=span), days), days
