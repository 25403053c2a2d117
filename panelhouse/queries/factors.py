"""Queries on the factor table: statistics, the model portfolio and two screening models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelhouse.analytics import cross_section
from panelhouse.analytics.active_risk import compute_active_risk, compute_active_weights
from panelhouse.analytics.factors import factor_values, screening_factors
from panelhouse.analytics.portfolio import (
    run_backtest,
    compute_sector_attribution,
    select_holdings,
)
from panelhouse.analytics.returns import monthly_returns
from panelhouse.plans import research
from panelhouse.plans.derived import DerivedTables
from panelhouse.queries.workspace import load_study_market, create_workspace
from panelhouse.runtime import materialize
from panelhouse.sources.feeds import PROVISIONAL, QUARTERLY, RETURNS


def filter_factors_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the screening factor table: bulk load earlier months, then append the latest."""
    market, store = create_workspace(spark, data_dir)
    factors = materialize(
        screening_factors(research.build_factor_inputs(market, market.snapshots()))
    )
    (latest_month,) = factors.selectExpr("max(base_mt)").first()
    store["filter_factors"].overwrite(factors.filter(factors.base_mt < latest_month))
    if latest_month:
        DerivedTables(store).store_factors(factors, latest_month)
    return store["filter_factors"].read()


def sector_neutral_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise and rank each factor within its month and sector."""
    factors, _ = _load_factors_and_returns(spark, data_dir)
    return cross_section.compute_sector_scores(factors)


def factor_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust monthly bounds per factor by iteratively dropping three-sigma outliers."""
    factors, _ = _load_factors_and_returns(spark, data_dir)
    return cross_section.compute_trimmed_bounds(factors)


def factor_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return of each factor quintile in each application month."""
    return cross_section.compute_quantile_returns(
        *_load_factors_and_returns(spark, data_dir)
    )


def factor_premia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly premia for the four factors by cross-sectional regression."""
    return cross_section.fit_factor_regressions(
        *_load_factors_and_returns(spark, data_dir)
    )


def model_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the model portfolio's holdings, scores and weights per application month."""
    market, store = create_workspace(spark, data_dir)
    factors = screening_factors(
        research.build_factor_inputs(market, market.snapshots())
    )
    return research.build_portfolio(store, factors)


def model_portfolio_back_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model portfolio: monthly turnover and net returns versus the large-cap index."""
    market = load_study_market(spark, data_dir)
    inputs = research.build_factor_inputs(market, market.snapshots())
    index_returns = market.index_returns([market.rules.large_cap_index])
    holdings = select_holdings(screening_factors(inputs))
    return run_backtest(holdings, monthly_returns(inputs.returns), index_returns)


def portfolio_sector_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the model portfolio's monthly active return to sector allocation and selection."""
    market = load_study_market(spark, data_dir)
    inputs = research.build_factor_inputs(market, materialize(market.snapshots()))
    holdings = select_holdings(screening_factors(inputs))
    return compute_sector_attribution(
        holdings, inputs.snapshots, monthly_returns(inputs.returns)
    )


def portfolio_active_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio tracking error against the universe, with each symbol's contribution."""
    market = load_study_market(spark, data_dir)
    inputs = research.build_factor_inputs(market, materialize(market.snapshots()))
    weights = compute_active_weights(
        select_holdings(screening_factors(inputs)), inputs.snapshots
    )
    return compute_active_risk(weights, inputs.returns, market.calendar)


def confirmed_profit_forecast(
    spark: SparkSession, data_dir: str, train_until: date = date(2022, 12, 31)
) -> DataFrame:
    """Predict confirmed operating profit for holdout quarters from their first announcements."""
    return research.forecast_confirmed_profit(
        *create_workspace(spark, data_dir), train_until
    )


def delisting_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each investable symbol's delisting risk for months after the training period."""
    market, store = create_workspace(spark, data_dir)
    return research.score_delisting_risk(
        market,
        store,
        training_months=("2023-01", "2023-08"),
        scored_months=("2023-11", "2024-03"),
    )


def _load_factors_and_returns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    market = load_study_market(spark, data_dir)
    snapshots = market.snapshots()
    monthly = monthly_returns(market.clean(RETURNS))
    reports = market.dated(QUARTERLY), market.dated(PROVISIONAL)
    return factor_values(snapshots, monthly, *reports), monthly
