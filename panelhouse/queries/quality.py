"""Data quality queries that audit vendor feeds and reconcile them internally and to the exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelhouse.analytics.sketches import estimate_symbol_coverage
from panelhouse.operators import reconciliation
from panelhouse.operators.panels import find_gaps, union_with_table_name
from panelhouse.plans.vendor import store_revision_history, validate_deliveries
from panelhouse.queries.workspace import load_study_market, create_workspace
from panelhouse.sources.feeds import (
    ANNUAL,
    DAILY,
    PANEL_KEY,
    QUARTERLY,
    RETURNS,
    STOCK_FEEDS,
)


def vendor_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all landed vendor rows by feed, arrival month and validation status."""
    return validate_deliveries(*create_workspace(spark, data_dir))


def daily_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each daily row with its validity interval."""
    return store_revision_history(*create_workspace(spark, data_dir), DAILY)


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days missing from each symbol's prices and returns."""
    market = load_study_market(spark, data_dir)
    return union_with_table_name(
        {
            feed.source: find_gaps(market.clean(feed, columns=[]), market.calendar)
            for feed in (DAILY, RETURNS)
        }
    )


def approx_symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct symbol count per month, quarter, year and overall."""
    market = load_study_market(spark, data_dir)
    feeds = {
        feed.source: market.usable(feed).selectExpr(*PANEL_KEY) for feed in STOCK_FEEDS
    }
    return estimate_symbol_coverage(union_with_table_name(feeds))


def market_cap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile exchange month-end market caps with vendor price times shares outstanding."""
    market = load_study_market(spark, data_dir)
    snapshots = market.snapshots()
    daily = market.current(DAILY, ["close_px", "shares_out"])
    month_ends = daily.filter(market.calendar.contains("base_dt", "M"))
    return reconciliation.reconcile_market_caps(snapshots, month_ends)


def annual_quarter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile annual financials with the sum of their four confirmed quarters."""
    market = load_study_market(spark, data_dir)
    annual, quarterly = (
        market.clean(feed, reconciliation.FLOW_MEASURES) for feed in (ANNUAL, QUARTERLY)
    )
    return reconciliation.reconcile_years(annual, quarterly)


def price_return_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where the vendor's return differs from the split-adjusted price change."""
    market = load_study_market(spark, data_dir)
    prices = market.clean(DAILY, ["close_px", "shares_out"])
    return reconciliation.reconcile_returns(
        prices, market.clean(RETURNS), market.calendar
    )
