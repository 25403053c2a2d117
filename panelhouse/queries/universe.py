"""Queries on the investable universe and its composition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelhouse.analytics.portfolio import compute_capped_weights
from panelhouse.analytics.sketches import estimate_size_breakpoints
from panelhouse.operators import universe
from panelhouse.periods import DateRange
from panelhouse.queries.workspace import STUDY_MONTHS, load_study_market


def universe_symbols(
    spark: SparkSession, data_dir: str, months: DateRange = STUDY_MONTHS
) -> DataFrame:
    """Return the symbols investable in any of the application months, with their vendor codes."""
    return universe.compute_universe_spans(
        load_study_market(spark, data_dir).snapshots(months)
    )


def retained_and_new_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each month's investable symbols as retained or new."""
    return universe.classify_symbols(load_study_market(spark, data_dir).snapshots())


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol count and market cap excluded by each eligibility rule per month."""
    market = load_study_market(spark, data_dir)
    return universe.count_exclusions(market.snapshots(), market.rules)


def symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's name, market, sector and eligibility."""
    return universe.build_symbol_history(load_study_market(spark, data_dir).snapshots())


def index_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly additions and removals for the tracked indices and investable universe."""
    market = load_study_market(spark, data_dir)
    flags = [*market.rules.tracked_indices, "sym_obj"]
    return universe.compute_membership_turnover(market.snapshots(), flags)


def sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each month's investable market cap by market and sector, with subtotals."""
    return universe.rollup_market_cap(load_study_market(spark, data_dir).snapshots())


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the universe's monthly market-cap weights, capped at three times equal weight."""
    members = load_study_market(spark, data_dir).snapshots().filter("sym_obj")
    return compute_capped_weights(
        members.selectExpr("base_mt", "sym_cd", "mkt_cap")
    ).drop("mkt_cap")


def approx_size_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly market-cap deciles of the investable universe."""
    return estimate_size_breakpoints(load_study_market(spark, data_dir).snapshots())
