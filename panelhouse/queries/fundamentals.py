"""Queries on company financials: derived series, incremental refreshes and point-in-time data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelhouse.operators.fundamentals import (
    join_first_announcements,
    join_fundamentals_as_of,
)
from panelhouse.operators.releases import get_due_periods
from panelhouse.plans.derived import Derivations, DerivedTables
from panelhouse.plans.market import MarketData
from panelhouse.queries.workspace import load_study_market, create_workspace
from panelhouse.sources.feeds import ANNUAL, PROVISIONAL, QUARTERLY


def quarterly_prep_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one quarterly series per symbol, with trailing four-quarter sums."""
    market, store = create_workspace(spark, data_dir)
    return DerivedTables(store).build_quarterly(*_load_quarterly_feeds(market))


def annual_prep_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store one annual series per symbol, with return on equity."""
    market, store = create_workspace(spark, data_dir)
    return DerivedTables(store).build_annual(*_load_financial_feeds(market))


def refresh_quarterly_prep(
    spark: SparkSession,
    data_dir: str,
    stored_on: date = date(2024, 4, 2),
    run_day: date = date(2024, 5, 2),
) -> DataFrame:
    """Build the quarterly series as of ``stored_on``; refresh recent quarters on ``run_day``."""
    market, store = create_workspace(spark, data_dir)
    derived = DerivedTables(store)
    due_periods = get_due_periods(f"{run_day:%Y-%m}", market.rules)
    derived.build_quarterly(*_load_quarterly_feeds(market, stored_on))
    derived.refresh_quarterly(*_load_quarterly_feeds(market, run_day), due_periods)
    return store["quarterly_prep"].read()


def refresh_annual_prep(
    spark: SparkSession,
    data_dir: str,
    stored_on: date = date(2024, 3, 2),
    run_day: date = date(2024, 4, 2),
) -> DataFrame:
    """Build the annual series as of ``stored_on``; refresh the prior year on ``run_day``."""
    market, store = create_workspace(spark, data_dir)
    derived = DerivedTables(store)
    due_periods = get_due_periods(f"{run_day:%Y-%m}", market.rules)
    derived.build_annual(*_load_financial_feeds(market, stored_on))
    derived.refresh_annual(*_load_financial_feeds(market, run_day), due_periods)
    return store["annual_prep"].read()


def derived_add_columns(
    spark: SparkSession,
    data_dir: str,
    stored_on: date = date(2024, 5, 2),
    derivations: Derivations | None = None,
) -> DataFrame:
    """Build the quarterly series as of ``stored_on``, then add the extra confirmed measures."""
    market, store = create_workspace(spark, data_dir)
    derived = DerivedTables(store, derivations)
    derived.build_quarterly(*_load_quarterly_feeds(market, stored_on))
    derived.widen_quarterly(
        market.clean(QUARTERLY, QUARTERLY.measures), market.clean(PROVISIONAL)
    )
    return store["quarterly_prep"].read()


def point_in_time_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quarterly figures as of each snapshot for every investable symbol."""
    market = load_study_market(spark, data_dir)
    members = (
        market.snapshots().filter("sym_obj").selectExpr("base_mt", "sym_cd", "base_dt")
    )
    fundamentals = join_fundamentals_as_of(
        members, market.dated(QUARTERLY), market.dated(PROVISIONAL)
    )
    return fundamentals.drop("base_dt")


def provisional_vs_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time and error of each quarter's first announcement versus confirmed data."""
    market = load_study_market(spark, data_dir)
    return join_first_announcements(market.dated(QUARTERLY), market.dated(PROVISIONAL))


def _load_quarterly_feeds(
    market: MarketData, as_of: date | None = None
) -> list[DataFrame]:
    return [market.clean(feed, as_of=as_of) for feed in (QUARTERLY, PROVISIONAL)]


def _load_financial_feeds(
    market: MarketData, as_of: date | None = None
) -> list[DataFrame]:
    return [market.clean(ANNUAL, as_of=as_of), *_load_quarterly_feeds(market, as_of)]
