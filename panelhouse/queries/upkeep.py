"""Queries that load a research store and then update it, add columns or repair it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelhouse.analytics.momentum import momentum_factors
from panelhouse.operators.fundamentals import margin_series
from panelhouse.operators.releases import get_due_periods
from panelhouse.operators.symbol_sets import SymbolSet
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.operators.universe import classify_symbols
from panelhouse.plans import columns, holidays, repair
from panelhouse.plans.audit import audit_completeness
from panelhouse.plans.catch_up import catch_up
from panelhouse.plans.derived import Derivations
from panelhouse.plans.exchange import append_months
from panelhouse.plans.filing import file_landing, profile_landing
from panelhouse.plans.load import load_store
from panelhouse.plans.market import MarketData
from panelhouse.plans.panels import PanelUpdater
from panelhouse.plans.restatements import propagate_restatements
from panelhouse.plans.store import ResearchStore
from panelhouse.plans.update import update_store
from panelhouse.queries.workspace import STUDY_RULES, create_workspace
from panelhouse.runtime import new_folder
from panelhouse.sources.feeds import PROVISIONAL, RETURNS

LOADED_MONTHS = ("2023-01", "2024-04")
LOAD_DAY = date(2024, 4, 2)
MID_MONTH_DAY = date(2024, 4, 21)
LATE_MONTH_DAY = date(2024, 4, 27)
NEXT_MONTH_DAY = date(2024, 5, 2)


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the snapshots and five panels after an initial load."""
    _, store = _create_loaded_store(spark, data_dir)
    return store.stacked()


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the returns table after a mid-month update."""
    market, store = _create_loaded_store(spark, data_dir)
    update_store(market, store, MID_MONTH_DAY)
    return store["returns"].read()


def successive_daily_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the returns table after two daily updates, each scanning only newly arrived rows."""
    return _create_daily_updated_store(spark, data_dir)["returns"].read()


def awaited_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible symbols never seen in the returns feed, with the scan high-water mark."""
    return _create_daily_updated_store(spark, data_dir).awaited(RETURNS).read()


def monthly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unioned store tables after the first update of the next application month."""
    market, store = _create_loaded_store(spark, data_dir)
    update_store(market, store, NEXT_MONTH_DAY)
    return store.stacked()


def stored_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's first and last date after a monthly update, as recorded at write time."""
    market, store = _create_loaded_store(spark, data_dir)
    update_store(market, store, NEXT_MONTH_DAY)
    return store.spans()


def filed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per partition after partitioning landing data by event and arrival month."""
    return profile_landing(_create_partitioned_landing(spark, data_dir).landing)


def filed_monthly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unioned store tables after a monthly update with landing partition pruning."""
    _, store = _create_loaded_store(spark, data_dir)
    update_store(_create_partitioned_landing(spark, data_dir), store, NEXT_MONTH_DAY)
    return store.stacked()


def monthly_update_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's stored coverage after resuming an interrupted update."""
    market, store = _create_loaded_store(spark, data_dir)
    update_store(market, store, NEXT_MONTH_DAY, stop_after="daily")
    reopened_store = ResearchStore(spark, store.folder)
    update_store(market, reopened_store, NEXT_MONTH_DAY)
    return reopened_store.coverage()


def twelve_month_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unioned store tables after a six-month load and twelve monthly updates."""
    _, store = _create_replayed_store(spark, data_dir)
    return store.stacked()


def refill_returning_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the panel gaps left by a year of updates and return the added rows."""
    return repair.refill_gaps(
        *_create_replayed_store(spark, data_dir), date(2024, 6, 2)
    )


def store_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing data for each month's investable symbols, per the updated store's calendar."""
    market, store = _create_loaded_store(spark, data_dir)
    update_store(market, store, NEXT_MONTH_DAY)
    return audit_completeness(store, NEXT_MONTH_DAY)


def own_derivation_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly margins from a custom derivation after adding columns and updating."""
    market, store = create_workspace(spark, data_dir)
    custom_derivations = Derivations(quarterly=margin_series)
    load_store(market, store, LOADED_MONTHS, LOAD_DAY, derivations=custom_derivations)
    columns.add_catalogued_columns(
        market, store, custom_derivations, as_of=MID_MONTH_DAY
    )
    update_store(market, store, NEXT_MONTH_DAY, derivations=custom_derivations)
    return store["quarterly_prep"].read()


def momentum_factor_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the momentum factors after an update that reads only their declared lookback."""
    market, store = create_workspace(spark, data_dir)
    custom_derivations = Derivations(factors=momentum_factors)
    load_store(market, store, LOADED_MONTHS, LOAD_DAY, derivations=custom_derivations)
    update_store(market, store, NEXT_MONTH_DAY, derivations=custom_derivations)
    return store["filter_factors"].read()


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the catalogued columns to a loaded store and return their fill statistics per symbol."""
    market, store = _create_loaded_store(spark, data_dir)
    return columns.compute_column_fill_stats(
        store, columns.add_catalogued_columns(market, store)
    )


def backfill_new_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history backfilled for symbols that become investable in the next two months."""
    return repair.backfill_new_symbols(
        *_create_loaded_store(spark, data_dir), ("2024-05", "2024-06")
    )


def store_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late rows, corrections and withdrawals to a loaded store and return the changes."""
    return repair.repair_drift(*_create_loaded_store(spark, data_dir), LOADED_MONTHS)


def restatement_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived values that change when a loaded store's financials are repaired."""
    market, store = _create_loaded_store(spark, data_dir)
    repair.repair_drift(market, store, LOADED_MONTHS)
    return propagate_restatements(ResearchStore(spark, store.folder))


def invalidated_store_dates(
    spark: SparkSession, data_dir: str, listed_on: date = date(2024, 1, 1)
) -> DataFrame:
    """Return dates that become invalid or valid when a store's stale holidays are refreshed."""
    market, store = create_workspace(spark, data_dir)
    stale_market = MarketData(spark, data_dir, market.rules)
    stale_holidays = market.listed_holidays(listed_on)
    stale_market.calendar = TradingCalendar.from_holidays(
        stale_holidays, market.rules.calendar_span()
    )
    load_store(
        stale_market,
        store,
        (LOADED_MONTHS[0], f"{NEXT_MONTH_DAY:%Y-%m}"),
        NEXT_MONTH_DAY,
    )
    holidays.load_holidays(stale_market, store, listed_on)
    holidays.refresh_holidays(market, store, NEXT_MONTH_DAY)
    return holidays.invalidated_dates(store)


def refresh_holidays(
    spark: SparkSession, data_dir: str, stored_on: date = date(2024, 1, 10)
) -> DataFrame:
    """Load the holiday table as of ``stored_on``, then refresh the current year's list."""
    market, store = create_workspace(spark, data_dir)
    holidays.load_holidays(market, store, stored_on)
    holidays.refresh_holidays(market, store, MID_MONTH_DAY)
    return store["holidays"].read()


def append_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a year of snapshots, then request appends of new, duplicate and out-of-order months."""
    market, store = create_workspace(spark, data_dir)
    store["month_end"].overwrite(market.snapshots(("2023-01", "2023-12")))
    append_months(market, store, ["2024-01", "2024-01", "2024-03", "2024-02"])
    return store["month_end"].read()


def restate_provisional(
    spark: SparkSession,
    data_dir: str,
    stored_on: date = date(2024, 3, 2),
    run_day: date = date(2024, 4, 2),
) -> DataFrame:
    """Store provisional figures as of ``stored_on``, then restate retained symbols' due quarter."""
    market, store = create_workspace(spark, data_dir)
    month = f"{run_day:%Y-%m}"
    table = store[PROVISIONAL.table]
    statuses = classify_symbols(market.snapshots()).filter(f"base_mt = '{month}'")
    retained_symbols = SymbolSet.of(statuses.filter("status = 'retained'"))
    table.overwrite(market.clean(PROVISIONAL, as_of=stored_on))
    due_periods = get_due_periods(month, market.rules)
    PanelUpdater(market, store, run_day).restate_provisional(
        due_periods.provisional, retained_symbols
    )
    return table.read()


def _create_loaded_store(
    spark: SparkSession, data_dir: str
) -> tuple[MarketData, ResearchStore]:
    market, store = create_workspace(spark, data_dir)
    load_store(market, store, LOADED_MONTHS, LOAD_DAY)
    return market, store


def _create_daily_updated_store(spark: SparkSession, data_dir: str) -> ResearchStore:
    market, store = _create_loaded_store(spark, data_dir)
    for run_day in (MID_MONTH_DAY, LATE_MONTH_DAY):
        update_store(market, store, run_day)
    return store


def _create_partitioned_landing(spark: SparkSession, data_dir: str) -> MarketData:
    market = MarketData(spark, data_dir, STUDY_RULES, filed=new_folder(spark, "filed"))
    file_landing(market.landing)
    return market


def _create_replayed_store(
    spark: SparkSession, data_dir: str
) -> tuple[MarketData, ResearchStore]:
    market, store = create_workspace(spark, data_dir)
    load_store(market, store, ("2023-01", "2023-06"), date(2023, 6, 2))
    catch_up(market, store, "2023-07", "2024-06")
    return market, store
