"""Spark jobs that turn landed exchange and vendor data into an equity research store."""

from panelhouse.hooks import looks_back, per_symbol
from panelhouse.plans.catch_up import catch_up
from panelhouse.plans.columns import add_catalogued_columns
from panelhouse.plans.derived import Derivations
from panelhouse.plans.filing import file_landing
from panelhouse.plans.holidays import report_calendar_change
from panelhouse.plans.load import load_store
from panelhouse.plans.market import MarketData
from panelhouse.plans.repair import backfill_new_symbols, refill_gaps, repair_drift
from panelhouse.plans.restatements import propagate_restatements
from panelhouse.plans.store import ResearchStore
from panelhouse.plans.update import update_store
from panelhouse.rules import MarketRules
from panelhouse.runtime import build_session
from panelhouse.sources.tables import Table

__all__ = [
    "Derivations",
    "MarketData",
    "MarketRules",
    "ResearchStore",
    "Table",
    "add_catalogued_columns",
    "backfill_new_symbols",
    "build_session",
    "catch_up",
    "file_landing",
    "load_store",
    "looks_back",
    "per_symbol",
    "propagate_restatements",
    "refill_gaps",
    "repair_drift",
    "report_calendar_change",
    "update_store",
]
