"""Scheduled update of a research store: a daily run with additional monthly steps.

An update can resume after an interruption at any point. Writing the snapshot starts a month, and
each table sets a watermark when it completes that month, so the next run can determine pending
work from the store alone. Every step is idempotent, and new symbols are identified by comparing
against the months before the one in progress.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date
from functools import partial

from panelhouse.functions.sql import literal
from panelhouse.operators.releases import get_due_periods
from panelhouse.operators.symbol_sets import SymbolSet
from panelhouse.periods import DateSpan, previous_month_span, month_text
from panelhouse.plans.derived import Derivations, DerivedTables
from panelhouse.plans.exchange import AppendOutcome, append_month
from panelhouse.plans.holidays import refresh_holidays
from panelhouse.plans.market import MarketData
from panelhouse.plans.panels import PanelUpdater
from panelhouse.plans.store import MONTHLY_TABLES, MonthlyRun, ResearchStore
from panelhouse.runtime import run_concurrently
from panelhouse.sources.feeds import (
    ANNUAL,
    DAILY,
    PROVISIONAL,
    QUARTERLY,
    REPORT_FEEDS,
    Feed,
)

log = logging.getLogger(__name__)

Steps = dict[str, Callable[[], None]]


def update_store(
    market: MarketData,
    store: ResearchStore,
    run_day: date,
    month: str | None = None,
    derivations: Derivations | None = None,
    stop_after: str | None = None,
) -> AppendOutcome:
    """Update the store through ``month``, which defaults to the month of ``run_day``.

    Holidays and returns are updated on every run, including on non-trading days. If the month is
    not stored yet, this appends its snapshot, loads the due periods for retained symbols,
    backfills new symbols and refreshes the derived tables. Returns the month's append outcome.

    ``stop_after`` names the last of ``MONTHLY_TABLES`` to write in this run, for when prices
    are needed before the remaining tables can be scheduled. The next run completes the month.
    """
    store.require_loaded()
    market.calendar.require_through(run_day)
    tables = MONTHLY_TABLES[
        : MONTHLY_TABLES.index(stop_after or MONTHLY_TABLES[-1]) + 1
    ]
    run = MonthlyRun(month_text(month or f"{run_day:%Y-%m}"), run_day)
    refresh_holidays(market, store, run_day)
    store.keep_register("month_end")

    unfinished_run = store.unfinished_run()
    if unfinished_run == run:
        _MonthUpdate(market, store, run, derivations).finish(tables)
        return AppendOutcome.APPENDED
    if unfinished_run:
        _MonthUpdate(market, store, unfinished_run, derivations).finish(MONTHLY_TABLES)

    known_df = store.symbols("month_end")
    outcome = append_month(market, store, run.month, run_day, run.marks)
    if outcome is AppendOutcome.APPENDED:
        store.keep_register("month_end", known_df, previous_month_span(run.month).first)
        _MonthUpdate(market, store, run, derivations).finish(tables)
    elif "returns" in tables:
        PanelUpdater(market, store, run_day).catch_up_returns(run_day)
    return outcome


class _MonthUpdate:
    """Updates the panels and derived tables after a new snapshot is stored."""

    def __init__(
        self,
        market: MarketData,
        store: ResearchStore,
        run: MonthlyRun,
        derivations: Derivations | None,
    ) -> None:
        self.store = store
        self.run = run
        self.due = get_due_periods(run.month, market.rules)
        self.panels = PanelUpdater(market, store, run.run_day)
        self.derived = DerivedTables(store, derivations, run.marks)

    def finish(self, tables: list[str]) -> None:
        """Update any of ``tables`` still pending this month: panels first, then derived tables."""
        pending = [
            name
            for name in tables
            if self.store[name].marks.get("month") != self.run.month
        ]
        log.info("month %s: updating %s", self.run.month, ", ".join(pending))
        for build_steps in (self._panel_steps, self._derived_steps):
            steps = [step for name, step in build_steps().items() if name in pending]
            run_concurrently(self.store.spark, steps)

    def _panel_steps(self) -> Steps:
        snapshot_span = previous_month_span(self.run.month)
        retained, new_symbols = SymbolSet.split(
            self.store["month_end"].read("sym_cd", where="sym_obj", span=snapshot_span),
            self.store.symbols("month_end").filter(
                f"first_dt < {literal(snapshot_span.first)}"
            ),
        )
        log.info(
            "month %s: %d retained and %d new",
            self.run.month,
            len(retained),
            len(new_symbols),
        )
        periods = {
            DAILY: snapshot_span,
            QUARTERLY: self.due.confirmed,
            PROVISIONAL: self.due.provisional,
            ANNUAL: self.due.annual,
        }
        steps = {
            feed.table: partial(self._update_panel, feed, period, retained, new_symbols)
            for feed, period in periods.items()
        }
        return {**steps, "returns": self._update_returns}

    def _update_panel(
        self,
        feed: Feed,
        period: DateSpan | None,
        retained: SymbolSet,
        new_symbols: SymbolSet,
    ) -> None:
        self.panels.advance(feed, period, retained, new_symbols)
        if feed in REPORT_FEEDS:
            self.panels.keep_versions(feed)
        self.store[feed.table].mark(self.run.marks)

    def _update_returns(self) -> None:
        self.panels.catch_up_returns(self.run.run_day)
        self.store["returns"].mark(self.run.marks)

    def _derived_steps(self) -> Steps:
        return {
            "filter_factors": partial(self.derived.refresh_factors, self.run.month),
            "quarterly_prep": partial(
                self.derived.refresh_series, "quarterly_prep", self.due
            ),
            "annual_prep": partial(
                self.derived.refresh_series, "annual_prep", self.due
            ),
        }
