"""Repair jobs for stored panels: backfill missing history and reconcile vendor revisions."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.operators.panels import panel_changes
from panelhouse.operators.skew import materialize_and_count
from panelhouse.operators.symbol_sets import SymbolSet
from panelhouse.operators.universe import (
    get_eligible_symbols,
    split_known,
    classify_symbols,
)
from panelhouse.periods import DateRange
from panelhouse.plans.load import (
    DEFAULT_LOOKBACKS,
    Lookbacks,
    get_load_window,
    get_panel_rows,
)
from panelhouse.plans.market import MarketData
from panelhouse.plans.panels import PanelUpdater, get_feed_columns
from panelhouse.plans.store import (
    HEADLINE_MEASURES,
    ResearchStore,
    select_headline_measure,
)
from panelhouse.runtime import materialize_with_metrics, run_concurrently, union_all
from panelhouse.sources.feeds import PANEL_FEEDS, PANEL_KEY, REPORT_FEEDS, Feed


def backfill_new_symbols(
    market: MarketData, store: ResearchStore, months: DateRange
) -> DataFrame:
    """Backfill symbols that are eligible in ``months`` but not in any stored snapshot."""
    store.require_loaded()
    _, new_symbols_df = split_known(
        get_eligible_symbols(market.snapshots(months)), store.universe()
    )
    updater = PanelUpdater(market, store, as_of=None)
    return _backfill_panels(
        updater, SymbolSet.of(new_symbols_df), inner=SymbolSet.of([])
    )


def refill_gaps(
    market: MarketData, store: ResearchStore, run_day: date | None = None
) -> DataFrame:
    """Backfill gaps for all ever-eligible symbols and return the new rows with ``came_back``.

    Updates fetch only a retained symbol's latest periods, so months outside the universe and
    late-arriving rows stay missing and distort any lookback window that spans them. Symbols that
    re-entered the universe are filled over each panel's full date range, and all others only
    between their own first and last dates.
    """
    store.require_loaded()
    statuses_df = classify_symbols(store["month_end"].read())
    symbols_df, count = materialize_and_count(
        statuses_df.groupBy("sym_cd").agg(expr("max(came_back) AS came_back"))
    )
    all_symbols = SymbolSet.counted(symbols_df, count)
    continuous_symbols = SymbolSet.of(symbols_df.filter("NOT came_back"))
    added_df = _backfill_panels(
        PanelUpdater(market, store, run_day), all_symbols, continuous_symbols
    )
    return added_df.join(symbols_df, "sym_cd").selectExpr(
        *added_df.columns, "came_back"
    )


def _backfill_panels(
    updater: PanelUpdater, symbols: SymbolSet, inner: SymbolSet
) -> DataFrame:
    """Backfill all five panels and return the union of the appended rows.

    Existing rows are not modified and no duplicate keys are written.
    """

    def backfill_panel(feed: Feed) -> DataFrame:
        return select_headline_measure(
            feed.table, updater.fill_history(feed, symbols, inner)
        )

    jobs = [partial(backfill_panel, feed) for feed in PANEL_FEEDS]
    return union_all(run_concurrently(updater.store.spark, jobs))


def repair_drift(
    market: MarketData,
    store: ResearchStore,
    months: DateRange,
    lookbacks: Lookbacks = DEFAULT_LOOKBACKS,
) -> DataFrame:
    """Reconcile the five panels with a load of ``months`` from all deliveries; return the changes.

    Rows outside the load window are untouched, and only months containing a changed key are
    rewritten. Each panel's changes are first written to the ``panel_changes`` report under the
    repair number, so a restart neither loses nor duplicates entries. ``propagate_restatements``
    then applies them to the derived series.
    """
    store.require_loaded()
    universe = SymbolSet.of(store.universe())

    def repair_panel(feed: Feed) -> DataFrame:
        table = store[feed.table]
        window = get_load_window(market, feed, months, lookbacks)
        expected_df = get_panel_rows(
            market, feed, get_feed_columns(table, feed), None, window, universe
        )
        changes_df = panel_changes(
            table.read(span=window), expected_df, list(feed.base)
        )
        changes_df, (first_changed_date,) = materialize_with_metrics(
            changes_df, "min(base_dt)"
        )
        measure = HEADLINE_MEASURES[feed.table]
        repair_no = table.marks.get("repairs", 0) + 1
        change_log_df = changes_df.selectExpr(
            f"'{feed.table}' AS table_name",
            *PANEL_KEY,
            "change_kind",
            f"double(old.{measure}) AS old_amount",
            f"double(new.{measure}) AS new_amount",
        )
        if first_changed_date:
            known_df = store.symbols(feed.table)
            store.change_log(feed.table).replace(
                f"repair_no = {repair_no}",
                change_log_df.selectExpr(f"{repair_no} AS repair_no", "*"),
            )
            upserts_df = changes_df.filter("new IS NOT NULL").selectExpr(
                *PANEL_KEY, "new.*"
            )
            deletes_df = changes_df.filter("new IS NULL")
            table.merge(
                upserts_df,
                PANEL_KEY,
                delete=deletes_df,
                span=window,
                marks={"repairs": repair_no},
            )
            store.keep_register(feed.table, known_df, first_changed_date)
        if feed in REPORT_FEEDS:
            versions_as_of = date.fromisoformat(store.versions(feed).marks["as_of"])
            PanelUpdater(market, store, versions_as_of).keep_versions(feed, afresh=True)
        return change_log_df

    return union_all(
        run_concurrently(
            market.spark, [partial(repair_panel, feed) for feed in PANEL_FEEDS]
        )
    )
