"""Initial full load of a research store."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from panelhouse.operators.dealing import current_by_file
from panelhouse.operators.deliveries import current_rows
from panelhouse.operators.master import RECORD_FIELDS
from panelhouse.operators.responses import decode_once
from panelhouse.operators.symbol_sets import SymbolSet
from panelhouse.operators.universe import get_eligible_symbols
from panelhouse.periods import EMPTY_SPAN, DateRange, DateSpan
from panelhouse.plans.derived import Derivations, DerivedTables
from panelhouse.plans.exchange import quarantine_responses, store_month_end
from panelhouse.plans.holidays import load_holidays
from panelhouse.plans.market import RowSelector, MarketData
from panelhouse.plans.panels import PanelUpdater
from panelhouse.plans.searches import HistorySearch
from panelhouse.plans.store import ResearchStore
from panelhouse.plans.vendor import quarantine_deliveries
from panelhouse.runtime import materialize, run_concurrently
from panelhouse.sources.feeds import PANEL_FEEDS, REPORT_FEEDS, RETURNS, Feed

log = logging.getLogger(__name__)

Lookbacks = Mapping[str, int | str]

# Table -> history to load before the range, enough for trailing sums and yearly averages.
DEFAULT_LOOKBACKS: Lookbacks = {"quarterly": "1Y", "quarterly_prv": "1Y", "annual": 2}


def load_store(
    market: MarketData,
    store: ResearchStore,
    months: DateRange,
    run_date: date,
    lookbacks: Lookbacks = DEFAULT_LOOKBACKS,
    derivations: Derivations | None = None,
) -> None:
    """Build all ten tables for the application months from data received before ``run_date``.

    The panels cover every symbol that is eligible in any of the months. Each table is fully
    overwritten, even if the result is empty, so an interrupted load can simply be rerun. Updates
    are rejected until the load has completed.
    """
    watermarks = {"load": uuid.uuid4().hex, "month": None}
    snapshot_dates, _ = run_concurrently(
        market.spark,
        [partial(market.snapshot_dates, months), lambda: market.index_lists],
    )
    if not snapshot_dates:
        raise ValueError(f"the calendar has no application month in {months!r}")
    windows = {
        feed.table: get_load_window(market, feed, months, lookbacks)
        for feed in PANEL_FEEDS
    }
    windows["month_end"] = DateSpan(
        snapshot_dates[0].replace(day=1), snapshot_dates[-1]
    )
    log.info("loading %d application months as of %s", len(snapshot_dates), run_date)

    def load_raw_tables() -> None:
        decoded = decode_once(market.responses(months), RECORD_FIELDS)
        snapshots_df = materialize(market.month_end(months, run_date, decoded=decoded))
        universe = SymbolSet.of(get_eligible_symbols(snapshots_df))

        def load_panel(feed: Feed) -> None:
            window = windows[feed.table]
            n_buckets = market.bucket_count(feed)
            data_months = {
                day.replace(day=1) for day in market.calendar.entries(feed.freq, window)
            }
            selector = partial(
                current_by_file, n_buckets=n_buckets, n_months=len(data_months)
            )
            df = get_panel_rows(
                market, feed, list(feed.base), run_date, window, universe, selector
            )
            store[feed.table].as_given().overwrite(df, watermarks, n_buckets)

        jobs = [partial(load_panel, feed) for feed in PANEL_FEEDS]
        jobs.append(
            partial(store_month_end, market, store, months, snapshots_df, watermarks)
        )
        run_concurrently(
            market.spark, [*jobs, partial(quarantine_responses, store, decoded)]
        )

    updater = PanelUpdater(market, store, run_date)
    run_concurrently(
        market.spark,
        [
            load_raw_tables,
            *(
                partial(updater.keep_versions, feed, afresh=True)
                for feed in REPORT_FEEDS
            ),
            partial(load_holidays, market, store, run_date),
            partial(quarantine_deliveries, market, store, run_date, windows),
        ],
    )

    def update_registers() -> None:
        run_concurrently(
            market.spark, [partial(store.keep_register, name) for name in windows]
        )
        HistorySearch(market, store, RETURNS, run_date).note(
            windows[RETURNS.table], afresh=True
        )

    run_concurrently(
        market.spark,
        [DerivedTables(store, derivations, watermarks).build_all, update_registers],
    )


def get_load_window(
    market: MarketData, feed: Feed, months: DateRange, lookbacks: Lookbacks
) -> DateSpan:
    """Return a feed's date span to load for the given months; it is lagged except for returns."""
    # An unbounded range begins at the start of the calendar, so no lookback applies.
    lagged = feed is not RETURNS
    lookback = 0 if months is None else lookbacks.get(feed.table, 0)
    return market.calendar.window(months, feed.freq, lagged, lookback) or EMPTY_SPAN


def get_panel_rows(
    market: MarketData,
    feed: Feed,
    columns: list[str],
    as_of: date | None,
    window: DateSpan,
    universe: SymbolSet,
    selector: RowSelector = current_rows,
) -> DataFrame:
    """Return the universe's clean rows in a window, plus index returns for the returns panel."""
    df = market.clean(feed, columns, as_of, window, universe, choose=selector)
    if feed is RETURNS:
        return df.unionByName(
            market.index_returns(market.rules.stored_indices, as_of, window)
        )
    return df
