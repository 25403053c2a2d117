"""Updates to a single stored panel. Each operation is atomic and idempotent."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from panelhouse.operators.deliveries import latest_rows
from panelhouse.operators.holes import current_at, find_missing_keys
from panelhouse.operators.panels import filter_by_symbols
from panelhouse.operators.symbol_sets import SymbolSet
from panelhouse.periods import DateSpan
from panelhouse.plans.market import MarketData
from panelhouse.plans.searches import HistorySearch
from panelhouse.plans.store import ResearchStore
from panelhouse.runtime import union_all
from panelhouse.sources.feeds import PANEL_KEY, PROVISIONAL, RETURNS, Feed
from panelhouse.sources.tables import Table

log = logging.getLogger(__name__)


def get_feed_columns(table: Table, feed: Feed) -> list[str]:
    """Return the table columns the feed provides, including any added after the initial load."""
    return [name for name in table.columns if name in feed.measures]


class PanelUpdater:
    """Incrementally updates a store's panels with clean rows received before ``as_of``."""

    def __init__(
        self, market: MarketData, store: ResearchStore, as_of: date | None
    ) -> None:
        self.market = market
        self.store = store
        self.as_of = as_of

    def advance(
        self,
        feed: Feed,
        period: DateSpan | None,
        retained: SymbolSet,
        new_symbols: SymbolSet,
    ) -> None:
        """Load the due period, if any, for retained symbols and backfill new symbols."""
        known_df = self.store.symbols(feed.table)
        # Load the due period first: it extends the date range that the backfill must cover.
        if feed is PROVISIONAL:
            self.restate_provisional(period, retained)
        else:
            self.add_period(feed, period, retained)
        history_df = self.add_history(feed, new_symbols, known_df)
        self.store.keep_register(
            feed.table, known_df, period.first if period else date.max, history_df
        )

    def add_period(
        self, feed: Feed, period: DateSpan | None, symbols: SymbolSet
    ) -> None:
        """Upsert the symbols' rows for the due period, if any."""
        if period:
            self.store[feed.table].merge(
                self._fetch(feed, period, symbols), PANEL_KEY, span=period
            )

    def restate_provisional(self, quarter: DateSpan | None, symbols: SymbolSet) -> None:
        """Replace the symbols' provisional rows from the due quarter onward with its latest rows.

        Unlike an upsert, this also deletes stored rows that the vendor has withdrawn.
        """
        if quarter:
            table = self.store[PROVISIONAL.table]
            replace_span = DateSpan(quarter.first, date.max)
            stale_keys_df = symbols.among(table.read(PANEL_KEY, span=replace_span))
            updates_df = self._fetch(PROVISIONAL, quarter, symbols)
            table.merge(updates_df, PANEL_KEY, delete=stale_keys_df, span=replace_span)

    def add_history(
        self, feed: Feed, symbols: SymbolSet, known_df: DataFrame
    ) -> DataFrame | None:
        """Backfill new symbols over the panel's full date range and return the written rows.

        Existing rows are read and upserted only if one of the symbols is already in ``known_df``
        because of an early backfill or an interrupted run.
        """
        table = self.store[feed.table]
        if not (symbols and (span := table.span())):
            return None
        history_df = self._fetch(feed, span, symbols, self.market.histories)
        if symbols.among(known_df).isEmpty():
            return table.append(history_df)
        return table.merge(history_df, PANEL_KEY)

    def fill_history(
        self, feed: Feed, symbols: SymbolSet, interior_only: SymbolSet
    ) -> DataFrame:
        """Append and return the symbols' missing rows within the panel's date range.

        Symbols also in ``interior_only`` are filled only between their own first and last dates.
        """
        table = self.store[feed.table]
        known_df = self.store.symbols(feed.table)
        if not (symbols and (span := table.span())):
            return table.read().limit(0)
        source_df = self.market.dated(feed, self.as_of, span, codes=symbols.codes)
        missing_keys_df = symbols.among(
            find_missing_keys(source_df, symbols.among(table.read(PANEL_KEY)))
        )
        if interior_only:
            missing_keys_df = interior_only.flagged(missing_keys_df, "is_inner").filter(
                "NOT is_inner OR base_dt BETWEEN first_dt AND last_dt"
            )
        columns = get_feed_columns(table, feed)
        select_current = partial(current_at, keys=missing_keys_df)
        backfill_df = self.market.clean(
            feed, columns, self.as_of, span, symbols, choose=select_current
        )
        added_df = table.append(backfill_df)
        self.store.keep_register(feed.table, known_df, added=added_df)
        return added_df

    def keep_versions(self, feed: Feed, afresh: bool = False) -> None:
        """Store the latest version of each report per arrival date.

        Loads incrementally from the ``as_of`` watermark, or in full if there is no watermark
        or ``afresh`` is set.
        """
        table = self.store.versions(feed)
        since = None if afresh else table.marks.get("as_of")
        watermarks = {"as_of": str(self.as_of)}
        if since and since >= watermarks["as_of"]:
            return
        received_df = self.market.dated(
            feed, self.as_of, since=since and date.fromisoformat(since)
        )
        columns = [name for name in received_df.columns if name not in PANEL_KEY]
        with_recv_date_df = received_df.selectExpr("*", "date(recv_ts) AS recv_dt")
        versions_df = latest_rows(
            with_recv_date_df, columns, [*PANEL_KEY, "recv_dt"]
        ).drop("recv_dt")
        (table.append if since else table.overwrite)(versions_df, watermarks)

    def catch_up_returns(self, run_day: date) -> None:
        """Append returns after the last stored date, through the trading day before ``run_day``.

        Ever-eligible symbols with no returns yet are also backfilled over the stored date range
        using ``HistorySearch``. If there are no new trading days, the backfill is skipped too.
        """
        table = self.store[RETURNS.table]
        if (span := table.span()) is None:
            return
        one_day = timedelta(days=1)
        window = DateSpan(span.last + one_day, run_day - one_day)
        self.store.keep_register(RETURNS.table)
        if not self.market.calendar.entries("D", window):
            return
        known_df = self.store.symbols(RETURNS.table)
        columns = get_feed_columns(table, RETURNS)
        search = HistorySearch(self.market, self.store, RETURNS, self.as_of or run_day)
        new_dfs = [
            filter_by_symbols(self._fetch(RETURNS, window), self.store.universe()),
            self.market.index_returns(
                self.market.rules.stored_indices, self.as_of, window
            ),
            *search.find(span, columns),
        ]
        self.store.keep_register(
            RETURNS.table, known_df, added=table.append(union_all(new_dfs))
        )
        search.note(DateSpan(span.first, window.last))
        log.info("returns caught up from %s to %s", *window)

    def _fetch(
        self,
        feed: Feed,
        span: DateSpan,
        symbols: SymbolSet | None = None,
        source: MarketData | None = None,
    ) -> DataFrame:
        columns = get_feed_columns(self.store[feed.table], feed)
        return (source or self.market).clean(feed, columns, self.as_of, span, symbols)
