"""Read one market's landed data as a trading calendar, a security master and clean panels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelhouse.functions.sql import is_in
from panelhouse.operators import holidays, master
from panelhouse.operators.deliveries import current_rows, get_valid_rows
from panelhouse.operators.panels import filter_by_symbols, widen
from panelhouse.operators.responses import with_records
from panelhouse.operators.symbol_sets import Symbols, SymbolSet
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.operators.universe import get_eligible_symbols
from panelhouse.periods import EMPTY_SPAN, DateRange, DateSpan
from panelhouse.rules import MarketRules
from panelhouse.runtime import run_concurrently
from panelhouse.sources.buckets import bucket_count
from panelhouse.sources.feeds import INDEX_RETURNS, MONTH_END, PANEL_KEY, RETURNS, Feed
from panelhouse.sources.landing import LandingZone

RowSelector = Callable[[DataFrame, Sequence[str]], DataFrame]
"""Deduplicates valid deliveries to their current rows and selects the given columns."""


class MarketData:
    """Read-only views of a landing folder. This class never writes a table.

    ``as_of`` limits a view to data received before that date. It never applies to the trading
    calendar or the snapshots, which describe the market rather than a delivery.
    ``filed`` is the folder holding the partitioned copy of the landing zone, if there is one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: MarketRules | None = None,
        filed: str | None = None,
    ) -> None:
        self.spark = spark
        self.landing = LandingZone(spark, folder, filed)
        self.rules = rules or MarketRules()

    def holiday_responses(self, as_of: date | None = None) -> DataFrame:
        """Return the landed holiday lists for the years in which the exchange data is reliable."""
        lookups_df = self.landing.read("lookup_responses", as_of)
        last_year = self.rules.calendar_span().last.year
        return holidays.holiday_responses(
            lookups_df, self.rules.first_published_year, last_year
        )

    def listed_holidays(self, as_of: date | None = None) -> DataFrame:
        """Return all exchange and manual holiday entries, including unparseable ones."""
        pages_df = holidays.get_holiday_pages(self.holiday_responses(as_of))
        return holidays.parse_holidays(pages_df, self.landing.read("manual_holidays"))

    @cached_property
    def calendar(self) -> TradingCalendar:
        """The trading calendar."""
        return TradingCalendar.from_holidays(
            self.listed_holidays(), self.rules.calendar_span()
        )

    @cached_property
    def index_lists(self) -> master.IndexLists:
        """The constituent list of each tracked index."""
        return master.find_index_lists(
            self.landing.read("lookup_responses"), self.rules
        )

    def responses(self, months: DateRange = None) -> DataFrame:
        """Return exchange responses on the application months' snapshot dates (default: all)."""
        dates = self.snapshot_dates(months)
        raw_df = self.landing.read("exchange_responses", dates=DateSpan.around(dates))
        return raw_df.filter(is_in("trade_dt", dates))

    def pages(self, feed: str | None = None) -> DataFrame:
        """Return the current pages for 'listing', 'index_members' or 'funds' (default: all)."""
        responses_df = self.landing.read("exchange_responses")
        responses_df = (
            responses_df.filter(is_in("feed", [feed])) if feed else responses_df
        )
        decoded = with_records(responses_df, master.RECORD_FIELDS)
        return master.get_exchange_pages(decoded, self.rules, self._indices_for(feed))

    def mentions(self, feed: str) -> DataFrame:
        """Explode a feed's pages into records."""
        return master.explode_page_records(
            self.pages(feed), self.rules, self._indices_for(feed)
        )

    def snapshot_dates(self, months: DateRange = None) -> list[date]:
        """Return the month-end preceding each application month (default: all month-ends)."""
        if months is None:
            return self.calendar.entries("M")
        self.calendar.require_through(months)
        return self.calendar.entries(
            "M", self.calendar.window(months, "ME") or EMPTY_SPAN
        )

    def snapshots(self, months: DateRange = None) -> DataFrame:
        """Return month-end security master snapshots for the application months (default: all)."""
        responses_df, _ = run_concurrently(
            self.spark, [lambda: self.responses(months), lambda: self.index_lists]
        )
        return self.master_of(with_records(responses_df, master.RECORD_FIELDS))

    def master_of(self, decoded: DataFrame) -> DataFrame:
        """Build the security master from decoded responses."""
        pages_df = master.get_exchange_pages(decoded, self.rules, self.index_lists)
        return master.security_master(pages_df, self.rules, self.index_lists)

    def month_end(
        self,
        months: DateRange = None,
        as_of: date | None = None,
        columns: Sequence[str] = tuple(MONTH_END.base),
        decoded: DataFrame | None = None,
    ) -> DataFrame:
        """Return the snapshots with the vendor's month-end ``columns`` joined to eligible rows.

        Pass ``decoded`` to reuse responses that have already been decoded for these months.
        """
        snapshots_df = (
            self.snapshots(months) if decoded is None else self.master_of(decoded)
        )
        if not columns:
            return snapshots_df
        dates = self.snapshot_dates(months)
        vendor_df = self.current(MONTH_END, columns, as_of, DateSpan.around(dates))
        return widen(
            snapshots_df,
            vendor_df.filter(is_in("base_dt", dates)),
            PANEL_KEY,
            "sym_obj",
        )

    def usable(
        self, feed: Feed, as_of: date | None = None, span: DateSpan | None = None
    ) -> DataFrame:
        """Return a feed's valid deliveries, including superseded and duplicate ones."""
        return get_valid_rows(self.landing.read(feed.source, as_of, span), feed)

    def dated(
        self,
        feed: Feed,
        as_of: date | None = None,
        span: DateSpan | None = None,
        since: date | None = None,
        codes: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return the valid deliveries whose dates are in the feed's calendar.

        ``since`` filters to arrivals on or after that date, and ``codes`` to the given symbols.
        All filters are applied to raw source columns so they can be pushed down to the scan.
        """
        dates = DateSpan.around(self.calendar.entries(feed.freq, span))
        raw_df = self.landing.read(feed.source, as_of, dates, since)
        if codes is not None:
            raw_df = raw_df.filter(
                is_in("vendor_cd", (feed.code_prefix + code for code in codes))
            )
        return get_valid_rows(raw_df, feed).filter(
            self.calendar.contains("base_dt", feed.freq, span)
        )

    def current(
        self,
        feed: Feed,
        columns: Sequence[str] | None = None,
        as_of: date | None = None,
        span: DateSpan | None = None,
    ) -> DataFrame:
        """Return a feed's current rows, including non-trading days. Defaults to base measures."""
        return current_rows(
            self.usable(feed, as_of, span), _resolve_columns(feed, columns)
        )

    def clean(
        self,
        feed: Feed,
        columns: Sequence[str] | None = None,
        as_of: date | None = None,
        span: DateSpan | None = None,
        symbols: Symbols | None = None,
        since: date | None = None,
        choose: RowSelector = current_rows,
    ) -> DataFrame:
        """Return a feed's current rows on calendar dates, optionally filtered by span and symbols.

        ``since`` filters to arrivals on or after that date. Pass a custom selector as ``choose``
        to deduplicate only a subset of keys or to control the output layout.
        """
        symbols = None if symbols is None else SymbolSet.of(symbols)
        codes = None if symbols is None else symbols.codes
        deliveries_df, columns = self.dated(
            feed, as_of, span, since, codes
        ), _resolve_columns(feed, columns)
        if symbols and codes is None:
            return symbols.reduced(deliveries_df, lambda df: choose(df, columns))
        return choose(deliveries_df, columns)

    def bucket_count(self, feed: Feed) -> int:
        """Return the bucket count for a feed's panel, or 0 if it has no extra measures to add."""
        return (
            bucket_count(self.spark, self.landing.size(feed.source))
            if feed.extra
            else 0
        )

    @property
    def histories(self) -> MarketData:
        """The source that updates use to backfill history for symbols new to the store."""
        return self

    def index_returns(
        self,
        codes: Iterable[str],
        as_of: date | None = None,
        span: DateSpan | None = None,
    ) -> DataFrame:
        """Return the clean daily returns of the given indices."""
        return self.clean(INDEX_RETURNS, as_of=as_of, span=span, symbols=codes)

    def extract(
        self,
        feed: Feed,
        date_range: DateRange,
        symbols: Symbols | None = None,
        lookback: int | str = 0,
        lagged: bool = True,
        as_of: date | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Extract a feed's clean rows for a range of application months.

        See ``TradingCalendar.window`` for ``lookback`` and ``lagged``. ``symbols`` defaults to
        those eligible at any time in the range; an empty set returns no rows.
        """
        self.calendar.require_through(date_range)
        span = (
            self.calendar.window(date_range, feed.freq, lagged, lookback) or EMPTY_SPAN
        )
        df = self.clean(feed, columns, as_of, span, symbols)
        if symbols is None:
            # The universe covers most of a feed, so pushing this filter down would skip no data.
            return filter_by_symbols(
                df, get_eligible_symbols(self.snapshots(date_range))
            )
        return df

    def extract_returns(
        self,
        date_range: DateRange,
        symbols: Symbols | None = None,
        lookback: int = 0,
        indices: bool = True,
        as_of: date | None = None,
        ordered: bool = True,
    ) -> DataFrame:
        """Extract daily stock and index returns for the range, without lag, as a single panel.

        The result is sorted by date and symbol; pass ``ordered=False`` to avoid that shuffle.
        """
        df = self.extract(
            RETURNS, date_range, symbols, lookback, lagged=False, as_of=as_of
        )
        if indices:
            span = (
                self.calendar.window(date_range, lagged=False, lookback=lookback)
                or EMPTY_SPAN
            )
            df = df.unionByName(
                self.index_returns(self.rules.stored_indices, as_of, span)
            )
        return df.orderBy("base_dt", "sym_cd") if ordered else df

    def _indices_for(self, feed: str | None) -> master.IndexLists:
        """Return the index lists if needed; only index pages require the landed index directory."""
        return self.index_lists if feed in (None, "index_members") else {}


def _resolve_columns(feed: Feed, columns: Sequence[str] | None) -> list[str]:
    return list(feed.base if columns is None else columns)
