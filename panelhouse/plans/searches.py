"""Incremental search for the history of symbols that a feed has never covered.

A symbol with no stored rows needs a full backfill as soon as the vendor delivers data for it.
Some never receive any and would trigger a full history scan on every run. To avoid this, the store
keeps a per-symbol watermark of the arrivals already searched, and the next search resumes there.

A watermark describes the landed feed, not the store, so a stale one is still valid: if a run is
interrupted before writing its watermarks, the next run just scans slightly more data.
"""

from __future__ import annotations

import hashlib
import logging
from datetime import date

from pyspark.sql import DataFrame

from panelhouse.functions.sql import literal
from panelhouse.operators.symbol_sets import SymbolSet
from panelhouse.periods import DateSpan
from panelhouse.plans.market import MarketData
from panelhouse.plans.store import ResearchStore
from panelhouse.runtime import materialize_with_metrics
from panelhouse.sources.feeds import Feed

log = logging.getLogger(__name__)


class HistorySearch:
    """Searches a feed, as of a run day, for ever-eligible symbols missing from its panel.

    Search watermarks are stored in ``store.awaited(feed)``. Delete a symbol's row there to force
    a full scan for it on the next run, e.g. after restoring old files to the landing folder.
    """

    def __init__(
        self, market: MarketData, store: ResearchStore, feed: Feed, as_of: date
    ) -> None:
        self.market = market
        self.store = store
        self.feed = feed
        self.as_of = as_of
        self.notes = store.awaited(feed)

    def find(self, span: DateSpan, columns: list[str]) -> list[DataFrame]:
        """Return the missing symbols' clean rows within ``span``, using at most two scans.

        A full scan covers symbols without a watermark. An incremental scan covers the rest:
        they had no earlier deliveries, so the later ones contain all their current rows.
        """
        missing_df, (n_missing, n_watermarked, min_watermark) = (
            materialize_with_metrics(
                self._with_notes(self._lacking(), self._notes_cover(span)),
                "count(*)",
                "count(searched_until)",
                "min(searched_until)",
            )
        )
        log.info(
            "%d symbols lack %s, %d of them noted",
            n_missing,
            self.feed.table,
            n_watermarked,
        )
        groups = [
            (
                missing_df.filter("searched_until IS NULL"),
                n_missing - n_watermarked,
                None,
            ),
            (
                missing_df.filter("searched_until IS NOT NULL"),
                n_watermarked,
                min_watermark,
            ),
        ]
        fetch = self.market.histories.clean
        return [
            fetch(
                self.feed,
                columns,
                self.as_of,
                span,
                SymbolSet.counted(symbols_df, count),
                since,
            )
            for symbols_df, count, since in groups
            if count
        ]

    def note(self, span: DateSpan, afresh: bool = False) -> None:
        """Record that the symbols still missing have no deliveries dated within ``span``.

        Deliveries may land some time after they are received, so the watermark lags the run day
        (or today, if earlier) by the landing delay.
        """
        watermark = min(self.as_of, date.today()) - self.market.rules.landing_delay
        watermarks_df = self._with_notes(
            self._lacking(), not afresh and self.notes.exists
        ).selectExpr(
            "sym_cd",
            f"coalesce(awaited_since, {literal(self.as_of)}) AS awaited_since",
            f"{literal(watermark)} AS searched_until",
        )
        first, last = map(str, span)
        self.notes.overwrite(
            watermarks_df, {"first": first, "last": last, "scope": self._scope(span)}
        )

    def _lacking(self) -> DataFrame:
        known_df = self.store.symbols(self.feed.table)
        return self.store.universe().join(known_df, "sym_cd", "left_anti")

    def _with_notes(self, symbols_df: DataFrame, use_watermarks: bool) -> DataFrame:
        if use_watermarks:
            return symbols_df.join(self.notes.read(), "sym_cd", "left")
        return symbols_df.selectExpr(
            "*", "date(NULL) awaited_since", "date(NULL) searched_until"
        )

    def _notes_cover(self, span: DateSpan) -> bool:
        """Check if the last search covered ``span`` with the same landing folder and calendar."""
        if not (metadata := self.notes.marks):
            return False
        searched_span = DateSpan(
            date.fromisoformat(metadata["first"]), date.fromisoformat(metadata["last"])
        )
        is_covered = (
            searched_span.first <= span.first and span.last <= searched_span.last
        )
        return is_covered and metadata["scope"] == self._scope(searched_span)

    def _scope(self, span: DateSpan) -> str:
        # Hash the trading days too: cancelling a market closure makes skipped deliveries valid.
        hash_inputs = [
            self.market.landing.folder,
            *map(str, self.market.calendar.entries("D", span)),
        ]
        return hashlib.sha256(" ".join(hash_inputs).encode()).hexdigest()
