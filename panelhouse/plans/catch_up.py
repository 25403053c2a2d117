"""Catch-up runs that apply a range of missed monthly updates to a store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from panelhouse.functions.sql import is_in, literal
from panelhouse.functions.symbols import to_vendor_code
from panelhouse.operators.skew import lookup_join
from panelhouse.operators.universe import get_eligible_symbols, split_known
from panelhouse.periods import DateRange, previous_month_span, month_range, parse_month
from panelhouse.plans.derived import Derivations
from panelhouse.plans.exchange import get_latest_month
from panelhouse.plans.market import MarketData
from panelhouse.plans.store import ResearchStore
from panelhouse.plans.update import update_store
from panelhouse.runtime import materialize, new_folder, run_concurrently
from panelhouse.sources.feeds import PANEL_FEEDS, Feed


def catch_up(
    market: MarketData,
    store: ResearchStore,
    first_month: str,
    last_month: str,
    day_of_month: int = 2,
    derivations: Derivations | None = None,
) -> None:
    """Run the updates for a range of months in order, each as of its own ``day_of_month``.

    An interrupted run resumes from the latest stored month, the only one that can be incomplete.
    """
    store.require_loaded()
    latest_month = get_latest_month(store) or ""
    months = [
        month for month in month_range(first_month, last_month) if month >= latest_month
    ]
    if len(months) > 1:
        market = _PrefetchedMarketData(market, store, (months[0], months[-1]))
    for month in months:
        run_date = parse_month(month).replace(day=day_of_month)
        update_store(market, store, run_date, month, derivations)


class _PrefetchedMarketData(MarketData):
    """Landed data that is prefetched once to avoid full scans in every month of a catch-up.

    This covers the exchange responses and each feed's full history for the few new symbols.
    """

    def __init__(
        self, market: MarketData, store: ResearchStore, months: tuple[str, str]
    ) -> None:
        super().__init__(
            market.spark, market.landing.folder, market.rules, market.landing.filed
        )
        self.calendar = market.calendar
        self._snapshots = materialize(market.snapshots(months))
        self._histories = MarketData(
            self.spark, new_folder(self.spark, "histories"), self.rules
        )
        self._histories.calendar = market.calendar

        backfill_symbols = _find_symbols_missing_history(store, self._snapshots)
        codes = materialize(
            backfill_symbols.selectExpr(f"{to_vendor_code('sym_cd')} AS vendor_cd")
        )
        run_concurrently(
            self.spark, [partial(self._set_aside, feed, codes) for feed in PANEL_FEEDS]
        )

    def snapshots(self, months: DateRange = None) -> DataFrame:
        return self._snapshots.filter(is_in("base_dt", self.snapshot_dates(months)))

    @property
    def histories(self) -> MarketData:
        return self._histories

    def _set_aside(self, feed: Feed, codes: DataFrame) -> None:
        landed = self.landing.read(feed.source)
        deliveries = lookup_join(landed, codes, ["vendor_cd"], "delivery_id")
        deliveries.hint("rebalance").write.parquet(
            self._histories.landing.path(feed.source)
        )


def _find_symbols_missing_history(
    store: ResearchStore, new_snapshots: DataFrame
) -> DataFrame:
    """Return the stored and incoming eligible symbols that need a history backfill.

    Symbols from completed months that already have returns are excluded.
    """
    stored = completed = store.symbols("month_end")
    if unfinished := store.unfinished_run():
        completed = stored.filter(
            f"first_dt < {literal(previous_month_span(unfinished.month).first)}"
        )
    loaded_symbols, _ = split_known(completed, store.symbols("returns"))
    all_symbols = (
        stored.selectExpr("sym_cd")
        .union(get_eligible_symbols(new_snapshots))
        .distinct()
    )
    _, backfill_symbols = split_known(all_symbols, loaded_symbols)
    return backfill_symbols
