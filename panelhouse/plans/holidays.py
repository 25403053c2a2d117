"""Load the holiday table, refresh its current year, and report the impact of calendar changes."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.functions.dates import parse_date
from panelhouse.functions.sql import literal
from panelhouse.operators.calendar_changes import CalendarChange
from panelhouse.operators.holidays import (
    get_holiday_pages,
    holiday_responses,
    parse_holidays,
    get_valid_holidays,
    get_invalid_holidays,
)
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.periods import FREQUENCIES, DateSpan
from panelhouse.plans.exchange import quarantine_lookups
from panelhouse.plans.market import MarketData
from panelhouse.plans.store import ResearchStore
from panelhouse.runtime import (
    create_local_df,
    materialize_with_metrics,
    run_concurrently,
    union_all,
)
from panelhouse.sources.feeds import FEEDS, STOCK_FEEDS

log = logging.getLogger(__name__)

_FINDING_SCHEMA = "table_name string, base_dt date, effect string, n_rows bigint"


def load_holidays(
    market: MarketData, store: ResearchStore, as_of: date | None = None
) -> DataFrame:
    """Overwrite the holiday table and return it, quarantining unparseable records."""
    df = market.listed_holidays(as_of)
    stored_df, *_ = run_concurrently(
        market.spark,
        [
            partial(store["holidays"].overwrite, get_valid_holidays(df)),
            partial(
                store.quarantine("unreadable_holidays").overwrite,
                get_invalid_holidays(df),
            ),
            partial(quarantine_lookups, market, store),
        ],
    )
    return stored_df


def refresh_holidays(market: MarketData, store: ResearchStore, run_date: date) -> bool:
    """Replace the holidays from the run date's year onward with that year's latest list.

    New closures are added and cancelled ones removed. Affected stored dates are written to the
    ``invalidated_dates`` report first, so an interruption cannot lose them. Returns ``False``
    and leaves the table unchanged if the year has no well-formed list.
    """
    year = run_date.year
    responses_df = holiday_responses(
        market.landing.read("lookup_responses", run_date), year, year
    )
    page_df = get_holiday_pages(responses_df).filter("records IS NOT NULL")
    page_df, (n_pages,) = materialize_with_metrics(page_df, "count(*)")
    if not n_pages:
        log.warning("no readable holiday list for %d; the stored holidays stay", year)
        return False
    old_df = store["holidays"].read()
    new_df = old_df.filter(f"year(h_day) < {year}").unionByName(
        get_valid_holidays(parse_holidays(page_df))
    )
    # Manual closures apply to both calendars, even when a refresh removes them from the table.
    manual_df = market.landing.read("manual_holidays").selectExpr(
        f"{parse_date('h_day')} AS h_day"
    )
    if change := _diff_calendars(market, old_df, new_df, always=manual_df):
        report_invalidated_dates(store, change, run_date)
    store["holidays"].overwrite(new_df)
    return True


def report_invalidated_dates(
    store: ResearchStore, change: CalendarChange, run_date: date
) -> None:
    """Upsert mismatches between stored panels and the calendar into ``invalidated_dates``.

    A date is 'invalidated' if it has ``n_rows`` stored rows but was removed from its table's
    calendar. It is 'admitted' if it was added to the calendar within the stored periods, so its
    rows are missing. A shifted period end produces one of each. Only the affected months are read,
    and no panel is modified: fix the panels with ``repair_drift`` and the snapshots with a reload.
    """
    invalidated_dfs, admitted_rows = [], []
    for feed in STOCK_FEEDS:
        table = store[feed.table]
        if not (table.exists and (span := table.span())):
            continue
        if feed.freq != "D":
            first, last = (
                FREQUENCIES[feed.freq].period_for(day, lagged=False) for day in span
            )
            span = DateSpan(first.first, last.last)
        if removed_dates := list(filter(span.holds, change.lost(feed.freq))):
            df = table.read_at(removed_dates).selectExpr(
                f"{literal(feed.table)} AS table_name",
                "base_dt",
                "'invalidated' AS effect",
            )
            invalidated_dfs.append(
                df.groupBy(df.columns).agg(expr("count(*) AS n_rows"))
            )
        added_dates = filter(span.holds, change.gained(feed.freq))
        admitted_rows += [(feed.table, day, "admitted", 0) for day in added_dates]
    if invalidated_dfs or admitted_rows:
        log.warning(
            "the calendar has changed under stored rows; see the report invalidated_dates"
        )
        report_df = union_all(
            [
                create_local_df(store.spark, _FINDING_SCHEMA, admitted_rows),
                *invalidated_dfs,
            ]
        )
        report_df = report_df.selectExpr(f"{literal(run_date)} AS run_dt", "*")
        store.report("invalidated_dates").merge(
            report_df, ["run_dt", "table_name", "base_dt"]
        )


def invalidated_dates(store: ResearchStore) -> DataFrame:
    """Read the cumulative ``invalidated_dates`` report; the result is empty if none exists."""
    report = store.report("invalidated_dates")
    if report.exists:
        return report.read()
    return create_local_df(store.spark, f"run_dt date, {_FINDING_SCHEMA}", [])


def report_calendar_change(
    market: MarketData,
    store: ResearchStore,
    run_date: date,
    old_df: DataFrame,
    new_df: DataFrame,
) -> DataFrame:
    """Report all differences between two holiday tables and return the run date's report.

    The ``calendar_changes`` report lists the calendar entries, requested windows and current
    vendor rows whose dates are removed, added or changed; see ``CalendarChange``. Feeds are read
    only for the changed dates. A rerun replaces the rows for the same run date.
    """
    change = _diff_calendars(market, old_df, new_df)
    change_dfs = [
        change.entries(),
        change.windows(market.landing.read("range_requests")),
    ]
    for feed in FEEDS:
        if changed_dates := change.days(feed.freq):
            current_df = market.current(
                feed, ["delivery_id"], span=DateSpan.around(changed_dates)
            )
            change_dfs.append(change.deliveries(current_df, feed))
    df = union_all(change_dfs).selectExpr(f"{literal(run_date)} AS run_dt", "*")
    return store.report("calendar_changes", "run_dt").replace(
        f"run_dt = {literal(run_date)}", df
    )


def _diff_calendars(
    market: MarketData,
    old_df: DataFrame,
    new_df: DataFrame,
    always: DataFrame | None = None,
) -> CalendarChange:
    """Compare two holiday tables' calendars, collecting their distinct holidays in a single job."""
    span = market.rules.calendar_span()
    sides = {"before": old_df, "after": new_df, "both": always}
    holidays_df = union_all(
        df.selectExpr("h_day", f"'{side}' AS side")
        for side, df in sides.items()
        if df is not None
    )
    agg_exprs = (
        f"collect_set(h_day) FILTER (WHERE side != '{x}')" for x in ("after", "before")
    )
    old, new = holidays_df.filter(span.covers("h_day")).selectExpr(*agg_exprs).first()
    return CalendarChange(
        *(TradingCalendar(market.spark, span, dates) for dates in (old, new))
    )
