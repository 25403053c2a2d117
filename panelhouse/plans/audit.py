"""Data completeness checks for each month's investable symbols, using only the store."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.operators.panels import union_with_table_name
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.periods import FREQUENCIES
from panelhouse.plans.store import HEADLINE_MEASURES, ResearchStore
from panelhouse.sources.feeds import PANEL_FEEDS, RETURNS, Feed

_DAY_BIT = "shiftleft(1L, day(base_dt) - 1)"


def audit_completeness(store: ResearchStore, run_date: date) -> DataFrame:
    """Count the required, missing and null-valued dates per eligible snapshot row and panel.

    A month requires its own returns before ``run_date`` and the lagged period of every other
    panel. These dates always fall in one calendar month, so they are compared as day bitmasks
    rather than exploded into one row per date.
    """
    store.require_loaded()
    calendar = store.calendar()
    snapshots = store["month_end"]
    calendar.require_through(run_date)
    members = snapshots.read(["base_mt", "sym_cd"], where="sym_obj")
    months = [month + timedelta(days=31) for month in snapshots.months()]

    def audit_feed(feed: Feed) -> DataFrame:
        is_null = f"{HEADLINE_MEASURES[feed.table]} IS NULL"
        stored_masks = (
            store[feed.table]
            .read()
            .groupBy("sym_cd", expr("trunc(base_dt, 'month') AS month_dt"))
            .agg(
                expr(f"bit_or({_DAY_BIT}) AS present"),
                expr(f"bit_or({_DAY_BIT}) FILTER (WHERE {is_null}) AS empty"),
            )
        )
        # One row per month, so it is safe to broadcast.
        required_masks = broadcast(
            _build_required_day_masks(calendar, feed, months, run_date)
        )
        lowest_set_bit = "bit_count((missing & -missing) - 1)"
        return (
            members.join(required_masks, "base_mt")
            .join(stored_masks, ["sym_cd", "month_dt"], "left")
            .selectExpr("*", "needed & ~coalesce(present, 0) AS missing")
            .selectExpr(
                *members.columns,
                "bit_count(needed) AS n_needed",
                "bit_count(missing) AS n_missing",
                f"IF(missing > 0, date_add(month_dt, {lowest_set_bit}), NULL) AS first_missing",
                "bit_count(needed & coalesce(empty, 0)) AS n_empty",
            )
        )

    findings = union_with_table_name(
        {feed.table: audit_feed(feed) for feed in PANEL_FEEDS}
    )
    return findings.selectExpr(*members.columns, "* EXCEPT (base_mt, sym_cd)")


def _build_required_day_masks(
    calendar: TradingCalendar, feed: Feed, months: list[date], run_date: date
) -> DataFrame:
    """Build a bitmask per application month of the days in ``month_dt`` required from a feed."""
    masks = {"base_mt": [], "month_dt": [], "needed": []}
    for month in months:
        period = FREQUENCIES[feed.freq].period_for(month, lagged=feed is not RETURNS)
        cutoff = run_date if feed is RETURNS else date.max
        days = [day for day in calendar.entries(feed.freq, period) if day < cutoff]
        masks["base_mt"].append(f"{month:%Y-%m}")
        masks["month_dt"].append(period.last.replace(day=1))
        masks["needed"].append(sum(1 << day.day - 1 for day in days))
    schema = pa.schema(zip(masks, (pa.string(), pa.date32(), pa.int64())))
    return calendar.spark.createDataFrame(pa.table(masks, schema))
