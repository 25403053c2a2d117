"""Report how added or cancelled market closures affect a calendar and the data that depends on it.

Each report lists the items whose date differs between the ``old`` and ``new`` calendars, as
``kind``, ``item``, ``old_dt`` and ``new_dt``. Null means the item has no date in that calendar.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from panelhouse.functions.sql import is_in, literal
from panelhouse.operators.ranges import resolve_request_windows
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.runtime import create_local_df
from panelhouse.sources.feeds import Feed

_SERIES = ("D", "M", "Q", "Y")
_REQUEST_COLUMNS = ("req_id", "lo", "hi", "lagged", "freq", "start_offset")


class CalendarChange:
    """The diff between two calendars covering the same date range."""

    def __init__(self, old: TradingCalendar, new: TradingCalendar) -> None:
        self.old = old
        self.new = new

    def __bool__(self) -> bool:
        return self.old.entries() != self.new.entries()

    def lost(self, freq: str) -> list[date]:
        """Return the dates that are no longer trading days ('D') or month, quarter or year ends."""
        return sorted(set(self.old.entries(freq)) - set(self.new.entries(freq)))

    def gained(self, freq: str) -> list[date]:
        """Return the dates added to the calendar at the given frequency."""
        return sorted(set(self.new.entries(freq)) - set(self.old.entries(freq)))

    def days(self, freq: str) -> list[date]:
        """Return all removed and added dates, sorted."""
        return sorted(self.lost(freq) + self.gained(freq))

    def entries(self) -> DataFrame:
        """Return the changed calendar entries; ``kind`` is the frequency and ``item`` the date."""
        removed = [
            (freq, str(day), day, None) for freq in _SERIES for day in self.lost(freq)
        ]
        added = [
            (freq, str(day), None, day) for freq in _SERIES for day in self.gained(freq)
        ]
        schema = "kind string, item string, old_dt date, new_dt date"
        return create_local_df(self.old.spark, schema, removed + added)

    def windows(self, requests: DataFrame) -> DataFrame:
        """Return the requests whose window bounds changed, with ``kind`` 'start_dt' or 'end_dt'.

        A single scan resolves each request against both calendars, avoiding a shuffle.
        """
        df = requests.selectExpr(*_REQUEST_COLUMNS).filter(literal(bool(self)))
        for prefix, calendar in (("old", self.old), ("new", self.new)):
            renames = {"start_dt": f"{prefix}_start", "end_dt": f"{prefix}_end"}
            df = (
                resolve_request_windows(df, calendar)
                .drop("n_entries")
                .withColumnsRenamed(renames)
            )
        unpivot_expr = (
            "stack(2, 'start_dt', old_start, new_start, 'end_dt', old_end, new_end)"
        )
        return (
            df.selectExpr("req_id", f"{unpivot_expr} AS (kind, old_dt, new_dt)")
            .filter("NOT old_dt <=> new_dt")
            .selectExpr("kind", "string(req_id) AS item", "old_dt", "new_dt")
        )

    def deliveries(self, current: DataFrame, feed: Feed) -> DataFrame:
        """Return the current rows that move on or off the feed's calendar; ``kind`` is the feed."""
        is_removed = is_in("base_dt", self.lost(feed.freq))
        return current.filter(is_in("base_dt", self.days(feed.freq))).selectExpr(
            f"{literal(feed.source)} AS kind",
            "string(delivery_id) AS item",
            f"IF({is_removed}, base_dt, NULL) AS old_dt",
            f"IF({is_removed}, NULL, base_dt) AS new_dt",
        )
