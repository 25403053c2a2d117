"""Date spans and period arithmetic for job arguments."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from panelhouse.functions.sql import literal

Bound = str | int | date
DateRange = Bound | tuple[Bound, Bound] | None
"""One period, a pair of periods, or ``None`` for the whole calendar."""

FISCAL_LOOKBACKS = {"1Y": 1, "2Y": 2}

_YEAR_OR_MONTH = re.compile(r"([0-9]{4})(?:-([0-9]{1,2}))?")
_DAY = re.compile(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}")


class DateSpan(NamedTuple):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def covers(self, date_expr: str = "base_dt") -> str:
        """Build a SQL predicate that checks whether a date expression is in the span."""
        return f"{date_expr} BETWEEN {literal(self.first)} AND {literal(self.last)}"

    def holds(self, day: date) -> bool:
        """Return whether the span contains ``day``."""
        return self.first <= day <= self.last

    def overlaps(self, other: DateSpan) -> bool:
        """Return whether the two spans share at least one day."""
        return max(self.first, other.first) <= min(self.last, other.last)

    @classmethod
    def around(cls, days: Sequence[date]) -> DateSpan:
        """Return the shortest span containing all ``days``, or an empty span if there are none."""
        return cls(min(days), max(days)) if days else EMPTY_SPAN


EMPTY_SPAN = DateSpan(date.max, date.min)
UNBOUNDED_SPAN = DateSpan(date.min, date.max)


class Frequency(NamedTuple):
    """A data frequency and its mapping from application months to data periods.

    A lagged lookup takes the ``months``-long period containing the previous month, then goes
    back ``lag`` more periods to allow for reporting delay.
    ``series`` names the calendar series that provides the data's dates.
    """

    series: str
    months: int
    lag: int

    def period_for(self, day: date, lagged: bool) -> DateSpan:
        """Return the data period that applies to the month of ``day``."""
        month = day.year * 12 + day.month - 1
        period = (
            (month - 1) // self.months - self.lag if lagged else month // self.months
        )
        return _month_span(period * self.months, self.months)


FREQUENCIES = {
    "D": Frequency(series="D", months=1, lag=0),
    "ME": Frequency(series="M", months=1, lag=0),
    "M": Frequency(series="M", months=1, lag=1),
    "Q": Frequency(series="Q", months=3, lag=1),
    "Y": Frequency(series="Y", months=12, lag=1),
}
# Valid (frequency, lagged) pairs. 'ME', the prior month-end snapshot, is always lagged.
SUPPORTED_FREQUENCIES = [
    (freq, lagged)
    for freq in FREQUENCIES
    for lagged in (True, False)
    if lagged or freq != "ME"
]


def parse_period(bound: Bound) -> DateSpan:
    """Parse a year, month or day (yyyy, yyyy-M(M), yyyyMMdd or yyyy-MM-dd) into a span."""
    text = str(bound)
    if _DAY.fullmatch(text):
        day = date.fromisoformat(text)
        return DateSpan(day, day)
    match = _YEAR_OR_MONTH.fullmatch(text)
    if match and match[2] is None:
        return year_span(int(match[1]))
    if match and 1 <= int(match[2]) <= 12:
        return _month_span(int(match[1]) * 12 + int(match[2]) - 1, 1)
    raise ValueError(f"{text!r} is not a year, month or day")


def is_month(bound: Bound) -> bool:
    """Return whether a bound is formatted as a month."""
    match = _YEAR_OR_MONTH.fullmatch(str(bound))
    return bool(match and match[2])


def parse_month(month: str) -> date:
    """Parse yyyy-MM or yyyy-M into the first day of that month."""
    if not is_month(month):
        raise ValueError(f"{month!r} is not a month")
    return parse_period(month).first


def month_text(month: str) -> str:
    """Normalize a month to the storage format, yyyy-MM."""
    return f"{parse_month(month):%Y-%m}"


def month_range(first: str, last: str) -> list[str]:
    """Return the months from ``first`` to ``last``, inclusive, as yyyy-MM."""
    start, end = (
        day.year * 12 + day.month - 1 for day in map(parse_month, (first, last))
    )
    return [f"{_month_start(month):%Y-%m}" for month in range(start, end + 1)]


def previous_month_span(month: str) -> DateSpan:
    """Return the span of the previous month, which supplies an application month's data."""
    return FREQUENCIES["ME"].period_for(parse_month(month), lagged=True)


def months_earlier(day: date, n_months: int) -> date:
    """Return the first day of the month ``n_months`` before the month of ``day``."""
    return _month_start(max(day.year * 12 + day.month - 1 - n_months, 12))


def quarter_span(year: int, offset: int) -> DateSpan:
    """Return the span of the quarter at ``offset`` (which may be negative) from Q1 of ``year``."""
    return _month_span(year * 12 + offset * 3, 3)


def year_span(first: int, last: int | None = None) -> DateSpan:
    """Return the span of one calendar year, or of all years from ``first`` to ``last``."""
    return DateSpan(date(first, 1, 1), date(first if last is None else last, 12, 31))


def _month_start(month: int) -> date:
    return date(month // 12, month % 12 + 1, 1)


def _month_span(first: int, n_months: int) -> DateSpan:
    return DateSpan(
        _month_start(first), _month_start(first + n_months) - timedelta(days=1)
    )
