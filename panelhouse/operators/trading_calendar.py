"""The trading calendar: a date dimension for tables, and predicates and windows for jobs."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from panelhouse.functions.sql import is_in, literal
from panelhouse.periods import (
    FISCAL_LOOKBACKS,
    FREQUENCIES,
    SUPPORTED_FREQUENCIES,
    DateRange,
    DateSpan,
    is_month,
    parse_period,
)

_DAY = timedelta(days=1)
_PUBLIC_COLUMNS = (
    "cal_dt",
    "is_trading",
    "trading_no",
    "on_or_before",
    "on_or_after",
    "month_end_dt",
    "quarter_end_dt",
    "year_end_dt",
)


class OutsideCalendar(ValueError):
    """Raised when a job needs dates that the calendar does not cover."""


class TradingCalendar:
    """The weekdays in a span of whole years, excluding holidays.

    It holds four series of entries: trading days ('D') and the last trading day of each
    month ('M'), quarter ('Q') and year ('Y'). Everything here is bounded by the span, at
    366 rows a year regardless of data volume, so it is safe to broadcast or inline.
    """

    def __init__(
        self, spark: SparkSession, span: DateSpan, holidays: Iterable[date]
    ) -> None:
        self.spark = spark
        self.span = span
        self._closed = sorted({day for day in holidays if day.weekday() < 5})

    @classmethod
    def from_holidays(cls, holidays: DataFrame, span: DateSpan) -> TradingCalendar:
        """Build a calendar from a holiday table. Each task emits only distinct days in the span."""
        (days,) = (
            holidays.filter(span.covers("h_day"))
            .agg(F.expr("collect_set(h_day)"))
            .first()
        )
        return cls(holidays.sparkSession, span, days)

    @property
    def open_range(self) -> DateSpan:
        """The span of an unbounded range: all months except the first, which has no prior month."""
        return DateSpan(self.span.first.replace(month=2), self.span.last)

    def entries(self, series: str = "D", within: DateSpan | None = None) -> list[date]:
        """Return the entries of a series in ascending order, optionally limited to a span."""
        days = self._series[series]
        within = within or self.span
        return days[bisect_left(days, within.first) : bisect_right(days, within.last)]

    def contains(
        self, day: str, series: str = "D", within: DateSpan | None = None
    ) -> str:
        """Build a SQL predicate for series membership. It needs no join and supports pushdown."""
        days = self.entries(series, within)
        if series != "D" or not days:
            return is_in(day, days)
        holidays = [holiday for holiday in self._closed if days[0] < holiday < days[-1]]
        in_range = DateSpan(days[0], days[-1]).covers(day)
        return f"({in_range} AND weekday({day}) < 5 AND NOT {is_in(day, holidays)})"

    def require_through(self, date_range: DateRange) -> None:
        """Raise if a job's range ends after the calendar, since later rows would be dropped."""
        last = date_range[1] if isinstance(date_range, (tuple, list)) else date_range
        if last is not None and parse_period(last).last > self.span.last:
            raise OutsideCalendar(
                f"{last} is later than the calendar's end, {self.span.last}"
            )

    def resolve(self, date_range: DateRange) -> DateSpan | None:
        """Return the first and last trading day of a job's range, or ``None`` if it has none.

        A month or a pair snaps inward; a single day or year snaps back to one trading day.
        """
        if date_range is None:
            days = self.entries(within=self.open_range)
        elif isinstance(date_range, (tuple, list)):
            start, end = map(parse_period, date_range)
            days = self.entries(within=DateSpan(start.first, end.last))
        elif is_month(date_range):
            days = self.entries(within=parse_period(date_range))
        else:
            days = self.entries(
                within=DateSpan(date.min, parse_period(date_range).last)
            )[-1:]
        return DateSpan(days[0], days[-1]) if days else None

    def window(
        self,
        date_range: DateRange,
        freq: str = "D",
        lagged: bool = True,
        lookback: int | str = 0,
    ) -> DateSpan | None:
        """Return the span of data required for a job's range, or ``None`` if it is empty.

        ``lookback`` moves the start back by that many entries of ``freq``, or with '1Y' or
        '2Y' to the first quarter of an earlier year. Looking back past the calendar's start
        raises ``OutsideCalendar``. ``operators.ranges`` does this for whole tables of ranges.
        """
        if (freq, lagged) not in SUPPORTED_FREQUENCIES:
            raise ValueError(
                f"frequency {freq!r} is not supported with lagged={lagged}"
            )
        if lookback in FISCAL_LOOKBACKS and freq != "Q":
            raise ValueError(f"the look-back {lookback!r} applies to quarters only")
        requested = self.resolve(date_range)
        if requested is None:
            return None
        frequency = FREQUENCIES[freq]
        if lagged or freq != "D":
            requested = DateSpan(
                frequency.period_for(requested.first, lagged).first,
                frequency.period_for(requested.last, lagged).last,
            )
        days = self._series[frequency.series]
        start_idx = bisect_left(days, requested.first)
        end_idx = bisect_right(days, requested.last)
        if start_idx == end_idx:
            return None
        if lookback in FISCAL_LOOKBACKS:
            start = self._fiscal_start(start_idx, lookback)
            start_idx = bisect_left(days, start) if start >= self.span.first else -1
        else:
            start_idx -= int(lookback)
        if start_idx < 0:
            raise OutsideCalendar(
                f"the look-back {lookback!r} starts before {self.span.first}"
            )
        return (
            DateSpan(days[start_idx], days[end_idx - 1])
            if start_idx < end_idx
            else None
        )

    def table(self) -> DataFrame:
        """Return one row per day: its trading day number, nearest trading days and period ends."""
        return self._dimension.filter(self.span.covers("cal_dt")).selectExpr(
            *_PUBLIC_COLUMNS
        )

    def look_up(self, rows: DataFrame, day: str, **output_cols: str) -> DataFrame:
        """Add calendar attributes of a date expression, given as ``new_column="calendar column"``.

        This turns as-of lookups into a broadcast equi-join. The available columns are those of
        ``table`` plus ``prev_trading`` and ``next_trading``. An out-of-range date is clamped to a
        non-trading day just outside the span, and a null date yields nulls.
        """
        lower = literal(self.span.first - _DAY)
        upper = literal(self.span.last + _DAY)
        clamped = f"IF({day} < {lower}, {lower}, IF({day} > {upper}, {upper}, {day}))"
        return _join_calendar(rows, self._dimension, {"cal_dt": clamped}, output_cols)

    def look_up_entry(
        self, rows: DataFrame, series: str, entry_no: str, alias: str
    ) -> DataFrame:
        """Add the date of ``entry_no`` (1-based) in ``series``, or null if outside the calendar."""
        keys = {"series": series, "entry_no": entry_no}
        return _join_calendar(rows, self._entry_table, keys, {alias: "cal_dt"})

    def look_up_period(
        self, rows: DataFrame, day: str, freq: str, lagged: str, **output_cols: str
    ) -> DataFrame:
        """Add attributes of the data period that applies to a day's month, as in ``look_up``.

        The available columns are its ``series``, its entry numbers ``first_no`` and ``last_no``,
        and for quarters ``start_1Y`` and ``start_2Y``, the entries where those lookbacks start.
        An unsupported frequency yields nulls.
        """
        keys = {"month_dt": f"trunc({day}, 'month')", "freq": freq, "lagged": lagged}
        return _join_calendar(rows, self._period_table, keys, output_cols)

    def _fiscal_start(self, quarter_idx: int, lookback: str) -> date:
        """Return January 1 of the year in which a lookback from the given quarter starts."""
        quarters = self._series["Q"]
        year = quarters[min(quarter_idx, len(quarters) - 1)].year
        return date(year - FISCAL_LOOKBACKS[lookback], 1, 1)

    @cached_property
    def _series(self) -> dict[str, list[date]]:
        holidays = set(self._closed)
        ordinals = range(self.span.first.toordinal(), self.span.last.toordinal() + 1)
        days = [
            d
            for d in map(date.fromordinal, ordinals)
            if d.weekday() < 5 and d not in holidays
        ]
        series = {"D": days}
        for name in ("M", "Q", "Y"):
            months = FREQUENCIES[name].months
            period_ends = {(day.year, (day.month - 1) // months): day for day in days}
            series[name] = list(period_ends.values())
        return series

    @cached_property
    def _entry_table(self) -> DataFrame:
        entries = [
            {"series": series, "entry_no": entry_no, "cal_dt": day}
            for series, days in self._series.items()
            for entry_no, day in enumerate(days, start=1)
        ]
        schema = "series string, entry_no int, cal_dt date"
        return self.spark.createDataFrame(pa.Table.from_pylist(entries), schema)

    @cached_property
    def _period_table(self) -> DataFrame:
        years = range(self.span.first.year, self.span.last.year + 1)
        periods = [
            self._period_facts(date(year, month, 1), freq, lagged)
            for year in years
            for month in range(1, 13)
            for freq, lagged in SUPPORTED_FREQUENCIES
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(periods))

    def _period_facts(self, month: date, freq: str, lagged: bool) -> dict[str, object]:
        series = FREQUENCIES[freq].series
        period = FREQUENCIES[freq].period_for(month, lagged)
        days = self._series[series]
        start_idx = bisect_left(days, period.first)
        record = {"month_dt": month, "freq": freq, "lagged": lagged, "series": series}
        record |= {
            "first_no": start_idx + 1,
            "last_no": bisect_right(days, period.last),
        }
        for lookback in FISCAL_LOOKBACKS:
            start = self._fiscal_start(start_idx, lookback) if freq == "Q" else date.min
            # Entry numbers are 1-based, so a start before the calendar (0) matches no entry.
            record[f"start_{lookback}"] = bisect_left(days, start) + (
                start >= self.span.first
            )
        return record

    @cached_property
    def _dimension(self) -> DataFrame:
        """The date dimension in one small partition, padded with a non-trading day at each end."""
        n_days = (self.span.last - self.span.first).days + 1
        trading_dt = "IF(is_trading, cal_dt, NULL)"

        def cumulative_window(direction: str, end_offset: int) -> str:
            frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {end_offset} PRECEDING"
            return f"OVER (ORDER BY cal_dt {direction} {frame})"

        return (
            self.spark.range(-1, n_days + 1, numPartitions=1)
            .selectExpr(f"date_add({literal(self.span.first)}, int(id)) AS cal_dt")
            .selectExpr("*", f"{self.contains('cal_dt')} AS is_trading")
            .selectExpr(
                "*",
                f"int(count_if(is_trading) {cumulative_window('ASC', 0)}) AS trading_no",
                f"max({trading_dt}) {cumulative_window('ASC', 0)} AS on_or_before",
                f"max({trading_dt}) {cumulative_window('ASC', 1)} AS prev_trading",
                f"min({trading_dt}) {cumulative_window('DESC', 0)} AS on_or_after",
                f"min({trading_dt}) {cumulative_window('DESC', 1)} AS next_trading",
                *(
                    f"max({trading_dt}) OVER (PARTITION BY trunc(cal_dt, '{unit}')) AS {unit}_end_dt"
                    for unit in ("month", "quarter", "year")
                ),
            )
        )


def _join_calendar(
    rows: DataFrame,
    table: DataFrame,
    keys: Mapping[str, str],
    output_cols: Mapping[str, str],
) -> DataFrame:
    """Left-join a calendar table. ``keys`` maps its join keys to expressions on ``rows``."""
    lookup = table.selectExpr(
        *(f"{column} AS _key_{column}" for column in keys),
        *(f"{source} AS {alias}" for alias, source in output_cols.items()),
    )
    cond = " AND ".join(f"({expr}) = _key_{column}" for column, expr in keys.items())
    return rows.join(broadcast(lookup), F.expr(cond), "left").drop(
        *(f"_key_{c}" for c in keys)
    )
