"""Resolve, expand and shift date range requests in bulk.

A request has a ``req_id`` and the bounds ``lo`` and ``hi``, each a year, month or day. Some
operators also read ``lagged`` (null means true), ``freq`` (null means 'D') and
``start_offset`` (null means 0). Every step is a projection or a broadcast equi-join to the
calendar, so the requests are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelhouse.functions.dates import (
    month_key,
    month_no,
    month_start,
    is_month_string,
    period_end,
    period_start,
)
from panelhouse.functions.sql import is_in, literal, matches
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.periods import FISCAL_LOOKBACKS, FREQUENCIES, SUPPORTED_FREQUENCIES

LAGGED = "coalesce(lagged, true)"
FREQ = "coalesce(freq, 'D')"
IS_FISCAL = f"({is_in('start_offset', FISCAL_LOOKBACKS)} <=> true)"


def resolve_ranges(requests: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Add ``first_dt`` and ``last_dt``, each range's first and last trading day.

    A pair of bounds or a single month snaps inward to trading days. A single day or year snaps
    back to one trading day. Requests without bounds use the calendar's ``open_range``.
    Invalid and empty ranges get nulls.
    """
    return _snap_to_trading_days(requests, calendar).selectExpr(
        *requests.columns, "first_dt", "last_dt"
    )


def unsupported_requests(requests: DataFrame) -> DataFrame:
    """Return the requests whose frequency is unknown or unsupported for their ``lagged`` value."""
    valid_lagged, valid_unlagged = (
        is_in(
            FREQ,
            [
                freq
                for freq, supported_lag in SUPPORTED_FREQUENCIES
                if supported_lag == lag
            ],
        )
        for lag in (True, False)
    )
    return requests.filter(f"NOT IF({LAGGED}, {valid_lagged}, {valid_unlagged})")


def expand_requests(requests: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Explode each request into one row per usable data date ``cal_dt``, numbered by ``day_no``.

    Daily requests yield trading days; other frequencies yield period ends. Lagged requests look
    back as described in ``periods.Frequency`` and always cover whole months.
    """
    # Guard against empty ranges, for which ``sequence`` would count down.
    numbered = _with_entry_range(requests, calendar).selectExpr(
        "*",
        "explode(IF(_first_no <= _last_no, sequence(_first_no, _last_no), NULL)) AS _no",
    )
    return calendar.look_up_entry(numbered, "_series", "_no", "cal_dt").selectExpr(
        *requests.columns, "cal_dt", "_no - _first_no + 1 AS day_no"
    )


def resolve_request_windows(
    requests: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Add ``start_dt``, ``end_dt`` and ``n_entries`` for each request, including its lookback.

    An integer ``start_offset`` moves the start back that many entries of the request's
    frequency, or forward if negative. For quarters, '1Y' and '2Y' move it to the first quarter
    of one or two years earlier. Requests with no dates, an unsupported offset or a start
    outside the calendar get nulls. The ranges are never expanded.
    """
    fiscal_cases = " ".join(
        f"WHEN start_offset = '{y}' THEN _start_{y}" for y in FISCAL_LOOKBACKS
    )
    start_no = f"""CASE WHEN _first_no > _last_no OR freq = 'ME' THEN NULL
                        WHEN start_offset IS NULL THEN _first_no
                        WHEN {matches("start_offset", "-?[0-9]{1,9}")}
                            THEN _first_no - try_cast(start_offset AS INT)
                        {fiscal_cases} END"""
    windows = _with_entry_range(requests, calendar).selectExpr(
        "*", f"{start_no} AS _start_no"
    )
    windows = calendar.look_up_entry(windows, "_series", "_start_no", "start_dt")
    windows = calendar.look_up_entry(windows, "_series", "_last_no", "_end")
    return windows.selectExpr(
        *requests.columns,
        "start_dt",
        "IF(start_dt IS NOT NULL, _end, NULL) AS end_dt",
        "IF(start_dt IS NOT NULL, _last_no - _start_no + 1, NULL) AS n_entries",
    )


def get_overlapping_periods(
    requests: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Count each request's trading days per overlapping month, quarter and year."""
    stack_args = ", ".join(
        f"'{unit}', {FREQUENCIES[unit].months}" for unit in ("M", "Q", "Y")
    )
    first_period, last_period = (
        f"{month_no(day)} div _months" for day in ("first_dt", "last_dt")
    )
    periods = (
        resolve_ranges(requests.selectExpr("req_id", "lo", "hi"), calendar)
        .selectExpr("*", f"stack(3, {stack_args}) AS (unit, _months)")
        .selectExpr("*", f"explode(sequence({first_period}, {last_period})) AS _period")
        .selectExpr(
            "*",
            f"last_day({month_start('(_period + 1) * _months - 1')}) AS _period_end",
        )
        .selectExpr(
            "*",
            f"date_sub(greatest(first_dt, {month_start('_period * _months')}), 1) AS _eve",
            "least(last_dt, _period_end) AS _until",
        )
    )
    periods = calendar.look_up(periods, "_eve", _before="trading_no")
    periods = calendar.look_up(periods, "_until", _through="trading_no")
    return periods.selectExpr(
        "req_id",
        "unit",
        f"{month_key('_period_end')} AS period_mt",
        "_through - _before AS n_days",
    ).filter("n_days > 0")


def _snap_to_trading_days(requests: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Add ``first_dt`` and ``last_dt``, plus structs pairing each with its trading-day number."""
    is_unbounded = "lo IS NULL AND hi IS NULL"
    default_range = calendar.open_range
    bounded = requests.selectExpr(
        "*",
        f"IF({is_unbounded}, {literal(default_range.first)}, {period_start('lo')}) AS _from",
        f"IF({is_unbounded}, {literal(default_range.last)}, {period_end('coalesce(hi, lo)')}) AS _to",
    )
    roll_forward = "struct(on_or_after AS day, trading_no + int(NOT is_trading) AS no)"
    roll_backward = "struct(on_or_before AS day, trading_no AS no)"
    snapped = calendar.look_up(bounded, "_from", _inward=roll_forward)
    snapped = calendar.look_up(snapped, "_to", _last=roll_backward)
    first_day = f"IF(hi IS NULL AND NOT {is_month_string('lo')}, _last, _inward)"
    return snapped.selectExpr("*", f"{first_day} AS _first").selectExpr(
        "*",
        "IF(_first.day <= _last.day, _first.day, NULL) AS first_dt",
        "IF(_first.day <= _last.day, _last.day, NULL) AS last_dt",
    )


def _with_entry_range(requests: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Add ``_series``, ``_first_no`` and ``_last_no``: the calendar entries a request covers."""
    fiscal_starts = {
        f"_start_{name}": f"int(start_{name})" for name in FISCAL_LOOKBACKS
    }
    start_cols = {"_series": "series", "_from_no": "int(first_no)", **fiscal_starts}
    resolved = _snap_to_trading_days(requests, calendar)
    resolved = calendar.look_up_period(resolved, "first_dt", FREQ, LAGGED, **start_cols)
    resolved = calendar.look_up_period(
        resolved, "last_dt", FREQ, LAGGED, _to_no="int(last_no)"
    )
    is_unlagged_daily = f"_series = 'D' AND NOT {LAGGED}"
    return resolved.selectExpr(
        *requests.columns,
        *fiscal_starts,
        "_series",
        f"IF({is_unlagged_daily}, _first.no, _from_no) AS _first_no",
        f"IF({is_unlagged_daily}, _last.no, _to_no) AS _last_no",
    )
