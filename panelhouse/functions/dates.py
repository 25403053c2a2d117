"""SQL expressions for date parsing, period keys and period arithmetic."""

from __future__ import annotations

from panelhouse.functions.sql import matches

_ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_COMPACT_DATE_PATTERN = "[0-9]{8}"
_MONTH_PATTERN = "[0-9]{4}-[0-9]{1,2}"
_YEAR_PATTERN = "[0-9]{4}"


def parse_date(text: str) -> str:
    """Parse a date formatted strictly as yyyy-MM-dd or yyyyMMdd; return null if invalid."""
    iso_text = (
        f"concat_ws('-', left({text}, 4), substring({text}, 5, 2), right({text}, 2))"
    )
    return f"""try_cast(CASE WHEN {matches(text, _ISO_DATE_PATTERN)} THEN {text}
                             WHEN {matches(text, _COMPACT_DATE_PATTERN)} THEN {iso_text} END AS DATE)"""


def is_month_string(text: str) -> str:
    """Check whether the text has the format yyyy-MM or yyyy-M."""
    return matches(text, _MONTH_PATTERN)


def period_start(text: str) -> str:
    """Parse a year, month or date string to the period's first day, or null if invalid."""
    return f"IF({matches(text, f'{_YEAR_PATTERN}|{_MONTH_PATTERN}')}, try_cast({text} AS DATE), {parse_date(text)})"


def period_end(text: str) -> str:
    """Parse a year, month or date string to the period's last day, or null if invalid."""
    return f"""CASE WHEN {is_month_string(text)} THEN last_day(try_cast({text} AS DATE))
                    WHEN {matches(text, _YEAR_PATTERN)} THEN try_cast(concat({text}, '-12-31') AS DATE)
                    ELSE {parse_date(text)} END"""


def month_no(date_expr: str) -> str:
    """Return the months since the start of year 0, so consecutive months differ by one."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def month_start(month_index: str) -> str:
    """Return the first day of the month for a ``month_no`` index."""
    return f"make_date(int(({month_index}) div 12), int(({month_index}) % 12) + 1, 1)"


def month_key(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"date_format({date_expr}, 'yyyy-MM')"


def application_month(date_expr: str) -> str:
    """Return the following month as yyyy-MM, since its portfolio uses this date's data."""
    return month_key(f"add_months({date_expr}, 1)")


def last_month_key(date_expr: str, period_months: int | str) -> str:
    """Return the last month, as yyyy-MM, of the 1-, 3- or 12-month period containing the date."""
    return month_key(
        month_start(
            f"({month_no(date_expr)} div {period_months} + 1) * {period_months} - 1"
        )
    )


def quarter_key(quarter_end: str) -> str:
    """Format a quarter-end date as yyyyMM."""
    return f"date_format({quarter_end}, 'yyyyMM')"


def year_key(date_expr: str) -> str:
    """Format a date as yyyy."""
    return f"date_format({date_expr}, 'yyyy')"


def hour_start(timestamp: str) -> str:
    """Truncate a wall-clock time to the hour; ``date_trunc`` would use the session time zone."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(date({timestamp}) AS TIMESTAMP_NTZ))"
