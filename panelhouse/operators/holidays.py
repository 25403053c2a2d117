"""Parse market holidays from the exchange's yearly lists and a manually maintained list."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelhouse.functions.dates import parse_date
from panelhouse.functions.sql import is_in
from panelhouse.operators.responses import LOOKUP_PAGE_KEY, standing_pages, with_records


def holiday_responses(lookups: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return the raw holiday list responses for an inclusive range of years."""
    years = [str(year) for year in range(first_year, last_year + 1)]
    return lookups.filter(f"feed = 'holidays' AND {is_in('list_id', years)}")


def get_holiday_pages(responses: DataFrame) -> DataFrame:
    """Return the current page of each year's holiday list."""
    return standing_pages(with_records(responses, ["calnd_dd"]), LOOKUP_PAGE_KEY)


def parse_holidays(pages: DataFrame, manual: DataFrame | None = None) -> DataFrame:
    """Return each holiday's ``day_text``, ``origin`` and parsed ``h_day`` (null if unparseable)."""
    days = pages.selectExpr(
        "explode(records.calnd_dd) AS day_text", "'exchange' AS origin"
    )
    if manual is not None:
        days = days.unionByName(
            manual.selectExpr("h_day AS day_text", "'manual' AS origin")
        )
    return days.selectExpr(f"{parse_date('day_text')} AS h_day", "origin", "day_text")


def get_valid_holidays(holidays: DataFrame) -> DataFrame:
    """Return ``h_day`` and ``origin`` for valid holidays, keeping duplicates and weekends."""
    return holidays.filter("h_day IS NOT NULL").drop("day_text")


def get_invalid_holidays(holidays: DataFrame) -> DataFrame:
    """Return the entries that could not be parsed as dates."""
    return holidays.filter("h_day IS NULL").drop("h_day")
