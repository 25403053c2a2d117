"""Queries on the trading calendar and on the date ranges that analysts request."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from panelhouse.operators import ranges
from panelhouse.operators.deliveries import align_to_calendar
from panelhouse.operators.panels import get_date_span, summarise_windows
from panelhouse.operators.ranges import FREQ, IS_FISCAL, LAGGED
from panelhouse.operators.releases import build_release_table
from panelhouse.operators.universe import compute_universe_sizes
from panelhouse.plans.holidays import load_holidays, report_calendar_change
from panelhouse.plans.market import MarketData
from panelhouse.queries.workspace import load_study_market, create_workspace
from panelhouse.sources.feeds import DAILY

REFRESH_DAYS = (date(2024, 1, 1), date(2024, 1, 10), date(2024, 4, 21))


def holiday_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holiday table from the exchange's yearly lists and the manually maintained list."""
    return load_holidays(*create_workspace(spark, data_dir))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every calendar day with its sequence number, nearest trading days and period ends."""
    return load_study_market(spark, data_dir).calendar.table()


def calendar_change_impact(
    spark: SparkSession, data_dir: str, refresh_days: Sequence[date] = REFRESH_DAYS
) -> DataFrame:
    """Report calendar entries, request windows and vendor rows affected by each holiday refresh."""
    market, store = create_workspace(spark, data_dir)
    for date_pair in pairwise(refresh_days):
        report_calendar_change(
            market, store, date_pair[1], *map(market.listed_holidays, date_pair)
        )
    return store.report("calendar_changes", "run_dt").read()


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application month's due reports and the rebuild start for derived tables."""
    market = load_study_market(spark, data_dir)
    return build_release_table(market.calendar, market.rules)


def asof_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily delivery's as-of trading day, adjacent trading days and delay."""
    market = load_study_market(spark, data_dir)
    return align_to_calendar(market.landing.read(DAILY.source), market.calendar)


def resolve_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to its first and last trading day."""
    market = load_study_market(spark, data_dir)
    resolved = ranges.resolve_ranges(_read_requests(market), market.calendar)
    return resolved.selectExpr("req_id", "first_dt", "last_dt")


def prior_month_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand lagged daily requests into all trading days of the preceding months."""
    return _load_expanded_requests(
        spark, data_dir, f"{LAGGED} AND {FREQ} = 'D'"
    ).selectExpr("req_id", "cal_dt")


def prior_period_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand lagged requests into the snapshot, month, quarter or year ends available to them."""
    period_ends = _load_expanded_requests(
        spark, data_dir, f"{LAGGED} AND {FREQ} != 'D'"
    )
    return period_ends.selectExpr("req_id", "freq", "cal_dt")


def range_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand unlagged daily requests into numbered trading days."""
    days = _load_expanded_requests(spark, data_dir, f"NOT {LAGGED} AND {FREQ} = 'D'")
    return days.selectExpr("req_id", "cal_dt", "day_no")


def range_period_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand unlagged requests into period ends and report unsupported frequencies."""
    market, store = create_workspace(spark, data_dir)
    requests = _read_requests(market, f"NOT {LAGGED} AND {FREQ} != 'D'")
    store.report("unsupported_requests").overwrite(
        ranges.unsupported_requests(requests)
    )
    return ranges.expand_requests(requests, market.calendar).selectExpr(
        "req_id", "freq", "cal_dt"
    )


def distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months, quarters and years that overlap each request's trading days."""
    market = load_study_market(spark, data_dir)
    return ranges.get_overlapping_periods(_read_requests(market), market.calendar)


def lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's data window, extended by its lookback in calendar entries."""
    windows = _windows(load_study_market(spark, data_dir), f"NOT {IS_FISCAL}")
    return windows.selectExpr("req_id", "start_dt", "end_dt")


def fiscal_lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fiscal lookback windows, which start at Q1 one or two years earlier."""
    windows = _windows(load_study_market(spark, data_dir), IS_FISCAL)
    return windows.selectExpr("req_id", "start_dt", "end_dt", "n_entries AS n_quarters")


def requested_daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices and volume for each request's symbol over its lookback window."""
    market = load_study_market(spark, data_dir)
    windows = _windows(market, "sym_cd IS NOT NULL").filter("start_dt IS NOT NULL")
    daily = market.clean(DAILY, ["close_px", "volume"])
    feed_span = get_date_span(
        market.landing.read(DAILY.source).filter(market.calendar.span.covers())
    )
    return summarise_windows(windows, daily, feed_span)


def requested_universe_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols investable at any point in, and throughout, each requested range."""
    market = load_study_market(spark, data_dir)
    snapshots = market.snapshots()
    return compute_universe_sizes(
        ranges.resolve_ranges(_read_requests(market), market.calendar), snapshots
    )


def _read_requests(market: MarketData, predicate: str = "true") -> DataFrame:
    return market.landing.read("range_requests").filter(predicate)


def _load_expanded_requests(
    spark: SparkSession, data_dir: str, predicate: str
) -> DataFrame:
    market = load_study_market(spark, data_dir)
    return ranges.expand_requests(_read_requests(market, predicate), market.calendar)


def _windows(market: MarketData, predicate: str) -> DataFrame:
    return ranges.resolve_request_windows(
        _read_requests(market, predicate), market.calendar
    )
