"""Tests for holiday refresh reports when a market closure is declared late or cancelled."""

from __future__ import annotations

import pytest

from panelhouse import MarketData, report_calendar_change
from panelhouse.plans.holidays import invalidated_dates, load_holidays, refresh_holidays
from tests.building import day, make_delivery, make_df, response, write_landing
from tests.comparing import collect_sorted_rows
from tests.stopping import corrupt_partitions, stop_at

CANCELLED, EVE, DECLARED = map(day, ("2024-03-06", "2024-03-28", "2024-03-29"))
LOAD_DAY = day("2024-04-02")
RUN_DAY = day("2024-04-21")


@pytest.fixture
def market(spark, tmp_path) -> MarketData:
    holiday_by_fetch_date = {"2024-01-01": CANCELLED, "2024-04-10": DECLARED}
    landing = write_landing(
        tmp_path / "landing",
        lookup_responses=[
            response(
                "holidays", "2024", [{"calnd_dd": str(holiday)}], fetched_at=fetched_at
            )
            for fetched_at, holiday in holiday_by_fetch_date.items()
        ],
        manual_holidays=[{"h_day": "2024-03-12"}],
        vendor_quarterly=[
            make_delivery("A000010", str(d), "2024-05-01") for d in (EVE, EVE, DECLARED)
        ],
        range_requests=[{"req_id": 7, "lo": "2024-04"}, {"req_id": 8, "lo": "2024-03"}],
    )
    return MarketData(spark, landing)


def test_refresh_reports_invalidated_stored_dates(spark, market, store):
    stored_rows = [
        (day("2023-12-29"), "000010"),
        (DECLARED, "000010"),
        (DECLARED, "000020"),
    ]
    for name, rows in {
        "daily": stored_rows,
        "quarterly": stored_rows,
        "annual": stored_rows[:1],
    }.items():
        store[name].overwrite(make_df(spark, "base_dt date, sym_cd string", rows))
        assert corrupt_partitions(store[name], before="2024")
    load_holidays(market, store, LOAD_DAY)
    assert invalidated_dates(store).isEmpty()
    with stop_at("raw/holidays"):
        refresh_holidays(market, store, RUN_DAY)
    for run_day in (RUN_DAY, RUN_DAY, day("2024-04-22")):
        refresh_holidays(market, store, run_day)
    assert collect_sorted_rows(invalidated_dates(store)) == [
        (RUN_DAY, "daily", CANCELLED, "admitted", 0),
        (RUN_DAY, "daily", DECLARED, "invalidated", 2),
        (RUN_DAY, "quarterly", EVE, "admitted", 0),
        (RUN_DAY, "quarterly", DECLARED, "invalidated", 2),
    ]
    assert collect_sorted_rows(store["holidays"].read()) == [(DECLARED, "exchange")]


def test_reports_changed_entries_windows_and_current_rows_idempotently(market, store):
    old_holidays, new_holidays = map(market.listed_holidays, (LOAD_DAY, RUN_DAY))
    for _ in range(2):
        report_calendar_change(market, store, RUN_DAY, old_holidays, new_holidays)
    assert report_calendar_change(
        market, store, day("2024-04-22"), new_holidays, new_holidays
    ).isEmpty()
    period_end_changes = [(str(EVE), None, EVE), (str(DECLARED), DECLARED, None)]
    assert collect_sorted_rows(
        store.report("calendar_changes", "run_dt").read().drop("run_dt")
    ) == [
        ("D", str(CANCELLED), None, CANCELLED),
        ("D", str(DECLARED), DECLARED, None),
        *((freq, *change) for freq in "MQ" for change in period_end_changes),
        ("end_dt", "7", DECLARED, EVE),
        ("vendor_quarterly", "1", None, EVE),
        ("vendor_quarterly", "2", DECLARED, None),
    ]
