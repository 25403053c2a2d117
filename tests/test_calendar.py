from __future__ import annotations

import random
from datetime import timedelta

import pytest

from panelhouse import MarketData, MarketRules
from panelhouse.operators import ranges
from panelhouse.operators.releases import get_due_periods, build_release_table
from panelhouse.operators.trading_calendar import OutsideCalendar, TradingCalendar
from panelhouse.periods import SUPPORTED_FREQUENCIES, DateSpan, year_span
from panelhouse.plans.holidays import load_holidays, refresh_holidays
from panelhouse.queries.calendars import range_period_ends
from tests.building import day, make_delivery, make_df, response, write_landing
from tests.comparing import collect_sorted_rows, run_with_store

HOLIDAYS = """2018-12-31 2019-12-31 2020-09-30 2020-10-01 2020-10-02 2020-12-31
              2021-01-01 2021-02-11 2021-02-12 2021-03-01 2021-05-05 2021-12-31""".split()
REQUEST_DDL = "req_id bigint, lo string, hi string, lagged boolean, freq string, start_offset string"

# Hand-computed cases: lo, hi, lagged, freq, lookback, then the expected start, end and entry count.
WINDOW_CASES = [
    ("2021-03", None, True, "D", "0", "2021-02-01", "2021-02-26", 18),
    ("2021-3", None, True, "ME", "0", "2021-02-26", "2021-02-26", 1),
    ("20210301", None, True, "ME", "0", "2021-01-29", "2021-01-29", 1),
    ("2021-01", "2021-03", True, "ME", "0", "2020-12-30", "2021-02-26", 3),
    ("2021-03", None, True, "M", "0", "2021-01-29", "2021-01-29", 1),
    ("2021-01", None, True, "Q", "0", "2020-09-29", "2020-09-29", 1),
    ("2021-04", None, True, "Q", "0", "2020-12-30", "2020-12-30", 1),
    ("2021-05", None, True, "Q", "0", "2021-03-31", "2021-03-31", 1),
    ("2021-01", None, True, "Y", "0", "2019-12-30", "2019-12-30", 1),
    ("2021-02", None, True, "Y", "0", "2020-12-30", "2020-12-30", 1),
    ("2021-03", None, False, "D", "0", "2021-03-02", "2021-03-31", 22),
    ("20210227", "20210307", False, "D", "0", "2021-03-02", "2021-03-05", 4),
    ("20210310", None, False, "M", "0", "2021-03-31", "2021-03-31", 1),
    ("2021-04", None, False, "Q", "0", "2021-06-30", "2021-06-30", 1),
    ("2021-03", None, False, "Y", "0", "2021-12-30", "2021-12-30", 1),
    ("2030", None, False, "D", "0", "2021-12-30", "2021-12-30", 1),
    (None, None, True, "Q", "0", "2018-03-30", "2021-09-30", 15),
    ("2021-03", None, True, "D", "5", "2021-01-25", "2021-02-26", 23),
    ("2021-04", None, False, "Q", "3", "2020-09-29", "2021-06-30", 4),
    ("2021-03", None, True, "Y", "2", "2018-12-28", "2020-12-30", 3),
    ("20200929", None, False, "Q", "1Y", "2019-03-29", "2020-09-29", 7),
    ("20200929", None, False, "Q", "2Y", "2018-03-30", "2020-09-29", 11),
]


@pytest.fixture(scope="module")
def calendar(spark) -> TradingCalendar:
    return TradingCalendar(spark, year_span(2018, 2021), map(day, HOLIDAYS))


def make_requests_df(spark, cases):
    return make_df(spark, REQUEST_DDL, [(i, *case[:5]) for i, case in enumerate(cases)])


@pytest.mark.parametrize("case", WINDOW_CASES)
def test_resolves_job_window(calendar, case):
    lo, hi, lagged, freq, lookback, expected_start, expected_end, _ = case
    window = calendar.window((lo, hi) if hi else lo, freq, lagged, lookback)
    assert window == (day(expected_start), day(expected_end))


def test_resolves_request_windows(spark, calendar):
    windows = ranges.resolve_request_windows(
        make_requests_df(spark, WINDOW_CASES), calendar
    )
    assert collect_sorted_rows(
        windows, "req_id", "string(start_dt)", "string(end_dt)", "n_entries"
    ) == [
        (i, None, None, None) if case[3] == "ME" else (i, *case[5:])
        for i, case in enumerate(WINDOW_CASES)
    ]


def test_expands_requests_to_calendar_dates(spark, calendar):
    cases = [case for case in WINDOW_CASES if case[4] == "0"]
    expanded_rows = collect_sorted_rows(
        ranges.expand_requests(make_requests_df(spark, cases), calendar),
        "req_id",
        "cal_dt",
    )
    for i, case in enumerate(cases):
        request_dates = [str(cal_dt) for req_id, cal_dt in expanded_rows if req_id == i]
        assert (request_dates[0], request_dates[-1], len(request_dates)) == case[5:]


def test_invalid_requests_resolve_to_null_without_wraparound(spark, calendar):
    cases = [
        ("20210227", "20210301", False, "D", None),
        ("2021-05", "2021-03", True, "D", None),
        (None, "2021-03", True, "D", None),
        ("latest", None, True, "D", None),
        ("2017-06-01", None, False, "D", None),
        ("2018-01", None, True, "D", None),
        ("2021-03", None, False, "ME", None),
        ("2021-03", None, True, "W", None),
        ("2018-03", None, False, "M", "3"),
        ("2018-06", None, False, "Q", "1Y"),
        ("2021-03", None, True, "M", "1Y"),
        ("2021-03", None, True, "M", "1.5"),
    ]
    requests = make_requests_df(spark, cases)
    windows = collect_sorted_rows(
        ranges.resolve_request_windows(requests, calendar), "start_dt", "end_dt"
    )
    assert windows == [(None, None)] * len(cases)
    assert ranges.expand_requests(
        requests.filter("start_offset IS NULL"), calendar
    ).isEmpty()
    assert collect_sorted_rows(ranges.unsupported_requests(requests), "freq") == [
        ("ME",),
        ("W",),
    ]


def test_job_window_rejects_invalid_arguments(calendar):
    for args in [("2021-13",), ("2021-03", "ME", False), ("2021-03", "D", True, "1Y")]:
        with pytest.raises(ValueError):
            calendar.window(*args)
    assert calendar.window(("20210227", "20210301")) is None


def test_lookback_before_calendar_start_raises_instead_of_truncating(calendar):
    assert calendar.window("2018-03", "M", False, 2).first == day("2018-01-31")
    for args in [("2018-03", "M", False, 3), ("2018-06", "Q", False, "1Y")]:
        with pytest.raises(OutsideCalendar, match="look-back"):
            calendar.window(*args)


def test_extract_includes_new_year_or_raises_with_fixed_calendar(spark, tmp_path):
    days = ["2024-12-30", "2025-01-02"]
    extract_args = (("2024-12", "2025-01"), ["000010"])
    landing = write_landing(
        tmp_path, vendor_returns=[make_delivery("A000010", d, d) for d in days]
    )
    extracted_df = MarketData(spark, landing).extract_returns(*extract_args)
    assert [str(row.base_dt) for row in extracted_df.collect()] == days
    with pytest.raises(OutsideCalendar, match="2025-01 is later"):
        MarketData(spark, landing, MarketRules(last_year=2024)).extract_returns(
            *extract_args
        )


def test_requests_with_unsupported_frequency_are_reported(spark, tmp_path):
    requests = [
        {"req_id": i, "lo": "2021-03", "lagged": False, "freq": freq}
        for i, freq in enumerate(["M", "ME", "W"])
    ]
    landing = write_landing(tmp_path / "landing", range_requests=requests)
    period_ends, store = run_with_store(range_period_ends, spark, landing, tmp_path)
    assert collect_sorted_rows(period_ends, "req_id") == [(0,)]
    assert collect_sorted_rows(store.report("unsupported_requests").read("req_id")) == [
        (1,),
        (2,),
    ]


def test_job_and_request_windows_match_without_lookahead(spark, calendar):
    rng = random.Random(3)

    def random_bound() -> str:
        random_date = day("2017-11-01") + timedelta(days=rng.randrange(1600))
        return random_date.strftime(rng.choice(["%Y", "%Y-%m", "%Y%m%d", "%Y-%m-%d"]))

    cases = [
        (random_bound(), rng.choice([None, random_bound()]), lagged, freq, None)
        for freq, lagged in SUPPORTED_FREQUENCIES * 40
        if freq != "ME"
    ]
    for row in ranges.resolve_request_windows(
        make_requests_df(spark, cases), calendar
    ).collect():
        requested_range = (row.lo, row.hi) if row.hi else row.lo
        window = calendar.window(requested_range, row.freq, row.lagged)
        assert (row.start_dt, row.end_dt) == (window or (None, None))
        if window and row.lagged:
            assert window.last < calendar.resolve(requested_range).last.replace(day=1)


def test_as_of_lookups_on_non_trading_and_out_of_range_dates(spark, calendar):
    expected = [
        (day("2017-05-01"), None, None, day("2018-01-01")),
        (day("2021-02-26"), day("2021-02-26"), day("2021-02-25"), day("2021-03-02")),
        (day("2021-03-01"), day("2021-02-26"), day("2021-02-26"), day("2021-03-02")),
        (day("2030-01-01"), day("2021-12-30"), day("2021-12-30"), None),
        (None, None, None, None),
    ]
    dates_df = make_df(spark, "d date", [row[:1] for row in expected])
    result_df = calendar.look_up(
        dates_df, "d", a="on_or_before", b="prev_trading", c="next_trading"
    )
    assert collect_sorted_rows(result_df) == expected


def test_month_without_trading_days_has_no_month_end(spark):
    holidays = [day("2021-02-01") + timedelta(days=n) for n in range(28)]
    calendar = TradingCalendar(spark, year_span(2021), holidays)
    assert collect_sorted_rows(
        calendar.table().filter("cal_dt = '2021-02-15'"), "month_end_dt"
    ) == [(None,)]
    requests = make_requests_df(spark, [("2021-01", "2021-03", False, "M", None)])
    assert collect_sorted_rows(
        ranges.expand_requests(requests, calendar), "month(cal_dt)"
    ) == [(1,), (3,)]
    months = ranges.get_overlapping_periods(requests, calendar).filter("unit = 'M'")
    assert collect_sorted_rows(months, "period_mt", "n_days") == [
        ("2021-01", 21),
        ("2021-03", 23),
    ]


def test_due_periods_match_release_table(calendar):
    rules = MarketRules()

    def get_last_quarter_end(period: DateSpan | None):
        return calendar.entries("Q", period)[-1] if period else None

    for row in (
        build_release_table(calendar, rules).filter("base_mt >= '2020'").collect()
    ):
        due = get_due_periods(row.base_mt, rules)
        periods = [due.confirmed, due.provisional, due.annual, due.lookback]
        dates = [row.confirmed_dt, row.provisional_dt, row.annual_dt, row.lookback_dt]
        assert list(map(get_last_quarter_end, periods)) == dates
        assert due.rewrite_from == row.rewrite_from
        assert str(due.rebuild_year) == str(row.rebuild_year)


def test_holidays_are_quarantined_and_refreshed(spark, tmp_path, store):
    def make_holiday_response(year: str, fetched_at: str, *days: str) -> dict:
        return response(
            "holidays", year, [{"calnd_dd": d} for d in days], fetched_at=fetched_at
        )

    # The invalid dates and the truncated response body are synthetic test data.
    landing = write_landing(
        tmp_path / "landing",
        lookup_responses=[
            make_holiday_response("2008", "2021-01-05", "2008-01-02"),
            make_holiday_response(
                "2020", "2021-01-05", "20201231", "20201231", "2020-02-30"
            ),
            make_holiday_response("2021", "2021-01-05", "2021-03-01"),
            make_holiday_response("2021", "2021-04-01", "2021-05-05"),
            response("holidays", "2022", '{"rows":[', fetched_at="2021-01-05"),
        ],
        manual_holidays=[
            {"h_day": "2003-01-01"},
            {"h_day": "2022-01-03"},
            {"h_day": " 20040101"},
        ],
    )
    market = MarketData(spark, landing)
    unchanged_holidays = ["2003-01-01", "2020-12-31", "2020-12-31"]

    def read_stored_holidays() -> list[str]:
        return [
            str(h_day) for h_day, _ in collect_sorted_rows(store["holidays"].read())
        ]

    load_holidays(market, store, as_of=day("2021-02-01"))
    quarantined_df = store.quarantine("unreadable_holidays").read("day_text")
    assert collect_sorted_rows(quarantined_df) == [(" 20040101",), ("2020-02-30",)]
    assert collect_sorted_rows(
        store.quarantine("lookup_responses").read("list_id")
    ) == [("2022",)]
    assert not refresh_holidays(market, store, day("2022-01-02"))
    assert read_stored_holidays() == [*unchanged_holidays, "2021-03-01", "2022-01-03"]
    assert refresh_holidays(market, store, day("2021-04-02"))
    assert read_stored_holidays() == [*unchanged_holidays, "2021-05-05"]
