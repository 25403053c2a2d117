"""Daily runs scan only newly received records for symbols with no return history."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest

from panelhouse import MarketData, ResearchStore, load_store, update_store
from panelhouse.sources.feeds import RETURNS
from tests.building import day, make_delivery, listed, response, write_landing
from tests.comparing import collect_sorted_rows
from tests.stopping import stop_at
from tests.watching import frames_computed, get_pushed_filters

DAYS = [
    "2024-03-04",
    "2024-03-05",
    *(f"2024-04-{number:02d}" for number in range(1, 27)),
]
MONTH_ENDS = ("2024-02-29", "2024-03-29")
LISTING_PAGE = [
    listed("000010", "Covered"),
    listed("000020", "Late"),
    listed("000030", "Never"),
]


def write_test_landing(
    landing_dir: Path, *late_deliveries: dict, closed: tuple[str, ...] = ("2024-03-06",)
) -> str:
    return write_landing(
        landing_dir,
        exchange_responses=[
            response("listing", "STK", LISTING_PAGE, d) for d in MONTH_ENDS
        ],
        manual_holidays=[{"h_day": holiday} for holiday in closed],
        vendor_returns=[
            *(
                make_delivery("A000010", base_dt, f"{base_dt}T18:00", ret_stk=0.1)
                for base_dt in DAYS
            ),
            make_delivery("A000030", "2024-03-06", "2024-03-07", ret_stk=0.3),
            *late_deliveries,
        ],
    )


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("searched")
    market = MarketData(spark, write_test_landing(base_dir / "landing"))
    store = ResearchStore(spark, base_dir / "store")
    load_store(market, store, ("2024-03", "2024-04"), day("2024-04-02"))
    return base_dir


@pytest.fixture
def store(spark, first_load, tmp_path) -> ResearchStore:
    return ResearchStore(
        spark, shutil.copytree(first_load / "store", tmp_path / "store")
    )


@pytest.fixture
def run(spark, first_load, store):
    """Update the store and return the ``recv_ts`` lower bound of each returns history scan."""

    def update(run_date: str, *late_deliveries: dict, **landing_kwargs) -> list[str]:
        market = MarketData(
            spark,
            write_test_landing(
                first_load / "landing", *late_deliveries, **landing_kwargs
            ),
        )
        with frames_computed(spark) as computed_dfs:
            update_store(market, store, day(run_date))
        scans = [
            scan for df in computed_dfs for scan in get_pushed_filters(df, "ret_stk")
        ]
        history_scans = [
            scan for scan in scans if "GreaterThanOrEqual(base_dt,2024-03-04)" in scan
        ]
        assert all(
            "A000030" in scan and "A000010" not in scan for scan in history_scans[-1:]
        )
        return [
            "".join(re.findall(r"GreaterThanOrEqual\(recv_ts,(.{10})", s))
            for s in history_scans
        ]

    return update


def collect_other_returns(store: ResearchStore) -> list[tuple]:
    df = store["returns"].read(where="sym_cd != '000010'")
    return collect_sorted_rows(df, "sym_cd", "string(base_dt)", "ret")


def test_each_run_resumes_from_previous_watermark(run, store):
    assert [run(d) for d in ("2024-04-09", "2024-04-16")] == [
        ["2024-04-01"],
        ["2024-04-08"],
    ]
    expected_pending = [
        (code, day("2024-04-02"), day("2024-04-15")) for code in ("000020", "000030")
    ]
    assert (
        collect_sorted_rows(store.awaited(RETURNS).read()) == expected_pending
        and collect_other_returns(store) == []
    )


def test_late_first_delivery_and_correction_are_backfilled_after_restart(run, store):
    late_deliveries = [
        # Received just before the load, but landed only after it.
        make_delivery("A000020", "2024-03-04", "2024-04-01T23:59", ret_stk=0.2),
        make_delivery("A000020", "2024-03-05", "2024-04-03", ret_stk=9.0),
        make_delivery("A000020", "2024-03-05", "2024-04-04", ret_stk=0.5),
    ]
    with stop_at("registers/returns"):
        run("2024-04-09", *late_deliveries)
    assert run("2024-04-16", *late_deliveries) == ["2024-04-01"]
    assert collect_other_returns(store) == [
        ("000020", "2024-03-04", 0.2),
        ("000020", "2024-03-05", 0.5),
    ]
    assert collect_sorted_rows(store.awaited(RETURNS).read("sym_cd")) == [("000030",)]


def test_symbol_without_watermark_triggers_full_history_scan(run, store):
    store.awaited(RETURNS).delete("sym_cd = '000020'")
    restored_delivery = make_delivery(
        "A000020", "2024-03-05", "2024-03-06", ret_stk=0.2
    )
    assert run("2024-04-09", restored_delivery) == ["", "2024-04-01"]
    assert collect_other_returns(store) == [("000020", "2024-03-05", 0.2)]


def test_removing_a_holiday_invalidates_watermarks(run, store):
    assert run("2024-04-09", closed=()) == [""]
    assert collect_other_returns(store) == [("000030", "2024-03-06", 0.3)]
