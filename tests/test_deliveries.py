from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from panelhouse import MarketData
from panelhouse.operators.panels import compute_panel_bounds, widen
from panelhouse.plans.vendor import validate_deliveries
from panelhouse.sources.feeds import ANNUAL, PANEL_KEY, PROVISIONAL
from panelhouse.sources.tables import SchemaMismatchError
from tests.building import day, make_delivery, listed, response, write_landing
from tests.comparing import collect_sorted_rows

Q1 = "2021-03-31"


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> MarketData:
    duplicate_delivery = make_delivery(
        "A000040", Q1, "2021-04-10", revenue=7, delivery_id=100
    )
    landing = write_landing(
        tmp_path_factory.mktemp("landing"),
        exchange_responses=[
            response("listing", "STK", [listed("000020", "Beta")], "2021-04-30")
        ],
        vendor_provisional=[
            make_delivery("A000010", Q1, "2021-04-20", revenue=None, op_profit=2),
            make_delivery("A000010", Q1, "2021-04-10", revenue=1),
            make_delivery("A000020", Q1, "2021-04-10", revenue=3),
            make_delivery("A000020", Q1, "2021-04-15", withdrawn=True),
            make_delivery("A000020", Q1, "2021-04-25", revenue=4),
            make_delivery("A000030", Q1, "2021-04-10", revenue=5),
            make_delivery("A000030", Q1, "2021-04-10", withdrawn=True),
            duplicate_delivery,
            duplicate_delivery,
            make_delivery("A000050", "2021-03-30", "2021-04-10", revenue=8),
            make_delivery("a000060", Q1, "2021-04-10", revenue=9),
            make_delivery("A000070", None, "2021-04-10", revenue=9),
        ],
        vendor_returns=[
            make_delivery("A000020", "2021-05-03", "2021-05-04", ret_stk=float("nan"))
        ],
        index_returns=[
            make_delivery("I.001", "2021-04-30", "2021-05-01", ret_idx=0.01),
            make_delivery("I.999", "2021-05-03", "2021-05-04", ret_idx=0.02),
        ],
    )
    return MarketData(spark, landing)


def test_latest_delivery_replaces_entire_row(market):
    clean_df = market.clean(PROVISIONAL)
    assert collect_sorted_rows(clean_df, "sym_cd", "revenue") == [
        ("000010", None),
        ("000020", 4),
        ("000040", 7),
    ]


def test_as_of_read_includes_only_earlier_deliveries(market):
    clean_df = market.clean(PROVISIONAL, as_of=day("2021-04-20"))
    assert collect_sorted_rows(clean_df, "sym_cd", "revenue") == [
        ("000010", 1),
        ("000040", 7),
    ]


@pytest.mark.parametrize(
    ("symbols", "expected"),
    [(None, ["000020"]), (["000040", "000040"], ["000040"]), ([], [])],
)
def test_extract_defaults_to_universe_and_returns_no_rows_for_empty_symbols(
    market, symbols, expected
):
    extracted_df = market.extract(PROVISIONAL, "2021-05", symbols)
    assert [code for (code,) in collect_sorted_rows(extracted_df, "sym_cd")] == expected


def test_extract_returns_optionally_includes_stored_indices(market):
    def collect_returns(**options) -> list[tuple]:
        return collect_sorted_rows(
            market.extract_returns("2021-05", ["000020"], **options), "sym_cd", "ret"
        )

    assert collect_returns(lookback=1) == [("000020", None), ("I.001", 0.01)]
    assert (
        collect_returns(lookback=1, indices=False)
        == collect_returns()
        == [("000020", None)]
    )


def test_panel_bounds_include_empty_panels(market):
    bounds = compute_panel_bounds(
        {"full": market.current(PROVISIONAL), "empty": market.current(ANNUAL)}
    )
    assert collect_sorted_rows(bounds) == [
        ("empty", None, None, 0, 0),
        ("full", day("2021-03-30"), day(Q1), 4, 4),
    ]


def test_widen_rejects_existing_column(market):
    with pytest.raises(SchemaMismatchError, match="already stored: revenue"):
        widen(
            market.current(PROVISIONAL),
            market.current(ANNUAL, ["revenue", "equity"]),
            PANEL_KEY,
        )


def test_validation_accounts_for_every_row(market, store):
    april_counts = validate_deliveries(market, store).filter("recv_mt = '2021-04'")
    assert dict(collect_sorted_rows(april_counts, "verdict", "n_rows")) == {
        "bad_code": 1,
        "clean": 3,
        "no_date": 1,
        "off_calendar": 1,
        "repeat": 1,
        "superseded": 4,
        "withdrawn": 1,
    }
    assert collect_sorted_rows(
        store.quarantine(PROVISIONAL.source).read(["vendor_cd", "verdict"])
    ) == [
        ("A000050", "off_calendar"),
        ("A000070", "no_date"),
        ("a000060", "bad_code"),
    ]
    assert store.panel("clean", PROVISIONAL.source).read().count() == 3


def test_schema_check_detects_missing_source_column(spark, tmp_path):
    landing = write_landing(tmp_path)
    path = f"{landing}/{ANNUAL.source}.parquet"
    pq.write_table(pq.read_table(path).drop_columns("equity"), path)
    with pytest.raises(SchemaMismatchError, match="vendor_annual: missing equity"):
        MarketData(spark, landing).landing.check_schema(ANNUAL.source)
