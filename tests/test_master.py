from __future__ import annotations

import shutil

import pytest

from panelhouse import MarketData, MarketRules
from panelhouse.plans import exchange
from panelhouse.plans.exchange import AppendOutcome
from panelhouse.queries import exchange as queries
from tests.building import day, make_delivery, make_df, listed, response, write_landing
from tests.comparing import collect_sorted_rows, run_with_store

FLAGS = ("sym_cd", "ksp_200", "ksq_bc", "inv_com", "sym_obj")


def make_fund_record(code: str, name: str) -> dict:
    return {"ISU_SRT_CD": code, "ISU_NM": name, "ISU_ABBRV": "Echo"}


def index(full_code: str, short_code: str, name: str) -> dict:
    return {"full_code": full_code, "short_code": short_code, "codeName": name}


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    # The companies and malformed response bodies are synthetic test data.
    index_directory = [
        index("1", "000", "코스피 200 "),
        index("1", "028", "코스피 200"),
        index("2", "181", "코스닥 우량기업부"),
        index("1", "999", "코스피 200"),
    ]
    kospi_listings = [
        listed("000010", "Alpha", "반도체", "486,000,000,000,000"),
        listed("000010", "Alpha again"),
        listed("000015", "Alpha Pref", "반도체"),
        listed("900020", "Beta", None),
        listed("000030", "감마스팩1호", "금융"),
        listed(None, "Nameless"),
        listed("000080", ","),
        listed("000090", "India", cap="-"),
    ]
    kosdaq_listings = [
        listed("000040", "Delta", "금융"),
        listed("000050", "Echo", "금융"),
        listed("000060", "Fox, Inc", "농업, 임업"),
    ]
    return write_landing(
        tmp_path_factory.mktemp("landing"),
        lookup_responses=[response("index_directory", None, index_directory)],
        exchange_responses=[
            response("listing", "STK", kospi_listings),
            response(
                "listing", "STK", [listed("000100", "Stale")], fetched_at="2021-02-26"
            ),
            response("listing", "STK", '{"rows":[{', fetched_at="2021-02-28"),
            response("listing", "KSQ", kosdaq_listings),
            response("listing", "KNX", "not tracked"),
            response(
                "index_members",
                "1/028",
                [listed("000010", "Alpha"), listed("000070", "Golf")],
            ),
            response("index_members", "1/999", [listed("000015", "Alpha Pref")]),
            response("index_members", "2/181", [listed("000060", "Fox, Inc")]),
            response(
                "funds",
                "12014",
                [
                    make_fund_record("000040", "Delta"),
                    make_fund_record("000050", "Echo Fund"),
                ],
            ),
            response("funds", "12015", [make_fund_record("000040", "Delta")]),
            response("listing", "STK", [listed("000010", "Alpha")], "2021-03-31"),
            response("funds", "12016", "<html>", "2021-03-31"),
            response("listing", "STK", [listed("000010", "Alpha")], "2021-04-30"),
            response("index_members", "1/028", "", "2021-04-30"),
            response("listing", "STK", [listed("000010", "Alpha")], "2021-05-14"),
        ],
        vendor_month_end=[
            make_delivery("A000010", "2021-02-26", "2021-02-27", industry_cd="chips"),
            make_delivery("A000015", "2021-02-26", "2021-02-27", industry_cd="chips"),
        ],
    )


def test_master_sets_flags_quarantines_records_and_withholds_dates(
    spark, landing, store
):
    master_df = exchange.build_master(MarketData(spark, landing), store)
    march_df = master_df.filter("base_mt = '2021-03'")
    assert collect_sorted_rows(march_df, *FLAGS, "sym_nm", "sec_krx", "mkt_cap") == [
        ("000010", True, False, False, True, "Alpha", "전기전자", 486 * 10**12),
        ("000015", False, False, False, False, "Alpha Pref", "전기전자", 1000),
        ("000030", False, False, False, False, "감마스팩1호", "기타금융", 1000),
        ("000040", False, False, True, False, "Delta", "기타금융", 1000),
        ("000050", False, False, False, True, "Echo", "기타금융", 1000),
        ("000060", False, False, False, True, "Fox Inc", "농업 임업", 1000),
        ("900020", False, False, False, False, "Beta", None, 1000),
    ]
    later_months_df = master_df.filter("base_mt > '2021-03'")
    assert collect_sorted_rows(later_months_df, "base_mt", "ksp_200") == [
        ("2021-05", False),
        ("2021-06", False),
    ]
    withheld_df = store.report("withheld_dates").read(["trade_dt", "feed", "list_id"])
    assert collect_sorted_rows(withheld_df) == [(day("2021-03-31"), "funds", "12016")]
    rejected_df = store.quarantine("listing_records").read(["pos", "reason"])
    assert collect_sorted_rows(rejected_df) == [
        (5, "no_code"),
        (6, "no_name"),
        (7, "bad_market_cap"),
    ]
    malformed_df = store.quarantine("exchange_responses").read("resp_id")
    assert collect_sorted_rows(malformed_df) == [(2,), (4,), (11,), (13,)]


def test_matching_by_code_sets_flags_missed_by_name_matching(spark, landing):
    snapshot_df = MarketData(spark, landing, MarketRules(match_names=False)).snapshots(
        "2021-03"
    )
    assert collect_sorted_rows(
        snapshot_df.filter("sym_cd IN ('000050', '000060')"), *FLAGS
    ) == [
        ("000050", False, False, True, False),
        ("000060", False, True, False, True),
    ]


def test_index_missing_from_directory_keeps_its_column(spark, landing):
    market = MarketData(
        spark, landing, MarketRules(tracked_indices={"other": "Unknown index"})
    )
    assert set(collect_sorted_rows(market.snapshots(), "other")) == {(False,)}


def test_pages_without_valid_response_are_reported_for_refetch(spark, landing, store):
    exchange.validate_responses(MarketData(spark, landing), store)
    assert collect_sorted_rows(store.report("pages_to_refetch").read("list_id")) == [
        ("1/028",),
        ("12016",),
        ("KNX",),
    ]


def test_month_end_enriches_eligible_rows_and_reports_missing_months(
    spark, landing, store
):
    stored_df = exchange.load_month_end(
        MarketData(spark, landing), store, ("2021-03", "2021-06")
    )
    assert stored_df.count() == 8
    assert collect_sorted_rows(
        stored_df.filter("industry_cd IS NOT NULL"), "sym_cd"
    ) == [("000010",)]
    assert collect_sorted_rows(store.report("missing_months").read("base_mt")) == [
        ("2021-04",),
        ("2021-06",),
    ]


def test_snapshots_with_duplicate_keys_are_rejected(spark, landing, store):
    duplicates_df = make_df(
        spark, "base_dt date, sym_cd string", [(day("2021-02-26"), "000010")] * 2
    )
    with pytest.raises(ValueError, match="000010 has several snapshot rows"):
        exchange.store_month_end(
            MarketData(spark, landing), store, "2021-03", duplicates_df
        )
    assert not store["month_end"].exists


def test_appends_only_months_after_latest_stored_month(spark, landing, store):
    market = MarketData(spark, landing)
    exchange.load_month_end(market, store, "2020-01")
    outcomes = exchange.append_months(
        market, store, ["2021-04", "2021-5", "2021-05", "2021-03"]
    )
    assert outcomes == [
        AppendOutcome.NO_SNAPSHOT,
        AppendOutcome.APPENDED,
        AppendOutcome.REFUSED,
        AppendOutcome.REFUSED,
    ]
    assert collect_sorted_rows(store["month_end"].read("base_mt")) == [("2021-05",)]
    assert collect_sorted_rows(store.report("month_requests").read())[-1] == (
        4,
        "2021-03",
        "refused",
    )


def test_listing_and_fund_queries_require_only_exchange_responses(
    spark, landing, tmp_path
):
    shutil.copy(f"{landing}/exchange_responses.parquet", tmp_path)
    assert queries.sector_listing(spark, str(tmp_path)).count() == 10
    assert queries.recode_sector(spark, str(tmp_path)).count() == 4
    funds_df, store = run_with_store(
        queries.investment_companies, spark, str(tmp_path), tmp_path
    )
    assert collect_sorted_rows(funds_df, "sym_cd") == [("000040",), ("000050",)]
    failed_pages_df = store.report("lost_fund_pages").read(["trade_dt", "list_id"])
    assert collect_sorted_rows(failed_pages_df) == [(day("2021-03-31"), "12016")]
