"""Jobs read only the landing partitions and row groups that they need."""

from __future__ import annotations

import re
import shutil
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from panelhouse import MarketData, file_landing, load_store, update_store
from panelhouse.operators.symbol_sets import SymbolSet
from panelhouse.periods import EMPTY_SPAN, parse_period
from panelhouse.sources.feeds import DAILY
from panelhouse.sources.landing import DATED_SOURCES, LandingZone
from panelhouse.sources.partitions import PartitionFilter
from tests.building import day, make_delivery, make_df, listed, response, write_landing
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.watching import frames_computed, get_physical_plan, get_pushed_filters

SOURCE_FILE = f"{DAILY.source}.parquet"
MONTH_ENDS = ["2024-01-31", "2024-02-29", "2024-03-29", "2024-04-30"]
ROWS = [
    *(
        make_delivery(f"A0000{n}0", d, f"{d}T18:00", close_px=n)
        for d in MONTH_ENDS
        for n in (1, 2, 3)
    ),
    make_delivery("A000010", "2024-01-31", "2024-04-10", close_px=9),
    make_delivery("A000010", None, "2024-02-01"),
]


def partitions(df) -> set[str]:
    return {re.search(r"\.parquet/(.*)/", file)[1] for file in df.inputFiles()}


@pytest.fixture(scope="module")
def flat(spark, tmp_path_factory) -> LandingZone:
    return LandingZone(
        spark, write_landing(tmp_path_factory.mktemp("flat"), vendor_daily=ROWS)
    )


@pytest.mark.parametrize(
    ("levels", "opened"),
    [
        (["base_dt"], {"base_dt=2024-01-31"}),
        (["recv_dt"], {"recv_dt=2024-03-29", "recv_dt=2024-04-10"}),
        (
            ["recv_period", "base_dt", "desk"],
            {"recv_period=2024/base_dt=2024-01-31/desk=x"},
        ),
    ],
)
def test_partition_pruning_returns_same_rows_from_fewer_files(
    flat, tmp_path, levels, opened
):
    df = flat.read(DAILY.source).selectExpr(
        "*", "date(recv_ts) AS recv_dt", "year(recv_ts) AS recv_period", "'x' AS desk"
    )
    landing = LandingZone(flat.spark, tmp_path)
    df.write.partitionBy(levels).parquet(landing.path(DAILY.source))
    correction_filters = {"as_of": day("2024-04-30"), "since": day("2024-03-29")}
    correction_filters["dates"] = parse_period("2024-01")
    for filters in (
        {},
        correction_filters,
        {"dates": EMPTY_SPAN},
        {"dates": EMPTY_SPAN, "undated": True},
    ):
        assert_same_rows(
            landing.read(DAILY.source, **filters), flat.read(DAILY.source, **filters)
        )
    assert partitions(landing.read(DAILY.source, **correction_filters)) == opened


def test_partition_with_unparseable_date_is_not_pruned():
    assert PartitionFilter(EMPTY_SPAN, EMPTY_SPAN).admits("base_period=backlog")


def test_file_landing_ingests_each_file_once_and_sorts_by_code(spark, flat, tmp_path):
    inbox = Path(
        shutil.copytree(
            flat.folder, tmp_path / "inbox", ignore=lambda *_: [SOURCE_FILE]
        )
    )
    (inbox / SOURCE_FILE).mkdir()
    landing = LandingZone(spark, inbox, tmp_path / "filed")
    source_table = pq.read_table(flat.path(DAILY.source))
    for part, batch in enumerate([source_table.take([2, 0, 1]), source_table.slice(3)]):
        pq.write_table(batch, inbox / SOURCE_FILE / f"{part}.parquet")
        file_landing(landing, arrival_unit="day")
    assert_same_rows(landing.read(DAILY.source), flat.read(DAILY.source))
    assert all(
        landing.read(name).isEmpty() for name in DATED_SOURCES if name != DAILY.source
    )
    (file,) = Path(landing.path(DAILY.source)).glob("*=2024-01/*=2024-01-31/*.parquet")
    assert pq.ParquetFile(file).read()["close_px"].to_pylist() == [1, 2, 3]
    probe = duckdb.sql(f"FROM parquet_bloom_probe('{file}', 'vendor_cd', 'A000015')")
    assert probe["bloom_filter_excludes"].fetchall() == [(True,)]


@pytest.mark.parametrize(("min_file_rows", "is_shuffled"), [(2, False), (3, True)])
def test_file_landing_shuffles_only_to_avoid_small_files(
    flat, tmp_path, min_file_rows, is_shuffled
):
    landing = LandingZone(flat.spark, flat.folder, tmp_path / "filed")
    with frames_computed(flat.spark) as computed_dfs:
        file_landing(landing, min_file_rows=min_file_rows)
    (written_df,) = [df for df in computed_dfs if "close_px" in df.columns]
    assert ("Exchange" in get_physical_plan(written_df)) == is_shuffled
    assert_same_rows(landing.read(DAILY.source), flat.read(DAILY.source))
    assert len(landing.read(DAILY.source).inputFiles()) == 6


def test_incremental_update_reads_only_required_partitions(spark, store, tmp_path):
    page = [listed("000010", "Alpha"), listed("000040", "Never covered")]
    responses = [
        response("listing", "STK", page, base_dt, f"{base_dt}T18:00")
        for base_dt in MONTH_ENDS
    ]
    feeds = dict.fromkeys(("vendor_daily", "vendor_returns", "vendor_month_end"), ROWS)
    inbox = write_landing(tmp_path / "inbox", exchange_responses=responses, **feeds)
    market = MarketData(spark, inbox, filed=tmp_path / "filed")
    file_landing(market.landing)
    load_store(market, store, ("2024-02", "2024-04"), day("2024-04-02"))
    assert (
        collect_sorted_rows(store.quarantine("vendor_rows").read("verdict"))
        == [("no_date",)] * 3
    )

    with frames_computed(spark) as computed_dfs:
        update_store(market, store, day("2024-05-02"))
    input_files = [
        file for df in computed_dfs for file in df.inputFiles() if "/filed/" in file
    ]
    assert {re.search(r"/filed/(.*)/", file)[1] for file in input_files} == {
        f"{source}.parquet/base_period=2024-04/recv_period=2024-04"
        for source in ("exchange_responses", *feeds)
    }
    assert collect_sorted_rows(store["daily"].read(), "string(base_dt)") == [
        (base_dt,) for base_dt in MONTH_ENDS
    ]


@pytest.mark.parametrize("as_frame", [False, True])
def test_small_symbol_set_is_pushed_down_without_join(spark, flat, as_frame):
    codes = [
        "000030",
        "000010",
        "000010",
        None,
        *(f"x'{number}" for number in range(12)),
    ]
    symbols = make_df(spark, "sym_cd string", zip(codes)) if as_frame else codes
    df = MarketData(spark, flat.folder).extract(DAILY, "2024-02", symbols)
    (filters,) = get_pushed_filters(df, "close_px")
    assert (
        "In(vendor_cd, [A000010,A000030," in filters
        and "Join" not in get_physical_plan(df)
    )
    assert collect_sorted_rows(df, "sym_cd", "close_px") == [
        ("000010", 9),
        ("000030", 3),
    ]


def test_symbol_sets_of_any_size_select_same_rows(spark, flat, any_group_size):
    symbols_df = make_df(spark, "sym_cd string", zip(["000010", "000020", "000030"]))
    known, new = SymbolSet.split(
        symbols_df, make_df(spark, "sym_cd string", zip(["000020", "other"]))
    )
    assert (len(known), len(new)) == (1, 2) and collect_sorted_rows(
        known.among(symbols_df)
    ) == [("000020",)]
    assert [
        flag for _, flag in collect_sorted_rows(new.flagged(symbols_df, "is_new"))
    ] == [True, False, True]
    market = MarketData(spark, flat.folder)
    assert collect_sorted_rows(market.extract(DAILY, "2024-02", new), "close_px") == [
        (3,),
        (9,),
    ]
    assert market.extract(DAILY, "2024-02", symbols_df.limit(0)).isEmpty()
