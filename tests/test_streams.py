"""Each stream matches the batch result after out-of-order micro-batches and a restart."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from panelhouse import MarketData, rules
from panelhouse.queries.statements import render_query
from panelhouse.queries.workspace import STUDY_RULES
from panelhouse.sources.landing import SCHEMAS
from panelhouse.streaming import runner
from panelhouse.streaming.master import maintain_master
from panelhouse.streaming.prices import (
    monitor_feed,
    register_symbols,
    upsert_daily_panel,
)
from panelhouse.streaming.reports import track_best_figures
from panelhouse.streaming.returns import match_prices_and_returns, track_monthly_returns
from panelhouse.streaming.runner import StreamContext
from tests.building import day, make_delivery, listed, response, write_landing
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.stopping import corrupt_partitions, stop_at

STATIC_SOURCES = ("lookup_responses", "manual_holidays")
STREAMING_SOURCES = [name for name in SCHEMAS if name not in STATIC_SOURCES]


def append_landing_batch(
    landing_dir: Path, source_dir: str, batch_id: int, of: int = 1
) -> None:
    """Split each streaming source into ``of`` batches and append one to the landing directory."""
    for name in STREAMING_SOURCES:
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        batch_size = -(-source_table.num_rows // of)
        table_dir = landing_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(
            source_table.slice(batch_id % of * batch_size, batch_size),
            table_dir / "_landing",
        )
        (table_dir / "_landing").replace(table_dir / f"{batch_id}.parquet")
    for name in STATIC_SOURCES:
        shutil.copyfile(f"{source_dir}/{name}.parquet", landing_dir / f"{name}.parquet")


@pytest.fixture
def context(spark, store, tmp_path) -> StreamContext:
    market = MarketData(spark, str(tmp_path / "landing"), STUDY_RULES)
    return StreamContext(market, store, files_per_batch=1, compact_every=3)


@pytest.fixture
def run_in_parts(context, rough_landing, tmp_path):
    """Run a stream over three batches, interrupting the second before ``table`` is committed."""

    def run(job, table: str) -> None:
        for batch_id in (0, 1):
            append_landing_batch(tmp_path / "landing", rough_landing, batch_id, of=3)
        with stop_at(table, change=2):
            job(context).awaitTermination()
        append_landing_batch(tmp_path / "landing", rough_landing, 2, of=3)
        job(context).awaitTermination()

    return run


@pytest.fixture
def assert_as_stated(rough_landing):
    def check(df, query: str) -> None:
        expected = run_sql(render_query(query), rough_landing)
        assert_same_rows(df.select(expected.column_names), expected)

    return check


@pytest.fixture
def next_batch(context, tmp_path):
    """Append a batch to the landing zone, run the stream, and return its output table."""
    batch_dirs = []

    def run(job, table: str, **sources):
        batch_dirs.append(write_landing(tmp_path / f"part{len(batch_dirs)}", **sources))
        append_landing_batch(tmp_path / "landing", batch_dirs[-1], len(batch_dirs))
        job(context).awaitTermination()
        return context.table(table).read()

    return run


def test_daily_panel(context, run_in_parts, assert_as_stated):
    run_in_parts(upsert_daily_panel, "live/daily")
    assert_as_stated(context.table("daily").read(), "stream_daily_upsert")
    raw_df = context.market.landing.read("vendor_daily")
    n_valid = raw_df.filter(
        "base_dt IS NOT NULL AND vendor_cd RLIKE r'^A[0-9A-Z]{6}\\z'"
    ).count()
    assert (
        context.log("quarantine/daily_rows").read().count() == raw_df.count() - n_valid
    )


def test_symbol_registry_logs_each_new_symbol_once(
    context, run_in_parts, assert_as_stated
):
    run_in_parts(register_symbols, "symbols")
    registry = context.table("symbols")
    assert_as_stated(registry.read(), "stream_new_symbols")
    assert_same_rows(context.log("new_symbols").read("sym_cd"), registry.read("sym_cd"))


@pytest.mark.parametrize("stopped", ["feed_hours", "deliveries"])
def test_feed_monitor(context, run_in_parts, assert_as_stated, stopped):
    run_in_parts(monitor_feed, stopped)
    assert_as_stated(context.table("feed_hours").read(), "stream_feed_monitor")


def test_monthly_returns(context, run_in_parts, assert_as_stated):
    run_in_parts(track_monthly_returns, "monthly_returns")
    assert_as_stated(context.table("monthly_returns").read(), "stream_monthly_returns")


def test_price_return_pairs(context, run_in_parts, assert_as_stated):
    run_in_parts(match_prices_and_returns, "price_return_pairs")
    pairs_df = context.table("price_return_pairs").read()
    flattened_df = pairs_df.selectExpr("*", "price.close_px", "earned.ret")
    assert_as_stated(flattened_df, "stream_price_return_match")


def test_quarterly_figures(context, run_in_parts, assert_as_stated):
    run_in_parts(track_best_figures, "quarterly_figures")
    assert_as_stated(
        context.table("quarterly_figures").read(), "stream_provisional_restatement"
    )


def test_security_master(context, run_in_parts, assert_as_stated):
    run_in_parts(maintain_master, "security_master")
    assert_as_stated(context.table("security_master").read(), "stream_security_master")
    assert not context.log("quarantine/responses").read().isEmpty()


def test_date_is_withheld_until_malformed_page_is_refetched(next_batch):
    def ingest_and_get_codes(*responses) -> list[tuple]:
        return collect_sorted_rows(
            next_batch(
                maintain_master, "security_master", exchange_responses=responses
            ),
            "sym_cd",
        )

    assert ingest_and_get_codes(
        response("listing", "STK", [listed("000010", "Alpha")])
    ) == [("000010",)]
    assert ingest_and_get_codes(response("funds", "12014", "")) == []
    refetched = response(
        "listing", "STK", [listed("000020", "Beta")], fetched_at="2021-03-01"
    )
    assert ingest_and_get_codes(response("funds", "12014", []), refetched) == [
        ("000020",)
    ]


def test_correction_to_null_deletes_monthly_return(next_batch):
    def ingest_and_get_returns(*deliveries) -> list[tuple]:
        return collect_sorted_rows(
            next_batch(
                track_monthly_returns, "monthly_returns", vendor_returns=deliveries
            ),
            "ret",
        )

    assert ingest_and_get_returns() == []
    assert ingest_and_get_returns(
        make_delivery("A000010", "2021-03-02", "2021-03-03", ret_stk=-1.0)
    ) == [(-1.0,)]
    assert ingest_and_get_returns(
        make_delivery("A000010", "2021-03-02", "2021-03-04", ret_stk=0.5)
    ) == [(0.5,)]
    assert (
        ingest_and_get_returns(
            make_delivery("A000010", "2021-03-02", "2021-09-01", ret_stk=None)
        )
        == []
    )


def test_older_announcement_does_not_override_withdrawal(next_batch):
    def ingest_and_get_revenue(recv_ts: str, **fields) -> list[tuple]:
        announcements = [make_delivery("A000010", "2021-03-31", recv_ts, **fields)]
        return collect_sorted_rows(
            next_batch(
                track_best_figures,
                "quarterly_figures",
                vendor_provisional=announcements,
            ),
            "revenue",
        )

    assert ingest_and_get_revenue("2021-04-10", revenue=1) == [(1,)]
    assert ingest_and_get_revenue("2021-04-20", withdrawn=True) == []
    assert ingest_and_get_revenue("2021-04-15", revenue=2) == []


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (upsert_daily_panel, "daily"),
        (register_symbols, "symbols"),
        (track_monthly_returns, "monthly_returns"),
        (match_prices_and_returns, "price_return_pairs"),
        (track_best_figures, "quarterly_figures"),
        (maintain_master, "security_master"),
    ],
)
def test_duplicates_write_nothing_and_late_row_reads_only_its_partition(
    context, next_batch, job, table
):
    def ingest(*events: tuple[str, str, int]):
        deliveries = [
            make_delivery(
                "A000010",
                base_dt,
                recv_ts,
                delivery_id=n,
                close_px=n,
                ret_stk=n,
                revenue=n,
            )
            for base_dt, recv_ts, n in events
        ]
        responses = [
            response(
                "listing", "STK", [listed("000010", f"Name {n}")], base_dt, recv_ts
            )
            | {"resp_id": n}
            for base_dt, recv_ts, n in events
        ]
        feeds = dict.fromkeys(
            ("vendor_daily", "vendor_returns", "vendor_provisional"), deliveries
        )
        return next_batch(job, table, exchange_responses=responses, **feeds)

    def list_data_files() -> set[Path]:
        return set(Path(context.store.folder).rglob("*.parquet"))

    stale = ("2021-03-31", "2021-04-01", 1)
    march = ("2021-03-31", "2021-04-02", 2)
    june = ("2021-06-30", "2021-07-01", 3)
    september = ("2021-09-30", "2021-10-01", 4)
    rows_before = collect_sorted_rows(ingest(stale, march, june, september))
    files_before = list_data_files()
    assert (
        collect_sorted_rows(ingest(stale, june)) == rows_before
        and list_data_files() == files_before
    )

    assert (
        corrupt_partitions(context.table(table).stored, "2021-09", since="2021-04")
        or table == "symbols"
    )
    ingest(("2021-03-31", "2021-10-02", 5), september)
    written_partitions = {file.parent.name for file in list_data_files() - files_before}
    assert len(written_partitions) == 1 and (
        written_partitions == {"stored_month=2021-03-01"} or table == "symbols"
    )


def test_long_running_stream_keeps_new_rows_across_year_boundaries(
    spark, context, tmp_path
):
    def append_return(base_dt: str) -> None:
        deliveries = [make_delivery("A000010", base_dt, base_dt, ret_stk=0.5)]
        source_dir = write_landing(tmp_path / base_dt, vendor_returns=deliveries)
        append_landing_batch(tmp_path / "landing", source_dir, day(base_dt).year)

    mock_date = mock.Mock(**{"today.return_value": day("2024-12-30")})
    live_context = replace(
        context, market=MarketData(spark, context.market.landing.folder)
    )
    with mock.patch.object(rules, "date", mock_date), mock.patch.object(
        runner, "date", mock_date
    ):
        append_return("2024-12-30")
        stream = track_monthly_returns(
            replace(live_context, interval="100 milliseconds")
        )
        for base_dt in ("2025-01-02", "2026-01-02"):
            stream.processAllAvailable()
            mock_date.today.return_value = day(base_dt)
            append_return(base_dt)
        stream.processAllAvailable()
        stream.stop()
    months = collect_sorted_rows(context.table("monthly_returns").read("ret_mt"))
    assert months == [("2024-12",), ("2025-01",), ("2026-01",)]
