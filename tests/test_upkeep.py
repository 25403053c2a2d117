"""Test store loads and updates against a row-by-row reference, including failure recovery."""

from __future__ import annotations

import copy
import shutil
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import DataFrame

from panelhouse import (
    Derivations,
    MarketData,
    ResearchStore,
    add_catalogued_columns,
    backfill_new_symbols,
    catch_up,
    load_store,
    propagate_restatements,
    refill_gaps,
    repair_drift,
    update_store,
)
from panelhouse.analytics.factors import screening_factors
from panelhouse.operators.fundamentals import quarterly_series
from panelhouse.operators.releases import get_due_periods
from panelhouse.operators.universe import get_eligible_symbols
from panelhouse.periods import month_range, parse_period, year_span
from panelhouse.plans.derived import DerivedTables, read_factor_inputs
from panelhouse.plans.exchange import AppendOutcome, get_latest_month
from panelhouse.plans.store import MONTHLY_TABLES, IncompleteStore
from panelhouse.queries import upkeep
from panelhouse.queries.statements import render_query, prepend_ctes
from panelhouse.queries.upkeep import (
    LOAD_DAY,
    LOADED_MONTHS,
    MID_MONTH_DAY,
    NEXT_MONTH_DAY,
)
from panelhouse.sources.tables import SchemaMismatchError
from tests.building import day, make_delivery, listed, response, write_landing
from tests.comparing import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    run_with_store,
)
from tests.stopping import corrupt_partitions, stop_at

# Per table: calendar month -> reporting period due, as (years back, period end month).
UPDATE_SCHEDULE = {
    "quarterly": {1: (1, 9), 5: (1, 12), 7: (0, 3), 10: (0, 6)},
    "quarterly_prv": {
        **dict.fromkeys((2, 3, 4), (1, 12)),
        **dict.fromkeys((5, 6), (0, 3)),
        **dict.fromkeys((8, 9), (0, 6)),
        **dict.fromkeys((11, 12), (0, 9)),
    },
    "annual": {5: (1, 12)},
    "daily": {
        month: (0, month - 1) if month > 1 else (1, 12) for month in range(1, 13)
    },
}


class ReferenceStore:
    """In-memory reference implementation of the store; each table maps (symbol, date) to amount."""

    def __init__(self, landing: str) -> None:
        def query_cte(name: str, columns: str = "*") -> list[dict]:
            sql = f"-- uses: {name}\nSELECT {columns} FROM {name}"
            return run_sql(prepend_ctes(sql), landing).to_pylist()

        self.deliveries = query_cte(
            "panel_deliveries",
            "* REPLACE (least(replaced_ts, '9999-01-01') AS replaced_ts)",
        )
        self.snapshots = query_cte("snapshots")
        self.trading_days = [row["cal_dt"] for row in query_cte("trading_days")]
        self.tables = {name: {} for name in ("month_end", "returns", *UPDATE_SCHEDULE)}
        self.universe = set()

    def rows(self) -> set[tuple]:
        return {
            (name, *key, x)
            for name, table in self.tables.items()
            for key, x in table.items()
        }

    def load(
        self, months: list[str], run_date: date, windows: dict[str, tuple[str, str]]
    ) -> None:
        for month in months:
            self.universe |= self._add_snapshot(month)
        for table_name, (start, end) in windows.items():
            self._fetch(table_name, self.universe, start, end, run_date, indices=True)

    def update(self, run_date: date) -> None:
        eligible = self._add_snapshot(f"{run_date:%Y-%m}")
        retained = eligible & self.universe
        new_symbols = eligible - self.universe
        self.universe |= eligible
        for name, schedule in UPDATE_SCHEDULE.items():
            table = self.tables[name]
            if run_date.month in schedule:
                years_back, month = schedule[run_date.month]
                period = f"{run_date.year - years_back}-{month:02d}"
                if name == "quarterly_prv":
                    for key in [
                        k for k in table if k[0] in retained and str(k[1]) >= period
                    ]:
                        del table[key]
                self._fetch(name, retained, period, f"{period}-31", run_date)
            self._fetch(name, new_symbols, *self._span(name), run_date)
        start, end = self._span("returns")
        window = sorted(
            str(d) for d in self.trading_days if end < str(d) and d < run_date
        )
        if window:
            missing_symbols = self.universe - {
                symbol for symbol, _ in self.tables["returns"]
            }
            self._fetch(
                "returns", self.universe, window[0], window[-1], run_date, indices=True
            )
            self._fetch("returns", missing_symbols, start, window[-1], run_date)

    def gaps(self, run_date: date) -> list[tuple]:
        """Return the rows a gap refill adds, flagging symbols that re-entered the universe."""
        refilled, reentrants = copy.copy(self), set()
        refilled.tables = {name: {} for name in ("returns", *UPDATE_SCHEDULE)}
        for symbol in self.universe:
            months = [
                r["base_mt"]
                for r in self.snapshots
                if r["sym_obj"] and r["sym_cd"] == symbol
            ]
            if len(months) < len(month_range(min(months), max(months))):
                reentrants.add(symbol)
            for name in refilled.tables:
                dates = [
                    d
                    for s, d in self.tables[name]
                    if symbol in reentrants or s == symbol
                ]
                if dates:
                    refilled._fetch(
                        name, {symbol}, str(min(dates)), str(max(dates)), run_date
                    )
        added_rows = [
            row for row in refilled.rows() if row[1:3] not in self.tables[row[0]]
        ]
        return sorted((*row, row[1] in reentrants) for row in added_rows)

    def _add_snapshot(self, month: str) -> set[str]:
        rows = [row for row in self.snapshots if row["base_mt"] == month]
        self.tables["month_end"] |= {
            (r["sym_cd"], r["base_dt"]): float(r["mkt_cap"]) for r in rows
        }
        return {row["sym_cd"] for row in rows if row["sym_obj"]}

    def _span(self, table_name: str) -> tuple[str, str]:
        dates = [str(base_dt) for _, base_dt in self.tables[table_name]]
        return min(dates), max(dates)

    def _fetch(self, table_name, symbols, start, end, run_date, indices=False) -> None:
        for row in self.deliveries:
            if (
                row["table_name"] == table_name
                and (indices if row["is_index"] else row["sym_cd"] in symbols)
                and start <= str(row["base_dt"]) <= end
                and row["recv_ts"].date() < run_date <= row["replaced_ts"].date()
            ):
                self.tables[table_name][row["sym_cd"], row["base_dt"]] = row["amount"]


def copy_store(store: ResearchStore, target_dir) -> ResearchStore:
    return ResearchStore(
        store.spark, shutil.copytree(store.folder, target_dir / "copy")
    )


def live_paths(store: ResearchStore) -> dict[str, list[str]]:
    return {name: store[name].live_paths() for name in MONTHLY_TABLES}


@pytest.fixture(scope="module")
def market(spark, rough_landing) -> MarketData:
    return MarketData(spark, rough_landing)


@pytest.fixture(scope="module")
def first_load(spark, market, tmp_path_factory) -> ResearchStore:
    store = ResearchStore(spark, str(tmp_path_factory.mktemp("loaded")))
    load_store(market, store, LOADED_MONTHS, LOAD_DAY)
    return store


@pytest.fixture(scope="module")
def updated(market, first_load, tmp_path_factory) -> ResearchStore:
    store = copy_store(first_load, tmp_path_factory.mktemp("updated"))
    assert update_store(market, store, NEXT_MONTH_DAY) is AppendOutcome.APPENDED
    return store


@pytest.fixture
def loaded(first_load, tmp_path) -> ResearchStore:
    return copy_store(first_load, tmp_path)


@pytest.fixture(scope="module")
def replayed_plainly(rough_landing) -> ReferenceStore:
    reference = ReferenceStore(rough_landing)
    quarterly_window = ("2021-01-01", "2023-03-31")
    windows = {
        "daily": ("2022-12-01", "2023-05-31"),
        "quarterly": quarterly_window,
        "quarterly_prv": quarterly_window,
        "annual": ("2019-01-01", "2022-12-31"),
        "returns": ("2023-01-01", "2023-06-30"),
    }
    reference.load(month_range("2023-01", "2023-06"), day("2023-06-02"), windows)
    for month in month_range("2023-07", "2024-06"):
        reference.update(day(f"{month}-02"))
    return reference


@pytest.fixture(scope="module")
def replayed(spark, rough_landing, tmp_path_factory) -> tuple[DataFrame, ResearchStore]:
    def interrupt_and_resume(*args) -> None:
        with stop_at("raw/quarterly_prv", change=10):
            catch_up(*args)
        catch_up(*args)

    with mock.patch.object(upkeep, "catch_up", interrupt_and_resume):
        store_dir = tmp_path_factory.mktemp("replayed")
        return run_with_store(
            upkeep.twelve_month_replay, spark, rough_landing, store_dir
        )


def test_interrupted_twelve_month_replay_matches_reference(replayed, replayed_plainly):
    stacked_df, store = replayed
    assert collect_sorted_rows(stacked_df) == sorted(replayed_plainly.rows())
    eligible_df = store["month_end"].read(["base_mt", "sym_cd"], where="sym_obj")
    assert_same_rows(store["filter_factors"].read(["base_mt", "sym_cd"]), eligible_df)


def test_stored_factors_match_sql_over_landing_data(
    first_load, replayed, rough_landing
):
    columns = ["base_mt", "sym_cd", "earnings_yield", "book_to_price"]
    for store in (first_load, replayed[1]):
        sql = f"""SELECT {", ".join(columns)} FROM ({render_query("filter_factors_table")})
                  WHERE base_mt <= '{get_latest_month(store)}'"""
        assert_same_rows(
            store["filter_factors"].read(columns), run_sql(sql, rough_landing)
        )


def test_factors_are_point_in_time_for_restated_and_withdrawn_quarters(
    spark, store, tmp_path
):
    month_ends = ["2021-04-30", "2021-05-31", "2021-06-30", "2021-07-30"]
    listings = [listed("000010", "Alpha")]
    landing = write_landing(
        tmp_path / "landing",
        exchange_responses=[
            response("listing", "STK", listings, dt) for dt in month_ends
        ],
        vendor_provisional=[
            make_delivery("A000010", "2021-03-31", "2021-04-10", net_income=100),
            make_delivery("A000010", "2021-03-31", "2021-05-10", withdrawn=True),
        ],
        vendor_quarterly=[
            make_delivery(
                "A000010", "2021-03-31", "2021-06-10", net_income=200, equity=500
            ),
            make_delivery(
                "A000010", "2021-03-31", "2021-07-10", net_income=300, equity=600
            ),
        ],
    )
    load_store(
        MarketData(spark, landing), store, ("2021-05", "2021-08"), day("2021-08-02")
    )
    factors = collect_sorted_rows(
        store["filter_factors"].read(["base_mt", "earnings_yield", "book_to_price"])
    )
    assert [row[1:] for row in factors] == [
        (0.1, None),
        (None, None),
        (0.2, 0.5),
        (0.3, 0.6),
    ]


def test_refill_gaps_matches_reference(market, replayed, replayed_plainly, tmp_path):
    store = copy_store(replayed[1], tmp_path)
    run_date = day("2024-06-02")
    expected = replayed_plainly.gaps(run_date)
    assert {reentered for *_, reentered in expected} == {True, False}
    assert collect_sorted_rows(refill_gaps(market, store, run_date)) == expected
    assert store.stacked().count() == len(replayed_plainly.rows()) + len(expected)
    assert refill_gaps(market, store, run_date).isEmpty()


def test_refill_gaps_adds_rows_missed_by_an_early_backfill(spark, store, tmp_path):
    dates = ["2024-04-01", "2024-04-10", "2024-04-25"]
    existing_listing = listed("000010", "Alpha")
    new_listing = listed("000020", "Beta")
    landing = write_landing(
        tmp_path / "landing",
        exchange_responses=[
            response("listing", "STK", [existing_listing], "2024-03-29"),
            response("listing", "STK", [existing_listing, new_listing], "2024-04-30"),
        ],
        vendor_returns=[
            make_delivery(code, d, d) for code in ("A000010", "A000020") for d in dates
        ],
    )
    market = MarketData(spark, landing)
    load_store(market, store, "2024-04", LOAD_DAY)
    backfill_new_symbols(market, store, "2024-05")
    for run_date in (MID_MONTH_DAY, NEXT_MONTH_DAY):
        update_store(market, store, run_date)
    refilled_df = refill_gaps(market, store, NEXT_MONTH_DAY)
    assert collect_sorted_rows(refilled_df) == [
        ("returns", "000020", day("2024-04-10"), None, False)
    ]
    assert store["returns"].read().count() == 2 * len(dates)


def test_update_does_not_scan_old_partitions_of_large_tables(market, loaded, updated):
    assert all(
        corrupt_partitions(loaded[name], before="2024-03")
        for name in ("returns", "daily", "month_end")
    )
    update_store(market, loaded, NEXT_MONTH_DAY)
    april = parse_period("2024-04")
    for name in ("returns", "daily"):
        assert_same_rows(loaded[name].read(span=april), updated[name].read(span=april))
    update_store(market, loaded, day("2024-05-25"))
    assert loaded.span("returns") == (updated.span("returns").first, day("2024-05-24"))


def test_store_calendar_and_universe_match_market_data(market, first_load):
    years = year_span(2005, 2023)
    assert first_load.calendar(years).entries() == market.calendar.entries("D", years)
    for requested, months in [("2023-05", "2023-05"), (None, LOADED_MONTHS)]:
        assert_same_rows(
            first_load.universe(requested),
            get_eligible_symbols(market.snapshots(months)),
        )


@pytest.mark.parametrize("month", month_range("2023-06", "2024-02"))
def test_annual_refresh_is_a_noop_from_june_to_january(market, loaded, month):
    empty_dfs = (
        loaded[name].read().limit(0)
        for name in ("annual", "quarterly", "quarterly_prv")
    )
    paths_before = loaded["annual_prep"].live_paths()
    DerivedTables(loaded).refresh_annual(
        *empty_dfs, get_due_periods(month, market.rules)
    )
    assert (loaded["annual_prep"].live_paths() == paths_before) == (month != "2024-02")


def test_load_quarantines_invalid_records(first_load):
    reasons_df = first_load.quarantine("vendor_rows").read("verdict").distinct()
    assert collect_sorted_rows(reasons_df) == [
        ("bad_code",),
        ("no_date",),
        ("off_calendar",),
    ]
    assert not first_load.quarantine("exchange_responses").read().isEmpty()


def test_interrupted_load_blocks_updates_until_rerun(spark, market, loaded, tmp_path):
    empty_market = MarketData(spark, write_landing(tmp_path / "empty"))
    with stop_at("annual"):
        load_store(empty_market, loaded, LOADED_MONTHS, LOAD_DAY)
    with pytest.raises(IncompleteStore):
        update_store(market, loaded, NEXT_MONTH_DAY)
    load_store(empty_market, loaded, LOADED_MONTHS, LOAD_DAY)
    assert (
        update_store(empty_market, loaded, NEXT_MONTH_DAY) is AppendOutcome.NO_SNAPSHOT
    )
    assert all(loaded[name].read().isEmpty() for name in ("holidays", *MONTHLY_TABLES))


def test_resumed_update_matches_uninterrupted_update(market, loaded, updated):
    failure_points = [
        ("raw/month_end", 1),
        ("registers/month_end", 1),
        ("raw/quarterly_prv", 1),
        ("raw/quarterly_prv", 2),
        ("versions/quarterly_prv", 1),
        ("raw/quarterly_prv", 3),
        ("quarterly_prep", 1),
    ]
    for table, commit_number in failure_points:
        with stop_at(table, commit_number):
            update_store(market, loaded, NEXT_MONTH_DAY)
    assert loaded.unfinished_run().month == "2024-05"
    update_store(market, loaded, NEXT_MONTH_DAY)
    assert loaded.unfinished_run() is None
    for name in MONTHLY_TABLES:
        assert_same_rows(loaded[name].read(), updated[name].read())


def test_incomplete_month_resumes_as_of_its_original_run_date(market, loaded, updated):
    paths_before = live_paths(loaded)
    update_store(market, loaded, NEXT_MONTH_DAY, stop_after="daily")
    assert [
        name
        for name, paths in live_paths(loaded).items()
        if paths != paths_before[name]
    ] == [
        "month_end",
        "daily",
    ]
    update_store(market, loaded, day("2024-05-25"))
    for name in set(MONTHLY_TABLES) - {"returns"}:
        assert_same_rows(loaded[name].read(), updated[name].read())
    assert loaded["returns"].read().count() > updated["returns"].read().count()


def test_update_is_idempotent(market, updated):
    paths_before = live_paths(updated)
    assert update_store(market, updated, NEXT_MONTH_DAY) is AppendOutcome.REFUSED
    assert live_paths(updated) == paths_before


def test_derived_tables_refresh_only_from_their_cutoff_periods(
    first_load, updated, store
):
    inputs = read_factor_inputs(updated)
    quarterly_dfs = updated["quarterly"].read(), updated["quarterly_prv"].read()
    rebuilt_tables = {
        "quarterly_prep": ("quarter >= '202312'", quarterly_series(*quarterly_dfs)),
        "annual_prep": (
            "year >= '2023'",
            DerivedTables(store).build_annual(updated["annual"].read(), *quarterly_dfs),
        ),
        "filter_factors": ("base_mt >= '2024-05'", screening_factors(inputs)),
    }
    for name, (predicate, df) in rebuilt_tables.items():
        assert not df.filter(predicate).isEmpty()
        expected = (
            first_load[name]
            .read(where=f"NOT {predicate}")
            .unionByName(df.filter(predicate))
        )
        assert_same_rows(updated[name].read(), expected)


def test_custom_derivations_override_defaults(spark, tiny_landing, tmp_path):
    custom_derivations = Derivations(
        quarterly=lambda *reports: quarterly_series(*reports).select(
            "sym_cd", "quarter", "basis"
        ),
        annual=lambda df, *_: df.selectExpr(
            "sym_cd", "string(year(base_dt)) year", "assets"
        ),
        factors=lambda inputs, _: inputs.snapshots.selectExpr("sym_cd", "base_mt"),
    )
    market = MarketData(spark, tiny_landing)
    store = ResearchStore(
        spark, str(tmp_path / "raw"), derived_folder=str(tmp_path / "apart")
    )
    load_store(market, store, LOADED_MONTHS, LOAD_DAY, derivations=custom_derivations)
    paths_before = live_paths(store)
    with pytest.raises(SchemaMismatchError, match="unexpected"):
        add_catalogued_columns(market, store)
    assert live_paths(store) == paths_before
    assert (
        "op_cash_flow"
        in add_catalogued_columns(market, store, custom_derivations)["quarterly"]
    )
    with pytest.raises(SchemaMismatchError, match="unexpected"):
        update_store(market, store, NEXT_MONTH_DAY)
    for run_date in (NEXT_MONTH_DAY, day("2024-05-25")):
        update_store(market, store, run_date, derivations=custom_derivations)
    assert store.unfinished_run() is None and store.span("returns").last == day(
        "2024-05-24"
    )
    assert store["quarterly_prep"].columns == ["sym_cd", "quarter", "basis"]
    assert store["annual_prep"].columns == ["sym_cd", "year", "assets"]
    assert_same_rows(
        store["filter_factors"].read(), store["month_end"].read(["sym_cd", "base_mt"])
    )
    assert all("/apart/" in path for path in store["quarterly_prep"].live_paths())


def test_added_columns_persist_across_interruption_and_later_updates(market, loaded):
    with stop_at("quarterly_prep"):
        add_catalogued_columns(market, loaded)
    assert collect_sorted_rows(loaded.report("rejected_columns").read()) == [
        ("daily", "volume", "already_stored"),
        ("quarterly", "order_backlog", "unknown_column"),
        ("weekly", "close_px", "unknown_table"),
    ]
    assert "op_cash_flow" not in loaded["quarterly_prep"].columns
    add_catalogued_columns(market, loaded)
    paths_before = live_paths(loaded)
    assert add_catalogued_columns(market, loaded) == {}
    assert live_paths(loaded) == paths_before

    update_store(market, loaded, NEXT_MONTH_DAY)
    filters = {
        "daily": "base_dt >= '2024-04-01' AND short_volume IS NOT NULL",
        "month_end": "base_mt = '2024-05' AND analyst_cnt IS NOT NULL",
        "quarterly_prep": "quarter = '202312' AND op_cash_flow IS NOT NULL",
    }
    assert not any(
        loaded[name].read(where=expr).isEmpty() for name, expr in filters.items()
    )


def test_backfill_does_not_write_duplicate_keys(market, loaded, rough_landing):
    months = ("2024-05", "2024-06")
    n_stored = loaded.stacked().count()
    with stop_at("daily"):
        backfill_new_symbols(market, loaded, months)
    remaining_df = backfill_new_symbols(market, loaded, months)
    assert set(collect_sorted_rows(remaining_df, "table_name")) == {("daily",)}
    n_added = run_sql(render_query("backfill_new_symbols"), rough_landing).num_rows
    assert loaded.stacked().count() == n_stored + n_added
    update_store(market, loaded, NEXT_MONTH_DAY)
    keys_df = loaded.stacked().drop("amount")
    assert keys_df.count() == keys_df.distinct().count()


def test_single_month_repair_leaves_other_dates_unchanged(market, loaded):
    earlier_months_df = loaded["daily"].read(where="base_dt < '2024-03-01'")
    changes_df = repair_drift(market, loaded, "2024-04").filter("table_name = 'daily'")
    assert set(collect_sorted_rows(changes_df, "trunc(base_dt, 'month')")) == {
        (day("2024-03-01"),)
    }
    assert_same_rows(
        loaded["daily"].read(where="base_dt < '2024-03-01'"), earlier_months_df
    )


def test_repair_logs_each_change_once_and_is_idempotent(market, loaded, rough_landing):
    with stop_at("raw/quarterly_prv"):
        repair_drift(market, loaded, LOADED_MONTHS)
    remaining_df = repair_drift(market, loaded, LOADED_MONTHS)
    sql = f"FROM ({render_query('store_drift_repair')}) WHERE table_name = 'quarterly_prv'"
    assert_same_rows(remaining_df, run_sql(sql, rough_landing))
    assert repair_drift(market, loaded, LOADED_MONTHS).isEmpty()
    assert_same_rows(
        loaded.report("panel_changes/quarterly_prv").read().drop("repair_no"),
        remaining_df,
    )


def test_restatements_propagate_exactly_once_despite_interruption(market, loaded):
    assert propagate_restatements(loaded).isEmpty()
    repair_drift(market, loaded, LOADED_MONTHS)
    with stop_at("derived/quarterly_prep"):
        propagate_restatements(loaded)
    remaining_df = propagate_restatements(loaded)
    assert set(collect_sorted_rows(remaining_df, "table_name")) == {("quarterly_prep",)}
    change_log_df = loaded.report("derived_changes/quarterly_prep").read()
    assert_same_rows(change_log_df.drop("repair_no"), remaining_df)
    panels = [loaded[name].read() for name in ("annual", "quarterly", "quarterly_prv")]
    for name, inputs in {"quarterly_prep": panels[1:], "annual_prep": panels}.items():
        assert_same_rows(loaded[name].read(), Derivations().series(name, *inputs))
    assert propagate_restatements(loaded).isEmpty()


def test_restatement_updates_other_symbols_in_a_cross_sectional_series(market, loaded):
    def compute_revenue_shares(*reports):
        share_expr = (
            "try_divide(revenue, sum(revenue) OVER (PARTITION BY quarter)) AS share"
        )
        return quarterly_series(*reports).selectExpr("sym_cd", "quarter", share_expr)

    custom_derivations = Derivations(quarterly=compute_revenue_shares)
    DerivedTables(loaded, custom_derivations).build_all()
    repair_drift(market, loaded, "2023-08", lookbacks={})
    with pytest.raises(SchemaMismatchError):
        propagate_restatements(loaded)
    changed_symbols = set(
        collect_sorted_rows(
            propagate_restatements(loaded, custom_derivations), "sym_cd"
        )
    )
    assert changed_symbols > set(
        collect_sorted_rows(loaded.change_log("quarterly").read("sym_cd"))
    )
    expected = compute_revenue_shares(
        loaded["quarterly"].read(), loaded["quarterly_prv"].read()
    )
    assert_same_rows(loaded["quarterly_prep"].read(), expected)
