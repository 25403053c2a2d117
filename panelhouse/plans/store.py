"""The research store: its tables, storage layout and load progress."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelhouse.functions.sql import literal
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.operators.universe import get_eligible_symbols
from panelhouse.periods import EMPTY_SPAN, DateRange, DateSpan
from panelhouse.rules import MarketRules
from panelhouse.runtime import create_local_df, union_all
from panelhouse.sources.feeds import PANEL_KEY, Feed
from panelhouse.sources.pointer import Watermarks
from panelhouse.sources.tables import Table

# Table name -> partition column.
RAW_TABLES = {
    "holidays": None,
    "month_end": "base_dt",
    "daily": "base_dt",
    "quarterly": "base_dt",
    "quarterly_prv": "base_dt",
    "annual": "base_dt",
    "returns": "base_dt",
}
DERIVED_TABLES = {
    "quarterly_prep": "quarter",
    "annual_prep": "year",
    "filter_factors": "base_mt",
}
MONTHLY_TABLES = [name for name in (*RAW_TABLES, *DERIVED_TABLES) if name != "holidays"]

# Table name -> representative measure used in cross-table reports.
HEADLINE_MEASURES = {
    "month_end": "mkt_cap",
    "daily": "close_px",
    "quarterly": "revenue",
    "quarterly_prv": "revenue",
    "annual": "revenue",
    "returns": "ret",
}


class IncompleteStore(RuntimeError):
    """Raised when the store's initial load has not run or did not complete."""


@dataclass(frozen=True)
class MonthlyRun:
    """The update for one application month, recorded as a watermark on each completed table."""

    month: str
    run_day: date

    @property
    def marks(self) -> Watermarks:
        """The watermarks set on a table once this run has updated it."""
        return {"month": self.month, "run_day": self.run_day.isoformat()}


def select_headline_measure(table_name: str, df: DataFrame) -> DataFrame:
    """Select the table name, the key columns and the headline measure as ``amount``."""
    amount_expr = f"double({HEADLINE_MEASURES[table_name]}) AS amount"
    return df.selectExpr(f"'{table_name}' AS table_name", *PANEL_KEY, amount_expr)


class ResearchStore:
    """Provides access to raw, derived, quarantine and report tables, each in its own folder."""

    def __init__(
        self, spark: SparkSession, folder: str, derived_folder: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.derived_folder = str(derived_folder or f"{self.folder}/derived").rstrip(
            "/"
        )

    def __getitem__(self, name: str) -> Table:
        """Return one of the ten tables maintained by loads and updates."""
        if name in DERIVED_TABLES:
            return self.derived(name, DERIVED_TABLES[name])
        return self.panel("raw", name, RAW_TABLES[name])

    def panel(
        self, layer: str, name: str, time_column: str | None = "base_dt"
    ) -> Table:
        """Return a panel table (symbols over time) in the given layer of the store."""
        return Table(
            self.spark, f"{self.folder}/{layer}/{name}", time_column, ["sym_cd"]
        )

    def derived(self, name: str, time_column: str) -> Table:
        """Return a table in the derived store."""
        return Table(
            self.spark, f"{self.derived_folder}/{name}", time_column, ["sym_cd"]
        )

    def versions(self, feed: Feed) -> Table:
        """Return the version history of a feed's quarterly reports, for point-in-time factors."""
        return self.panel("versions", feed.table)

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table for rejected input rows."""
        return Table(self.spark, f"{self.folder}/quarantine/{name}")

    def report(self, name: str, time_column: str | None = None) -> Table:
        """Return a report table for the store's operators."""
        return Table(self.spark, f"{self.folder}/reports/{name}", time_column)

    def change_log(self, name: str) -> Table:
        """Return the log of changes that each repair made to a panel."""
        return self.report(f"panel_changes/{name}")

    def awaited(self, feed: Feed) -> Table:
        """Return the search watermarks for ever-eligible symbols that a feed has never covered."""
        return self._register(f"awaited_{feed.table}")

    def calendar(self, span: DateSpan | None = None) -> TradingCalendar:
        """Build the trading calendar from stored holidays, over ``span`` or the default range."""
        holidays_df = self["holidays"].read()
        return TradingCalendar.from_holidays(
            holidays_df, span or MarketRules().calendar_span()
        )

    def universe(self, months: DateRange = None) -> DataFrame:
        """Return symbols eligible in the application months' stored snapshots (default: all)."""
        if months is None:
            return self.symbols("month_end").selectExpr("sym_cd")
        span = self.calendar().window(months, "ME") or EMPTY_SPAN
        return get_eligible_symbols(self["month_end"].read(span=span))

    def symbols(self, name: str) -> DataFrame:
        """Return each ``sym_cd`` in a panel with its first date.

        For ``month_end``, only eligible rows count. Jobs that write the table cache this result
        in a symbol registry. If the registry is stale, this falls back to a table scan, so the
        result is always correct and nothing is written.
        """
        if self._is_registered(name):
            return self._register(name).read()
        return _get_first_seen_dates(_get_symbol_dates(name, self[name].read()))

    def keep_register(
        self,
        name: str,
        known_df: DataFrame | None = None,
        since: date = date.max,
        added: DataFrame | None = None,
    ) -> None:
        """Refresh a table's symbol registry if it is stale.

        Pass the pre-write result of ``symbols`` as ``known_df`` to avoid a full table scan. Rows
        dated ``since`` or later may have changed in any way; earlier changes must be limited to
        the inserts in ``added``.
        """
        if self._is_registered(name):
            return
        table = self[name]
        if known_df is None:
            symbol_date_dfs = [_get_symbol_dates(name, table.read())]
        else:
            changed_dfs = (table.read(span=DateSpan(since, date.max)), added)
            symbol_date_dfs = [
                _get_symbol_dates(name, df) for df in changed_dfs if df is not None
            ]
            symbol_date_dfs.append(known_df.filter(f"first_dt < {literal(since)}"))
        self._register(name).overwrite(
            _get_first_seen_dates(*symbol_date_dfs), {"of": table.pointer.identity}
        )

    @contextmanager
    def same_symbols(self, name: str) -> Iterator[Table]:
        """Yield a table and keep its symbol registry valid. Callers must not add or delete rows."""
        was_current = self._is_registered(name)
        yield self[name]
        if was_current:
            self._register(name).mark({"of": self[name].pointer.identity})

    def span(self, name: str) -> DateSpan | None:
        """Return a panel's first and last dates, as recorded at write time."""
        return self[name].span()

    def spans(self) -> DataFrame:
        """Return the date range and month count of the snapshots and each panel, without a scan."""
        rows = (
            (name, *(self.span(name) or (None, None)), len(self[name].months()))
            for name in HEADLINE_MEASURES
        )
        schema = "table_name string, first_dt date, last_dt date, n_months bigint"
        return create_local_df(self.spark, schema, rows)

    def require_loaded(self) -> None:
        """Raise ``IncompleteStore`` unless all tables come from the same completed initial load."""
        load_ids = {self[name].marks.get("load") for name in MONTHLY_TABLES}
        if len(load_ids) > 1 or None in load_ids:
            raise IncompleteStore(f"run the first load of {self.folder} to its end")

    def unfinished_run(self) -> MonthlyRun | None:
        """Return the run, if any, that stored its snapshot but has not updated every table."""
        watermarks = self["month_end"].marks
        if all(
            self[name].marks.get("month") == watermarks.get("month")
            for name in MONTHLY_TABLES
        ):
            return None
        return MonthlyRun(
            watermarks["month"], date.fromisoformat(watermarks["run_day"])
        )

    def stacked(self) -> DataFrame:
        """Union the snapshots and the five panels in long format, with one ``amount`` per row."""
        return union_all(
            select_headline_measure(name, self[name].read())
            for name in HEADLINE_MEASURES
        )

    def coverage(self) -> DataFrame:
        """Return the row count, date range and latest amount for each table and symbol."""
        return (
            self.stacked()
            .groupBy("table_name", "sym_cd")
            .agg(
                expr("count(*) AS n_rows"),
                expr("min(base_dt) AS first_dt"),
                expr("max(base_dt) AS last_dt"),
                expr("max_by(amount, base_dt) AS last_amount"),
            )
        )

    def _register(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/registers/{name}", rebalance=False)

    def _is_registered(self, name: str) -> bool:
        return self._register(name).marks.get("of") == self[name].pointer.identity


def _get_symbol_dates(name: str, df: DataFrame) -> DataFrame:
    df = df.filter("sym_obj") if name == "month_end" else df
    return df.selectExpr("sym_cd", "base_dt AS first_dt")


def _get_first_seen_dates(*symbol_date_dfs: DataFrame) -> DataFrame:
    return (
        union_all(symbol_date_dfs)
        .groupBy("sym_cd")
        .agg(expr("min(first_dt) AS first_dt"))
    )
