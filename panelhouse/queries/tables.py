"""Queries on panel tables: scans, slices, deletes and column additions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelhouse.operators import panels
from panelhouse.operators.ordering import slice_by_position
from panelhouse.plans.columns import add_panel_columns
from panelhouse.queries.workspace import load_study_market, create_workspace
from panelhouse.sources.feeds import DAILY, FEEDS, RETURNS
from panelhouse.sources.tables import Table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read closing prices with positive volume for a quarter, a date and an open-ended range."""
    return _create_daily_table(spark, data_dir).read(
        ["base_dt", "sym_cd", "close_px"],
        where="""volume > 0 AND (base_dt BETWEEN DATE'2023-10-01' AND DATE'2023-12-31'
                                 OR base_dt = DATE'2023-03-31' OR base_dt >= DATE'2024-06-17')""",
    )


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily panel after deleting halted days and all rows from June 2024 onwards."""
    table = _create_daily_table(spark, data_dir)
    table.delete("volume = 0 OR base_dt >= DATE'2024-06-01'")
    return table.read()


def row_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select negative returns from the sorted panel, excluding its first and last 100 rows."""
    returns = load_study_market(spark, data_dir).current(RETURNS)
    return slice_by_position(
        returns, ["base_dt", "sym_cd"], start=100, stop=-100, where="ret < 0"
    )


def table_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's first and last date and its current row and symbol counts."""
    market = load_study_market(spark, data_dir)
    return panels.compute_panel_bounds(
        {feed.source: market.current(feed, columns=[]) for feed in FEEDS}
    )


def pending_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue columns flagged for addition, by table."""
    return panels.get_pending_columns(
        load_study_market(spark, data_dir).landing.read("column_catalogue")
    )


def panel_add_columns(
    spark: SparkSession, data_dir: str, stored_on: date = date(2024, 4, 2)
) -> DataFrame:
    """Store the daily panel as of ``stored_on``, then add the vendor's extra measure columns."""
    market, store = create_workspace(spark, data_dir)
    base_panel = market.current(DAILY, as_of=stored_on)
    store[DAILY.table].overwrite(base_panel, n_buckets=market.bucket_count(DAILY))
    return add_panel_columns(market, store, DAILY, list(DAILY.extra))


def _create_daily_table(spark: SparkSession, data_dir: str) -> Table:
    market, store = create_workspace(spark, data_dir)
    table = store[DAILY.table]
    table.overwrite(market.current(DAILY))
    return table
