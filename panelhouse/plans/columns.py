"""Backfilling newly catalogued vendor columns into existing tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.functions.sql import is_in, literal
from panelhouse.operators.dealing import current_by_bucket
from panelhouse.operators.panels import (
    filter_by_symbols,
    get_pending_columns,
    union_with_table_name,
    widen,
)
from panelhouse.operators.symbol_sets import SymbolSet
from panelhouse.periods import EMPTY_SPAN
from panelhouse.plans.derived import Derivations, DerivedTables
from panelhouse.plans.market import MarketData
from panelhouse.plans.panels import get_feed_columns
from panelhouse.plans.store import DERIVED_TABLES, RAW_TABLES, ResearchStore
from panelhouse.runtime import materialize, run_concurrently
from panelhouse.sources.feeds import MONTH_END, PANEL_KEY, QUARTERLY, STOCK_FEEDS, Feed

_FEED_OF_TABLE = {feed.table: feed for feed in STOCK_FEEDS}
_FILL_SCHEMA = (
    "table_name string, column_name string, sym_cd string, "
    "n_rows bigint, n_filled bigint, max_value double"
)


def add_catalogued_columns(
    market: MarketData,
    store: ResearchStore,
    derivations: Derivations | None = None,
    as_of: date | None = None,
) -> dict[str, list[str]]:
    """Add the columns flagged in the catalogue and return them grouped by table.

    Items that cannot be added are written to the ``rejected_columns`` report with the reason.
    ``quarterly_prep`` gains any columns derived from the new quarterly columns, so pass the
    store's own ``derivations``; a mismatch is rejected before any write. The job is idempotent,
    and rerunning it after an interruption completes the remaining work.
    """
    store.require_loaded()
    items = materialize(
        _validate_catalogue_items(market.landing.read("column_catalogue"), store)
    )
    # Safe to collect: at most one row per feed, listing extra measures of that feed.
    accepted = items.filter("reason IS NULL").groupBy("table_name")
    new_columns = dict(
        accepted.agg(expr("sort_array(collect_list(column_name))")).collect()
    )

    derived = DerivedTables(store, derivations)
    measures = [
        *get_feed_columns(store["quarterly"], QUARTERLY),
        *new_columns.get("quarterly", ()),
    ]
    confirmed = market.clean(
        QUARTERLY, measures, as_of, store.span("quarterly") or EMPTY_SPAN
    )
    reports = (
        filter_by_symbols(confirmed, store.symbols("quarterly")),
        store["quarterly_prv"].read(),
    )
    new_derived_columns = derived.new_quarterly_columns(*reports)

    def backfill(feed: Feed) -> None:
        if feed.table in new_columns:
            add_panel_columns(market, store, feed, new_columns[feed.table], as_of)
        if feed is QUARTERLY and new_derived_columns:
            derived.widen_quarterly(*reports)

    write_rejects = partial(
        store.report("rejected_columns").overwrite, items.filter("reason IS NOT NULL")
    )
    run_concurrently(
        market.spark,
        [write_rejects, *(partial(backfill, feed) for feed in STOCK_FEEDS)],
    )
    return new_columns


def add_panel_columns(
    market: MarketData,
    store: ResearchStore,
    feed: Feed,
    columns: Sequence[str],
    as_of: date | None = None,
) -> DataFrame:
    """Backfill new columns in a feed's table with current vendor values and return the table.

    Existing rows and values are preserved. In snapshots, only eligible rows are populated. The
    initial load buckets these tables by key, so only the new columns are shuffled, and only once.
    """
    fill_condition = "sym_obj" if feed is MONTH_END else "true"
    with store.same_symbols(feed.table) as table:
        deliveries = market.usable(feed, as_of, table.span() or EMPTY_SPAN)
        deduplicate = partial(
            current_by_bucket, columns=columns, n_buckets=table.pointer.n_buckets
        )
        values = SymbolSet.of(store.symbols(feed.table)).reduced(
            deliveries, deduplicate
        )
        return table.overwrite_joined(
            values, partial(widen, keys=PANEL_KEY, only_where=fill_condition)
        )


def compute_column_fill_stats(
    store: ResearchStore, added: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the row count, non-null count and maximum per added column and stored symbol."""

    def profile(table_name: str, columns: Sequence[str]) -> DataFrame:
        types = _FEED_OF_TABLE[table_name].measures
        stats_structs = ", ".join(
            f"""struct({literal(column)} AS column_name, count({column}) AS n_filled,
                       double({"NULL" if types[column] == "string" else f"max({column})"})
                           AS max_value)""" for column in columns
        )
        return (
            store[table_name]
            .read()
            .groupBy("sym_cd")
            .agg(expr("count(*) AS n_rows"), expr(f"array({stats_structs}) AS fills"))
            .selectExpr("sym_cd", "n_rows", "inline(fills)")
            .selectExpr("column_name", "sym_cd", "n_rows", "n_filled", "max_value")
        )

    if not added:
        return store.spark.createDataFrame([], _FILL_SCHEMA)
    return union_with_table_name(
        {name: profile(name, columns) for name, columns in added.items()}
    )


def _validate_catalogue_items(catalogue: DataFrame, store: ResearchStore) -> DataFrame:
    """Return the flagged items with a rejection ``reason``, which is null for valid items."""

    def build_reason_clause(table_name: str) -> str:
        extra_measures = (
            _FEED_OF_TABLE[table_name].extra if table_name in _FEED_OF_TABLE else ()
        )
        return f"""WHEN {literal(table_name)} THEN CASE
            WHEN {is_in("column_name", store[table_name].columns)} THEN 'already_stored'
            WHEN NOT {is_in("column_name", extra_measures)} THEN 'unknown_column' END"""

    when_clauses = " ".join(map(build_reason_clause, [*RAW_TABLES, *DERIVED_TABLES]))
    return (
        get_pending_columns(catalogue)
        .selectExpr("table_name", "explode(column_names) AS column_name")
        .selectExpr(
            "*", f"CASE table_name {when_clauses} ELSE 'unknown_table' END AS reason"
        )
    )
