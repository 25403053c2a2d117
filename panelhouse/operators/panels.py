"""Operations on panels: tables with one row per ``sym_cd`` and ``base_dt``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.functions.dates import month_no
from panelhouse.functions.sql import literal, join_column_names, quoted
from panelhouse.operators.skew import lookup_join
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.periods import DateSpan
from panelhouse.runtime import materialize, union_all
from panelhouse.sources.feeds import PANEL_KEY
from panelhouse.sources.tables import SchemaMismatchError


def get_date_span(df: DataFrame, date_col: str = "base_dt") -> DateSpan | None:
    """Return the minimum and maximum date, or ``None`` if there are no dates."""
    first, last = df.selectExpr(f"min({date_col})", f"max({date_col})").first()
    return None if first is None else DateSpan(first, last)


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the rows whose ``sym_cd`` is in ``symbols``, preserving column order."""
    symbol_keys = symbols.selectExpr("sym_cd AS wanted_cd")
    return df.join(symbol_keys, expr("sym_cd = wanted_cd"), "left_semi")


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with the same columns, tagging each row with its source ``table_name``."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )


def compute_panel_bounds(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the date range, row count and symbol count of each panel, including empty ones."""
    panel_keys = union_with_table_name(
        {name: panel.selectExpr(*PANEL_KEY) for name, panel in panels.items()}
    )
    table_names = panel_keys.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, panels))})) AS table_name"
    )
    return (
        panel_keys.unionByName(table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            expr("min(base_dt) AS first_dt"),
            expr("max(base_dt) AS last_dt"),
            expr("count(base_dt) AS n_rows"),
            expr("count(DISTINCT sym_cd) AS n_symbols"),
        )
    )


def widen(
    stored: DataFrame, source: DataFrame, keys: Sequence[str], only_where: str = "true"
) -> DataFrame:
    """Left join the non-key columns of ``source``, which must be unique per key, onto ``stored``.

    The row count is preserved. Rows that are unmatched or fail ``only_where`` get nulls.
    Raises ``SchemaMismatchError`` if a new column already exists in ``stored``.
    """
    new_cols = [name for name in source.columns if name not in keys]
    existing_cols = {name.lower() for name in stored.columns}
    conflicting_cols = [name for name in new_cols if name.lower() in existing_cols]
    if conflicting_cols:
        raise SchemaMismatchError(f"already stored: {', '.join(conflicting_cols)}")
    return stored.join(source, list(keys), "left").selectExpr(
        *map(quoted, stored.columns),
        *(
            f"IF({only_where}, {name}, NULL) AS {name}"
            for name in map(quoted, new_cols)
        ),
    )


def get_pending_columns(catalogue: DataFrame) -> DataFrame:
    """Return the sorted, distinct columns that the catalogue flags for addition to each table."""
    return (
        catalogue.filter(
            "to_add AND table_name IS NOT NULL AND column_name IS NOT NULL"
        )
        .groupBy("table_name")
        .agg(expr("sort_array(collect_set(column_name)) AS column_names"))
        .selectExpr("*", "size(column_names) AS n_columns")
    )


def panel_changes(
    stored: DataFrame, target: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Diff panels on ``measures``, returning changed keys with ``change_kind``, ``old`` and ``new``."""

    def pack_values(panel: DataFrame, name: str) -> DataFrame:
        value_cols = [column for column in stored.columns if column not in PANEL_KEY]
        return panel.selectExpr(
            *PANEL_KEY, f"struct({join_column_names(value_cols)}) AS {name}"
        )

    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in measures)
    return (
        pack_values(stored, "old")
        .join(pack_values(target, "new"), PANEL_KEY, "full")
        .selectExpr(
            "*",
            f"""CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                     WHEN NOT ({is_unchanged}) THEN 'update' END AS change_kind""",
        )
        .filter("change_kind IS NOT NULL")
    )


def find_gaps(panel: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Find ranges of consecutive missing trading days between each symbol's first and last row."""
    days = calendar.look_up(
        panel.selectExpr(*PANEL_KEY), "base_dt", day_no="trading_no"
    )
    gaps = days.selectExpr(
        "sym_cd",
        "day_no",
        "lag(day_no) OVER (PARTITION BY sym_cd ORDER BY day_no) AS earlier_no",
    ).filter("day_no > earlier_no + 1")
    gaps = calendar.look_up_entry(gaps, "'D'", "earlier_no + 1", "gap_start")
    gaps = calendar.look_up_entry(gaps, "'D'", "day_no - 1", "gap_end")
    return gaps.selectExpr(
        "sym_cd", "gap_start", "gap_end", "day_no - earlier_no - 1 AS n_days"
    )


def summarise_windows(
    windows: DataFrame, daily: DataFrame, daily_span: DateSpan | None
) -> DataFrame:
    """Aggregate closing prices and volume for each request's symbol from ``start_dt`` to ``end_dt``.

    ``daily_span`` is the date range of ``daily``. The panel is pre-aggregated by symbol and
    month, so each request joins to one row per month instead of one per day. Full months use
    the precomputed summary; only partial months scan their daily values (at most 31).
    """
    monthly = (
        daily.repartition("sym_cd")
        .groupBy("sym_cd", expr(f"{month_no('base_dt')} AS month_no"))
        .agg(
            expr("sort_array(collect_list(struct(base_dt, close_px, volume))) AS days")
        )
        .selectExpr("*", f"{_summary_expr('days')} AS summary")
    )
    months = "CAST(NULL AS ARRAY<INT>)"
    if daily_span:
        start = f"greatest(start_dt, {literal(daily_span.first)})"
        end = f"least(end_dt, {literal(daily_span.last)})"
        months = (
            f"IF({start} <= {end}, sequence({month_no(start)}, {month_no(end)}), NULL)"
        )
    windows = materialize(windows.selectExpr("req_id", "sym_cd", "start_dt", "end_dt"))
    request_months = windows.selectExpr("*", f"explode_outer({months}) AS month_no")
    days_in_window = "filter(days, day -> day.base_dt BETWEEN start_dt AND end_dt)"
    # The one-element array binds the filtered days to a lambda variable, so the filter runs once.
    month_summary = f"""IF(start_dt <= days[0].base_dt AND element_at(days, -1).base_dt <= end_dt, summary,
                  transform(array({days_in_window}), cut -> {_summary_expr("cut")})[0])"""
    priced_month = "IF(part.high_close IS NOT NULL, month_no, NULL)"
    return (
        lookup_join(
            request_months,
            monthly,
            ["sym_cd", "month_no"],
            "req_id",
            "left",
            nested_rows=31,
        )
        .selectExpr(
            "req_id", "month_no", f"IF(days IS NOT NULL, {month_summary}, NULL) AS part"
        )
        .groupBy("req_id")
        .agg(
            expr("int(coalesce(sum(part.n_days), 0)) AS n_days"),
            expr(f"min_by(part.first_close, {priced_month}) AS first_close"),
            expr(f"max_by(part.last_close, {priced_month}) AS last_close"),
            expr("max(part.high_close) AS high_close"),
            expr("sum(part.total_volume) AS total_volume"),
        )
    )


def _summary_expr(days: str) -> str:
    closes = f"array_compact({days}.close_px)"
    return f"""struct(
        size({days}) AS n_days,
        try_element_at({closes}, 1) AS first_close,
        try_element_at({closes}, -1) AS last_close,
        array_max({days}.close_px) AS high_close,
        aggregate({days}.volume, bigint(NULL), (total, more) -> coalesce(total + more, total, more))
            AS total_volume)"""
