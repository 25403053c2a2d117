"""Company fundamentals time series, using confirmed figures with provisional ones as a fallback.

The inputs are clean rows, only a few per symbol and quarter, so a single shuffle by symbol
serves both source selection and the time windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.functions.dates import month_no, quarter_key, year_key
from panelhouse.functions.sql import join_column_names
from panelhouse.hooks import per_symbol
from panelhouse.operators.deliveries import latest_rows
from panelhouse.runtime import union_all
from panelhouse.sources.feeds import PANEL_KEY, QUARTERLY


@per_symbol
def quarterly_series(confirmed: DataFrame, provisional: DataFrame) -> DataFrame:
    """Return one row per ``sym_cd`` and ``quarter``, with trailing four-quarter (TTM) sums.

    A sum is null unless all four calendar quarters have a value. Extra measures added to the
    confirmed table are passed through.
    """
    extra_measures = [name for name in confirmed.columns if name in QUARTERLY.extra]
    measures = ["revenue", "op_profit", "net_income", "equity"]
    return _select_preferred_reports(
        confirmed, provisional, measures + extra_measures
    ).selectExpr(
        "sym_cd",
        "quarter",
        "basis",
        *measures,
        *(f"{_trailing_sum_expr(x)} AS {x}_ttm" for x in ("revenue", "net_income")),
        *extra_measures,
    )


@per_symbol
def margin_series(confirmed: DataFrame, provisional: DataFrame) -> DataFrame:
    """Return quarterly operating margin, plus TTM cash flow if ``op_cash_flow`` is present."""
    cash_flow_columns = [name for name in confirmed.columns if name == "op_cash_flow"]
    return _select_preferred_reports(
        confirmed, provisional, ["revenue", "op_profit", *cash_flow_columns]
    ).selectExpr(
        "sym_cd",
        "quarter",
        "basis",
        "IF(revenue > 0, op_profit / revenue, NULL) AS op_margin",
        *(f"{_trailing_sum_expr(name)} AS cash_flow_ttm" for name in cash_flow_columns),
    )


@per_symbol
def annual_series(
    annual: DataFrame, confirmed: DataFrame, provisional: DataFrame
) -> DataFrame:
    """Return one row per ``sym_cd`` and ``year``, with return on average equity.

    The two quarterly inputs must contain only year-end rows. They are the fallback for years
    with no annual report yet, and supply fourth-quarter revenue.
    """
    reports = _union_with_precedence(
        annual=annual, confirmed=confirmed, provisional=provisional
    )
    prior_year_window = """OVER (PARTITION BY sym_cd ORDER BY year_no
                         RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return (
        reports.repartition("sym_cd")
        .groupBy(*PANEL_KEY)
        .agg(
            expr("min_by(basis, precedence) AS basis"),
            expr("max(revenue) FILTER (WHERE basis = 'annual') AS revenue"),
            expr("max(net_income) FILTER (WHERE basis = 'annual') AS net_income"),
            expr("min_by(equity, precedence) AS equity"),
            expr(
                "min_by(revenue, precedence) FILTER (WHERE basis != 'annual') AS q4_revenue"
            ),
            expr("year(base_dt) AS year_no"),
        )
        .selectExpr(
            "*",
            f"(double(equity) + max(equity) {prior_year_window}) / 2 AS mean_equity",
        )
        .selectExpr(
            "sym_cd",
            f"{year_key('base_dt')} AS year",
            "basis",
            "revenue",
            "net_income",
            "equity",
            "q4_revenue",
            "IF(mean_equity > 0, net_income / mean_equity, NULL) AS roe",
        )
    )


def join_fundamentals_as_of(
    spine: DataFrame, confirmed: DataFrame, provisional: DataFrame
) -> DataFrame:
    """Join each symbol and date to the latest quarterly figures known by the end of that day.

    ``spine`` has one row per ``sym_cd`` and ``base_dt``; the other inputs are deliveries with
    arrival times. Corrections and withdrawals are not retroactive, so there is no look-ahead bias.
    """
    deliveries = _union_with_precedence(confirmed=confirmed, provisional=provisional)
    is_withdrawn = (
        "withdrawn <=> true" if "withdrawn" in deliveries.columns else "false"
    )
    deliveries = deliveries.selectExpr(
        "*",
        "base_dt AS report_dt",
        "greatest(date(recv_ts), base_dt) AS known_from",
        f"{is_withdrawn} AS taken_back",
    )
    # Only the last delivery of each day is visible, so a report has at most one version per day.
    daily_versions = latest_rows(
        deliveries,
        ["basis", "revenue", "net_income", "equity", "taken_back"],
        key=["sym_cd", "report_dt", "precedence", "known_from"],
    )
    revised_on = (
        "lead(known_from) OVER (PARTITION BY sym_cd, standing ORDER BY known_from)"
    )
    # Confirmed reports are never withdrawn, so they supersede lower-ranked versions permanently.
    # Expiring those versions limits join fan-out to one or two rows, however long the history.
    superseded_on = """min(IF(basis = 'confirmed', known_from, NULL)) OVER (
        PARTITION BY sym_cd ORDER BY standing DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    versions = (
        daily_versions.repartition("sym_cd")
        .selectExpr("*", "2L * unix_date(report_dt) - precedence AS standing")
        .selectExpr("*", f"least({revised_on}, {superseded_on}) AS known_until")
        .filter("NOT taken_back")
        .withColumnRenamed("sym_cd", "reporter")
    )
    join_condition = expr("""sym_cd = reporter AND known_from <= base_dt
           AND (known_until IS NULL OR base_dt < known_until)""")
    return (
        spine.join(versions, join_condition, "left")
        .groupBy(*spine.columns)
        .agg(
            expr("""max_by(struct(report_dt, basis, revenue, net_income),
                          struct(report_dt, -precedence)) AS latest"""),
            expr(
                "max_by(equity, report_dt) FILTER (WHERE basis = 'confirmed') AS equity"
            ),
        )
        .selectExpr(*spine.columns, "latest.*", "equity")
    )


def join_first_announcements(confirmed: DataFrame, provisional: DataFrame) -> DataFrame:
    """Join each confirmed quarter to its first provisional announcement. Inputs are deliveries."""
    first_announcements = (
        provisional.filter("NOT withdrawn")
        .selectExpr(*PANEL_KEY, "recv_ts", "delivery_id", "revenue", "op_profit")
        .distinct()
        .groupBy(*PANEL_KEY)
        .agg(
            expr("int(count(*)) AS n_announcements"),
            expr("min(struct(recv_ts, delivery_id, revenue, op_profit)) AS early"),
        )
    )
    latest_confirmed = confirmed.groupBy(*PANEL_KEY).agg(
        expr("max(struct(recv_ts, delivery_id, revenue, op_profit)) AS final"),
        expr("min(recv_ts) AS confirmed_at"),
    )
    return latest_confirmed.join(first_announcements, PANEL_KEY).selectExpr(
        *PANEL_KEY,
        "n_announcements",
        "early.revenue AS first_revenue",
        "early.op_profit AS first_op_profit",
        "final.revenue",
        "final.op_profit",
        "try_subtract(final.op_profit, early.op_profit) AS profit_revision",
        "datediff(date(confirmed_at), date(early.recv_ts)) AS lead_days",
    )


def get_earliest_reports(confirmed: DataFrame, provisional: DataFrame) -> DataFrame:
    """Return ``basis``, ``recv_ts`` and profit of each quarter's first delivery in either feed."""
    earliest = "min(struct(recv_ts, precedence, delivery_id, basis, op_profit)) AS news"
    return (
        _union_with_precedence(
            confirmed=confirmed, provisional=provisional.filter("NOT withdrawn")
        )
        .groupBy(*PANEL_KEY)
        .agg(expr(earliest))
        .selectExpr(*PANEL_KEY, "news.basis", "news.recv_ts", "news.op_profit")
    )


def _select_preferred_reports(
    confirmed: DataFrame, provisional: DataFrame, measures: list[str]
) -> DataFrame:
    """Select each quarter's confirmed row, falling back to the provisional one."""
    return (
        _union_with_precedence(confirmed=confirmed, provisional=provisional)
        .repartition("sym_cd")
        .groupBy(*PANEL_KEY)
        .agg(
            expr(
                f"min_by(struct(basis, {join_column_names(measures)}), precedence) AS chosen"
            )
        )
        .selectExpr(
            "sym_cd",
            f"{quarter_key('base_dt')} AS quarter",
            f"{month_no('base_dt')} div 3 AS quarter_no",
            "chosen.*",
        )
    )


def _trailing_sum_expr(measure: str) -> str:
    ttm_window = "OVER (PARTITION BY sym_cd ORDER BY quarter_no RANGE 3 PRECEDING)"
    return (
        f"IF(count({measure}) {ttm_window} = 4, try_sum({measure}) {ttm_window}, NULL)"
    )


def _union_with_precedence(**sources: DataFrame) -> DataFrame:
    """Union the sources, tagging rows with ``basis`` and ``precedence`` (0 for the first)."""
    labelled = (
        df.selectExpr("*", f"'{basis}' AS basis", f"{precedence} AS precedence")
        for precedence, (basis, df) in enumerate(sources.items())
    )
    return union_all(labelled, fill_missing=True)
