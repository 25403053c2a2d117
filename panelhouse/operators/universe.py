"""The investable universe over time, from month-end snapshots of the security master.

A symbol has at most one row per month, so per-symbol window partitions stay small.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.functions.dates import month_key, month_no, month_start
from panelhouse.functions.sql import exact_sum, literal
from panelhouse.functions.symbols import eligibility_status, to_vendor_code
from panelhouse.rules import MarketRules
from panelhouse.runtime import materialize

_APPLICATION_MONTH_NO = f"{month_no('base_dt')} + 1"
_BY_SYMBOL = "OVER (PARTITION BY sym_cd ORDER BY month_no)"


def get_eligible_symbols(snapshots: DataFrame) -> DataFrame:
    """Return the distinct ``sym_cd`` values that are eligible in any snapshot."""
    return snapshots.filter("sym_obj").selectExpr("sym_cd").distinct()


def compute_universe_spans(snapshots: DataFrame) -> DataFrame:
    """Return each ever-eligible symbol's vendor code and its range and count of eligible months."""
    return (
        snapshots.filter("sym_obj")
        .groupBy("sym_cd")
        .agg(
            expr(f"{to_vendor_code('sym_cd')} AS vendor_cd"),
            expr("min(base_mt) AS first_mt"),
            expr("max(base_mt) AS last_mt"),
            expr("int(count(*)) AS n_months"),
        )
    )


def split_known(symbols: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``symbols`` into rows with and without a match in ``known``."""
    keys = known.selectExpr("sym_cd").distinct()
    return symbols.join(keys, "sym_cd", "left_semi"), symbols.join(
        keys, "sym_cd", "left_anti"
    )


def classify_symbols(snapshots: DataFrame) -> DataFrame:
    """Label each month's eligible symbols as 'new', or 'retained' from any earlier month."""
    return (
        snapshots.filter("sym_obj")
        .selectExpr("base_mt", "sym_cd", f"{_APPLICATION_MONTH_NO} AS month_no")
        .selectExpr(
            "*",
            f"lag(base_mt) {_BY_SYMBOL} AS prev_mt",
            f"month_no - lag(month_no) {_BY_SYMBOL} AS months_since",
        )
        .selectExpr(
            "base_mt",
            "sym_cd",
            "IF(prev_mt IS NULL, 'new', 'retained') AS status",
            "prev_mt",
            "coalesce(months_since > 1, false) AS came_back",
        )
    )


def count_exclusions(snapshots: DataFrame, rules: MarketRules) -> DataFrame:
    """Aggregate symbol count and market cap by month and first failed eligibility rule."""
    return snapshots.groupBy(
        "base_mt", expr(f"{eligibility_status(rules)} AS outcome")
    ).agg(expr("count(*) AS n_symbols"), expr(f"{exact_sum('mkt_cap')} AS total_cap"))


def build_symbol_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's name, market, sector and status.

    Each row covers a run of consecutive months with unchanged attributes.
    """
    attrs = ["sym_nm", "mkt_cd", "sec_krx", "sym_obj"]
    # Gaps and islands: month minus row number is constant within a run of equal attributes.
    row_number = (
        f"row_number() OVER (PARTITION BY sym_cd, {', '.join(attrs)} ORDER BY base_dt)"
    )
    versions = materialize(
        snapshots.selectExpr("*", f"{_APPLICATION_MONTH_NO} - {row_number} AS spell")
        .groupBy("sym_cd", *attrs, "spell")
        .agg(
            expr("min(base_mt) AS from_mt"),
            expr("max(base_mt) AS to_mt"),
            expr("int(count(*)) AS n_months"),
        )
    )
    (latest_month,) = versions.selectExpr("max(to_mt)").first()
    is_current = f"to_mt = {literal(latest_month)} AS is_current"
    return versions.selectExpr(
        "sym_cd", "from_mt", "to_mt", "n_months", *attrs, is_current
    )


def compute_membership_turnover(
    snapshots: DataFrame, flags: Sequence[str]
) -> DataFrame:
    """Count members, entries and exits per flag, for months whose prior month has a snapshot."""
    # Emit each row twice: as its own month's current state and the next month's previous state.
    row = f"struct(mkt_cap, {', '.join(flags)})"
    month = _APPLICATION_MONTH_NO
    transitions = (
        snapshots.selectExpr(
            "sym_cd",
            f"stack(2, {month}, {row}, NULL, {month} + 1, NULL, {row}) AS (month_no, now, past)",
        )
        .groupBy("month_no", "sym_cd")
        .agg(expr("max(now) AS now"), expr("max(past) AS past"))
    )
    stack_args = ", ".join(
        f"'{flag}', now.{flag} <=> true, past.{flag} <=> true" for flag in flags
    )
    is_entry = "is_in AND NOT was_in"
    is_exit = "was_in AND NOT is_in"
    return (
        transitions.selectExpr(
            "*", f"stack({len(flags)}, {stack_args}) AS (flag, is_in, was_in)"
        )
        .groupBy("month_no", "flag")
        .agg(
            expr("count_if(is_in) AS n_members"),
            expr(f"count_if({is_entry}) AS n_entries"),
            expr(f"count_if({is_exit}) AS n_exits"),
            expr(f"{exact_sum(f'IF({is_entry}, now.mkt_cap, 0)')} AS entry_cap"),
            expr(f"{exact_sum(f'IF({is_exit}, past.mkt_cap, 0)')} AS exit_cap"),
            expr("count(now) > 0 AND count(past) > 0 AS comparable"),
        )
        .filter("comparable")
        .selectExpr(
            f"{month_key(month_start('month_no'))} AS base_mt",
            "* EXCEPT (month_no, comparable)",
        )
    )


def rollup_market_cap(snapshots: DataFrame) -> DataFrame:
    """Roll up monthly eligible market cap by market and sector, with subtotals and a total."""
    base_agg = (
        snapshots.filter("sym_obj")
        .fillna("", ["mkt_cd", "sec_krx"])
        .groupBy("base_mt", "mkt_cd", "sec_krx")
        .agg(
            expr("count(*) AS n_symbols"),
            expr(f"{exact_sum('mkt_cap')} AS total_cap"),
            expr("min(struct(-mkt_cap AS negated_cap, sym_cd)) AS largest"),
        )
    )
    grains = [["mkt_cd", "sec_krx"], ["mkt_cd"], ["sec_krx"], []]
    rollup = materialize(
        base_agg.groupingSets(
            [["base_mt", *grain] for grain in grains], "base_mt", "mkt_cd", "sec_krx"
        ).agg(
            expr(
                """CASE WHEN grouping(mkt_cd) = 1 THEN IF(grouping(sec_krx) = 1, 'total', 'sector')
                        ELSE IF(grouping(sec_krx) = 1, 'market', 'market_sector') END AS grain"""
            ),
            expr("sum(n_symbols) AS n_symbols"),
            expr("sum(total_cap) AS total_cap"),
            expr("min(largest).sym_cd AS largest_cd"),
        )
    )
    # One row per month, so it is safe to broadcast.
    totals = rollup.filter("grain = 'total'").selectExpr(
        "base_mt", "total_cap AS month_cap"
    )
    return rollup.join(broadcast(totals), "base_mt").selectExpr(
        "base_mt",
        "grain",
        "coalesce(mkt_cd, 'ALL') AS mkt_cd",
        "coalesce(sec_krx, 'ALL') AS sec_krx",
        "n_symbols",
        "total_cap",
        "try_divide(double(total_cap), double(month_cap)) AS weight",
        "largest_cd",
    )


def compute_universe_sizes(
    resolved_ranges: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count the symbols eligible in any and in all snapshots of each resolved range.

    To avoid joining requests to symbols, both counts are precomputed for every range of
    consecutive snapshots. Requests then join to this lookup table of at most months-squared rows.
    """
    eligibility = materialize(
        snapshots.selectExpr(
            "sym_cd", "sym_obj", f"{_APPLICATION_MONTH_NO} AS month_no"
        )
    )
    (months,) = eligibility.selectExpr("sort_array(collect_set(month_no))").first()
    members = eligibility.filter("sym_obj").selectExpr(
        "sym_cd", f"{_cumulative_count_expr(months, 'month_no')} AS last_no"
    )
    snapshot_ranges = resolved_ranges.filter("first_dt IS NOT NULL").selectExpr(
        "req_id",
        f"{_cumulative_count_expr(months, month_no('first_dt') + ' - 1')} + 1 AS first_no",
        f"{_cumulative_count_expr(months, month_no('last_dt'))} AS last_no",
    )
    sizes = broadcast(_count_members_by_range(members, len(months)))
    return snapshot_ranges.join(sizes, ["first_no", "last_no"], "left").selectExpr(
        "req_id",
        "last_no - first_no + 1 AS n_snapshots",
        "coalesce(n_symbols, 0) AS n_symbols",
        "coalesce(n_throughout, 0) AS n_throughout",
    )


def _cumulative_count_expr(months: Sequence[int], month: str) -> str:
    """Build a SQL array lookup that counts the sorted ``months`` up to and including ``month``."""
    span = range(months[0] - 1, months[-1] + 1) if months else range(1)
    counts = ", ".join(str(bisect_right(months, number)) for number in span)
    return (
        f"array({counts})[greatest({span[0]}, least({span[-1]}, {month})) - {span[0]}]"
    )


def _count_members_by_range(members: DataFrame, n_snapshots: int) -> DataFrame:
    """Count distinct and continuous members of each snapshot range ``first_no`` to ``last_no``.

    A row is a symbol's first occurrence in every range that starts after its previous row. It
    marks a continuous member of every range that ends on it and starts within its streak.
    """
    symbol_window = "OVER (PARTITION BY sym_cd ORDER BY last_no)"
    pattern_counts = (
        members.selectExpr("*", f"lag(last_no, 1, -1) {symbol_window} AS previous_no")
        .selectExpr(
            "last_no",
            "greatest(previous_no, 0) AS previous_no",
            f"max(IF(previous_no < last_no - 1, last_no, NULL)) {symbol_window} AS streak_from",
        )
        .groupBy("last_no", "previous_no", "streak_from")
        .agg(expr("count(*) AS n"))
    )
    range_starts = "sequence(least(previous_no + 1, streak_from), last_no)"
    range_counts = (
        pattern_counts.selectExpr("*", f"explode({range_starts}) AS first_no")
        .groupBy("first_no", expr("last_no AS seen_no"))
        .agg(
            expr("sum(IF(first_no > previous_no, n, 0)) AS n_first_seen"),
            expr("sum(IF(first_no >= streak_from, n, 0)) AS n_unbroken"),
        )
    )
    return (
        range_counts.selectExpr(
            "*", f"explode(sequence(seen_no, {n_snapshots})) AS last_no"
        )
        .groupBy("first_no", "last_no")
        .agg(
            expr("sum(n_first_seen) AS n_symbols"),
            expr("sum(IF(seen_no = last_no, n_unbroken, 0)) AS n_throughout"),
        )
    )
