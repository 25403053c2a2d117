"""Validate and deduplicate raw vendor deliveries into one current row per symbol and date.

A delivery is *valid* (``usable``) if it has a date and a well-formed code. The *current* row for
a symbol and date is its entire latest valid delivery, unless that delivery is a withdrawal. A
current row is *clean* if its date is on the feed's calendar.

Deliveries can be arbitrarily skewed by symbol, so they are deduplicated with map-side
aggregation unless a count has ruled out hot keys. Each symbol then has at most one row per day,
which makes per-symbol windows safe downstream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.functions.dates import month_key
from panelhouse.functions.sql import finite_or_null, literal, matches, join_column_names
from panelhouse.operators.ordering import OrderedScan
from panelhouse.operators.skew import split_skewed_groups
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.sources.feeds import ARRIVAL_ORDER, PANEL_KEY, Feed

_ARRIVAL = f"struct({join_column_names(ARRIVAL_ORDER)})"


def is_valid_expr(feed: Feed) -> str:
    """Return a null-safe SQL predicate that checks a raw row has a date and a well-formed code."""
    return f"(base_dt IS NOT NULL AND {_has_valid_code(feed)})"


def get_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return valid deliveries with the store's column names and non-finite numbers set to null."""
    return raw_df.filter(is_valid_expr(feed)).selectExpr(*_normalised_columns(feed))


def latest_rows(
    usable: DataFrame, columns: Sequence[str], key: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Return the given columns from the latest delivery for each key, preserving nulls."""
    latest = expr(f"max_by(struct({join_column_names(columns)}), {_ARRIVAL}) AS latest")
    return usable.groupBy(*key).agg(latest).selectExpr(*key, "latest.*")


def current_rows(
    usable: DataFrame, columns: Sequence[str], key: Sequence[str] = PANEL_KEY
) -> DataFrame:
    """Return ``base_dt``, ``sym_cd`` and the given columns of the current rows.

    ``key`` must include those two columns and may include others derived from them.
    """
    if "withdrawn" in usable.columns:
        current = latest_rows(usable, [*columns, "withdrawn"], key).filter(
            "NOT withdrawn"
        )
    elif columns:
        current = latest_rows(usable, columns, key)
    else:
        current = usable.selectExpr(*key).distinct()
    return current.selectExpr("base_dt", "sym_cd", *columns)


def get_rejected_rows(
    raw_df: DataFrame, feed: Feed, calendar: TradingCalendar | None
) -> DataFrame:
    """Return invalid deliveries and, if a calendar is given, all off-calendar deliveries.

    Runs as a single scan with no shuffle. The output schema is the same for every feed.
    """
    on_calendar = calendar.contains("base_dt", feed.freq) if calendar else "true"
    return raw_df.filter(f"NOT ({is_valid_expr(feed)} AND {on_calendar})").selectExpr(
        f"{literal(feed.source)} AS table_name",
        "delivery_id",
        "recv_ts",
        f"coalesce({_rejection_reason_expr(feed)}, 'off_calendar') AS verdict",
        "to_json(struct(*)) AS delivery",
    )


def get_excluded_latest_rows(
    raw_df: DataFrame, feed: Feed, calendar: TradingCalendar
) -> DataFrame:
    """Return the latest deliveries that yield no clean row, with raw columns and a ``verdict``.

    The verdict is 'withdrawn' for withdrawals and 'off_calendar' otherwise. Unless the feed has
    withdrawals, only the few off-calendar rows are shuffled.
    """
    is_withdrawn = "withdrawn <=> true" if feed.withdrawable else "false"
    key = ["vendor_cd", "base_dt"]
    value_columns = [name for name in raw_df.columns if name not in key]
    return (
        latest_rows(raw_df.filter(is_valid_expr(feed)), value_columns, key)
        .filter(f"{is_withdrawn} OR NOT {calendar.contains('base_dt', feed.freq)}")
        .selectExpr(
            *raw_df.columns,
            f"IF({is_withdrawn}, 'withdrawn', 'off_calendar') AS verdict",
        )
    )


def get_invalid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct invalid raw deliveries with a ``verdict`` of 'bad_code' or 'no_date'."""
    invalid_df = raw_df.filter(f"NOT {is_valid_expr(feed)}").distinct()
    return invalid_df.selectExpr("*", f"{_rejection_reason_expr(feed)} AS verdict")


def count_verdicts(raw_df: DataFrame, feed: Feed, latest_df: DataFrame) -> DataFrame:
    """Count all raw rows by arrival month and verdict.

    ``latest_df`` holds ``recv_ts`` and ``verdict`` for the latest delivery per symbol and date.
    All other valid deliveries are 'superseded' and are counted by subtraction to avoid a join.
    Duplicates of a delivery after the first are counted as 'repeat'.
    """
    month = "trunc(date(recv_ts), 'month') AS month_dt"
    base_counts = (
        raw_df.groupBy(
            "delivery_id",
            expr(month),
            expr(f"{_rejection_reason_expr(feed)} AS defect"),
        )
        .count()
        .selectExpr(
            "month_dt",
            "stack(2, coalesce(defect, 'superseded'), 1L, 'repeat', count - 1)",
        )
    )
    adjustments = latest_df.selectExpr(
        month, "stack(2, verdict, 1L, 'superseded', -1L)"
    )
    return (
        base_counts.union(adjustments)
        .toDF("month_dt", "verdict", "change")
        .groupBy("month_dt", "verdict")
        .agg(expr("sum(change) AS n_rows"))
        .filter("n_rows > 0")
        .selectExpr(f"{month_key('month_dt')} AS recv_mt", "verdict", "n_rows")
    )


def align_to_calendar(raw_df: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return each distinct delivery's as-of, previous and next trading day and trading-day lag."""
    arrivals = raw_df.selectExpr(
        "delivery_id", "base_dt", "date(recv_ts) AS recv_dt"
    ).distinct()
    aligned = calendar.look_up(
        arrivals,
        "recv_dt",
        asof_dt="on_or_before",
        prev_dt="prev_trading",
        next_dt="next_trading",
        recv_no="trading_no",
    )
    return calendar.look_up(aligned, "base_dt", base_no="trading_no").selectExpr(
        "delivery_id",
        "recv_dt",
        "asof_dt",
        "prev_dt",
        "next_dt",
        "IF(recv_no < base_no, 0, recv_no - base_no) AS days_late",
    )


def build_revision_history(usable: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history for each symbol and date.

    A delivery starts a new version when its measures differ from the previous delivery's. Each
    version is valid from its arrival until the next version arrives.
    """
    deliveries = usable.selectExpr(
        *PANEL_KEY, *ARRIVAL_ORDER, f"struct({join_column_names(measures)}) AS measures"
    )
    non_skewed, skewed = split_skewed_groups(deliveries, PANEL_KEY)
    history = _build_versions(non_skewed, OrderedScan.whole)
    if skewed is None:
        return history
    # Deduplicate first: copies of a delivery share a sort key and cannot be split across slices.
    return history.unionByName(_build_versions(skewed.distinct(), OrderedScan.sliced))


def _build_versions(
    deliveries: DataFrame, run_scan: Callable[[OrderedScan, DataFrame], DataFrame]
) -> DataFrame:
    lag_scan = OrderedScan(PANEL_KEY, ARRIVAL_ORDER, previous={"earlier": "measures"})
    version_scan = OrderedScan(
        PANEL_KEY,
        ARRIVAL_ORDER,
        sums={"version_no": "1L"},
        following={"valid_to": "recv_ts"},
    )
    changes = (
        run_scan(lag_scan, deliveries)
        .filter("NOT measures <=> earlier")
        .drop("earlier")
    )
    return run_scan(version_scan, changes).selectExpr(
        *PANEL_KEY,
        "int(version_no) AS version_no",
        "recv_ts AS valid_from",
        "valid_to",
        "measures.*",
    )


def _has_valid_code(feed: Feed) -> str:
    well_formed = matches("vendor_cd", feed.code_prefix + feed.code_pattern)
    return f"(vendor_cd IS NOT NULL AND {well_formed})"


def _rejection_reason_expr(feed: Feed) -> str:
    return f"""CASE WHEN NOT {_has_valid_code(feed)} THEN 'bad_code'
                    WHEN base_dt IS NULL THEN 'no_date' END"""


def _normalised_columns(feed: Feed) -> list[str]:
    columns = [
        f"substring(vendor_cd, {len(feed.code_prefix) + 1}) AS sym_cd",
        "base_dt",
    ]
    columns += ARRIVAL_ORDER
    for name, dtype in feed.measures.items():
        raw_name = feed.landed_as.get(name, name)
        columns.append(
            f"{finite_or_null(raw_name) if dtype == 'double' else raw_name} AS {name}"
        )
    if feed.withdrawable:
        columns.append("coalesce(withdrawn, false) AS withdrawn")
    return columns
