"""Find the keys missing from a panel without shuffling all of its existing keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.operators.deliveries import current_rows
from panelhouse.operators.skew import MAX_BROADCAST_ROWS_CONF, get_row_limit
from panelhouse.runtime import materialize_with_metrics

# Number of dates in an array that take up as much space as one broadcast row.
_DAYS_PER_ROW = 16


def find_missing_keys(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the distinct ``sym_cd`` and ``base_dt`` pairs in the source but not the target.

    ``first_dt`` and ``last_dt`` give the symbol's date range in the target, or null if absent.
    Both sides are aggregated into a bitmap of days per symbol and month before the shuffle.
    """
    month = "trunc(base_dt, 'month') AS month_dt"
    day_bit = "shiftleft(1, day(base_dt) - 1)"
    combined = source_df.selectExpr(
        "sym_cd", month, f"{day_bit} AS offered"
    ).unionByName(
        target_df.selectExpr("sym_cd", month, f"{day_bit} AS stored", "base_dt"),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy("sym_cd", "month_dt")
        .agg(
            expr("bit_or(offered) & ~coalesce(bit_or(stored), 0) AS lacking"),
            expr("min(base_dt) AS first_dt"),
            expr("max(base_dt) AS last_dt"),
        )
        .selectExpr(
            "* EXCEPT (first_dt, last_dt)",
            "min(first_dt) OVER (PARTITION BY sym_cd) AS first_dt",
            "max(last_dt) OVER (PARTITION BY sym_cd) AS last_dt",
        )
        .filter("lacking != 0")
        .selectExpr("*", "explode(sequence(0, 30)) AS place")
        .filter("getbit(lacking, place) = 1")
        .selectExpr(
            "sym_cd", "date_add(month_dt, place) AS base_dt", "first_dt", "last_dt"
        )
    )


def current_at(usable: DataFrame, columns: Sequence[str], keys: DataFrame) -> DataFrame:
    """Return the ``current_rows`` whose ``sym_cd`` and ``base_dt`` appear in ``keys``.

    Collecting dates into one array per symbol lets large key sets be broadcast, so only matching
    deliveries are sorted or shuffled. Above the broadcast limit, deliveries are deduplicated
    first so that a hot symbol cannot skew the join.
    """
    grouped_keys = keys.groupBy(expr("sym_cd AS wanted_cd")).agg(
        expr("collect_list(base_dt) days")
    )
    grouped_keys, (size_in_rows,) = materialize_with_metrics(
        grouped_keys, f"sum(1 + size(days) div {_DAYS_PER_ROW})"
    )
    join_condition = expr("sym_cd = wanted_cd AND array_contains(days, base_dt)")
    if (size_in_rows or 0) <= get_row_limit(grouped_keys, MAX_BROADCAST_ROWS_CONF):
        return current_rows(
            usable.join(broadcast(grouped_keys), join_condition, "left_semi"), columns
        )
    return current_rows(usable, columns).join(grouped_keys, join_condition, "left_semi")
