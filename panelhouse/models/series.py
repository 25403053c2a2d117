"""Build one vector of daily returns per symbol as input to the co-movement models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.functions.sql import literal, variance


def build_normalized_series(
    returns: DataFrame, days: Sequence[date], min_days: int = 120
) -> DataFrame:
    """Collect each symbol's returns on ``days`` into a zero-mean, unit-norm ``series`` array.

    The dot product of two series is therefore their correlation. ``returns`` must contain only
    clean rows for these days. Missing days are filled with 0; symbols with fewer than ``min_days``
    returns or a constant series are dropped. Each array has exactly ``len(days)`` elements.
    """
    first_day = days[0] if days else date.min
    index_by_offset = [0] * ((days[-1] - first_day).days + 1 if days else 1)
    for index, day in enumerate(days):
        index_by_offset[(day - first_day).days] = index
    day_index = f"array({', '.join(map(str, index_by_offset))})[datediff(base_dt, {literal(first_day)})]"
    zero_padding = (
        "array_repeat(0D, day.place - coalesce(get(known, i - 1).place, -1) - 1)"
    )
    dense = f"""concat(flatten(transform(known, (day, i) -> array_append({zero_padding}, day.ret))),
                       array_repeat(0D, {len(days) - 1} - element_at(known, -1).place))"""
    return (
        returns.filter("ret IS NOT NULL")
        .repartition("sym_cd")
        .groupBy("sym_cd")
        .agg(
            expr(
                f"sort_array(collect_list(struct({day_index} AS place, ret))) AS known"
            ),
            expr("count(*) AS n"),
            expr("avg(ret) AS known_mean"),
            expr(f"{variance('ret')} AS known_var"),
        )
        .selectExpr(
            "*",
            f"known_mean * n / {len(days)} AS mean",
            f"sqrt(n * (known_var + pow(known_mean, 2) * (1 - n / {len(days)}))) AS norm",
        )
        .filter(f"n >= {min_days} AND norm > 0")
        .selectExpr(
            "sym_cd", f"transform({dense}, ret -> (ret - mean) / norm) AS series"
        )
    )
