"""Data skew handling: skewed key detection, size-based broadcasts and salted joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.runtime import materialize_with_metrics

MAX_GROUP_ROWS_CONF = "spark.panelhouse.maxGroupRows"
"""Session config: row count above which a group is split across multiple tasks."""

MAX_BROADCAST_ROWS_CONF = "spark.panelhouse.maxBroadcastRows"
"""Session config: maximum row count for broadcasting a table that grows with the data."""

MAX_PUSHED_SYMBOLS_CONF = "spark.panelhouse.maxPushedSymbols"
"""Session config: maximum number of symbols to collect and push down as a scan filter."""

TASK_ROWS_CONF = "spark.panelhouse.taskRows"
"""Session config: target rows per task for steps that hold their rows in memory."""

_DEFAULTS = {
    MAX_GROUP_ROWS_CONF: 100_000,
    MAX_BROADCAST_ROWS_CONF: 1_000_000,
    MAX_PUSHED_SYMBOLS_CONF: 2_000,
    TASK_ROWS_CONF: 500_000,
}


def materialize_and_count(df: DataFrame, nested_rows: int = 1) -> tuple[DataFrame, int]:
    """Materialize and count ``df`` in one job, adding a broadcast hint if it is small enough.

    ``nested_rows`` is the maximum number of records nested in the arrays of a single row.
    """
    df, (row_count,) = materialize_with_metrics(df, "count(*)")
    return broadcast_if_small(df, row_count * nested_rows), row_count


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the broadcast limit."""
    return broadcast(df) if _fits_broadcast(df, row_count) else df


def get_row_limit(df: DataFrame, conf_key: str) -> int:
    """Read a row limit from the DataFrame's session config, falling back to its default."""
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))


def compute_task_count(df: DataFrame, row_count: int) -> int:
    """Compute the task count from ``TASK_ROWS_CONF``, scaling it up to 10x to use idle cores."""
    min_tasks = row_count / get_row_limit(df, TASK_ROWS_CONF)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(1, min_tasks, min(cores, 10 * min_tasks)))


def split_skewed_groups(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into unskewed and skewed groups; the latter is ``None`` if there are none."""
    group_cols = list(group_cols)
    skewed_keys = _find_skewed_groups(df, group_cols)
    if skewed_keys is None:
        return df, None
    return df.join(skewed_keys, group_cols, "left_anti"), df.join(
        skewed_keys, group_cols, "left_semi"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
    nested_rows: int = 1,
) -> DataFrame:
    """Inner or left join a possibly skewed ``df`` to a lookup table with one row per key.

    The lookup is broadcast if its row count is small enough. Otherwise each skewed key is
    salted with a hash of ``salt_col``, and its lookup row is replicated for every salt value.
    """
    keys = list(keys)
    lookup, row_count = materialize_and_count(lookup, nested_rows)
    skewed_keys = (
        None
        if _fits_broadcast(df, row_count * nested_rows)
        else _find_skewed_groups(df, keys)
    )
    if skewed_keys is None:
        return df.join(lookup, keys, how)

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_counts = input_df.join(skewed_keys, keys, "left").fillna(
            {"_lanes": 1}
        )
        return with_bucket_counts.selectExpr("*", f"{salt_expr} AS _lane").drop(
            "_lanes"
        )

    salted_df = add_salt(df, f"pmod(xxhash64({salt_col}), _lanes)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0L, _lanes - 1))")
    return salted_df.join(replicated_lookup, [*keys, "_lane"], how).drop("_lane")


def _fits_broadcast(df: DataFrame, row_count: int) -> bool:
    return row_count <= get_row_limit(df, MAX_BROADCAST_ROWS_CONF)


def _find_skewed_groups(df: DataFrame, group_cols: Sequence[str]) -> DataFrame | None:
    """Return the groups above the row limit with their salt bucket count ``_lanes``, or ``None``."""
    bucket_count = expr(
        f"ceil(count(*) / {get_row_limit(df, MAX_GROUP_ROWS_CONF)}) AS _lanes"
    )
    skewed_keys, count = materialize_and_count(
        df.groupBy(*group_cols).agg(bucket_count).filter("_lanes > 1")
    )
    return skewed_keys if count else None
