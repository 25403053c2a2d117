"""Deduplicate deliveries in the same tasks that write or join them.

Deduplicating a feed and then repartitioning it for its table shuffles every row twice. All
deliveries for a symbol and date map to the same file, so one shuffle can serve both steps. That
shuffle has no map-side aggregation, so keys are counted first and a skewed feed is deduplicated
beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from panelhouse.functions.dates import month_no
from panelhouse.operators.deliveries import current_rows, latest_rows
from panelhouse.operators.skew import (
    MAX_GROUP_ROWS_CONF,
    get_row_limit,
    compute_task_count,
)
from panelhouse.sources.buckets import BucketSpec
from panelhouse.sources.feeds import ARRIVAL_ORDER

_BUCKET_KEY = ["base_dt", "sym_cd"]
_MONTH = f"({month_no('base_dt')})"
_HASH_SLOTS = 4096


def current_by_file(
    usable: DataFrame, columns: Sequence[str], n_buckets: int, n_months: int
) -> DataFrame:
    """Return ``current_rows`` with all rows for a month and bucket in the same partition.

    For unbucketed tables, each of the ``n_months`` is split by symbol into as many parts as needed.
    """
    key = _BUCKET_KEY if n_buckets else [_MONTH, "sym_cd"]
    usable, n_rows = _deduplicate_if_skewed(usable, columns, key)
    n_tasks = compute_task_count(usable, n_rows)
    n_parts = n_buckets or math.ceil(n_tasks / max(n_months, 1))
    file_no = f"bigint({_MONTH}) * {n_parts} + pmod(hash({', '.join(key)}), {n_parts})"
    with_task_no = usable.selectExpr("*", f"int(pmod({file_no}, {n_tasks})) AS task_no")
    partitioned = with_task_no.repartitionById(n_tasks, "task_no")
    return current_rows(partitioned, columns, [*_BUCKET_KEY, "task_no"])


def current_by_bucket(
    usable: DataFrame, columns: Sequence[str], n_buckets: int
) -> DataFrame:
    """Return ``current_rows``, partitioned and sorted for a bucketed join if ``n_buckets`` > 0."""
    if not n_buckets:
        return current_rows(usable, columns)
    usable, _ = _deduplicate_if_skewed(usable, columns, _BUCKET_KEY)
    return current_rows(
        BucketSpec(_BUCKET_KEY, n_buckets).dealt(usable), columns, _BUCKET_KEY
    )


def _deduplicate_if_skewed(
    usable: DataFrame, columns: Sequence[str], key: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the deliveries, deduplicated if ``key`` is skewed, and the original row count.

    Keys are hashed into a fixed number of slots, so a hot key shows up as an oversized slot.
    """
    slot_counts = usable.groupBy(
        expr(f"pmod(xxhash64({', '.join(key)}), {_HASH_SLOTS})")
    ).count()
    n_rows, max_slot_rows = (
        value or 0 for value in slot_counts.agg(F.sum("count"), F.max("count")).first()
    )
    if (
        max_slot_rows
        > get_row_limit(usable, MAX_GROUP_ROWS_CONF) + 2 * n_rows / _HASH_SLOTS
    ):
        required_columns = {*columns, *ARRIVAL_ORDER, "withdrawn"}
        usable = latest_rows(
            usable, [name for name in usable.columns if name in required_columns]
        )
    return usable, n_rows
