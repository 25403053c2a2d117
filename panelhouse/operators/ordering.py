"""Row numbers, ranks and running totals over ordered data too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from panelhouse.functions.sql import join_column_names
from panelhouse.operators.skew import lookup_join, split_skewed_groups
from panelhouse.runtime import materialize

# ``monotonically_increasing_id`` stores the row number within a partition in its low bits.
_ROW_BITS = 33


def with_position(df: DataFrame, order_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Add ``pos``, a zero-based row index by ascending ``order_cols``; also return the row count.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition
    sizes are collected to the driver, to convert the local indices into global ones.
    """
    numbered = materialize(
        df.orderBy(*order_cols).selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    partition_expr = f"int(shiftright(_id, {_ROW_BITS}))"
    partition_sizes = dict(numbered.groupBy(expr(partition_expr)).count().collect())
    offsets, row_count = [], 0
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{row_count - (partition_id << _ROW_BITS)}L")
        row_count += partition_sizes.get(partition_id, 0)
    position_expr = f"_id + array({', '.join(offsets)})[{partition_expr}] AS pos"
    return numbered.selectExpr(position_expr, "*").drop("_id"), row_count


def slice_by_position(
    df: DataFrame,
    order_cols: Sequence[str],
    start: int | None = None,
    stop: int | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Return the rows at sorted positions ``[start, stop)`` that match ``where``, with ``pos``.

    Negative bounds count from the end, and the slice is taken before applying the predicate.
    """
    numbered, row_count = with_position(df, order_cols)
    start_pos, stop_pos, _ = slice(start, stop).indices(row_count)
    sliced = numbered.filter(f"pos >= {start_pos} AND pos < {stop_pos}")
    return sliced if where is None else sliced.filter(where)


@dataclass(frozen=True)
class OrderedScan:
    """Window calculations partitioned by ``group`` and sorted by ascending ``order``.

    Each mapping is from an output column to a SQL expression: ``sums`` are running sums that
    include the current row, and ``previous`` and ``following`` are lag and lead values.
    The group columns must not be null, and ``order`` should be unique within each group.
    """

    group: Sequence[str]
    order: Sequence[str]
    sums: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the window columns, range-partitioning skewed groups. Reads ``df`` multiple times."""
        unskewed, skewed = split_skewed_groups(df, self.group)
        windowed = self.whole(unskewed)
        return windowed if skewed is None else windowed.unionByName(self.sliced(skewed))

    def whole(self, df: DataFrame) -> DataFrame:
        """Add the columns using one window per group. Each group must fit in a single task."""
        over = f"OVER (PARTITION BY {join_column_names(self.group)} ORDER BY {join_column_names(self.order)}"
        return df.selectExpr(
            "*",
            *(
                f"sum({x}) {over} ROWS UNBOUNDED PRECEDING) AS {c}"
                for c, x in self.sums.items()
            ),
            *(f"lag({x}) {over}) AS {c}" for c, x in self.previous.items()),
            *(f"lead({x}) {over}) AS {c}" for c, x in self.following.items()),
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the window columns for groups of any size.

        Groups are split into evenly sized range partitions, which are checkpointed because
        the boundaries come from sampling. Windows are computed within each partition, then
        combined with the sums and boundary values carried over from the other partitions.
        """
        partitioned = materialize(
            df.repartitionByRange(*self.group, *self.order).selectExpr(
                "*", "spark_partition_id() AS _slice"
            )
        )
        keys = [*self.group, "_slice"]
        over = f"OVER (PARTITION BY {join_column_names(keys)} ORDER BY {join_column_names(self.order)}"

        def build_lag_lead_expr(window_func: str, column: str, value_expr: str) -> str:
            at_boundary = f"{window_func}(1) {over}) IS NULL"
            return f"IF({at_boundary}, _carried.{column}, {window_func}({value_expr}) {over})) AS {column}"

        return (
            partitioned.join(self._carried(partitioned), keys)
            .selectExpr(
                "*",
                *(
                    f"coalesce(_carried.{c}, 0) + sum({x}) {over} ROWS UNBOUNDED PRECEDING) AS {c}"
                    for c, x in self.sums.items()
                ),
                *(build_lag_lead_expr("lag", c, x) for c, x in self.previous.items()),
                *(build_lag_lead_expr("lead", c, x) for c, x in self.following.items()),
            )
            .drop("_slice", "_carried")
        )

    def _carried(self, partitioned: DataFrame) -> DataFrame:
        """Return the prefix sums and boundary lag/lead values for each group and partition."""
        sort_key = f"struct({join_column_names(self.order)})"
        agg_exprs = [
            *(f"sum({x}) AS {c}" for c, x in self.sums.items()),
            *(f"max_by({x}, {sort_key}) AS {c}" for c, x in self.previous.items()),
            *(f"min_by({x}, {sort_key}) AS {c}" for c, x in self.following.items()),
        ]
        over = f"OVER (PARTITION BY {join_column_names(self.group)} ORDER BY _slice"
        preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        carry_exprs = [
            *(f"sum({c}) {over} {preceding_frame}) AS {c}" for c in self.sums),
            *(f"lag({c}) {over}) AS {c}" for c in self.previous),
            *(f"lead({c}) {over}) AS {c}" for c in self.following),
        ]
        return (
            partitioned.groupBy(*self.group, "_slice")
            .agg(*map(expr, agg_exprs))
            .selectExpr(
                *self.group, "_slice", f"struct({', '.join(carry_exprs)}) AS _carried"
            )
        )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a one-based row number by ascending ``order_cols`` within groups of any size."""
    return OrderedScan(group_cols, order_cols, sums={output_col: "1L"}).apply(df)


def with_count_below(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    salt_col: str,
    output_col: str,
) -> DataFrame:
    """Add a zero-based rank: the number of rows in the group with a smaller ``value_col``.

    Ties share a rank. Skewed groups are first aggregated by value so that many tied rows do
    not overload one task. ``salt_col`` salts the join and should vary among tied rows.
    """
    unskewed, skewed = split_skewed_groups(df, group_cols)
    ranked = unskewed.selectExpr(
        "*",
        f"rank() OVER (PARTITION BY {join_column_names(group_cols)} ORDER BY {value_col}) - 1L AS {output_col}",
    )
    if skewed is None:
        return ranked
    value_counts = skewed.groupBy(*group_cols, value_col).agg(expr("count(*) AS _tied"))
    cumulative = OrderedScan(
        group_cols, [value_col], sums={"_through": "_tied"}
    ).sliced(value_counts)
    value_ranks = cumulative.selectExpr(
        *group_cols, value_col, f"_through - _tied AS {output_col}"
    )
    return ranked.unionByName(
        lookup_join(skewed, value_ranks, [*group_cols, value_col], salt_col)
    )


def compute_exact_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's non-null count ``n_values`` and exact ``median``, at any cardinality."""
    value_counts = materialize(
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(group_col, value_col)
        .agg(expr("count(*) AS _tied"))
    )
    cumulative = OrderedScan(
        [group_col], [value_col], sums={"_through": "_tied"}
    ).sliced(value_counts)
    totals = value_counts.groupBy(group_col).agg(expr("sum(_tied) AS n_values"))
    # Keep the one or two values whose cumulative count range includes the midpoint.
    middle = cumulative.join(totals, group_col).filter(
        "n_values / 2 BETWEEN _through - _tied AND _through"
    )
    return middle.groupBy(group_col, "n_values").agg(
        expr(f"avg({value_col}) AS median")
    )
