"""Keyed merge-on-read tables that streams update by appending changes instead of rewriting data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelhouse.functions.sql import is_in, join_column_names, quoted
from panelhouse.runtime import materialize
from panelhouse.sources.pointer import TableManifest
from panelhouse.sources.tables import Columns, Predicate, Table, filter_and_select

_CHANGE_TRACKING_COLUMNS = ("changed_in", "is_removed")


class LiveTable:
    """A merge-on-read table with one row per ``key``, partitioned by the first key column.

    Each batch appends upserts and tombstones tagged with its batch ID. Reads resolve the latest
    version of each key until the partition is compacted. Replaying a batch is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        self.key = list(key)
        self.stored = Table(spark, path, key[0], key[1:])

    def read(
        self, columns: Columns = None, where: Predicate | None = None
    ) -> DataFrame:
        """Return the current rows, with the same arguments as ``Table.read``."""
        return filter_and_select(
            self._standing(self.stored.pointer).drop(*_CHANGE_TRACKING_COLUMNS),
            columns,
            where,
        )

    def read_like(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the key columns it contains."""
        join_keys = [name for name in self.key if name in keys_df.columns]
        return (
            self._at_times_of(keys_df)
            .drop(*_CHANGE_TRACKING_COLUMNS)
            .join(keys_df, join_keys, "left_semi")
        )

    def fold(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], batch_id: int
    ) -> DataFrame:
        """Merge ``rows`` into the table by key and return the rows that changed.

        ``merge_fn`` must reduce its input to one row per key and accept its own output as input.
        """
        if not self.stored.exists:
            return self._append(merge_fn(rows), batch_id)
        incoming_df = materialize(merge_fn(rows))
        if is_batch_applied(self.stored, batch_id):
            return (
                self._at_times_of(incoming_df)
                .filter(f"changed_in = {batch_id}")
                .drop(*_CHANGE_TRACKING_COLUMNS)
            )
        existing_df = materialize(self.read_like(incoming_df))
        return self._append(
            merge_fn(incoming_df.unionByName(existing_df)), batch_id, existing_df
        )

    def replace(self, keys_df: DataFrame, rows: DataFrame, batch_id: int) -> None:
        """Replace the rows matching ``keys_df`` with ``rows``, whose keys it must cover."""
        if not is_batch_applied(self.stored, batch_id):
            self._append(
                rows, batch_id, self.read_like(keys_df) if self.stored.exists else None
            )

    def compact(self, min_folders: int = 2) -> None:
        """Compact each partition that has accumulated at least ``min_folders`` folders."""
        self.stored.compact(min_folders, self._latest)

    def _at_times_of(self, rows: DataFrame) -> DataFrame:
        # Safe to collect: there is at most one partition value per day.
        (partition_values,) = rows.selectExpr(f"collect_set({self.key[0]})").first()
        return self._standing(self.stored.pointer.holding(partition_values)).filter(
            is_in(self.key[0], partition_values)
        )

    def _standing(self, manifest: TableManifest) -> DataFrame:
        """Return the latest row per key, deduplicating only partitions with multiple batches."""
        uncompacted = manifest.layered()
        compacted_df = self.stored.scan(manifest - uncompacted)
        if uncompacted.partitions:
            return compacted_df.unionByName(self._latest(self.stored.scan(uncompacted)))
        return compacted_df

    def _append(
        self, rows: DataFrame, batch_id: int, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Append the upserts and tombstones needed to replace ``existing_df`` with ``rows``."""
        changes_df = rows.selectExpr("*", "false AS is_removed")
        if existing_df is not None:
            values_expr = self._values(rows)
            before_df = existing_df.selectExpr(*self.key, f"{values_expr} AS old")
            after_df = rows.selectExpr(*self.key, f"{values_expr} AS new")
            diff_df = before_df.join(after_df, self.key, "full").filter(
                "NOT old <=> new"
            )
            changes_df = diff_df.selectExpr(
                *self.key, "new.*", "new IS NULL AS is_removed"
            )
        versioned_df = changes_df.selectExpr("*", f"{batch_id}L AS changed_in")
        return self.stored.append(versioned_df, {"batch": batch_id}).drop(
            *_CHANGE_TRACKING_COLUMNS
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest_expr = expr(f"max_by({self._values(rows)}, changed_in) AS latest")
        latest_df = (
            rows.groupBy(*self.key).agg(latest_expr).selectExpr(*self.key, "latest.*")
        )
        return latest_df.filter("NOT is_removed").selectExpr(*map(quoted, rows.columns))

    def _values(self, rows: DataFrame) -> str:
        return f"struct({join_column_names(name for name in rows.columns if name not in self.key)})"


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether this batch has already been committed to the table."""
    return table.marks.get("batch", -1) >= batch_id


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch to a log table exactly once, adding the current date as ``noted_on``."""
    if not is_batch_applied(table, batch_id):
        table.append(
            rows.selectExpr("*", "current_date() AS noted_on"), {"batch": batch_id}
        )
