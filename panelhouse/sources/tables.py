"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files first, so an interrupted job can lose the table, and
a query cannot overwrite a table that it reads. Here each change is written to a new directory and
then committed with a small manifest that lists the active directories::

    <table>/data/write_id=<id>/stored_month=2024-01-01/
    <table>/versions/0000000007.json

Files are never modified or deleted in place, and reads never write. A table supports one writer
at a time.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.types import DateType, StructType

from panelhouse.functions.sql import is_in, quoted
from panelhouse.periods import DateSpan
from panelhouse.sources.buckets import BucketSpec
from panelhouse.sources.files import StorageDirectory
from panelhouse.sources.pointer import (
    Watermarks,
    Partition,
    TableManifest,
    TimeValue,
    ends,
)

Predicate = Column | str
Columns = str | Sequence[str] | None

_MONTH_PARTITION_COLUMN = "stored_month"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table schema."""


class TableNotFoundError(LookupError):
    """Raised when reading a table that has never been written."""


def column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its type name."""
    return {column.name: column.dataType.simpleString() for column in schema}


def validate_schema(
    table: str, expected: Mapping[str, str], actual: Mapping[str, str]
) -> None:
    """Raise ``SchemaMismatchError`` listing all mismatches if column names or types differ."""
    errors = [f"missing {name}" for name in expected if name not in actual]
    for name, dtype in actual.items():
        if name not in expected:
            errors.append(f"unexpected {name}")
        elif dtype != expected[name]:
            errors.append(f"{name} is {dtype}, not {expected[name]}")
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")


def filter_and_select(
    df: DataFrame, columns: Columns, where: Predicate | None
) -> DataFrame:
    """Filter by ``where``, which may use any column, then select ``columns`` (all if None)."""
    df = df if where is None else df.filter(where)
    if columns is None:
        return df
    return df.selectExpr(
        *map(quoted, [columns] if isinstance(columns, str) else columns)
    )


class Table:
    """A Parquet table partitioned on ``time_column``: by month for dates, otherwise by period key.

    Files are sorted, and optionally bucketed, by ``time_column`` and ``sort_by``. An append adds a
    directory to a partition; any other change rewrites whole partitions. A date ``span`` limits a
    read or change to the months that it overlaps. The output of an aggregation is already evenly
    partitioned and needs no ``rebalance``.

    Any commit can set ``marks``: watermarks such as "processed through May" that are committed
    atomically with the data. A restarted job reads them to determine which steps have completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        time_column: str | None = None,
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.time_column = time_column
        self.sort_by = sort_by
        self._rebalance = rebalance
        self._folder = StorageDirectory(spark, location)
        self.name = posixpath.basename(self._folder.location)

    @property
    def pointer(self) -> TableManifest:
        """The table's current manifest."""
        if (manifest := TableManifest.latest(self._folder)) is None:
            raise TableNotFoundError(f"nothing is stored at {self._folder.location}")
        return manifest

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version, even an empty one."""
        return TableManifest.latest(self._folder) is not None

    @property
    def columns(self) -> list[str]:
        """Names of the stored columns."""
        return self.pointer.schema.names

    @property
    def marks(self) -> Watermarks:
        """The latest value of each watermark."""
        return self._pointer_or_new(StructType()).marks

    def as_given(self) -> Table:
        """Return a handle that skips the rebalance shuffle, for data already clustered by file."""
        return Table(
            self.spark, self._folder.location, self.time_column, self.sort_by, False
        )

    def months(self) -> list[date]:
        """Return the sorted start dates of the non-empty months of a date-partitioned table."""
        partitions = self.pointer.partitions
        return sorted(
            date.fromisoformat(key) for key in partitions if partitions[key].bounds
        )

    def span(self) -> DateSpan | None:
        """Return the min and max dates of a date-partitioned table, as observed on write."""
        bounds = ends(
            *(day for p in self.pointer.partitions.values() for day in p.bounds)
        )
        return DateSpan(*map(date.fromisoformat, bounds)) if bounds else None

    def live_paths(self) -> list[str]:
        """Return the active data directories. Everything else under ``data`` is historical."""
        return self._paths(self.pointer)

    def read(
        self,
        columns: Columns = None,
        where: Predicate | None = None,
        span: DateSpan | None = None,
    ) -> DataFrame:
        """Read ``columns`` (all by default) from the rows in ``span`` that match ``where``.

        The result is a snapshot of the current version and is unaffected by later writes.
        """
        df = self.scan(self.pointer.within(span))
        return filter_and_select(
            df.filter(span.covers(self.time_column)) if span else df, columns, where
        )

    def read_at(self, times: Sequence[TimeValue]) -> DataFrame:
        """Read the rows for the given dates or periods, scanning only their partitions."""
        return self.scan(self.pointer.holding(times)).filter(
            is_in(quoted(self.time_column), times)
        )

    def scan(self, manifest: TableManifest) -> DataFrame:
        """Read the data directories listed in ``manifest``."""
        if not (paths := self._paths(manifest)):
            null_columns = [
                lit(None).cast(c.dataType).alias(c.name) for c in manifest.schema
            ]
            return self.spark.range(0).select(null_columns)
        schema = (
            StructType(list(manifest.schema))
            .add("write_id", "string")
            .add(_MONTH_PARTITION_COLUMN, "date")
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", self._folder.resolve("data")
        )
        return reader.parquet(*paths).selectExpr(*map(quoted, manifest.schema.names))

    def overwrite(
        self, df: DataFrame, marks: Watermarks | None = None, n_buckets: int = 0
    ) -> DataFrame:
        """Create the table or replace its data, schema and bucketing. Return the stored rows."""
        manifest = self._pointer_or_new(df.schema)
        staged = self._write(
            replace(manifest, schema=df.schema, n_buckets=n_buckets), df
        )
        staged.publish(self._folder, marks)
        return self.scan(staged)

    def overwrite_joined(
        self, other_df: DataFrame, join: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite the table with ``join(stored_df, other_df)``, joined on time and ``sort_by``.

        A bucketed table is not shuffled for either the join or the write: ``other_df`` is
        repartitioned to match its buckets, and each task writes the bucket that it joined.
        """
        manifest = self.pointer
        if not (manifest.n_buckets and manifest.partitions):
            return self.overwrite(
                join(self.scan(manifest), other_df), None, manifest.n_buckets
            )
        bucket_spec = self._bucketing(manifest)
        data_dir = f"{self._folder.uri}/data"
        with bucket_spec.scan(
            self.spark, manifest.schema, data_dir, manifest.folders
        ) as stored_df:
            df = join(stored_df, bucket_spec.dealt(other_df).hint("merge"))
            staged = self._write(replace(manifest, schema=df.schema), df, is_dealt=True)
        staged.publish(self._folder, None)
        return self.scan(staged)

    def append(self, df: DataFrame, marks: Watermarks | None = None) -> DataFrame:
        """Append rows without deduplicating, matching columns by name. Return the added rows."""
        manifest, staged = self._stage(df)
        (manifest + staged).publish(self._folder, marks)
        return self.scan(staged)

    def delete(self, where: Predicate, span: DateSpan | None = None) -> None:
        """Delete the rows in ``span`` that match ``where``. Rows for which it is null are kept."""
        self._without(self.pointer, where, span).publish(self._folder, None)

    def replace(
        self, where: Predicate, df: DataFrame, marks: Watermarks | None = None
    ) -> DataFrame:
        """Atomically delete rows matching ``where`` and append ``df``. Return the added rows."""
        manifest, staged = self._stage(df)
        (self._without(manifest, where) + staged).publish(self._folder, marks)
        return self.scan(staged)

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        *,
        delete: DataFrame | None = None,
        span: DateSpan | None = None,
        marks: Watermarks | None = None,
    ) -> DataFrame:
        """Upsert ``source_df`` on ``keys`` and return the upserted rows.

        ``delete`` contains additional keys to remove in the same commit. ``span`` limits the
        partitions searched for existing rows, and must cover all upserted and deleted keys.
        """
        manifest, staged = self._stage(source_df)
        upserted_df, keys = self.scan(staged), list(keys)
        keys_df = upserted_df.select(keys)
        if delete is not None:
            keys_df = keys_df.unionByName(delete.select(keys))
        affected = self._finding(
            manifest.within(span), lambda df: df.join(keys_df, keys, "left_semi")
        )
        rewritten = self._rewritten(
            affected, lambda df: df.join(keys_df, keys, "left_anti")
        )
        (manifest - affected + rewritten + staged).publish(self._folder, marks)
        return upserted_df

    def mark(self, marks: Watermarks) -> None:
        """Commit watermarks without changing any data."""
        self.pointer.publish(self._folder, marks)

    def compact(
        self,
        min_folders: int = 2,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact partitions with at least ``min_folders`` directories, applying ``transform``."""
        manifest = self.pointer
        if (fragmented := manifest.layered(min_folders)).partitions:
            (manifest - fragmented + self._rewritten(fragmented, transform)).publish(
                self._folder, None
            )

    def _pointer_or_new(self, schema: StructType) -> TableManifest:
        return TableManifest.latest(self._folder) or TableManifest(schema)

    def _paths(self, manifest: TableManifest) -> list[str]:
        return [self._folder.resolve(f"data/{path}") for path in manifest.folders]

    def _bucketing(self, manifest: TableManifest) -> BucketSpec:
        return BucketSpec([self.time_column, *self.sort_by], manifest.n_buckets)

    def _stage(self, df: DataFrame) -> tuple[TableManifest, TableManifest]:
        """Validate ``df`` against the table schema and write it without committing."""
        manifest = self._pointer_or_new(df.schema)
        validate_schema(
            self.name, column_types(manifest.schema), column_types(df.schema)
        )
        return manifest, self._write(manifest, df)

    def _write(
        self, manifest: TableManifest, df: DataFrame, is_dealt: bool = False
    ) -> TableManifest:
        """Write ``df`` to a new directory and return a manifest of only the written partitions."""
        time_col = self.time_column
        partition_col = _MONTH_PARTITION_COLUMN
        observation = None
        if time_col is None:
            df = df.selectExpr("*", f"date(NULL) AS {partition_col}")
        elif time_col not in df.columns:
            raise SchemaMismatchError(
                f"{self.name}: missing {time_col}, which it is partitioned on"
            )
        elif df.schema[time_col].dataType == DateType():
            df = df.selectExpr(
                "*", f"trunc({quoted(time_col)}, 'month') AS {partition_col}"
            )
            observation = Observation()
        else:
            partition_col = time_col

        if self._rebalance and not is_dealt:
            df = self._balanced(manifest, df, partition_col)
        if observation:
            distinct_days = collect_set(quoted(time_col)).cast("array<string>")
            df = df.observe(observation, distinct_days.alias("days"))

        write_dir = f"write_id={uuid.uuid4().hex}"
        location = f"{self._folder.uri}/data/{write_dir}"
        if manifest.n_buckets:
            self._bucketing(manifest).write(df, partition_col, location)
        else:
            df = (
                df.sortWithinPartitions(partition_col, time_col, *self.sort_by)
                if time_col
                else df
            )
            df.write.partitionBy(partition_col).parquet(location)

        days = observation.get["days"] if observation else []
        partitions = {}
        for name in self._folder.names(f"data/{write_dir}/{partition_col}=*"):
            key = unquote(name.partition("=")[2])
            bounds = ends(*(day for day in days if day[:-2] == key[:-2]))
            partitions[key] = Partition([f"{write_dir}/{name}"], bounds)
        return replace(manifest, partitions=partitions)

    def _balanced(
        self, manifest: TableManifest, df: DataFrame, partition_col: str
    ) -> DataFrame:
        """Rebalance ``df``. Unlike ``repartition``, this splits a skewed month across tasks."""
        if manifest.n_buckets:
            return self._bucketing(manifest).balanced(df, partition_col)
        return (
            df.hint("rebalance", partition_col)
            if self.time_column
            else df.hint("rebalance")
        )

    def _finding(
        self, manifest: TableManifest, row_filter: Callable[[DataFrame], DataFrame]
    ) -> TableManifest:
        """Find partitions with rows matching ``row_filter``, collecting only distinct times."""
        if not manifest.partitions:
            return manifest
        time_expr = quoted(self.time_column) if self.time_column else "NULL"
        times = (
            row_filter(self.scan(manifest)).selectExpr(time_expr).distinct().collect()
        )
        return manifest.holding(row[0] for row in times)

    def _rewritten(
        self, manifest: TableManifest, transform: Callable[[DataFrame], DataFrame]
    ) -> TableManifest:
        return (
            self._write(manifest, transform(self.scan(manifest)))
            if manifest.partitions
            else manifest
        )

    def _without(
        self, manifest: TableManifest, where: Predicate, span: DateSpan | None = None
    ) -> TableManifest:
        should_delete = expr(where) if isinstance(where, str) else where
        should_delete = (
            should_delete & expr(span.covers(self.time_column))
            if span
            else should_delete
        )
        affected = self._finding(
            manifest.within(span), lambda df: df.filter(should_delete)
        )
        return (
            manifest
            - affected
            + self._rewritten(
                affected, lambda df: df.filter(~should_delete.eqNullSafe(True))
            )
        )
