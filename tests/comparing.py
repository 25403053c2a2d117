"""Helpers for comparing Spark results against DuckDB or other Spark results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelhouse import ResearchStore, queries
from panelhouse.queries import workspace
from panelhouse.sources.landing import SCHEMAS


def find_query(name: str):
    """Look up a built-in query function by name."""
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        function = getattr(importlib.import_module(module_info.name), name, None)
        if inspect.isfunction(function) and function.__module__ == module_info.name:
            return function
    raise LookupError(f"no query is named {name}")


def run_with_store(
    query, spark, data_dir: str, store_dir: Path
) -> tuple[DataFrame, ResearchStore]:
    """Run a built-in query and return its result and the store it wrote to."""
    with mock.patch.object(workspace, "new_folder", return_value=str(store_dir)):
        return query(spark, data_dir), ResearchStore(spark, str(store_dir))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a landing directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order; floats use ``rtol=1e-9``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        (field for field in actual.schema if not pa.types.is_list(field.type)),
        key=lambda field: pa.types.is_floating(field.type),
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert left.to_pylist() == right.to_pylist(), name
            continue
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-12, err_msg=name)
        elif not left.equals(right):
            mismatch_idx = next(
                i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
            )
            assert (
                actual.slice(mismatch_idx, 1).to_pylist()
                == expected.slice(mismatch_idx, 1).to_pylist()
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
