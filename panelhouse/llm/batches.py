"""Helpers for running NumPy and Arrow code over a text column in size-limited slices."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    unhex,
)

SLICE_BYTES = 1 << 18
"""Bytes of text per slice, small enough for the per-byte arrays to fit in the CPU cache."""

Batches = Iterator[pa.RecordBatch]


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of the text."""
    return unhex(md5(text))


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text; an oversized row gets its own slice.

    Lists are measured by their number of elements.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(texts).to_numpy() + 1, dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop


def slice_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches to at most ``max_bytes`` of ``text``; an oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_bounds(batch["text"], max_bytes):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of ``columns``; the first column holds the text."""

    def apply(*arrays):
        _release_free_memory()
        slices = slice_bounds(arrays[0], max_bytes)
        return pa.concat_arrays(
            [func(*(array[row_slice] for array in arrays)) for row_slice in slices]
        )

    _ship_package_to_workers(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not copy it into every filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this package importable on the workers."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_free_memory()

    _ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)


def list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into lists by ``parent_indices``, which must be non-decreasing."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _release_free_memory() -> None:
    """Release unused Arrow memory so reused workers do not retain an earlier stage's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_package_to_workers(spark: SparkSession) -> None:
    """Add the project root to the workers' PYTHONPATH so an uninstalled checkout is importable."""
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
