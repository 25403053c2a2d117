"""Test helpers for inspecting Spark query plans, file scans and job counts."""

from __future__ import annotations

import contextlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_pushed_filters(df: DataFrame, column: str) -> list[str]:
    """Return the filters pushed down to each Parquet scan that reads the given column."""
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", get_physical_plan(df))
    return [filters for filters, schema in scans if f"{column}:" in schema]


@contextlib.contextmanager
def frames_computed(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame that is written or checkpointed within the block."""
    captured_dfs, df_class = [], type(spark.range(0))

    def make_spy(method: Callable, df_arg_index: int) -> Callable:
        return lambda *args: captured_dfs.append(args[df_arg_index]) or method(*args)

    with (
        mock.patch.object(df_class, "checkpoint", make_spy(df_class.checkpoint, 0)),
        mock.patch.object(
            DataFrameWriter, "__init__", make_spy(DataFrameWriter.__init__, 1)
        ),
    ):
        yield captured_dfs


def count_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call `func` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted by a test")
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))
