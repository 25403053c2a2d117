"""Regression tests for the physical plan properties that let queries scale."""

from __future__ import annotations

import contextlib
import io
import re
from unittest import mock

import pytest

from panelhouse import MarketData, Table
from panelhouse.operators.skew import MAX_PUSHED_SYMBOLS_CONF, materialize_and_count
from panelhouse.queries import calendars, exchange, extracts, upkeep
from panelhouse.runtime import get_checkpoint_dir
from panelhouse.sources.feeds import DAILY
from tests.building import make_delivery, make_df, write_landing


def get_final_plan(df, mode: str = "simple") -> str:
    """Execute the DataFrame and return its final plan after adaptive query execution."""
    df.toArrow()
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def test_master_scans_and_decodes_responses_once(spark, small_landing):
    plan = get_final_plan(MarketData(spark, small_landing).snapshots())
    assert plan.count("FileScan") == 1
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "query", [upkeep.initial_load, exchange.security_master, exchange.payload_rows]
)
def test_job_decodes_responses_once_for_result_and_quarantine(
    spark, tiny_landing, query
):
    df_class, captured_dfs = type(spark.range(0)), []

    def make_spy(method, arg_index: int):
        return lambda *args: captured_dfs.append(args[arg_index]) or method(*args)

    with (
        mock.patch.object(df_class, "checkpoint", make_spy(df_class.checkpoint, 0)),
        mock.patch.object(Table, "overwrite", make_spy(Table.overwrite, 1)),
    ):
        captured_dfs.append(query(spark, tiny_landing))
    assert (
        sum("exchange_responses.parquet" in str(df.inputFiles()) for df in captured_dfs)
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [calendars.lookback_window, calendars.prior_month_days, calendars.distinct_periods],
)
def test_requests_are_resolved_without_a_shuffle(spark, small_landing, query):
    df = query(spark, small_landing)
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|Python", get_final_plan(df))
    # The JVM does not JIT-compile methods over 8000 bytes, so they run many times slower.
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", get_final_plan(df, "codegen"))
    assert max(map(int, method_sizes)) < 8000


def test_extract_prunes_filters_and_preaggregates_before_single_shuffle(
    spark, small_landing
):
    symbols_df, _ = materialize_and_count(
        make_df(spark, "sym_cd string", [("07H3Q0",)])
    )
    spark.conf.set(MAX_PUSHED_SYMBOLS_CONF, "0")
    df = MarketData(spark, small_landing).extract(
        DAILY, "2024-01", symbols_df, columns=["volume"]
    )
    spark.conf.unset(MAX_PUSHED_SYMBOLS_CONF)
    after_shuffle, before_shuffle = get_final_plan(df).split(
        "Exchange hashpartitioning"
    )
    assert "Join" not in after_shuffle
    assert "partial_max_by" in before_shuffle and "BroadcastHashJoin" in before_shuffle
    assert "close_px" not in before_shuffle
    assert re.search(r"DataFilters: \[.*base_dt", before_shuffle)


def test_symbol_set_is_broadcast_before_shuffle_with_auto_broadcast_disabled(
    spark, tmp_path
):
    deliveries = [
        make_delivery(f"A0000{n}0", "2024-01-31", "2024-02-01", volume=n)
        for n in (1, 2)
    ]
    market = MarketData(spark, write_landing(tmp_path, vendor_daily=deliveries))
    conf_overrides = {
        MAX_PUSHED_SYMBOLS_CONF: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    df = market.clean(
        DAILY, ["volume"], symbols=make_df(spark, "sym_cd string", [("000020",)])
    )
    plan = get_final_plan(df)
    for name in conf_overrides:
        spark.conf.unset(name)
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "Join" not in after_shuffle and "BroadcastHashJoin" in before_shuffle
    assert [row.volume for row in df.collect()] == [2]


def test_returns_extract_is_sorted(spark, tiny_landing):
    keys = [row[:2] for row in extracts.returns_extract(spark, tiny_landing).collect()]
    assert keys and keys == sorted(keys)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    cluster_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_spark)
