"""Queries that run a streaming job over all available landing data and return its sink table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelhouse.queries.workspace import create_workspace
from panelhouse.sources.feeds import DAILY
from panelhouse.streaming.master import maintain_master
from panelhouse.streaming.prices import (
    monitor_feed,
    register_symbols,
    upsert_daily_panel,
)
from panelhouse.streaming.reports import track_best_figures
from panelhouse.streaming.returns import match_prices_and_returns, track_monthly_returns
from panelhouse.streaming.runner import StreamContext


def stream_security_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the security master incrementally as exchange pages arrive."""
    return _run_streaming_job(spark, data_dir, maintain_master, "security_master")


def stream_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows into the daily panel, merging redeliveries and corrections as they arrive."""
    panel = _run_streaming_job(spark, data_dir, upsert_daily_panel, "daily")
    return panel.selectExpr("base_dt", "sym_cd", "delivery_id", *DAILY.base)


def stream_new_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry of symbols seen in the daily feed."""
    return _run_streaming_job(spark, data_dir, register_symbols, "symbols").drop(
        "shard"
    )


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily feed's deliveries, duplicates, invalid rows and late rows per hour."""
    return _run_streaming_job(spark, data_dir, monitor_feed, "feed_hours").drop(
        "recv_dt"
    )


def stream_provisional_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each quarter's best figures across announcements, withdrawals and confirmations."""
    return _run_streaming_job(spark, data_dir, track_best_figures, "quarterly_figures")


def stream_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each stock's returns by month, applying late rows and corrections."""
    return _run_streaming_job(
        spark, data_dir, track_monthly_returns, "monthly_returns"
    ).drop("month_dt")


def stream_price_return_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match prices with returns, flagging days present in only one feed."""
    pairs = _run_streaming_job(
        spark, data_dir, match_prices_and_returns, "price_return_pairs"
    )
    return pairs.selectExpr(
        "sym_cd", "base_dt", "status", "price.close_px", "earned.ret"
    )


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[StreamContext], StreamingQuery],
    table_name: str,
) -> DataFrame:
    context = StreamContext(*create_workspace(spark, data_dir))
    job(context).awaitTermination()
    return context.table(table_name).read()
