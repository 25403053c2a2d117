"""Streaming queries over the daily price feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from panelhouse.functions.dates import hour_start
from panelhouse.operators.deliveries import (
    is_valid_expr,
    latest_rows,
    get_rejected_rows,
    get_valid_rows,
)
from panelhouse.runtime import materialize, run_concurrently
from panelhouse.sources.feeds import ARRIVAL_ORDER, DAILY
from panelhouse.streaming.live import append_once
from panelhouse.streaming.runner import StreamContext

_SYMBOL_SHARDS = 16
_HOURLY_COUNTS = ("n_deliveries", "n_repeats", "n_unusable", "n_late")


def upsert_daily_panel(context: StreamContext) -> StreamingQuery:
    """Upsert the feed's latest rows into the ``daily`` table and quarantine invalid rows."""
    panel_table = context.table("daily")
    quarantine_log = context.log("quarantine/daily_rows")
    deduplicate = partial(latest_rows, columns=[*ARRIVAL_ORDER, *DAILY.base])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(
                    panel_table.fold,
                    get_valid_rows(batch_df, DAILY),
                    deduplicate,
                    batch_id,
                ),
                partial(
                    append_once,
                    quarantine_log,
                    get_rejected_rows(batch_df, DAILY, None),
                    batch_id,
                ),
            ],
        )

    return context.start(
        "daily",
        context.read(DAILY.source),
        process_batch,
        [panel_table, quarantine_log],
    )


def register_symbols(context: StreamContext) -> StreamingQuery:
    """Track each symbol's first arrival and high-water mark in the ``symbols`` table.

    Each symbol is logged to ``new_symbols`` once, by the first batch that contains it. The state
    is only one small row per symbol, so this uses Spark's built-in streaming aggregation.
    """
    symbols_table = context.table("symbols")
    new_symbols_log = context.log("new_symbols")
    symbol_stats_df = (
        get_valid_rows(context.read(DAILY.source), DAILY)
        .groupBy("sym_cd")
        .agg(
            expr("min(recv_ts) AS first_seen"),
            expr("max(recv_ts) AS last_seen"),
            expr("min(base_dt) AS first_dt"),
            expr("max(base_dt) AS last_dt"),
            expr(
                "max_by(close_px, struct(base_dt, recv_ts, delivery_id)) AS last_close"
            ),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = materialize(
            batch_df.selectExpr("*", f"crc32(sym_cd) % {_SYMBOL_SHARDS} AS shard")
        )
        new_symbols_df = updated_df.selectExpr(
            "sym_cd", "first_seen", f"{batch_id}L AS batch_id"
        )
        if symbols_table.stored.exists:
            new_symbols_df = new_symbols_df.join(
                symbols_table.read_like(updated_df), "sym_cd", "left_anti"
            )
        append_once(new_symbols_log, new_symbols_df, batch_id)
        symbols_table.replace(updated_df, updated_df, batch_id)

    return context.start(
        "symbols",
        symbol_stats_df,
        process_batch,
        [symbols_table, new_symbols_log],
        mode="update",
    )


def monitor_feed(context: StreamContext) -> StreamingQuery:
    """Track hourly counts of deliveries and duplicate, invalid and late rows in ``feed_hours``.

    Duplicates are detected against a log of previously seen delivery IDs. They have the same
    arrival time as the original, so each batch reads the log only for the dates it covers.
    """
    hourly_table = context.table("feed_hours")
    delivery_log = context.log("state/deliveries", "recv_dt")

    def sum_hourly_counts(counts_df: DataFrame) -> DataFrame:
        sum_exprs = (expr(f"sum({name}) AS {name}") for name in _HOURLY_COUNTS)
        return counts_df.groupBy("hour_start", "recv_dt").agg(*sum_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = materialize(
            batch_df.groupBy(
                "delivery_id",
                "recv_ts",
                expr(f"{is_valid_expr(DAILY)} AS usable"),
                expr("date(recv_ts) > base_dt AS late"),
            )
            .agg(expr("count(*) AS n_copies"))
            .selectExpr("*", "date(recv_ts) AS recv_dt", "true AS is_new")
        )
        if delivery_log.exists:
            (arrival_dates,) = deliveries_df.selectExpr("collect_set(recv_dt)").first()
            seen_ids_df = delivery_log.read_at(arrival_dates).selectExpr("delivery_id")
            deliveries_df = materialize(
                deliveries_df.drop("is_new")
                .join(
                    seen_ids_df.selectExpr("*", "false AS is_new"),
                    "delivery_id",
                    "left",
                )
                .fillna({"is_new": True})
            )
        counts_df = deliveries_df.selectExpr(
            f"{hour_start('recv_ts')} AS hour_start",
            "recv_dt",
            "bigint(is_new) AS n_deliveries",
            "n_copies - int(is_new) AS n_repeats",
            "bigint(is_new AND NOT usable) AS n_unusable",
            "bigint(is_new AND usable AND late) AS n_late",
        )
        new_ids_df = deliveries_df.filter("is_new").selectExpr("delivery_id", "recv_dt")
        # Write the counts first: until they are committed, a replay must treat these IDs as new.
        hourly_table.fold(counts_df, sum_hourly_counts, batch_id)
        append_once(delivery_log, new_ids_df, batch_id)

    return context.start(
        "feed_hours",
        context.read(DAILY.source),
        process_batch,
        [hourly_table, delivery_log],
    )
