"""Streaming queries over the daily returns feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelhouse.analytics.returns import monthly_returns
from panelhouse.operators.deliveries import latest_rows, get_valid_rows
from panelhouse.sources.feeds import ARRIVAL_ORDER, DAILY, RETURNS
from panelhouse.streaming.pairing import get_latest_per_side, union_feeds
from panelhouse.streaming.runner import StreamContext


def track_monthly_returns(context: StreamContext) -> StreamingQuery:
    """Maintain each stock's compounded monthly return in the ``monthly_returns`` table.

    The compounded product may be zero, so a correction cannot be applied by dividing out the old
    value. Instead, the latest daily returns are kept as state, including non-trading days, and a
    symbol's month is recomputed whenever one of them changes.
    """
    daily_table = context.table("state/daily_returns")
    monthly_table = context.table("monthly_returns")
    deduplicate = partial(
        latest_rows, columns=[*ARRIVAL_ORDER, "ret"], key=daily_table.key
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys_df = (
            daily_table.fold(batch_df, deduplicate, batch_id)
            .selectExpr(*monthly_table.key)
            .distinct()
        )
        daily_df = daily_table.read_like(changed_keys_df).filter(
            context.calendar().contains("base_dt")
        )
        monthly_table.replace(
            changed_keys_df, monthly_returns(daily_df.drop("month_dt")), batch_id
        )

    valid_df = get_valid_rows(context.read(RETURNS.source), RETURNS)
    with_month_df = valid_df.selectExpr("*", "trunc(base_dt, 'month') AS month_dt")
    return context.start(
        "monthly_returns", with_month_df, process_batch, [daily_table, monthly_table]
    )


def match_prices_and_returns(context: StreamContext) -> StreamingQuery:
    """Join the price and returns feeds by symbol and date into the ``price_return_pairs`` table.

    Spark's stream-stream outer join requires a watermark and cannot update emitted rows, but a
    match or correction can arrive arbitrarily late. Both feeds therefore upsert one row per key.
    """
    pairs_table = context.table("price_return_pairs")

    def merge_pairs(df: DataFrame) -> DataFrame:
        return get_latest_per_side(df, "price", "earned").selectExpr(
            "*",
            """CASE WHEN earned IS NULL THEN 'price_only' WHEN price IS NULL THEN 'return_only'
                    ELSE 'both' END AS status""",
        )

    combined_df = union_feeds(
        context, price=(DAILY, ["close_px"]), earned=(RETURNS, ["ret"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pairs_table.fold(batch_df, merge_pairs, batch_id)

    return context.start(
        "price_return_pairs", combined_df, process_batch, [pairs_table]
    )
