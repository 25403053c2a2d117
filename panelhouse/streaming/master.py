"""Streaming query that builds the security master from exchange responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelhouse.operators.master import (
    RECORD_FIELDS,
    filter_master_responses,
    security_master,
)
from panelhouse.operators.responses import (
    EXCHANGE_PAGE_KEY,
    decode_once,
    get_malformed_responses,
    standing_pages,
)
from panelhouse.runtime import run_concurrently
from panelhouse.streaming.live import append_once
from panelhouse.streaming.runner import StreamContext


def maintain_master(context: StreamContext) -> StreamingQuery:
    """Incrementally update the ``security_master`` table as paginated responses arrive.

    The best response for each page is stored decoded, and only dates with a changed page are
    rebuilt. A rebuild can remove symbols, exclude a date entirely, or restore it once corrected.
    """
    rules = context.market.rules
    index_lists = context.market.index_lists
    pages_table = context.table("state/pages")
    master_table = context.table("security_master")
    quarantine_log = context.log("quarantine/responses")
    deduplicate_pages = partial(standing_pages, page=EXCHANGE_PAGE_KEY)

    def rebuild_changed_dates(decoded_df: DataFrame, batch_id: int) -> None:
        changed_df = pages_table.fold(
            filter_master_responses(decoded_df, rules, index_lists),
            deduplicate_pages,
            batch_id,
        )
        dates_df = changed_df.selectExpr("trade_dt").distinct()
        rebuilt_df = security_master(
            pages_table.read_like(dates_df), rules, index_lists
        )
        master_table.replace(dates_df.toDF("base_dt"), rebuilt_df, batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode_once(batch_df, RECORD_FIELDS)
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(rebuild_changed_dates, decoded_df, batch_id),
                partial(
                    append_once,
                    quarantine_log,
                    get_malformed_responses(decoded_df),
                    batch_id,
                ),
            ],
        )

    return context.start(
        "security_master",
        context.read("exchange_responses"),
        process_batch,
        [pages_table, master_table, quarantine_log],
    )
