"""Streaming query over provisional, withdrawn and confirmed company reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelhouse.sources.feeds import PANEL_KEY, PROVISIONAL, QUARTERLY
from panelhouse.streaming.pairing import get_latest_per_side, union_feeds
from panelhouse.streaming.runner import StreamContext

_MEASURE_COLUMNS = list(PROVISIONAL.base)


def track_best_figures(context: StreamContext) -> StreamingQuery:
    """Maintain the best available figures for each quarter in the ``quarterly_figures`` table.

    Confirmed figures take precedence over provisional ones regardless of arrival order. The state
    table retains withdrawals, so an older announcement processed late cannot undo one.
    """
    state_table = context.table("state/quarterly_reports")
    figures_table = context.table("quarterly_figures")

    def merge_reports(df: DataFrame) -> DataFrame:
        return get_latest_per_side(df, "confirmed", "provisional")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = state_table.fold(batch_df, merge_reports, batch_id)
        quarter_end_df = changed_df.filter(context.calendar().contains("base_dt", "Q"))
        figures_table.replace(
            changed_df, _select_confirmed_or_provisional(quarter_end_df), batch_id
        )

    reports_df = union_feeds(
        context,
        confirmed=(QUARTERLY, _MEASURE_COLUMNS),
        provisional=(PROVISIONAL, [*_MEASURE_COLUMNS, "withdrawn"]),
    )
    return context.start(
        "quarterly_figures", reports_df, process_batch, [state_table, figures_table]
    )


def _select_confirmed_or_provisional(reports_df: DataFrame) -> DataFrame:
    is_confirmed = "confirmed IS NOT NULL"
    return reports_df.filter(f"{is_confirmed} OR NOT provisional.withdrawn").selectExpr(
        *PANEL_KEY,
        f"IF({is_confirmed}, 'confirmed', 'provisional') AS basis",
        *(
            f"IF({is_confirmed}, confirmed.{name}, provisional.{name}) AS {name}"
            for name in _MEASURE_COLUMNS
        ),
    )
