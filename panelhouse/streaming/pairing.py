"""Union multiple feeds into one stream so that the target table has a single writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelhouse.functions.sql import join_column_names
from panelhouse.operators.deliveries import get_valid_rows
from panelhouse.runtime import union_all
from panelhouse.sources.feeds import ARRIVAL_ORDER, PANEL_KEY, Feed
from panelhouse.streaming.runner import StreamContext


def union_feeds(
    context: StreamContext, **sides: tuple[Feed, Sequence[str]]
) -> DataFrame:
    """Union the valid rows of multiple feeds, each passed as ``side=(feed, columns)``.

    Each row has the key columns and one struct per side. Only its source feed's struct is non-null.
    """
    streams = [
        get_valid_rows(context.read(feed.source), feed).selectExpr(
            *PANEL_KEY,
            f"struct({join_column_names([*ARRIVAL_ORDER, *columns])}) AS {side}",
        )
        for side, (feed, columns) in sides.items()
    ]
    return union_all(streams, fill_missing=True)


def get_latest_per_side(df: DataFrame, *sides: str) -> DataFrame:
    """Return each side's latest delivery per key, relying on the structs sorting by arrival."""
    return df.groupBy(*PANEL_KEY).agg(
        *(expr(f"max({side}) AS {side}") for side in sides)
    )
