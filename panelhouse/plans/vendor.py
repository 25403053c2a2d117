"""Jobs that audit the vendor's deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from panelhouse.operators.deliveries import (
    count_verdicts,
    get_rejected_rows,
    build_revision_history,
    get_excluded_latest_rows,
    get_invalid_rows,
)
from panelhouse.operators.panels import union_with_table_name
from panelhouse.periods import DateSpan
from panelhouse.plans.market import MarketData
from panelhouse.plans.store import ResearchStore
from panelhouse.runtime import materialize, run_concurrently, union_all
from panelhouse.sources.feeds import ARRIVAL_ORDER, FEEDS, Feed


def quarantine_deliveries(
    market: MarketData,
    store: ResearchStore,
    as_of: date,
    windows: Mapping[str, DateSpan],
) -> None:
    """Quarantine undated deliveries, plus invalid or off-calendar ones in each table's window.

    Only identifying columns are read; the measures remain in the landing folder.
    """

    def find_rejected_rows(feed: Feed) -> DataFrame:
        landed_df = market.landing.read(feed.source, as_of)
        in_scope_df = landed_df.filter(
            f"base_dt IS NULL OR {windows[feed.table].covers()}"
        )
        keys_df = in_scope_df.selectExpr("vendor_cd", "base_dt", *ARRIVAL_ORDER)
        return get_rejected_rows(keys_df, feed, market.calendar)

    store.quarantine("vendor_rows").overwrite(union_all(map(find_rejected_rows, FEEDS)))


def validate_deliveries(market: MarketData, store: ResearchStore) -> DataFrame:
    """Validate each feed's schema, write its clean rows and quarantine its rejected rows.

    Returns counts of all landed rows by feed, arrival month and verdict.
    """
    calendar = market.calendar

    def validate_feed(feed: Feed) -> DataFrame:
        market.landing.check_schema(feed.source)
        landed_df = market.landing.read(feed.source)
        excluded_df = materialize(get_excluded_latest_rows(landed_df, feed, calendar))
        store.quarantine(feed.source).overwrite(
            get_invalid_rows(landed_df, feed).unionByName(
                excluded_df.filter("verdict = 'off_calendar'")
            )
        )
        clean_df = store.panel("clean", feed.source).overwrite(
            market.clean(feed, [*feed.measures, *ARRIVAL_ORDER])
        )
        clean_verdicts_df = clean_df.selectExpr("recv_ts", "'clean' AS verdict")
        return count_verdicts(
            landed_df,
            feed,
            clean_verdicts_df.union(excluded_df.selectExpr("recv_ts", "verdict")),
        )

    count_dfs = run_concurrently(
        market.spark, [partial(validate_feed, feed) for feed in FEEDS]
    )
    return union_with_table_name(
        {feed.source: df for feed, df in zip(FEEDS, count_dfs)}
    )


def store_revision_history(
    market: MarketData, store: ResearchStore, feed: Feed
) -> DataFrame:
    """Store every version of a feed's base measures, so that any past run can be reproduced."""
    history_df = build_revision_history(market.usable(feed), list(feed.base))
    return store.panel("history", feed.source).overwrite(history_df)
