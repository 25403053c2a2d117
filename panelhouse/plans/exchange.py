"""Jobs that build listings, the security master and snapshots from exchange responses."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from enum import Enum
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from panelhouse.operators import master
from panelhouse.operators.responses import (
    decode_once,
    get_malformed_responses,
    pages_to_refetch,
    explode_payload_fields,
    response_statuses,
    with_records,
)
from panelhouse.periods import DateRange, month_text, months_earlier
from panelhouse.plans.market import MarketData
from panelhouse.plans.store import ResearchStore
from panelhouse.runtime import (
    create_local_df,
    materialize,
    materialize_with_metrics,
    run_concurrently,
)
from panelhouse.sources.feeds import MONTH_END, PANEL_KEY
from panelhouse.sources.pointer import Watermarks

log = logging.getLogger(__name__)


class AppendOutcome(Enum):
    """The result of a request to append a month."""

    APPENDED = "appended"
    REFUSED = "refused"
    NO_SNAPSHOT = "no snapshot"


def quarantine_responses(
    store: ResearchStore, decoded: DataFrame, source: str = "exchange_responses"
) -> None:
    """Overwrite a source's quarantine table with its malformed responses, including bodies."""
    store.quarantine(source).overwrite(get_malformed_responses(decoded))


def quarantine_lookups(market: MarketData, store: ResearchStore) -> None:
    """Quarantine malformed holiday lists and index directories; only a few lookups land a year."""
    decoded = with_records(market.landing.read("lookup_responses"), fields=[])
    quarantine_responses(store, decoded, "lookup_responses")


def validate_responses(market: MarketData, store: ResearchStore) -> DataFrame:
    """Quarantine malformed responses, report the pages to refetch, and return all statuses."""
    decoded = decode_once(market.landing.read("exchange_responses"), fields=[])

    def check_statuses() -> DataFrame:
        status_df = response_statuses(decoded)
        store.report("pages_to_refetch").overwrite(pages_to_refetch(status_df))
        return status_df

    status_df, _ = run_concurrently(
        market.spark, [check_statuses, partial(quarantine_responses, store, decoded)]
    )
    return status_df


def decode_payloads(market: MarketData, store: ResearchStore) -> DataFrame:
    """Return all payload fields of well-formed responses and quarantine the malformed ones."""
    decoded = decode_once(market.landing.read("exchange_responses").distinct())
    quarantine_responses(store, decoded)
    return explode_payload_fields(decoded)


def build_listing(market: MarketData, store: ResearchStore) -> DataFrame:
    """Build both markets' listing for every landed date and quarantine rejected records."""
    pages_df = materialize(market.pages("listing"))
    records_df = master.explode_page_records(pages_df, market.rules, indices={})
    store.quarantine("listing_records").overwrite(
        master.get_rejected_records(records_df)
    )
    return master.build_sector_listing(records_df, market.rules)


def build_fund_list(market: MarketData, store: ResearchStore) -> DataFrame:
    """Build the fund list for every landed date and report pages with no successful fetch."""
    pages_df = materialize(market.pages("funds"))
    store.report("lost_fund_pages").overwrite(master.find_blocking_pages(pages_df))
    records_df = master.explode_page_records(pages_df, market.rules, indices={})
    return master.join_membership_lists(records_df, ["inv_com"])


def build_master(market: MarketData, store: ResearchStore) -> DataFrame:
    """Build the security master for every landed date.

    Malformed responses and rejected records are quarantined, and each withheld date is
    reported with the pages that block it.
    """
    decoded, indices, _ = run_concurrently(
        market.spark,
        [
            partial(
                decode_once,
                market.landing.read("exchange_responses"),
                master.RECORD_FIELDS,
            ),
            lambda: market.index_lists,
            partial(quarantine_lookups, market, store),
        ],
    )
    pages_df = materialize(master.get_exchange_pages(decoded, market.rules, indices))
    records_df = master.explode_page_records(pages_df, market.rules, indices)
    rejected_df = master.get_rejected_records(records_df)
    run_concurrently(
        market.spark,
        [
            partial(quarantine_responses, store, decoded),
            partial(store.quarantine("listing_records").overwrite, rejected_df),
            partial(
                store.report("withheld_dates").overwrite,
                master.find_blocking_pages(pages_df),
            ),
        ],
    )
    return master.security_master(pages_df, market.rules, indices)


def load_month_end(
    market: MarketData, store: ResearchStore, months: DateRange
) -> DataFrame:
    """Overwrite ``month_end`` with the snapshots for an application month or range of months."""
    return store_month_end(market, store, months, materialize(market.month_end(months)))


def store_month_end(
    market: MarketData,
    store: ResearchStore,
    months: DateRange,
    rows: DataFrame,
    marks: Watermarks | None = None,
) -> DataFrame:
    """Check materialized snapshots for duplicate keys, write them, and report missing months."""
    _validate_unique_key(rows)
    stored_df = store["month_end"].overwrite(
        rows, marks, market.bucket_count(MONTH_END)
    )
    present = store["month_end"].months()
    missing = [
        day
        for day in market.snapshot_dates(months)
        if day.replace(day=1) not in present
    ]
    report_rows = ((f"{months_earlier(day, -1):%Y-%m}", day) for day in missing)
    report_df = create_local_df(
        market.spark, "base_mt string, base_dt date", report_rows
    )
    store.report("missing_months").overwrite(report_df)
    return stored_df


def get_latest_month(store: ResearchStore) -> str | None:
    """Return the latest stored application month, or ``None`` if there is none."""
    months = store["month_end"].months()
    return f"{months[-1] + timedelta(days=31):%Y-%m}" if months else None


def append_month(
    market: MarketData,
    store: ResearchStore,
    month: str,
    as_of: date | None = None,
    marks: Watermarks | None = None,
) -> AppendOutcome:
    """Append a month's snapshot if it is later than every stored one; gaps are not backfilled."""
    month = month_text(month)
    table = store["month_end"]
    latest = get_latest_month(store)
    if latest is not None and month <= latest:
        outcome = AppendOutcome.REFUSED
    else:
        vendor_columns = [name for name in table.columns if name in MONTH_END.measures]
        snapshot_df = market.month_end(month, as_of, vendor_columns)
        materialized_df, (n_rows,) = materialize_with_metrics(snapshot_df, "count(*)")
        outcome = AppendOutcome.APPENDED if n_rows else AppendOutcome.NO_SNAPSHOT
        if outcome is AppendOutcome.APPENDED:
            table.append(materialized_df, marks)
    level = logging.WARNING if outcome is AppendOutcome.NO_SNAPSHOT else logging.INFO
    log.log(level, "month %s: %s (stored up to %s)", month, outcome.value, latest)
    return outcome


def append_months(
    market: MarketData, store: ResearchStore, months: Sequence[str]
) -> list[AppendOutcome]:
    """Try to append each month in order; outcomes are also written to ``month_requests``."""
    outcomes = [append_month(market, store, month) for month in months]
    requests = {
        "request_no": pa.array(range(1, len(months) + 1), pa.int32()),
        "base_mt": pa.array(map(month_text, months), pa.string()),
        "outcome": pa.array((outcome.value for outcome in outcomes), pa.string()),
    }
    store.report("month_requests").overwrite(
        market.spark.createDataFrame(pa.table(requests))
    )
    return outcomes


def _validate_unique_key(rows: DataFrame) -> None:
    duplicate = rows.groupBy(*PANEL_KEY).count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"{duplicate.sym_cd} has several snapshot rows on {duplicate.base_dt}"
        )
