"""Load, update and repair an equity research store from landed exchange and vendor data."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from panelhouse.operators.trading_calendar import OutsideCalendar
from panelhouse.periods import previous_month_span, month_range, month_text
from panelhouse.plans.audit import audit_completeness
from panelhouse.plans.catch_up import catch_up
from panelhouse.plans.columns import add_catalogued_columns
from panelhouse.plans.derived import DerivedTables
from panelhouse.plans.exchange import build_master, validate_responses
from panelhouse.plans.filing import DATE_PREFIX_LENGTHS, file_landing
from panelhouse.plans.holidays import report_calendar_change
from panelhouse.plans.load import load_store
from panelhouse.plans.market import MarketData
from panelhouse.plans.repair import backfill_new_symbols, refill_gaps, repair_drift
from panelhouse.plans.research import build_portfolio
from panelhouse.plans.restatements import propagate_restatements
from panelhouse.plans.store import MONTHLY_TABLES, IncompleteStore, ResearchStore
from panelhouse.plans.update import update_store
from panelhouse.plans.vendor import validate_deliveries
from panelhouse.rules import MarketRules
from panelhouse.runtime import build_session
from panelhouse.sources.feeds import PANEL_FEEDS, RETURNS
from panelhouse.sources.tables import TableNotFoundError, SchemaMismatchError
from panelhouse.streaming.master import maintain_master
from panelhouse.streaming.prices import (
    monitor_feed,
    register_symbols,
    upsert_daily_panel,
)
from panelhouse.streaming.reports import track_best_figures
from panelhouse.streaming.returns import match_prices_and_returns, track_monthly_returns
from panelhouse.streaming.runner import StreamContext

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Maps each target table to the function that starts its streaming query.
STREAMS = {
    "security_master": maintain_master,
    "daily": upsert_daily_panel,
    "symbols": register_symbols,
    "feed_hours": monitor_feed,
    "quarterly_figures": track_best_figures,
    "monthly_returns": track_monthly_returns,
    "price_return_pairs": match_prices_and_returns,
}
PANELS = {feed.table: feed for feed in PANEL_FEEDS}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelhouse").setLevel(logging.INFO)
    spark = build_session()
    rules = MarketRules(match_names=not args.match_by_code)
    store = ResearchStore(spark, args.store, args.derived_store)
    market = args.landing and MarketData(spark, args.landing, rules, args.filed)
    if market and args.filed:
        file_landing(market.landing, arrival_unit=args.file_by)
    try:
        args.run(market, store, args)
    except (
        IncompleteStore,
        TableNotFoundError,
        OutsideCalendar,
        SchemaMismatchError,
    ) as error:
        raise SystemExit(f"panelhouse: {error}") from error
    log.info("done")


def _load(market: MarketData, store: ResearchStore, args: Arguments) -> None:
    """Build all tables for a range of application months."""
    load_store(market, store, (args.first, args.last), args.run_day)


def _update(market: MarketData, store: ResearchStore, args: Arguments) -> None:
    """Refresh holidays and returns, and add the month if it is not stored yet."""
    update_store(market, store, args.run_day, args.month, stop_after=args.stop_after)


def _catch_up(market: MarketData, store: ResearchStore, args: Arguments) -> None:
    """Run the update for each month in a range, in order."""
    catch_up(market, store, args.first, args.last)


def _add_columns(market: MarketData, store: ResearchStore, _: Arguments) -> None:
    """Backfill the vendor columns flagged in the catalogue."""
    log.info("columns added: %s", add_catalogued_columns(market, store) or "none")


def _backfill(market: MarketData, store: ResearchStore, args: Arguments) -> None:
    """Backfill the history of symbols that become investable in upcoming months."""
    appended_df = backfill_new_symbols(market, store, (args.first, args.last))
    log.info("%d rows appended", appended_df.count())


def _fill_gaps(market: MarketData, store: ResearchStore, args: Arguments) -> None:
    """Fill panel gaps caused by late-arriving rows and months outside the universe."""
    log.info("%d rows appended", refill_gaps(market, store, args.run_day).count())


def _repair(market: MarketData, store: ResearchStore, args: Arguments) -> None:
    """Merge late, corrected and withdrawn rows into the panels for a range of months."""
    log.info(
        "%d rows changed", repair_drift(market, store, (args.first, args.last)).count()
    )


def _propagate_repairs(
    _market: MarketData | None, store: ResearchStore, _args: Arguments
) -> None:
    """Propagate restated financials to the derived series, logging every changed value."""
    log.info("%d derived values moved", propagate_restatements(store).count())


def _report_calendar_changes(
    market: MarketData, store: ResearchStore, args: Arguments
) -> None:
    """Report items invalidated, moved or made valid by holiday changes since a given date."""
    holidays = map(market.listed_holidays, (args.since, args.run_day))
    changes_df = report_calendar_change(market, store, args.run_day, *holidays)
    log.info("%d items change their date", changes_df.count())


def _show_status(
    _market: MarketData | None, store: ResearchStore, _args: Arguments
) -> None:
    """Show the date range of each table without scanning its data."""
    store.spans().show()


def _rebuild_derived(
    _market: MarketData | None, store: ResearchStore, _args: Arguments
) -> None:
    """Rebuild the derived tables from the stored raw tables, e.g. after a repair."""
    store.require_loaded()
    DerivedTables(store).build_all()


def _validate(market: MarketData, store: ResearchStore, _: Arguments) -> None:
    """Validate all landed data, writing clean rows, quarantine tables and reports."""
    store.report("response_statuses").overwrite(validate_responses(market, store))
    store.panel("clean", "security_master").overwrite(build_master(market, store))
    store.report("delivery_verdicts").overwrite(validate_deliveries(market, store))


def _audit(_: MarketData | None, store: ResearchStore, args: Arguments) -> None:
    """Report missing dates for each month's investable symbols, reading only the store."""
    audit_df = store.report("completeness").overwrite(
        audit_completeness(store, args.run_day)
    )
    log.info(
        "%d incomplete entries", audit_df.filter("n_missing + n_empty > 0").count()
    )


def _build_portfolio(
    _: MarketData | None, store: ResearchStore, args: Arguments
) -> None:
    """Build the model portfolio from the stored factor table and save it."""
    build_portfolio(store, store["filter_factors"].read(), args.month)


def _compact(_: MarketData | None, store: ResearchStore, args: Arguments) -> None:
    """Compact table partitions that appends have fragmented across several directories."""
    with store.same_symbols(args.table) as table:
        table.compact()


def _extract(market: MarketData, store: ResearchStore, args: Arguments) -> None:
    """Write one panel's clean rows for a range of months to the store's extracts."""
    months = (args.first, args.last)
    symbols = args.symbols
    snapshots = store["month_end"]
    required_months = {
        previous_month_span(month).first for month in month_range(*months)
    }
    if (
        symbols is None
        and snapshots.exists
        and required_months <= set(snapshots.months())
    ):
        symbols = store.universe(months)
    feed = PANELS[args.panel]
    extract_args = (months, symbols, args.lookback)
    if feed is RETURNS:
        df = market.extract_returns(*extract_args, as_of=args.run_day, ordered=False)
    else:
        df = market.extract(
            feed, *extract_args, lagged=not args.unlagged, as_of=args.run_day
        )
    table = store.panel("extracts", args.panel)
    log.info("%d rows in %s", table.overwrite(df).count(), " ".join(table.live_paths()))


def _stream(market: MarketData, store: ResearchStore, args: Arguments) -> None:
    """Run a streaming query that updates a live table as files land."""
    context = StreamContext(market, store, args.files_per_batch, args.interval)
    STREAMS[args.table](context).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--store", required=True, help="folder of the research store")
    common.add_argument(
        "--derived-store", help="folder of the derived tables, if kept apart"
    )
    common.add_argument(
        "--filed", help="folder to file new landings into by date, and read from"
    )
    common.add_argument(
        "--file-by",
        choices=DATE_PREFIX_LENGTHS,
        default="month",
        help="unit of arrival there",
    )
    common.add_argument(
        "--run-day",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    common.add_argument(
        "--match-by-code",
        action="store_true",
        help="ignore names when matching member lists",
    )
    parser = argparse.ArgumentParser(prog="panelhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, takes_months: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=[common], help=handler.__doc__)
        subparser.set_defaults(run=handler)
        reads_landing = handler not in (
            _audit,
            _compact,
            _rebuild_derived,
            _build_portfolio,
            _propagate_repairs,
            _show_status,
        )
        subparser.add_argument(
            "--landing", required=reads_landing, help="folder of the landed sources"
        )
        if takes_months:
            subparser.add_argument(
                "first", type=month_text, help="first application month, yyyy-MM"
            )
            subparser.add_argument(
                "last", type=month_text, help="last application month, yyyy-MM"
            )
        return subparser

    add_command("load", _load, takes_months=True)
    update_parser = add_command("update", _update)
    update_parser.add_argument(
        "--month", type=month_text, help="default: the run day's"
    )
    update_parser.add_argument(
        "--stop-after", choices=MONTHLY_TABLES, help="leave later tables open"
    )
    add_command("catch-up", _catch_up, takes_months=True)
    add_command("add-columns", _add_columns)
    add_command("backfill", _backfill, takes_months=True)
    add_command("refill", _fill_gaps)
    add_command("repair", _repair, takes_months=True)
    add_command("propagate", _propagate_repairs)
    calendar_parser = add_command("calendar-changes", _report_calendar_changes)
    calendar_parser.add_argument(
        "since", type=date.fromisoformat, help="day of the last refresh"
    )
    add_command("status", _show_status)
    add_command("derive", _rebuild_derived)
    add_command("validate", _validate)
    add_command("audit", _audit)
    portfolio_parser = add_command("portfolio", _build_portfolio)
    portfolio_parser.add_argument(
        "--month", type=month_text, help="default: all stored months"
    )
    add_command("compact", _compact).add_argument("table", choices=MONTHLY_TABLES)
    extract_parser = add_command("extract", _extract, takes_months=True)
    extract_parser.add_argument("panel", choices=PANELS)
    extract_parser.add_argument(
        "--symbols", nargs="*", help="default: the investable universe"
    )
    extract_parser.add_argument(
        "--lookback", default="0", help="periods, or 1Y or 2Y for quarters"
    )
    extract_parser.add_argument(
        "--unlagged", action="store_true", help="take the range's own periods"
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("table", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=StreamContext.files_per_batch
    )
    return parser
