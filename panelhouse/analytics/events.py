"""Event study of excess returns around each quarter's first earnings announcement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelhouse.functions.dates import month_no
from panelhouse.operators.deliveries import latest_rows
from panelhouse.operators.fundamentals import get_earliest_reports
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.sources.feeds import PANEL_KEY

# Output column -> (start, end) offsets in trading days from the event, inclusive.
EVENT_WINDOWS = {"before_ret": (-20, -1), "event_ret": (0, 1), "drift_ret": (2, 60)}


def build_earnings_events(
    confirmed: DataFrame, provisional: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Build an event from each quarter's first delivered report, dated the next trading day.

    ``profit_change`` is the change from the same quarter a year earlier, using the latest
    confirmed figure received before ``event_dt``.
    """
    first_reports = get_earliest_reports(confirmed, provisional)
    events = calendar.look_up(first_reports, "date(recv_ts)", event_dt="next_trading")
    # Only the last delivery of each day is visible, so a report has at most one version per day.
    dated_reports = confirmed.selectExpr("*", "date(recv_ts) AS known_on")
    versions = latest_rows(
        dated_reports, ["op_profit"], [*PANEL_KEY, "known_on"]
    ).selectExpr(
        "sym_cd AS reporter",
        f"{month_no('base_dt')} + 12 AS a_year_on",
        "known_on",
        "op_profit AS old",
    )
    join_condition = f"sym_cd = reporter AND {month_no('base_dt')} = a_year_on AND known_on < event_dt"
    return (
        events.join(versions, expr(join_condition), "left")
        .groupBy(*PANEL_KEY, "basis", "event_dt")
        .agg(expr("max_by(try_subtract(op_profit, old), known_on) AS profit_change"))
    )


def compute_event_returns(
    events: DataFrame, returns: DataFrame, index: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Sum each event's excess returns over ``EVENT_WINDOWS``, dropping events that have none.

    Trading days are bucketed by the combined length of the windows, so each event joins to at most
    two buckets of its symbol's returns rather than the full history.
    """
    min_offset = min(EVENT_WINDOWS.values())[0]
    max_offset = max(EVENT_WINDOWS.values())[1]
    bucket_size = max_offset - min_offset + 1
    # One row per trading day, so small enough to broadcast.
    index_returns = broadcast(index.selectExpr("base_dt", "ret AS index_ret"))
    daily_returns = calendar.look_up(
        returns.join(index_returns, "base_dt"), "base_dt", day_no="trading_no"
    )
    daily_returns = daily_returns.selectExpr(
        "sym_cd",
        "day_no",
        f"day_no div {bucket_size} AS stretch",
        "ret - index_ret AS excess",
    )
    buckets = f"sequence((event_no + {min_offset}) div {bucket_size}, (event_no + {max_offset}) div {bucket_size})"
    numbered_events = calendar.look_up(events, "event_dt", event_no="trading_no")
    window_sums = (
        expr(
            f"round(sum(excess) FILTER (WHERE day BETWEEN {start} AND {end}), 10) AS {name}"
        )
        for name, (start, end) in EVENT_WINDOWS.items()
    )
    return (
        numbered_events.selectExpr("*", f"explode({buckets}) AS stretch")
        .join(daily_returns, ["sym_cd", "stretch"])
        .selectExpr("*", "day_no - event_no AS day")
        .filter(f"excess IS NOT NULL AND day BETWEEN {min_offset} AND {max_offset}")
        .groupBy(*events.columns)
        .agg(expr("int(count(*)) AS n_days"), *window_sums)
    )
