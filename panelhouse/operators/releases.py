"""The release calendar: which company reports are due in each application month."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelhouse.functions.dates import month_key, quarter_key
from panelhouse.functions.sql import literal, map_lookup
from panelhouse.operators.trading_calendar import TradingCalendar
from panelhouse.periods import DateSpan, parse_month, quarter_span, year_span
from panelhouse.rules import MarketRules


@dataclass(frozen=True)
class DuePeriods:
    """Periods to fetch and rebuild for an application month; ``None`` where nothing is due."""

    confirmed: DateSpan | None
    provisional: DateSpan | None
    annual: DateSpan | None
    lookback: DateSpan
    rewrite_from: str
    rebuild_year: int | None


def get_due_periods(month: str, rules: MarketRules) -> DuePeriods:
    """Return the reporting periods due in the given application month."""
    start = parse_month(month)
    release = rules.releases[start.month]

    def get_quarter(offset: int | None) -> DateSpan | None:
        return None if offset is None else quarter_span(start.year, offset)

    return DuePeriods(
        confirmed=get_quarter(release.confirmed),
        provisional=get_quarter(release.provisional),
        annual=year_span(start.year - 1) if release.annual_due else None,
        lookback=get_quarter(release.lookback),
        rewrite_from=f"{get_quarter(release.rewrite_from).last:%Y%m}",
        rebuild_year=start.year - 1 if release.rebuilds_last_year else None,
    )


def build_release_table(calendar: TradingCalendar, rules: MarketRules) -> DataFrame:
    """Build the release calendar for all application months, dating periods by last trading day."""

    def build_rule_expr(attribute: str) -> str:
        by_month = {
            month: getattr(release, attribute)
            for month, release in rules.releases.items()
        }
        return map_lookup("month(month_dt)", by_month)

    def build_quarter_expr(attribute: str) -> str:
        return f"add_months(trunc(month_dt, 'year'), 3 * int({build_rule_expr(attribute)}) + 2)"

    first, last = map(literal, calendar.open_range)
    months = calendar.spark.sql(
        f"SELECT explode(sequence({first}, {last}, INTERVAL 1 MONTH)) AS month_dt"
    )
    for name in ("confirmed", "provisional", "latest_confirmed", "lookback"):
        months = calendar.look_up(
            months, build_quarter_expr(name), **{f"{name}_dt": "quarter_end_dt"}
        )
    last_year = "add_months(month_dt, -12)"
    months = calendar.look_up(
        months,
        f"IF({build_rule_expr('annual_due')}, {last_year}, NULL)",
        annual_dt="year_end_dt",
    )
    return months.selectExpr(
        f"{month_key('month_dt')} AS base_mt",
        "confirmed_dt",
        "provisional_dt",
        "annual_dt",
        "latest_confirmed_dt",
        "lookback_dt",
        f"{quarter_key(build_quarter_expr('rewrite_from'))} AS rewrite_from",
        f"IF({build_rule_expr('rebuilds_last_year')}, string(year({last_year})), NULL) AS rebuild_year",
    )
