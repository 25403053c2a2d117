"""Full builds and incremental monthly refreshes of the three derived tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from panelhouse.analytics.factors import FactorInputs, screening_factors
from panelhouse.functions.sql import literal, quoted
from panelhouse.hooks import Hook
from panelhouse.operators.fundamentals import annual_series, quarterly_series
from panelhouse.operators.panels import widen
from panelhouse.operators.releases import DuePeriods
from panelhouse.periods import (
    EMPTY_SPAN,
    DateSpan,
    previous_month_span,
    month_text,
    months_earlier,
    parse_month,
    year_span,
)
from panelhouse.plans.store import ResearchStore
from panelhouse.runtime import run_concurrently
from panelhouse.sources.feeds import ANNUAL, PROVISIONAL, QUARTERLY, REPORT_FEEDS
from panelhouse.sources.pointer import Watermarks
from panelhouse.sources.tables import column_types, validate_schema

# Derived series -> {input name: source feed}, in the derivation's argument order.
SERIES_INPUTS = {
    "quarterly_prep": {"confirmed": QUARTERLY, "provisional": PROVISIONAL},
    "annual_prep": {
        "annual": ANNUAL,
        "confirmed": QUARTERLY,
        "provisional": PROVISIONAL,
    },
}
_FACTOR_INPUTS = [field.name for field in fields(FactorInputs)]
_YEAR_END = "quarter(base_dt) = 4"


@dataclass(frozen=True)
class Derivations:
    """The transformations that build the derived tables. Any default can be overridden.

    ``quarterly(confirmed, provisional)`` must return ``sym_cd`` and ``quarter`` (yyyyMM).
    ``annual(annual, confirmed, provisional)`` must return ``sym_cd`` and ``year`` (yyyy).
    ``factors(inputs, month)`` must return ``sym_cd`` and ``base_mt``, for all months if
    ``month`` is ``None``.

    Each can use ``hooks.looks_back`` to declare how much history it needs on refresh. By default
    the two series use the release calendar's lookback and the factors use the full history.
    """

    quarterly: Callable[[DataFrame, DataFrame], DataFrame] = quarterly_series
    annual: Callable[[DataFrame, DataFrame, DataFrame], DataFrame] = annual_series
    factors: Callable[[FactorInputs, str | None], DataFrame] = screening_factors

    def __post_init__(self) -> None:
        for table, inputs in {
            **SERIES_INPUTS,
            "filter_factors": _FACTOR_INPUTS,
        }.items():
            if unknown := sorted(set(self.hook(table).months) - set(inputs)):
                raise ValueError(
                    f"{table} has the inputs {list(inputs)}, not {unknown}"
                )

    def hook(self, table: str) -> Hook:
        """Return a derived table's transformation together with its declared lookbacks."""
        transforms = {"quarterly_prep": self.quarterly, "annual_prep": self.annual}
        return Hook.of(self.factors if table == "filter_factors" else transforms[table])

    def series(self, table: str, *inputs: DataFrame) -> DataFrame:
        """Derive a series from its ``SERIES_INPUTS``; the annual one filters quarters to Q4."""
        if table == "annual_prep":
            return self.annual(inputs[0], *(df.filter(_YEAR_END) for df in inputs[1:]))
        return self.quarterly(*inputs)


def read_factor_inputs(store: ResearchStore, **spans: DateSpan) -> FactorInputs:
    """Read the snapshots, daily panels and report versions, each with an optional date span."""
    tables = {
        "snapshots": store["month_end"],
        "daily": store["daily"],
        "returns": store["returns"],
        "confirmed": store.versions(QUARTERLY),
        "provisional": store.versions(PROVISIONAL),
    }
    return FactorInputs(
        **{name: table.read(span=spans.get(name)) for name, table in tables.items()}
    )


class DerivedTables:
    """Writes a store's derived tables. Each write is atomic and commits ``marks`` as watermarks."""

    def __init__(
        self,
        store: ResearchStore,
        derivations: Derivations | None = None,
        marks: Watermarks | None = None,
    ) -> None:
        self.store = store
        self.derive = derivations or Derivations()
        self.marks = marks

    def build_all(self) -> None:
        """Rebuild all three derived tables from the current raw tables."""
        quarterly_dfs = [self.store[feed.table].read() for feed in REPORT_FEEDS]
        run_concurrently(
            self.store.spark,
            [
                partial(self.build_factors, read_factor_inputs(self.store)),
                partial(self.build_quarterly, *quarterly_dfs),
                partial(self.build_annual, self.store["annual"].read(), *quarterly_dfs),
            ],
        )

    def refresh_series(self, name: str, due: DuePeriods) -> None:
        """Refresh the quarterly or annual series, reading only the months in its lookback."""
        feeds = SERIES_INPUTS[name].values()
        inputs = (
            self.store[f.table].read(span=s)
            for f, s in zip(feeds, self._reach(name, due))
        )
        (self.refresh_annual if name == "annual_prep" else self.refresh_quarterly)(
            *inputs, due
        )

    def build_quarterly(
        self, confirmed: DataFrame, provisional: DataFrame
    ) -> DataFrame:
        """Overwrite ``quarterly_prep`` and return it."""
        df = self.derive.quarterly(confirmed, provisional)
        return self.store["quarterly_prep"].overwrite(df, self.marks)

    def refresh_quarterly(
        self, confirmed: DataFrame, provisional: DataFrame, due: DuePeriods
    ) -> None:
        """Recompute over the lookback window and replace quarters from ``due.rewrite_from`` on."""
        predicate = f"quarter >= {literal(due.rewrite_from)}"
        df = self._derived_again("quarterly_prep", due, confirmed, provisional)
        self.store["quarterly_prep"].replace(
            predicate, df.filter(predicate), self.marks
        )

    def new_quarterly_columns(
        self, confirmed: DataFrame, provisional: DataFrame
    ) -> list[str]:
        """Return the columns derived from extra measures that are missing from ``quarterly_prep``.

        Raises ``SchemaMismatchError`` if the table was built by a different derivation.
        """
        table = self.store["quarterly_prep"]
        stored = column_types(table.read().schema)
        base_cols = self.derive.quarterly(
            confirmed.drop(*QUARTERLY.extra), provisional
        ).columns
        derived = column_types(self.derive.quarterly(confirmed, provisional).schema)
        new_cols = [
            name for name in derived if name not in stored and name not in base_cols
        ]
        validate_schema(
            table.name, stored, {c: derived[c] for c in derived if c not in new_cols}
        )
        return new_cols

    def widen_quarterly(self, confirmed: DataFrame, provisional: DataFrame) -> None:
        """Backfill any ``new_quarterly_columns`` onto the existing rows of ``quarterly_prep``."""
        if new_cols := self.new_quarterly_columns(confirmed, provisional):
            table = self.store["quarterly_prep"]
            join_keys = ["sym_cd", "quarter"]
            derived_df = self.derive.quarterly(confirmed, provisional).select(
                *join_keys, *new_cols
            )
            table.overwrite(widen(table.read(), derived_df, join_keys), self.marks)

    def build_annual(
        self, annual: DataFrame, confirmed: DataFrame, provisional: DataFrame
    ) -> DataFrame:
        """Overwrite ``annual_prep`` and return it."""
        df = self.derive.series("annual_prep", annual, confirmed, provisional)
        return self.store["annual_prep"].overwrite(df, self.marks)

    def refresh_annual(
        self,
        annual: DataFrame,
        confirmed: DataFrame,
        provisional: DataFrame,
        due: DuePeriods,
    ) -> None:
        """Recompute and replace the previous year while its reports are still arriving.

        The default lookback covers three annual reports and two fourth quarters.
        """
        table = self.store["annual_prep"]
        year = due.rebuild_year
        if year is None:
            if self.marks:
                table.mark(self.marks)
            return
        df = self._derived_again("annual_prep", due, annual, confirmed, provisional)
        table.replace(f"year >= '{year}'", df.filter(f"year = '{year}'"), self.marks)

    def refresh_factors(self, month: str) -> None:
        """Refresh one month of ``filter_factors``, reading only the months in its lookback."""
        self.store_factors(
            self._factors_of(month, self.derive.hook("filter_factors")), month
        )

    def lookback_errors(self, month: str) -> DataFrame:
        """Return the month's full-history factor rows that the declared lookback cannot reproduce.

        Use this to validate a new lookback: one that is too short would make incremental updates
        silently diverge from a full load. Double columns are compared in single precision.
        """
        hook = self.derive.hook("filter_factors")
        month_filter = _is_month(month)

        def compute_factors(factor_hook: Hook) -> DataFrame:
            df = self._factors_of(month, factor_hook).filter(month_filter)
            double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
            return df.withColumns({c: df[quoted(c)].cast("float") for c in double_cols})

        return compute_factors(Hook(hook.derive)).exceptAll(compute_factors(hook))

    def build_factors(self, inputs: FactorInputs) -> None:
        """Rebuild ``filter_factors`` for all months."""
        self.store["filter_factors"].overwrite(
            self.derive.factors(inputs, None), self.marks
        )

    def store_factors(self, df: DataFrame, month: str) -> None:
        """Replace one application month of ``filter_factors`` with the matching rows of ``df``."""
        month_filter = _is_month(month)
        self.store["filter_factors"].replace(
            month_filter, df.filter(month_filter), self.marks
        )

    def _factors_of(self, month: str, hook: Hook) -> DataFrame:
        full_history = DateSpan(date.min, previous_month_span(month).last)
        spans = {
            name: hook.reach(name, parse_month(month), full_history)
            for name in hook.months
        }
        return hook(read_factor_inputs(self.store, **spans), month)

    def _derived_again(
        self, name: str, due: DuePeriods, *inputs: DataFrame
    ) -> DataFrame:
        recent_dfs = (
            df.filter(span.covers()) for df, span in zip(inputs, self._reach(name, due))
        )
        return self.derive.series(name, *recent_dfs)

    def _reach(self, name: str, due: DuePeriods) -> list[DateSpan]:
        """Return the date span to read from each input when refreshing a series."""
        if name == "quarterly_prep":
            start = months_earlier(date.fromisoformat(f"{due.rewrite_from}01"), 2)
            defaults = [DateSpan(due.lookback.first, date.max)] * 2
        elif year := due.rebuild_year:
            start = date(year, 1, 1)
            defaults = [year_span(year - offset, year) for offset in (2, 1, 1)]
        else:
            return [EMPTY_SPAN] * 3
        hook = self.derive.hook(name)
        return [
            hook.reach(key, start, span)
            for key, span in zip(SERIES_INPUTS[name], defaults)
        ]


def _is_month(month: str) -> str:
    return f"base_mt = {literal(month_text(month))}"
