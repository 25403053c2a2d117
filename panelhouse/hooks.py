"""Decorators that declare a derivation's input requirements, so jobs read only what it needs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

from panelhouse.periods import DateSpan, months_earlier


@dataclass(frozen=True)
class Hook:
    """Callable wrapper that attaches input requirements to a table derivation function."""

    derive: Callable[..., DataFrame]
    months: Mapping[str, int] = field(default_factory=dict, hash=False)
    is_per_symbol: bool = False

    @classmethod
    def of(cls, derive: Callable[..., DataFrame]) -> Hook:
        """Wrap a plain function in a hook with default settings; return a hook unchanged."""
        return derive if isinstance(derive, Hook) else cls(derive)

    def __call__(self, *args, **kwargs) -> DataFrame:
        return self.derive(*args, **kwargs)

    def reach(self, input_name: str, start: date, default_span: DateSpan) -> DateSpan:
        """Return the input date range needed to derive rows from ``start`` onwards.

        Inputs with no declared lookback use ``default_span``.
        """
        if input_name not in self.months:
            return default_span
        return DateSpan(
            months_earlier(start, self.months[input_name]), default_span.last
        )


def looks_back(**months: int) -> Callable[[Callable[..., DataFrame]], Hook]:
    """Declare each input's lookback, in months before the start of a derived row's period.

    With ``@looks_back(returns=12, daily=0)`` on a factor derivation, a monthly refresh reads the
    previous twelve months of returns and no earlier prices. With ``@looks_back(confirmed=33)`` on a
    quarterly derivation, each quarter reads the previous eleven. Other inputs use their default range.
    """
    if not all(isinstance(count, int) and count >= 0 for count in months.values()):
        raise ValueError("a look-back is a whole number of months, 0 or more")
    return lambda derive: replace(Hook.of(derive), months=months)


def per_symbol(derive: Callable[..., DataFrame]) -> Hook:
    """Declare that a symbol's derived rows depend only on that symbol's inputs.

    A restatement then recomputes only the affected symbols. Do not use this for cross-sectional
    calculations such as ranks or averages across symbols.
    """
    return replace(Hook.of(derive), is_per_symbol=True)
