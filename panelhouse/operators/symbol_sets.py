"""Symbol sets of known size, pushed down to the Parquet scan when they are small."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from panelhouse.functions.sql import is_in
from panelhouse.operators.panels import filter_by_symbols
from panelhouse.operators.skew import (
    MAX_BROADCAST_ROWS_CONF,
    MAX_PUSHED_SYMBOLS_CONF,
    get_row_limit,
    broadcast_if_small,
)
from panelhouse.runtime import materialize_with_metrics, run_concurrently


@dataclass(frozen=True)
class SymbolSet:
    """A set of ``count`` distinct symbols, held as ``codes`` if small and as ``rows`` otherwise.

    Codes are pushed down as an IN filter, which lets Parquet skip row groups using statistics,
    dictionaries and Bloom filters. Rows are joined, using a broadcast join if small enough.
    """

    count: int
    codes: Sequence[str] | None = None
    rows: DataFrame | None = None

    @classmethod
    def of(cls, symbols: Symbols) -> SymbolSet:
        """Build a set from a DataFrame's ``sym_cd``, a single code or a short list of codes."""
        if isinstance(symbols, SymbolSet):
            return symbols
        if isinstance(symbols, DataFrame):
            distinct_symbols = symbols.selectExpr("sym_cd").distinct()
            df, (count,) = materialize_with_metrics(distinct_symbols, "count(sym_cd)")
            return cls.counted(df, count)
        codes = sorted({symbols} if isinstance(symbols, str) else set(symbols) - {None})
        return cls(len(codes), codes)

    @classmethod
    def counted(cls, symbols: DataFrame, count: int) -> SymbolSet:
        """Build a set from a materialized, deduplicated DataFrame of ``count`` symbols."""
        symbols = symbols.selectExpr("sym_cd").dropna()
        if count > get_row_limit(symbols, MAX_PUSHED_SYMBOLS_CONF):
            return cls(count, rows=broadcast_if_small(symbols, count))
        return cls(
            count, sorted(code for (code,) in symbols.collect()) if count else []
        )

    @classmethod
    def split(cls, symbols: DataFrame, known: DataFrame) -> tuple[SymbolSet, SymbolSet]:
        """Split ``symbols`` into known and new sets. Both inputs must be unique on ``sym_cd``."""
        joined = symbols.join(
            known.selectExpr("sym_cd", "true AS is_known"), "sym_cd", "left"
        )
        df, (n_total, n_known) = materialize_with_metrics(
            joined, "count(sym_cd)", "count(is_known)"
        )
        known_symbols, new_symbols = run_concurrently(
            df.sparkSession,
            [
                lambda: cls.counted(df.filter("is_known"), n_known),
                lambda: cls.counted(df.filter("is_known IS NULL"), n_total - n_known),
            ],
        )
        return known_symbols, new_symbols

    def __len__(self) -> int:
        return self.count

    def among(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows whose ``sym_cd`` is in the set."""
        if self.codes is None:
            return filter_by_symbols(df, self.rows)
        return df.filter(is_in("sym_cd", self.codes))

    def reduced(
        self, deliveries: DataFrame, reduce: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``reduce``, which must process each symbol independently, to the set's deliveries.

        Deliveries are filtered first when that requires no shuffle. A set too large to broadcast
        is joined after the reduction, so a symbol with many redeliveries cannot skew the join.
        """
        if self.codes is not None or self.count <= get_row_limit(
            deliveries, MAX_BROADCAST_ROWS_CONF
        ):
            return reduce(self.among(deliveries))
        return self.among(reduce(deliveries))

    def flagged(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's ``sym_cd`` is in the set."""
        if self.codes is None:
            members = self.rows.selectExpr("sym_cd", f"true AS {flag_col}")
            return df.join(members, "sym_cd", "left").fillna({flag_col: False})
        return df.selectExpr("*", f"{is_in('sym_cd', self.codes)} AS {flag_col}")


Symbols = SymbolSet | DataFrame | Iterable[str]
"""A ``SymbolSet``, a DataFrame with a ``sym_cd`` column, or a short list of codes."""
