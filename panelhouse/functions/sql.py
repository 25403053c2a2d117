"""Helpers for safely quoting and escaping Python values and column names in SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

Value = str | bool | int | float | date | None


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Spark applies variable substitution to ${name} even inside quotes, so escape it too.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def join_column_names(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an IN predicate, or ``false`` if there are no values."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def map_lookup(expression: str, mapping: Mapping[Value, Value]) -> str:
    """Look up the expression in a small mapping, returning null for a missing key."""
    if not mapping:
        return "NULL"
    pairs = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"try_element_at(map({pairs}), {expression})"


def matches(expression: str, pattern: str) -> str:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({expression} RLIKE {literal(anchored)})"


def finite_or_null(expression: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"IF(abs({expression}) < double('inf'), {expression}, NULL)"


def variance(expression: str) -> str:
    """Compute population variance; equal values give exactly 0, even when merged across tasks."""
    return f"IF(min({expression}) = max({expression}), 0D, var_pop({expression}))"


def exact_sum(expression: str) -> str:
    """Sum integer amounts as decimals to avoid bigint overflow."""
    return f"sum(CAST({expression} AS DECIMAL(38, 0)))"
