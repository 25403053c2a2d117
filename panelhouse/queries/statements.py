"""Independent reference implementations of the queries in DuckDB SQL over the landing tables.

The tests compare each query with its reference SQL. Each file in ``sql`` holds one SELECT; a first
line ``-- uses: a, b`` declares dependencies, in ``sql`` or ``sql/steps``, that it reads as tables.
``{{name as of 2024-01-10}}`` expands to a query evaluated with the holidays known as of that date,
and ``{{name with a for b}}`` expands to a query with dependency ``b`` replaced by file ``a``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_PATTERN = re.compile(r"-- uses: (.+)")
_AS_OF_PATTERN = re.compile(r"\{\{(\w+) as of ([-0-9]+)\}\}")
_SUBSTITUTION_PATTERN = re.compile(r"\{\{(\w+) with (\w+) for (\w+)\}\}")


def render_query(name: str) -> str:
    """Return a query's complete SQL, with dependencies and placeholders expanded."""

    def expand_as_of(match: re.Match) -> str:
        holidays_sql = _read_sql("holiday_table").replace("'infinity'", f"'{match[2]}'")
        return f"({prepend_ctes(_read_sql(match[1]), holiday_table=holidays_sql)})"

    def expand_substitution(match: re.Match) -> str:
        return (
            f"({prepend_ctes(_read_sql(match[1]), **{match[3]: _read_sql(match[2])})})"
        )

    sql = _AS_OF_PATTERN.sub(expand_as_of, prepend_ctes(_read_sql(name)))
    return _SUBSTITUTION_PATTERN.sub(expand_substitution, sql)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def prepend_ctes(select_sql: str, **overrides: str) -> str:
    """Prepend a SELECT's transitive dependencies as CTEs, applying any SQL overrides by name."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(sql)).replace(",", " ").split():
            if name not in ctes:
                cte_sql = overrides.get(name) or _read_sql(name)
                collect_dependencies(cte_sql)
                ctes[name] = cte_sql

    collect_dependencies(select_sql)
    if not ctes:
        return select_sql
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql}\n)" for name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{select_sql}\n)"


def _read_sql(name: str) -> str:
    path = _SQL_DIR / f"{name}.sql"
    return (path if path.exists() else _SQL_DIR / "steps" / path.name).read_text(
        encoding="utf-8"
    )
