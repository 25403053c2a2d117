"""Compare every query that has reference SQL against DuckDB, using landing data with edge cases."""

from __future__ import annotations

import pytest

from panelhouse.queries.statements import list_sql_queries, render_query
from tests.comparing import assert_same_rows, find_query, run_sql


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, rough_landing, name):
    expected = run_sql(render_query(name), rough_landing)
    assert expected.num_rows > 0
    assert_same_rows(find_query(name)(spark, rough_landing), expected)
