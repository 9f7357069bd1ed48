"""Check each named query that has a reference SQL statement against DuckDB's result for that statement."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from puddlecast.plans.catalogue import discover_queries
from tests.helpers import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


def test_every_query_is_documented():
    docs_text = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"**{name}**" not in docs_text
    ] == []
