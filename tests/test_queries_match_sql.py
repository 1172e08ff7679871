"""Test each query that has a SQL equivalent against that SQL on edge-case, empty and generated data."""

from __future__ import annotations

from importlib import import_module

import pytest

from tests.support.sql import assert_matches_sql

QUERY_MODULES = (
    "uploads",
    "layers",
    "profiles",
    "features",
    "evaluation",
    "serving",
    "streams",
)


def discover_query_sql_pairs():
    """Yield each query function paired with the same-named constant from its sibling `_sql` module."""
    for module_name in QUERY_MODULES:
        query_module = import_module(f"reviewmill.queries.{module_name}")
        for name, sql in vars(
            import_module(f"reviewmill.queries.{module_name}_sql")
        ).items():
            query = getattr(query_module, name.lower(), None)
            if isinstance(sql, str) and callable(query):
                yield pytest.param(query, sql, id=name.lower())


@pytest.mark.parametrize(
    "folder_fixture", ["odd_folder", "empty_folder", "medium_folder"]
)
@pytest.mark.parametrize(("query", "sql"), list(discover_query_sql_pairs()))
def test_query_matches_reference_sql(spark, request, query, sql, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    assert_matches_sql(query(spark, folder), sql, folder)
