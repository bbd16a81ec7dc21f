"""Check that each query with a reference SQL definition returns the same columns and rows as that SQL."""

from __future__ import annotations

from importlib import import_module

import pytest

from gradelens.queries import TOPICS, get_query_catalog
from tests.support.frames import assert_same_rows


def iter_queries_with_sql():
    for topic in TOPICS:
        sql_definitions = vars(import_module(f"gradelens.queries.{topic}_sql"))
        for name, query in get_query_catalog([topic]).items():
            if name.upper() in sql_definitions:
                yield pytest.param(query, sql_definitions[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(tables, query, sql):
    actual = tables.run(query)
    expected = tables.sql(sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
