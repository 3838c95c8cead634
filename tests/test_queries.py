"""Compare the built-in queries against independent SQL reference implementations."""

from __future__ import annotations

from importlib import import_module

import pytest

from basketline.cli import QUERIES
from basketline.plans import modelling
from tests.support import assert_matches_sql

QUERIES_WITHOUT_SQL = {"approx_distinct_keys", "approx_yoy_quantiles"}
SQL_STATEMENTS = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper())
    for name, query in QUERIES.items()
    if query.__module__ != modelling.__name__ and name not in QUERIES_WITHOUT_SQL
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, sample_dir), SQL_STATEMENTS[name], sample_dir
        )
        > 0
    )


@pytest.mark.usefixtures("as_on_a_cluster", "foreign_session")
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql_on_edge_cases_with_large_data_plans(spark, odd_dir, name):
    assert (
        assert_matches_sql(QUERIES[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)
        > 0
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    rows = QUERIES[name](spark, empty_dir).collect()
    if name == "run_counts":
        assert [row.row_count for row in rows] == [0] * 20
    else:
        assert rows == []
