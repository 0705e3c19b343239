"""Check that every query with a SQL equivalent matches its DuckDB reference result."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.helpers import assert_same_table, run_sql
from tracksieve.queries.index import all_queries


def iter_queries_with_sql():
    for name, query in all_queries().items():
        module_name = f"{query.__module__}_sql"
        if find_spec(module_name) and (
            sql := getattr(import_module(module_name), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


QUERIES = list(iter_queries_with_sql())


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_sample_tables(spark, sample, query, sql):
    expected = run_sql(sample, sql)
    assert expected.num_rows > 0
    assert_same_table(query(spark, sample), expected)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_edge_case_tables_across_many_partitions(spark, odd, query, sql):
    expected = run_sql(odd, sql)
    assert expected.num_rows > 0
    assert_same_table(query(spark, odd), expected)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_single_row_tables(spark, single, query, sql):
    assert_same_table(query(spark, single), run_sql(single, sql))


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_empty_tables(spark, empty, query, sql):
    assert_same_table(query(spark, empty), run_sql(empty, sql))
