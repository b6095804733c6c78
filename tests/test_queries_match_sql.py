"""Check that every query with a SQL equivalent returns the same results as that SQL."""

import pytest

from larder.queries import all_queries
from larder.sql_text import equivalent_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [query for query in all_queries().values() if equivalent_sql(query)]

pytestmark = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL, ids=lambda query: query.__name__
)


def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(spark, query, sample_dir)


def test_matches_sql_on_edge_case_tables_with_large_data_settings(
    spark, awkward_dir, as_if_large, query
):
    assert_matches_sql(spark, query, awkward_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(spark, query, empty_dir)
