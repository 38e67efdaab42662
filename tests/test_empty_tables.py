"""Tests that every query succeeds on empty tables, as in a new installation."""

import pytest

from storylake.registry import get_all_queries
from tests.helpers import run_sql, get_reference_sql

QUERIES = get_all_queries()


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    reference_sql = get_reference_sql(QUERIES[name])
    expected_count = run_sql(reference_sql, empty_dir).num_rows if reference_sql else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_count
