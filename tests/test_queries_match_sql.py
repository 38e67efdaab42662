"""Check that every query with DuckDB reference SQL returns exactly the reference rows."""

import pytest

from storylake.plans.reports.sql import STANDARD_REPORTS
from storylake.registry import get_all_queries
from tests.helpers import assert_matches_sql, get_reference_sql

# Timestamps and output paths vary between runs, so they are excluded from the comparison.
RUN_SPECIFIC_COLUMNS = {
    "daily_story_load": ["run_ts"],
    "transform_stories": ["run_ts"],
    "story_backfill": ["s3_path"],
    "daily_report_batch": ["location"],
}

QUERIES = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir).drop(*RUN_SPECIFIC_COLUMNS.get(name, []))
    ordered = name in STANDARD_REPORTS
    assert_matches_sql(result, get_reference_sql(QUERIES[name]), data_dir, ordered)
