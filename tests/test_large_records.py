"""Tests that valid records of any size or structure are preserved. All records are synthetic."""

import json

import pytest
from pyspark.sql.functions import length

from storylake.plans.archive import compaction
from storylake.plans.archive import queries as archive
from storylake.plans.ingest import queries as ingest
from storylake.sources.tables import ITEM_RESPONSES, LAKE_OBJECTS, RANK_LISTS
from storylake.streaming import queries as streams
from tests.awkward_tables import data_path
from tests.helpers import parse_utc_timestamp, collect_tuples, write_table

DAY = "2023-11-01"
LONG_TEXT = 21_000_000
# Edge cases that JSON parsers commonly reject.
EXTRAS = [
    f'"text": "{"x" * LONG_TEXT}"',
    '"extra": {"twice": 1, "twice": 2}',
    f'"extra": {"[" * 1500}{"]" * 1500}',
    f'"extra": {"7" * 1500}',
    f'"extra": {{"{"k" * 60_000}": 1}}',
]
RECORDS = [
    f'{{"id": {n}, {extra}, "type": "story", "score": 1}}'
    for n, extra in enumerate(EXTRAS)
]
IDS = list(range(len(RECORDS)))


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("large_records")
    run_fields = {"list_id": 1, "feed_id": 1, "run_date": DAY, "status": 200}
    write_table(tables_dir, RANK_LISTS, [run_fields | {"ids": IDS}])
    responses = [
        run_fields | {"response_id": n, "item_id": n, "body": RECORDS[n]} for n in IDS
    ]
    write_table(tables_dir, ITEM_RESPONSES, responses)
    object_version = {
        "version_id": 1,
        "path": data_path("one.test", DAY),
        "written_at": parse_utc_timestamp(DAY),
    }
    write_table(
        tables_dir, LAKE_OBJECTS, [object_version | {"body": "\n".join(RECORDS)}]
    )
    return str(tables_dir)


def assert_all_stories_preserved(df):
    actual = sorted(collect_tuples(df.select("id", length("text"))))
    assert [story_id for story_id, _ in actual] == IDS and actual[0][1] == LONG_TEXT


def test_daily_load_preserves_large_records(spark, tables):
    assert_all_stories_preserved(ingest.daily_story_load(spark, tables, DAY))


@pytest.mark.parametrize("query", [archive.ndjson_scan, streams.stream_story_ingest])
def test_scan_and_ingest_preserve_large_records(spark, tables, query):
    assert_all_stories_preserved(query(spark, tables))


def test_object_change_stream_preserves_large_records(spark, tables):
    assert (
        sorted(row.id for row in streams.stream_object_changes(spark, tables).collect())
        == IDS
    )


@pytest.mark.parametrize(
    "query", [archive.lake_restore_as_of, archive.catalog_bootstrap]
)
def test_restore_and_bootstrap_preserve_large_records(spark, tables, query):
    assert collect_tuples(query(spark, tables).select("record_count")) == [
        (len(RECORDS),)
    ]


def test_compaction_preserves_large_records_verbatim(spark, tables, tmp_path):
    archive.archive_compaction(spark, tables, str(tmp_path))
    compacted_df = compaction.read_compacted(spark, str(tmp_path))
    assert_all_stories_preserved(compacted_df)
    extras = collect_tuples(compacted_df.filter("id > 0").orderBy("id").select("extra"))
    assert [f'"extra": {value}' for (value,) in extras] == EXTRAS[1:]


def test_crawl_handles_very_wide_records(spark, tmp_path):
    body = json.dumps({f"key{n}": n for n in range(10_001)})
    object_version = {"version_id": 1, "path": data_path("one.test", DAY), "body": body}
    write_table(tmp_path, LAKE_OBJECTS, [object_version])
    assert archive.crawl_merge_new_columns(spark, str(tmp_path)).count() == 10_001
