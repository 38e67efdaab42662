"""Tests for item cleaning and loading. All items are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from storylake.plans.ingest import items, queries, rankings
from storylake.plans.ingest.load import Lake, StoryLoader
from storylake.sources import catalog
from storylake.sources.tables import ITEM_RESPONSES, RANK_LISTS, STORIES
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    make_dataframe,
    story,
    collect_tuples,
)

DATES = ["2024-03-01", "2024-03-02", "2024-03-03"]
RUN_TS = "2024-03-01T06:00:00+00:00"


def response(response_id, item, list_id=0, item_id=0, status=200):
    return {
        "response_id": response_id,
        "list_id": list_id,
        "item_id": item_id,
        "run_date": DATES[list_id],
        "status": status,
        "body": json.dumps(item),
    }


def clean_raw_items(spark, *raw_items):
    responses = [
        response(response_id, item) for response_id, item in enumerate(raw_items)
    ]
    cleaned_df = items.clean_stories(
        make_dataframe(spark, ITEM_RESPONSES, responses), RUN_TS
    )
    return cleaned_df.orderBy("response_id").collect()


@pytest.fixture
def load(spark, tmp_path):
    """Return a loader for ids 1-3 on three dates; id 3 has no response and the last date fails."""
    rank_lists = [
        {"list_id": n, "feed_id": 1, "run_date": day, "ids": [1, 2, 3]}
        for n, day in enumerate(DATES)
    ]
    responses = [
        response(
            10 * n + item_id,
            {"id": item_id, "type": "story", "score": item_id},
            n,
            item_id,
            status,
        )
        for n, status in enumerate([200, 200, 503])
        for item_id in (1, 2)
    ]
    lake = Lake(spark, str(tmp_path), catalog.allocate_scratch_table_name(spark))
    return StoryLoader(
        make_dataframe(spark, RANK_LISTS, rank_lists),
        make_dataframe(spark, ITEM_RESPONSES, responses),
        lake,
    )


def read_registered_rows(loader):
    df = catalog.read_table(loader.lake.spark, loader.lake.table)
    return sorted(collect_tuples(df.select("day", "id")))


def manifests(loader):
    return sorted(collect_tuples(loader.lake.manifests.read().drop("s3_path")))


def test_non_story_items_are_filtered_out(spark):
    non_stories = [
        {"id": 2, "type": "comment"},
        None,
        {},
        {"id": 3, "type": "Story"},
        {"id": 4},
    ]
    assert [
        row.id
        for row in clean_raw_items(spark, {"id": 1, "type": "story"}, *non_stories)
    ] == [1]


def test_cleaning_trims_text_and_adds_derived_columns_and_run_metadata(spark):
    link, question = clean_raw_items(
        spark,
        {
            "type": "story",
            "title": "  Show: a toy ",
            "url": "https://www.b.test/x",
            "kids": [3, 1],
        },
        {"type": "story", "title": "Ask: why?", "url": "", "text": "\n Two  words. "},
    )
    assert (link.title, link.domain) == ("Show: a toy", "b.test")
    assert (link.kids, link.kids_count) == ([3, 1], 2)
    assert (question.text, question.url, question.domain) == ("Two  words.", "", "")
    assert {(row.run_date, row.run_ts) for row in (link, question)} == {
        (DATES[0], RUN_TS)
    }


def test_missing_fields_get_defaults_and_explicit_nulls_are_preserved(spark):
    columns = ["url", "by", "score", "descendants", "title", "text", "kids", "id"]
    defaults_row, nulls_row = clean_raw_items(
        spark, {"type": "story"}, {"type": "story", **dict.fromkeys(columns)}
    )
    assert [defaults_row[name] for name in columns] == ["", "", 0, 0, "", "", [], None]
    assert [nulls_row[name] for name in columns] == [
        None,
        None,
        None,
        None,
        "",
        "",
        [],
        None,
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    item = {
        "score": "many",
        "kids": {"a": [1]},
        "time": 1.5,
        "type": "story",
        "id": 4,
        "by": "ann",
    }
    (row,) = clean_raw_items(spark, item)
    assert (row.score, row.kids, row.time, row.id, row.by) == (None, [], None, 4, "ann")


def test_top_n_matches_filtering_by_rank(spark, awkward_dir):
    rank_lists_df = RANK_LISTS.read(spark, awkward_dir)
    assert_same_rows(
        rankings.explode_ranked_ids(rank_lists_df, 3),
        rankings.explode_ranked_ids(rank_lists_df).filter("rank <= 3"),
    )


def test_load_is_idempotent_across_multi_date_and_single_date_runs(spark, load):
    for dates in (DATES, DATES[1:2], DATES[2:]):
        load.run(dates)
        assert read_registered_rows(load) == [
            ("01", 1),
            ("01", 2),
            ("02", 1),
            ("02", 2),
        ]
        assert manifests(load) == [
            (DATES[0], 2, 2, 1),
            (DATES[1], 2, 2, 1),
            (DATES[2], 0, 0, 1),
        ]
    assert catalog.list_partition_dates(spark, load.lake.table) == DATES

    stored_manifests = [
        json.loads(path.read_text())
        for path in get_file_mtimes(load.lake.manifests.root)
    ]
    assert sorted(m["s3_path"] for m in stored_manifests) == [
        load.lake.stories.folder(d) for d in DATES
    ]
    assert not Path(load.lake.manifests.root).is_relative_to(load.lake.stories.root)


def test_failed_fetches_are_reported(load, caplog):
    load.run(DATES[1:])
    failures_df = load.lake.failures.read().select(
        "day", "item_id", "status", "outcome"
    )
    assert sorted(collect_tuples(failures_df)) == [
        ("02", 3, None, "unanswered"),
        ("03", 1, 503, "failed"),
        ("03", 2, 503, "failed"),
        ("03", 3, None, "unanswered"),
    ]
    assert "Fetches failed on 2024-03-02, 2024-03-03" in caplog.text


def test_empty_rerun_clears_only_its_own_partition(spark, load):
    load.lake.publish(make_dataframe(spark, STORIES, [story(9, day) for day in DATES]))
    mtimes_before = get_file_mtimes(load.lake.stories.folder(DATES[1]))
    load.run(DATES[2:])
    assert read_registered_rows(load) == [("01", 9), ("02", 9)]
    assert (
        mtimes_before
        and get_file_mtimes(load.lake.stories.folder(DATES[1])) == mtimes_before
    )


def test_resume_loads_only_dates_without_a_manifest(load):
    load.run(DATES[:1])
    load.write_days(DATES[1:2])
    mtimes_before = get_file_mtimes(load.lake.stories.folder(DATES[0]))
    assert load.resume(attempt=2) == DATES[1:]
    assert load.resume(attempt=3) == []
    assert read_registered_rows(load) == [("01", 1), ("01", 2), ("02", 1), ("02", 2)]
    assert [row[-1] for row in manifests(load)] == [1, 2, 2]
    assert (
        mtimes_before
        and get_file_mtimes(load.lake.stories.folder(DATES[0])) == mtimes_before
    )


def test_malformed_date_is_rejected_before_writing(load, tmp_path):
    with pytest.raises(ValueError):
        load.run([DATES[0], "2024-3-2"])
    with pytest.raises(ValueError):
        load.landed_dates(first="2024-3-2")
    assert get_file_mtimes(tmp_path) == {}


def test_backfill_loads_requested_date_range(spark, awkward_dir):
    loaded_df = queries.story_backfill(spark, awkward_dir, "2024-02-12", "2024-02-13")
    assert sorted(collect_tuples(loaded_df.select("run_date"))) == [
        ("2024-02-12",),
        ("2024-02-13",),
    ]


def test_run_uses_a_single_utc_timestamp(spark, awkward_dir):
    ((run_ts,),) = collect_tuples(
        queries.daily_story_load(spark, awkward_dir).select("run_ts").distinct()
    )
    assert datetime.fromisoformat(run_ts).utcoffset() == timedelta(0)


def test_resume_recovers_rerun_interrupted_before_manifest_write(load):
    load.run(DATES)
    StoryLoader(load.lists, load.responses, load.lake, top_n=1).write_days(DATES[:1])
    assert load.resume(attempt=2) == DATES[:1]
    assert read_registered_rows(load) == [("01", 1), ("01", 2), ("02", 1), ("02", 2)]
    assert all(row.consistent for row in load.lake.verify().collect())
