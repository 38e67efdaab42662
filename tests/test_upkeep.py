"""Tests for table maintenance jobs: stored output and handling of late and replayed batches."""

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from storylake.plans.upkeep import cleaning, queries, sql
from storylake.plans.upkeep.domain_rollup import DomainRollup
from storylake.plans.upkeep.edit_history import EditHistory
from storylake.plans.upkeep.latest_state import LatestStories
from storylake.sources.tables import STORIES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    make_dataframe,
    story,
    collect_tuples,
)


@pytest.fixture
def stories(spark, awkward_dir):
    return STORIES.read(spark, awkward_dir)


def test_validation_preserves_all_rows(stories, tmp_path):
    lake = cleaning.validate(stories, str(tmp_path))
    assert_same_rows(
        lake.kept.read().union(lake.quarantine.read().drop("reasons")), stories
    )


def test_quarantined_row_lists_all_failed_rules_until_corrected(spark, tmp_path):
    invalid_row = story(None, title="", by=None, kids_count=2, time=None)
    lake = cleaning.validate(
        make_dataframe(spark, STORIES, [invalid_row]), str(tmp_path)
    )
    assert collect_tuples(lake.quarantine.read().select("reasons")) == [
        (list(cleaning.build_validation_rules()),)
    ]

    lake = cleaning.validate(make_dataframe(spark, STORIES, [story(1)]), str(tmp_path))
    assert collect_tuples(cleaning.build_validation_report(lake)) == [
        ("2024-01-15", 1, 0, 0, 0, 0, 0, 0)
    ]


def test_deduplication_keeps_rows_intact_and_quarantines_null_ids(stories, tmp_path):
    lake = cleaning.deduplicate(stories, str(tmp_path))
    assert lake.kept.read().drop("copies").exceptAll(stories).isEmpty()
    assert_same_rows(
        lake.quarantine.read().drop("reasons"), stories.filter("id IS NULL")
    )


def test_latest_state_upsert_is_order_independent_and_idempotent(
    spark, stories, awkward_dir, tmp_path
):
    hash_bucket = pmod(xxhash64("run_ts", "title"), lit(3))
    for batch in (2, 0, 1, 2):
        LatestStories(spark, str(tmp_path)).merge(stories.filter(hash_bucket == batch))
    latest = LatestStories(spark, str(tmp_path))
    assert_matches_sql(latest.read(), sql.STORY_LATEST_UPSERT, awkward_dir)
    assert spark.read.parquet(latest.table.log.folders()[3]).isEmpty()


def test_incremental_merge_closes_and_opens_versions(spark, tmp_path):
    history = EditHistory(spark, str(tmp_path))
    for day, title in [(1, "a"), (2, "a"), (4, "b"), (4, "b"), (2, "a"), (5, "a")]:
        history.merge(
            make_dataframe(
                spark, STORIES, [story(1, f"2024-01-0{day}", title=title, url=None)]
            )
        )
    assert sorted(collect_tuples(history.read())) == [
        (1, 1, "a", None, "2024-01-01", "2024-01-04"),
        (1, 2, "b", None, "2024-01-04", "2024-01-05"),
        (1, 3, "a", None, "2024-01-05", None),
    ]


def test_late_run_can_retract_version(spark, tmp_path):
    rows = [
        story(n, f"2024-01-0{day}", title=t)
        for n in (1, 2)
        for day, t in enumerate("aba", 1)
    ]
    late_rows = [story(1, "2024-01-02", title="a", run_ts="2024-01-05T00:00:00+00:00")]
    history = EditHistory(spark, str(tmp_path))
    history.merge(make_dataframe(spark, STORIES, rows))
    history.merge(make_dataframe(spark, STORIES, late_rows))
    assert sorted(
        collect_tuples(history.read().select("id", "version", "valid_to"))
    ) == [
        (1, 1, None),
        (2, 1, "2024-01-02"),
        (2, 2, "2024-01-03"),
        (2, 3, None),
    ]


def test_overlapping_merges_produce_same_history(spark, stories, awkward_dir, tmp_path):
    history = EditHistory(spark, str(tmp_path))
    for start, end in [
        ("2023", "2024-01-20"),
        ("2024-01-15", "2024-02-05"),
        ("2024-02", "2025"),
    ]:
        history.merge(stories.filter(col("run_date").between(start, end)))
    assert_matches_sql(history.read(), sql.STORY_EDIT_HISTORY, awkward_dir)


def test_history_is_independent_of_merge_order(spark, stories, awkward_dir, tmp_path):
    history = EditHistory(spark, str(tmp_path))
    for batch in (2, 0):
        history.merge(stories.filter(pmod(xxhash64("run_ts"), lit(3)) == batch))
    full_history_df = queries.story_edit_history(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(full_history_df, sql.STORY_EDIT_HISTORY, awkward_dir)


def test_late_run_overwrites_only_its_date_partition(spark, tmp_path):
    initial_df = make_dataframe(
        spark, STORIES, [story(1, "2024-01-01"), story(1, "2024-01-02")]
    )
    late_df = make_dataframe(
        spark, STORIES, [story(1, "2024-01-01", score=5), story(2, "2024-01-01")]
    )
    rollup = DomainRollup(spark, str(tmp_path))
    rollup.refresh(initial_df, initial_df)
    mtimes_before = get_file_mtimes(rollup.table.folder("2024-01-02"))

    assert rollup.refresh(initial_df.union(late_df), late_df) == ["2024-01-01"]
    assert sorted(collect_tuples(rollup.read())) == [
        ("2024-01-01", "a.test", 3, 2, 7, 5, 0),
        ("2024-01-02", "a.test", 1, 1, 1, 1, 0),
    ]
    assert get_file_mtimes(rollup.table.folder("2024-01-02")) == mtimes_before
