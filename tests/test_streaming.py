"""Tests for streaming jobs with out-of-order data, restarts and mid-batch crashes."""

import os
import random
from itertools import count

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from storylake.sources import storage
from storylake.sources.tables import ALL_TABLES, LAKE_OBJECTS, STORIES, THREAD_COMMENTS
from storylake.streaming import queries, sql
from storylake.streaming.fetches import StoryIngest
from storylake.streaming.stories import DailyStats
from tests.awkward_tables import data_path
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    make_dataframe,
    run_sql,
    get_reference_sql,
    story,
    collect_tuples,
)

# Maps each job to the number of commits it makes per micro-batch.
JOBS = {
    queries.stream_story_ingest: 3,
    queries.stream_list_response_join: 3,
    queries.stream_fetch_error_windows: 2,
    queries.stream_daily_stats: 1,
    queries.stream_domain_week_windows: 1,
    queries.stream_story_tracker: 1,
    queries.stream_object_changes: 2,
    queries.stream_comment_sessions: 2,
}


class Inbox:
    """Test harness that manages a streaming job's source directories and output root."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.root = str(folder / "job")
        self.numbers = count()

    def deliver(self, table, rows):
        table_dir = self.folder / f"{table.name}.parquet"
        table_dir.mkdir(exist_ok=True)
        parquet.write_table(
            make_arrow_table(table, rows), table_dir / f"{next(self.numbers)}.parquet"
        )

    def deliver_third(self, source_dir, split_index):
        for table in ALL_TABLES:
            rows = parquet.read_table(f"{source_dir}/{table.name}.parquet").to_pylist()
            random.Random(4).shuffle(rows)
            self.deliver(table, rows[split_index::3])

    def run(self, job):
        return job(self.spark, str(self.folder), self.root)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)


def run_and_crash(inbox, job, after_commits):
    original_make_marker = storage.make_marker
    commit_counter = count(1)

    def commit_and_crash(*args):
        original_make_marker(*args)
        if next(commit_counter) == after_commits:
            raise InterruptedError("staged crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "make_marker", commit_and_crash)
        with pytest.raises(StreamingQueryException, match="staged crash"):
            inbox.run(job)


@pytest.mark.parametrize("job", JOBS)
def test_result_matches_sql_after_out_of_order_data_and_crashes(
    inbox, awkward_dir, job
):
    inbox.deliver_third(awkward_dir, 0)
    run_and_crash(inbox, job, after_commits=JOBS[job])
    inbox.deliver_third(awkward_dir, 1)
    run_and_crash(inbox, job, after_commits=1)
    inbox.deliver_third(awkward_dir, 2)
    inbox.run(job)
    assert_matches_sql(inbox.run(job), get_reference_sql(job), awkward_dir)


def test_ingest_quarantines_failed_and_malformed_responses(
    spark, awkward_dir, tmp_path
):
    queries.stream_story_ingest(spark, awkward_dir, str(tmp_path))
    rejected_df = StoryIngest(spark, str(tmp_path)).rejects.read()[
        "response_id", "status", "body"
    ]
    assert_matches_sql(rejected_df, sql.REJECTED_RESPONSES, awkward_dir)
    assert list(tmp_path.glob("stories/year=2024/month=02/day=11/*.json"))


def test_every_hit_has_one_alert_from_a_qualifying_row(spark, data_dir):
    qualifying_rows = set(collect_tuples(run_sql(sql.HIT_ROWS, data_dir)))
    alerts = collect_tuples(queries.stream_hit_alerts(spark, data_dir))
    assert set(alerts) <= qualifying_rows
    assert sorted(alert[0] for alert in alerts) == sorted(
        {row[0] for row in qualifying_rows}
    )


def test_alerts_are_not_duplicated_or_updated_after_restart(inbox):
    inbox.deliver(
        STORIES, [story(1, score=201), story(2, score=200), story(None, score=900)]
    )
    inbox.run(queries.stream_hit_alerts)
    inbox.deliver(STORIES, [story(1, "2024-01-01", score=900), story(2, score=300)])
    run_and_crash(inbox, queries.stream_hit_alerts, after_commits=1)
    alerts_df = inbox.run(queries.stream_hit_alerts)
    assert sorted(collect_tuples(alerts_df.select("id", "score"))) == [
        (1, 201),
        (2, 300),
    ]


def test_late_comment_merges_two_sessions(inbox):
    def ingest_and_get_sessions(*timestamps):
        inbox.deliver(
            THREAD_COMMENTS, [{"id": ts, "by": "ann", "time": ts} for ts in timestamps]
        )
        return sorted(
            collect_tuples(inbox.run(queries.stream_comment_sessions).drop("author"))
        )

    assert ingest_and_get_sessions(0, 3600, 5401) == [
        (0, 0, 1),
        (3600, 3600, 1),
        (5401, 5401, 1),
    ]
    assert ingest_and_get_sessions(1800, 0) == [(0, 3600, 3), (5401, 5401, 1)]
    assert ingest_and_get_sessions(1800) == [(0, 3600, 3), (5401, 5401, 1)]
    assert ingest_and_get_sessions(7) == [(0, 3600, 4), (5401, 5401, 1)]


def test_stale_version_does_not_restore_deleted_object(inbox):
    def ingest_and_get_rows(version_id, body):
        path = data_path("one.test", "2023-11-01")
        inbox.deliver(
            LAKE_OBJECTS, [{"version_id": version_id, "path": path, "body": body}]
        )
        return sorted(
            collect_tuples(
                inbox.run(queries.stream_object_changes)["line_number", "id"]
            )
        )

    assert ingest_and_get_rows(1, '{"id": 1}\n\n{"id": 2}') == [(1, 1), (3, 2)]
    assert ingest_and_get_rows(3, None) == []
    assert ingest_and_get_rows(2, '{"id": 3}') == []
    assert ingest_and_get_rows(4, '\n{"id": 4}') == [(2, 4)]


def test_file_with_old_mtime_is_not_skipped(inbox):
    inbox.deliver(STORIES, [story(1)])
    inbox.run(queries.stream_daily_stats)
    inbox.deliver(STORIES, [story(2)])
    os.utime(inbox.folder / "stories.parquet/1.parquet", (10**9, 10**9))
    assert inbox.run(queries.stream_daily_stats).first().story_count == 2


def test_running_job_processes_new_files(spark, inbox):
    inbox.deliver(STORIES, [story(1)])
    job = DailyStats(spark, inbox.root)
    query = job.start(
        STORIES.stream(spark, str(inbox.folder)), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.result().first().story_count == 1
        # Write with Spark so each file appears atomically, as a running stream requires.
        new_stories_df = make_dataframe(spark, STORIES, [story(2)])
        new_stories_df.write.mode("append").parquet(
            str(inbox.folder / "stories.parquet")
        )
        query.processAllAvailable()
        assert job.result().first().story_count == 2
    finally:
        query.stop()
