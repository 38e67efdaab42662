"""Entry points that run the streaming jobs over a directory of input tables.

Each job processes the available files, stops, and returns its stored result. When rerun with the
same ``root``, it resumes from its checkpoint and reads only new files. Set ``every`` to a trigger
interval, such as ``"1 hour"``, to keep it running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from storylake.schemas import DATE_PARTITION_SCHEMA
from storylake.sources import tables
from storylake.sources.day_table import STORY_PREFIX
from storylake.sources.scratch import generate_scratch_path
from storylake.streaming.fetches import FetchErrorWindows, ListResponseJoin, StoryIngest
from storylake.streaming.objects import ObjectMirror
from storylake.streaming.sessions import CommentSessions
from storylake.streaming.stories import (
    DailyStats,
    DomainWeekWindows,
    HitAlerts,
    StoryTracker,
)


def stream_story_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest fetched items into the lake exactly once, despite redelivery and restarts."""
    job = StoryIngest(spark, root or generate_scratch_path(spark, "story_ingest"))
    stories_df = job.run(tables.ITEM_RESPONSES.stream(spark, data_dir), every=every)
    return stories_df.drop("type", "run_ts", *DATE_PARTITION_SCHEMA.names)


def stream_list_response_join(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join ranked lists to their responses to report which top IDs were fetched and their latency."""
    job = ListResponseJoin(
        spark, root or generate_scratch_path(spark, "list_responses")
    )
    rank_lists_df = tables.RANK_LISTS.stream(spark, data_dir)
    return job.run(
        rank_lists_df, tables.ITEM_RESPONSES.stream(spark, data_dir), every=every
    )


def stream_fetch_error_windows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the source's failure rate in five-minute windows."""
    job = FetchErrorWindows(spark, root or generate_scratch_path(spark, "fetch_errors"))
    return job.run(tables.ITEM_RESPONSES.stream(spark, data_dir), every=every)


def stream_daily_stats(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the daily snapshot metrics and data quality counts."""
    job = DailyStats(spark, root or generate_scratch_path(spark, "daily_stats"))
    return job.run(tables.STORIES.stream(spark, data_dir), every=every)


def stream_domain_week_windows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each domain's trailing seven-day story count and total score."""
    job = DomainWeekWindows(spark, root or generate_scratch_path(spark, "domain_weeks"))
    return job.run(tables.STORIES.stream(spark, data_dir), every=every)


def stream_story_tracker(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each story's lifespan and score, handling out-of-order and duplicate snapshots."""
    job = StoryTracker(spark, root or generate_scratch_path(spark, "story_tracker"))
    return job.run(tables.STORIES.stream(spark, data_dir), every=every)


def stream_hit_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert per story the first time it is seen with a score above 200."""
    job = HitAlerts(spark, root or generate_scratch_path(spark, "hit_alerts"))
    return job.run(tables.STORIES.stream(spark, data_dir), every=every)


def stream_object_changes(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Keep a story table in sync with overwrites and deletions in versioned object storage."""
    job = ObjectMirror(
        spark, root or generate_scratch_path(spark, "object_mirror"), prefix
    )
    return job.run(tables.LAKE_OBJECTS.stream(spark, data_dir), every=every)


def stream_comment_sessions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Group each commenter's activity into sessions."""
    job = CommentSessions(
        spark, root or generate_scratch_path(spark, "comment_sessions")
    )
    return job.run(tables.THREAD_COMMENTS.stream(spark, data_dir), every=every)
