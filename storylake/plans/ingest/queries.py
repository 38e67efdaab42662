"""Ingestion and audit jobs over a directory of input tables.

If ``root`` or ``table`` is omitted, the job uses a new scratch directory or database.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storylake.functions.dates import in_date_partition, utc_now
from storylake.plans.ingest import audits, failures, items, rankings
from storylake.plans.ingest.load import Lake, StoryLoader
from storylake.plans.ingest.rankings import TOP_N
from storylake.sources import catalog, scratch
from storylake.sources.day_table import STORY_PREFIX, DatePartitionedTable
from storylake.sources.tables import ITEM_RESPONSES, RANK_LISTS, STORIES


def _build_story_loader(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table: str | None = None,
    top_n: int = TOP_N,
    prefix: str = STORY_PREFIX,
) -> StoryLoader:
    root = root or scratch.generate_scratch_path(spark, "lake")
    lake = Lake(
        spark, root, table or catalog.allocate_scratch_table_name(spark), prefix
    )
    lists_df = RANK_LISTS.read(spark, data_dir)
    responses_df = ITEM_RESPONSES.read(spark, data_dir)
    return StoryLoader(lists_df, responses_df, lake, top_n)


def daily_story_load(
    spark: SparkSession,
    data_dir: str,
    run_date: str = "2024-02-15",
    top_n: int = TOP_N,
    root: str | None = None,
    table: str | None = None,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Load one run date into the lake and return its rows from the registered table."""
    loader = _build_story_loader(spark, data_dir, root, table, top_n, prefix)
    loader.run([run_date])
    return catalog.read_table(spark, loader.lake.table).filter(
        in_date_partition(run_date)
    )


def story_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: str | None = None,
    last_date: str | None = None,
    top_n: int = TOP_N,
    root: str | None = None,
    table: str | None = None,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Load all landed run dates, or those in a range, and return the lake's manifests."""
    loader = _build_story_loader(spark, data_dir, root, table, top_n, prefix)
    loader.run(loader.landed_dates(first_date, last_date))
    return loader.lake.manifests.read().drop("attempt")


def day_rerun_overwrite(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[str] = ("2024-02-10", "2024-02-11"),
) -> DataFrame:
    """Preview a rerun: reload ``dates`` into a copy of the lake and return all daily totals."""
    loader = _build_story_loader(spark, data_dir)
    existing_dates = loader.lake.publish(STORIES.read(spark, data_dir))
    loader.run(dates)
    return loader.lake.day_totals(sorted({*existing_dates, *dates})).select(
        "run_date",
        "record_count",
        "total_score",
        col("run_date").isin(*dates).alias("rerun"),
    )


def load_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_date: str = "2024-02-13"
) -> DataFrame:
    """Simulate a failure before the ``stop_date`` manifest write, resume, and compare counts."""
    root = scratch.generate_scratch_path(spark, "lake")
    table = catalog.allocate_scratch_table_name(spark)
    interrupted_loader = _build_story_loader(spark, data_dir, root, table)
    dates = interrupted_loader.landed_dates()
    interrupted_loader.write_days([day for day in dates if day <= stop_date])
    interrupted_loader.write_manifests(
        [day for day in dates if day < stop_date], attempt=1
    )

    retry_loader = _build_story_loader(spark, data_dir, root, table)
    retry_loader.resume(attempt=2)

    manifests_df = retry_loader.lake.manifests.read().withColumnRenamed(
        "record_count", "manifest_count"
    )
    lake_df = retry_loader.lake.day_totals(dates).withColumnRenamed(
        "record_count", "lake_rows"
    )
    daily_df = lake_df.join(manifests_df, "run_date", "left")
    return daily_df.select("run_date", "attempt", "lake_rows", "manifest_count")


def top_ranked_ids(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Return the ids to fetch for each feed and run date, with their ranks."""
    return rankings.explode_ranked_ids(RANK_LISTS.read(spark, data_dir), top_n)


def rank_movement(spark: SparkSession, data_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Return rank changes, entries and exits between each feed's consecutive top-N lists."""
    return rankings.compute_rank_changes(RANK_LISTS.read(spark, data_dir), top_n)


def items_for_ids(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N, root: str | None = None
) -> DataFrame:
    """Join each top-ranked id to its fetched item and write failed fetches under ``root``."""
    ranked_df = top_ranked_ids(spark, data_dir, top_n)
    failure_table = failures.get_failure_table(
        spark, root or scratch.generate_scratch_path(spark, "failed_fetches")
    )
    return failures.get_fetched_items(
        ranked_df, ITEM_RESPONSES.read(spark, data_dir), failure_table
    )


def transform_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cleaned story row for every distinct response that contains a story."""
    return items.clean_stories(ITEM_RESPONSES.read(spark, data_dir), utc_now())


def extract_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched URL with its source domain."""
    return items.url_domains(ITEM_RESPONSES.read(spark, data_dir))


def lake_roundtrip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the stories as date-partitioned, newline-delimited JSON and read them back."""
    story_table = DatePartitionedTable(
        spark, root or scratch.generate_scratch_path(spark, "stories")
    )
    story_table.overwrite(STORIES.read(spark, data_dir))
    return story_table.read()


def fetch_outcome_audit(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N
) -> DataFrame:
    """Count the top-ranked ids that were loaded, and those dropped at each stage, per run date."""
    lists_df = RANK_LISTS.read(spark, data_dir)
    responses_df = ITEM_RESPONSES.read(spark, data_dir)
    return audits.count_outcomes_by_day(lists_df, responses_df, top_n)


def fetch_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retried fetches, and the items recovered or lost by retries, per run date."""
    return audits.count_retries_by_day(ITEM_RESPONSES.read(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated, explicitly null and missing values per run date and JSON field."""
    return audits.profile_field_presence(ITEM_RESPONSES.read(spark, data_dir))
