"""Maintenance jobs over a directory of input tables. ``root`` defaults to a scratch path."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from storylake.operators.calendar import run_dates
from storylake.plans.upkeep import cleaning, lateness
from storylake.plans.upkeep.domain_rollup import DomainRollup
from storylake.plans.upkeep.edit_history import EditHistory
from storylake.plans.upkeep.latest_state import LatestStories
from storylake.sources.scratch import generate_scratch_path
from storylake.sources.tables import STORIES

BATCH_BOUNDARIES = ("2024-02-01", "2024-02-08")


def _split_batches_with_replay(
    stories: DataFrame, boundaries: Sequence[str]
) -> list[tuple[DataFrame, DataFrame]]:
    """Split rows by ``run_ts`` into (cumulative rows, batch) pairs, repeating the last pair."""
    cutoff_filters = [
        lit(False),
        *(col("run_ts") < boundary for boundary in sorted(boundaries)),
        lit(True),
    ]
    pairs = [
        (stories.filter(curr), stories.filter(curr & ~prev))
        for prev, curr in pairwise(cutoff_filters)
    ]
    return [*pairs, pairs[-1]]


def story_row_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Split stories into valid and quarantined rows, and count the violations per day."""
    root = root or generate_scratch_path(spark, "validated")
    return cleaning.build_validation_report(
        cleaning.validate(STORIES.read(spark, data_dir), root)
    )


def snapshot_dedup_rewrite(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rewrite the lake with one row per story and day, and return the deduplicated rows."""
    root = root or generate_scratch_path(spark, "deduplicated")
    deduplicated = cleaning.deduplicate(STORIES.read(spark, data_dir), root).kept.read()
    return deduplicated.withColumnRenamed("by", "author").select(
        "id",
        "run_date",
        "run_ts",
        "score",
        "descendants",
        "title",
        "url",
        "author",
        "copies",
    )


def load_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schedule delays and late-arriving row counts for each run date."""
    return lateness.compute_lateness_by_day(STORIES.read(spark, data_dir))


def story_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[str] = BATCH_BOUNDARIES,
    root: str | None = None,
) -> DataFrame:
    """Upsert stories in batches, replaying the last batch, and return each story's latest state."""
    latest_stories = LatestStories(
        spark, root or generate_scratch_path(spark, "latest_stories")
    )
    for _, batch in _split_batches_with_replay(
        STORIES.read(spark, data_dir), boundaries
    ):
        latest_stories.merge(batch)
    return latest_stories.read()


def story_edit_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build title and URL history by backfilling earlier dates, then merging the latest date."""
    stories = STORIES.read(spark, data_dir)
    is_latest_date = col("run_date").isin(run_dates(stories)[-1:])
    history = EditHistory(spark, root or generate_scratch_path(spark, "edit_history"))
    history.merge(stories.filter(~is_latest_date))
    history.merge(stories.filter(is_latest_date))
    return history.read()


def domain_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[str] = BATCH_BOUNDARIES,
    root: str | None = None,
) -> DataFrame:
    """Refresh the daily domain rollup in batches, replaying the last batch, and return it."""
    rollup = DomainRollup(spark, root or generate_scratch_path(spark, "domain_rollup"))
    for cumulative_rows, batch in _split_batches_with_replay(
        STORIES.read(spark, data_dir), boundaries
    ):
        rollup.refresh(cumulative_rows, batch)
    return rollup.read()
