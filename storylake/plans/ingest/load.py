"""Load ranked lists and item responses into registered date partitions and write manifests."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from storylake.functions.dates import validate_date, utc_now
from storylake.functions.numbers import zero_if_null
from storylake.operators.calendar import run_dates
from storylake.operators.joins import in_range_of
from storylake.plans.ingest import items, rankings
from storylake.plans.ingest.failures import get_failure_table, write_failures
from storylake.schemas import STRING, build_schema
from storylake.sources import catalog, storage
from storylake.sources.day_table import (
    STORY_PREFIX,
    DatePartitionedTable,
    with_run_date_from_partition,
)
from storylake.sources.literals import create_literal_df
from storylake.sources.manifests import Manifests

log = logging.getLogger(__name__)


class Lake:
    """A story lake under ``root``, with partitions under ``prefix``, registered as ``table``.

    Manifests and failure reports are stored alongside the table directory, never inside it.
    """

    def __init__(
        self, spark: SparkSession, root: str, table: str, prefix: str = STORY_PREFIX
    ):
        if not prefix.strip("/"):
            raise ValueError(
                "The stories need a folder of their own beside the manifests"
            )
        root = storage.qualify_path(spark, root)
        self.spark = spark
        self.table = table
        self.stories = DatePartitionedTable(spark, f"{root}/{prefix.strip('/')}")
        self.manifests = Manifests(spark, f"{root}/manifests")
        self.failures = get_failure_table(spark, f"{root}/failed_fetches")
        catalog.register_table(spark, table, self.stories.root)

    def publish(self, stories_df: DataFrame, dates: Sequence[str] = ()) -> list[str]:
        """Overwrite and register partitions in ``stories_df`` or ``dates``; return their dates."""
        written_dates = self.stories.replace(stories_df, dates)
        if empty_dates := set(dates) - written_dates:
            log.warning(
                "No stories for %s; now empty in the lake",
                ", ".join(sorted(empty_dates)),
            )
        replaced_dates = sorted(written_dates | empty_dates)
        catalog.add_partitions(self.spark, self.table, replaced_dates)
        return replaced_dates

    def day_totals(self, dates: Sequence[str]) -> DataFrame:
        """Compute ``record_count``, ``top_score`` and ``total_score`` from each date's files."""
        paths_df = create_literal_df(
            self.spark,
            [(day, self.stories.folder(day)) for day in dates],
            build_schema(run_date=STRING, s3_path=STRING),
        )
        metrics = {
            "record_count": count("*"),
            "top_score": F.max("score"),
            "total_score": F.sum("score"),
        }
        by_date = with_run_date_from_partition(self.stories.read(dates)).groupBy(
            "run_date"
        )
        totals_df = by_date.agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        daily_df = paths_df.join(totals_df, "run_date", "left")
        return daily_df.withColumns({name: zero_if_null(name) for name in metrics})

    def verify(self) -> DataFrame:
        """Reconcile partitions with manifests, setting ``consistent`` for every date in either."""
        metrics = struct("record_count", "top_score")
        lake_df = self.day_totals(self.stories.dates()).select(
            "run_date", metrics.alias("stored")
        )
        manifests_df = self.manifests.read().select(
            "run_date", metrics.alias("claimed")
        )
        return lake_df.join(manifests_df, "run_date", "full").select(
            "run_date",
            col("stored.record_count").alias("lake_rows"),
            col("claimed.record_count").alias("manifest_count"),
            col("stored").eqNullSafe(col("claimed")).alias("consistent"),
        )


class StoryLoader:
    """Loads landed fetch data into a lake by run date.

    One set of Spark jobs loads any number of dates. A date's manifest is its completion marker:
    it is removed first and written last. Every step overwrites its previous output, so a load is
    always safe to rerun.
    """

    def __init__(
        self,
        lists_df: DataFrame,
        responses_df: DataFrame,
        lake: Lake,
        top_n: int = rankings.TOP_N,
    ):
        self.lists = lists_df
        self.responses = responses_df
        self.lake = lake
        self.top_n = top_n

    def landed_dates(
        self, first: str | None = None, last: str | None = None
    ) -> list[str]:
        """Return the run dates that have a ranked list, optionally from ``first`` to ``last``."""
        lists_df = self.lists
        if first:
            lists_df = lists_df.filter(col("run_date") >= validate_date(first))
        if last:
            lists_df = lists_df.filter(col("run_date") <= validate_date(last))
        return run_dates(lists_df)

    def run(self, dates: Sequence[str], attempt: int = 1) -> None:
        """Fully overwrite the partition for each of ``dates``, even if its run has no stories.

        ``attempt`` is the scheduler's try number, which is recorded in the manifests.
        """
        dates = sorted(set(dates))
        if dates:
            self.write_days(dates)
            self.write_manifests(dates, attempt)
            log.info("Loaded %s into %s", ", ".join(dates), self.lake.table)

    def resume(self, attempt: int) -> list[str]:
        """Load the landed dates that have no manifest yet, and return them."""
        completed_dates = set(run_dates(self.lake.manifests.read()))
        pending_dates = [
            day for day in self.landed_dates() if day not in completed_dates
        ]
        self.run(pending_dates, attempt)
        return pending_dates

    def write_days(self, dates: Sequence[str]) -> None:
        """Write and register story partitions and report failed fetches (phase 1 of a run)."""
        lists_df = self.lists.filter(
            col("run_date").isin([validate_date(day) for day in dates])
        )
        responses_df = self.responses.filter(in_range_of(lists_df, "list_id"))
        fetches_df = items.fetches(
            rankings.explode_ranked_ids(lists_df, self.top_n), responses_df
        )
        items_df = (
            items.with_story_columns(fetches_df, utc_now()).drop("body").persist()
        )
        try:
            self.lake.manifests.withdraw(dates)
            self.lake.publish(items_df.filter(col("outcome") == "kept"), dates)
            write_failures(items_df, self.lake.failures, dates)
        finally:
            items_df.unpersist()

    def write_manifests(self, dates: Sequence[str], attempt: int) -> None:
        """Write each date's manifest with totals from its written files (phase 2 of a run)."""
        totals_df = self.lake.day_totals(dates)
        self.lake.manifests.write(totals_df.withColumn("attempt", lit(attempt)))
