"""Commands that operate on an existing lake, as opposed to queries over input tables.

A lake stores its manifests under ``root`` and its daily partitions under ``location``, which is
``<root>/<prefix>``. Spark's default catalog is session-scoped, so commands that read a table can
first register it at a given location. With a metastore, only the table name is needed.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storylake.functions.dates import get_date_parts, in_date_partition
from storylake.plans.archive import crawler
from storylake.plans.ingest.load import Lake, StoryLoader
from storylake.plans.ingest.rankings import TOP_N
from storylake.plans.reports import adhoc, batch, reader
from storylake.sources import catalog
from storylake.sources.day_table import STORY_PREFIX, with_run_date_from_partition
from storylake.sources.tables import ITEM_RESPONSES, RANK_LISTS

log = logging.getLogger(__name__)


def _register_and_repair_table(
    spark: SparkSession, table: str, location: str | None
) -> None:
    if location:
        catalog.register_table(spark, table, location)
        catalog.repair_partitions(spark, table)


def resume(
    spark: SparkSession,
    data_dir: str,
    root: str,
    table: str,
    attempt: int = 1,
    top_n: int = TOP_N,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Load every landed run date that has no manifest yet, and return the new manifests."""
    rank_lists = RANK_LISTS.read(spark, data_dir)
    responses = ITEM_RESPONSES.read(spark, data_dir)
    lake = Lake(spark, root, table, prefix)
    loaded_dates = StoryLoader(rank_lists, responses, lake, top_n).resume(attempt)
    return (
        lake.manifests.read()
        .filter(col("run_date").isin(loaded_dates))
        .orderBy("run_date")
    )


def verify(
    spark: SparkSession, root: str, table: str, prefix: str = STORY_PREFIX
) -> DataFrame:
    """Reconcile each daily partition against its manifest, listing mismatches first."""
    return Lake(spark, root, table, prefix).verify().orderBy("consistent", "run_date")


def bootstrap(spark: SparkSession, location: str, database: str) -> DataFrame:
    """Create a database, register daily partitions as its story table, and return their totals."""
    return crawler.compute_partition_totals(
        spark, crawler.bootstrap(spark, location, database)
    )


def crawl(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Register new daily partitions and add their new fields to the table schema."""
    return crawler.crawl(spark, table, location)


def reports(
    spark: SparkSession,
    table: str,
    as_of: str,
    output: str,
    snapshot_date: str | None = None,
    months: Sequence[str] = (),
    location: str | None = None,
) -> DataFrame:
    """Write all batch reports to a directory; the as-of date sets the default snapshot and month."""
    _register_and_repair_table(spark, table, location)
    date_parts = get_date_parts(as_of)
    period = batch.ReportPeriod(
        as_of,
        snapshot_date or as_of,
        date_parts["year"],
        months or [date_parts["month"]],
    )
    return batch.write_reports(spark, table, period, output)


def sql(
    spark: SparkSession,
    table: str,
    query: str,
    as_of: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Run a single Trino-style SELECT, with "stories" as an alias for the table."""
    _register_and_repair_table(spark, table, location)
    return adhoc.run_query(spark, table, query, as_of)


def front_page(
    spark: SparkSession,
    table: str,
    day: str,
    output: str,
    template: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Export all stories for a day to a directory as paginated HTML, starting at page-1.html."""
    _register_and_repair_table(spark, table, location)
    stories = with_run_date_from_partition(
        catalog.read_table(spark, table).filter(in_date_partition(day))
    )
    pages = reader.export_pages(stories, reader.load_template(template), output)
    if pages.isEmpty():
        log.warning("No stories yet for %s; %s is unchanged", day, output)
    return pages.orderBy("page")
