"""Standard report queries over a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storylake.plans.reports import adhoc, batch, library, reader
from storylake.sources import catalog, scratch
from storylake.sources.day_table import DatePartitionedTable
from storylake.sources.tables import STORIES

AS_OF = "2024-02-11"
SNAPSHOT_DATE = "2024-01-15"
YEAR = "2024"
MONTHS = ("01", "12")

# Table property that marks a table as published by these jobs.
PUBLISHED_PROPERTY = "storylake.published"

# Default ad-hoc query: daily metrics per domain for the last two weeks.
RECENT_DOMAIN_DAYS = """
SELECT DATE_FORMAT(CAST(run_date AS DATE), '%a %d %b %Y') AS "snapshot",
       DATE_DIFF('day', CAST(run_date AS DATE), CURRENT_DATE) AS days_ago,
       domain,
       COUNT(DISTINCT id) AS story_count,
       COUNT(DISTINCT NULLIF("by", '')) AS authors,
       MAX(score) AS best_score
FROM stories
WHERE domain <> ''
  AND run_date > DATE_FORMAT(DATE_ADD('week', -2, CURRENT_DATE), '%Y-%m-%d')
GROUP BY 1, 2, 3;
"""


def _publish_stories(
    spark: SparkSession, data_dir: str, table: str | None, lake_root: str | None
) -> str:
    """Write the stories to a JSON lake and register a table over it, without adding partitions.

    A previously published table is overwritten at its current location by default. Any other
    table is written to only if ``lake_root`` points to its location.
    """
    table = table or catalog.allocate_scratch_table_name(spark)
    if catalog.table_exists(spark, table) and catalog.get_table_property(
        spark, table, PUBLISHED_PROPERTY
    ):
        lake_root = lake_root or catalog.get_table_location(spark, table)
    lake = DatePartitionedTable(
        spark, lake_root or scratch.generate_scratch_path(spark, "stories")
    )
    catalog.register_table(spark, table, lake.root)
    catalog.set_table_property(spark, table, PUBLISHED_PROPERTY, "true")
    lake.overwrite(STORIES.read(spark, data_dir))
    return table


def registered_table_top10(
    spark: SparkSession,
    data_dir: str,
    day: str = AS_OF,
    table: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Publish the stories as a catalog table and query it for the top 10 stories of ``day``."""
    table = _publish_stories(spark, data_dir, table, lake_root)
    catalog.repair_partitions(spark, table)
    return library.get_headlines(catalog.read_table(spark, table), day)


def daily_report_batch(
    spark: SparkSession,
    data_dir: str,
    as_of: str = AS_OF,
    snapshot_date: str = SNAPSHOT_DATE,
    year: str = YEAR,
    months: Sequence[str] = MONTHS,
    table: str | None = None,
    root: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Publish the stories as a table and write all standard reports on it under ``root``."""
    table = _publish_stories(spark, data_dir, table, lake_root)
    period = batch.ReportPeriod(as_of, snapshot_date, year, months)
    return batch.write_reports(
        spark, table, period, root or scratch.generate_scratch_path(spark, "reports")
    )


def adhoc_lake_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = RECENT_DOMAIN_DAYS,
    as_of: str = AS_OF,
    table: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Run an ad-hoc Trino SQL query on the stories table, publishing the table if it is missing."""
    if not (table and catalog.table_exists(spark, table)):
        table = _publish_stories(spark, data_dir, table, lake_root)
        catalog.repair_partitions(spark, table)
    return adhoc.run_query(spark, table, query, as_of)


def reader_pages(
    spark: SparkSession, data_dir: str, page_size: int = reader.PAGE_SIZE
) -> DataFrame:
    """Render each day's stories with non-null ids as offline HTML pages, highest score first."""
    return reader.render_pages(
        STORIES.read(spark, data_dir), reader.load_template(), page_size
    )


def daily_top_by_score(
    spark: SparkSession, data_dir: str, day: str = SNAPSHOT_DATE
) -> DataFrame:
    """Return the 10 highest-scoring stories for a snapshot date."""
    return library.get_top_stories(STORIES.read(spark, data_dir), day)


def daily_snapshot_stats(
    spark: SparkSession, data_dir: str, year: str = YEAR, months: Sequence[str] = MONTHS
) -> DataFrame:
    """Aggregate story count, scores and comments for the latest 30 run dates in ``months``."""
    return library.compute_snapshot_stats(STORIES.read(spark, data_dir), year, months)


def top_domains_7d(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Return the top 20 source domains by total score over the last week."""
    return library.get_top_domains(STORIES.read(spark, data_dir), as_of)


def self_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-scoring posts without a URL."""
    return library.self_posts(STORIES.read(spark, data_dir))


def prolific_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 authors by number of story rows with a score above 50."""
    return library.prolific_authors(STORIES.read(spark, data_dir))


def author_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by active days, among those with more than three."""
    return library.author_consistency(STORIES.read(spark, data_dir))


def score_per_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stories by score per comment, among those scoring above 200."""
    return library.score_per_comment(STORIES.read(spark, data_dir))


def reply_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count direct and nested replies for the 20 large threads with the most direct replies."""
    return library.reply_structure(STORIES.read(spark, data_dir))


def score_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the story row count and average comment count for each of six score buckets."""
    return library.score_buckets(STORIES.read(spark, data_dir))


def domain_velocity(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Return the top 20 domains by week-over-week increase in story count."""
    return library.domain_velocity(STORIES.read(spark, data_dir), as_of)


def daily_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring story for each of the latest 30 run dates."""
    return library.daily_winner(STORIES.read(spark, data_dir))


def field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero scores and missing URLs, authors and titles per run date."""
    return library.field_audit(STORIES.read(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 story ids that appear on the most run dates."""
    return library.duplicate_ids(STORIES.read(spark, data_dir))
