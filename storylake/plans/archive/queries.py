"""Entry points that run the archive jobs on a directory of input tables.

If ``root`` or ``database`` is omitted, a job uses a new scratch directory or database.
``prefix`` is the story table's key prefix within each bucket.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from storylake.functions.dates import folder_date, parse_utc_timestamp
from storylake.plans.archive import (
    audits,
    compaction,
    crawler,
    expiry,
    files,
    grouping,
    history,
    reader_export,
)
from storylake.plans.reports.reader import load_template
from storylake.schemas import DATE_PARTITION_SCHEMA
from storylake.sources import catalog, scratch
from storylake.sources.day_table import STORY_PREFIX, DatePartitionedTable
from storylake.sources.tables import LAKE_OBJECTS, RUN_MANIFESTS, ZONE_OBJECTS

DEFAULT_AS_OF_TIMESTAMP = "2023-11-02T00:00:00"
EXPIRY_CUTOFF = "2023-11-05T00:00:00"
EXPORT_DAY = "2023-11-02"


def ndjson_scan(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Read current archive records as story rows, quarantining malformed lines under ``root``."""
    root = root or scratch.generate_scratch_path(spark, "unreadable_lines")
    return files.scan_stories(LAKE_OBJECTS.read(spark, data_dir), root, prefix)


def catalog_bootstrap(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    database: str | None = None,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Write the archive as a partitioned lake, register it, and query its partition totals.

    The setup runs twice to simulate a redeployment. If ``root`` already contains date partitions,
    it is used as is.
    """
    root = root or scratch.generate_scratch_path(spark, "stories")
    location = None if database else scratch.generate_scratch_path(spark, "database")
    database = database or scratch.generate_unique_name("storylake")
    for _ in range(2):
        if not DatePartitionedTable(spark, root).dates():
            current_files = files.get_current_files(
                LAKE_OBJECTS.read(spark, data_dir), prefix
            )
            files.write_partitioned_lake(
                current_files, root, "append", for_story_table=True
            )
        table = crawler.bootstrap(spark, root, database, location)
    return crawler.compute_partition_totals(spark, table)


def crawl_new_partitions(
    spark: SparkSession,
    data_dir: str,
    first_crawl_at: str = DEFAULT_AS_OF_TIMESTAMP,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Crawl a past and a current snapshot of the archive, and report the partitions each found."""
    objects = LAKE_OBJECTS.read(spark, data_dir)
    earlier_objects = files.filter_written_before(
        objects, parse_utc_timestamp(first_crawl_at)
    )
    mirror_path = scratch.generate_scratch_path(spark, "stories")
    table = catalog.allocate_scratch_table_name(spark)
    files.write_partitioned_lake(
        files.get_current_files(earlier_objects, prefix),
        mirror_path,
        for_story_table=True,
    )
    catalog.register_table(spark, table, mirror_path)
    first_crawl = crawler.crawl_partitions(spark, table, mirror_path)
    files.write_partitioned_lake(
        files.get_current_files(objects, prefix),
        mirror_path,
        "overwrite",
        for_story_table=True,
    )
    second_crawl = crawler.crawl_partitions(spark, table, mirror_path)
    return crawler.compute_partition_totals(spark, table).select(
        *DATE_PARTITION_SCHEMA.names,
        when(folder_date().isin(first_crawl.new), 1).otherwise(2).alias("added_by"),
        folder_date().isin(second_crawl.vanished).alias("vanished"),
        "record_count",
    )


def crawl_merge_new_columns(
    spark: SparkSession, data_dir: str, prefix: str = STORY_PREFIX
) -> DataFrame:
    """Crawl an archive mirror, evolving the table schema by date, and profile the columns."""
    mirror_path = scratch.generate_scratch_path(spark, "stories")
    files.write_partitioned_lake(
        files.get_current_files(LAKE_OBJECTS.read(spark, data_dir), prefix), mirror_path
    )
    return crawler.crawl(spark, catalog.allocate_scratch_table_name(spark), mirror_path)


def crawl_group_compatible_schemas(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = grouping.MIN_SIMILARITY,
    root: str | None = None,
    database: str | None = None,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Register the folders under the lake root as one table per group of compatible schemas."""
    return grouping.register_grouped_tables(
        LAKE_OBJECTS.read(spark, data_dir),
        root or scratch.generate_scratch_path(spark, "tables"),
        database or catalog.create_scratch_database(spark),
        min_similarity,
        prefix,
    )


def crawl_zone_tables(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = grouping.MIN_SIMILARITY,
    root: str | None = None,
    database: str | None = None,
    prefix: str = "raw",
) -> DataFrame:
    """Register the folders of a zone shared by many jobs as one table per record type."""
    return grouping.register_grouped_tables(
        ZONE_OBJECTS.read(spark, data_dir),
        root or scratch.generate_scratch_path(spark, "tables"),
        database or catalog.create_scratch_database(spark),
        min_similarity,
        prefix,
    )


def archive_compaction(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Compact the archive into a Parquet table, and return that table's daily totals."""
    root = root or scratch.generate_scratch_path(spark, "compacted")
    compaction.compact(LAKE_OBJECTS.read(spark, data_dir), root, prefix)
    return compaction.summarize_by_day(compaction.read_compacted(spark, root))


def lake_restore_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: str = DEFAULT_AS_OF_TIMESTAMP,
    root: str | None = None,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Restore the lake to a point in time, and list the restored files."""
    root = root or scratch.generate_scratch_path(spark, "restored")
    return history.restore_as_of(
        LAKE_OBJECTS.read(spark, data_dir), parse_utc_timestamp(instant), root, prefix
    )


def archive_version_expiry(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = EXPIRY_CUTOFF,
    root: str | None = None,
) -> DataFrame:
    """Copy the archive, retaining only the versions needed to restore to ``cutoff`` or later."""
    root = root or scratch.generate_scratch_path(spark, "pruned")
    return expiry.expire_versions(
        LAKE_OBJECTS.read(spark, data_dir), parse_utc_timestamp(cutoff), root
    )


def reader_day_export(
    spark: SparkSession,
    data_dir: str,
    day: str = EXPORT_DAY,
    template: str | None = None,
    root: str | None = None,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Export one full day to each bucket's offline reader, or report that it has no stories."""
    root = root or scratch.generate_scratch_path(spark, "readers")
    versions = files.get_data_file_versions(LAKE_OBJECTS.read(spark, data_dir), prefix)
    return reader_export.export_day(versions, day, load_template(template), root)


def object_version_diff(
    spark: SparkSession, data_dir: str, prefix: str = STORY_PREFIX
) -> DataFrame:
    """Count the stories added, removed or rescored in a file by each rerun or deletion."""
    return history.diff_versions(LAKE_OBJECTS.read(spark, data_dir), prefix)


def manifest_reconciliation(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Reconcile manifests with their data files, quarantining malformed ones under ``root``."""
    return audits.reconcile(
        RUN_MANIFESTS.read(spark, data_dir),
        LAKE_OBJECTS.read(spark, data_dir),
        root or scratch.generate_scratch_path(spark, "unreadable_manifests"),
        prefix,
    )


def missing_load_days(
    spark: SparkSession, data_dir: str, prefix: str = STORY_PREFIX
) -> DataFrame:
    """List each bucket's missing days, with the reason, so they can be backfilled."""
    return audits.missing_days(LAKE_OBJECTS.read(spark, data_dir), prefix)
