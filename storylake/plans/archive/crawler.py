"""Synchronization of the catalog with a data lake's date partition directories.

Crawls are additive: they never drop a partition or a column, and never modify a data file.
"""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from storylake.functions import json_objects
from storylake.functions.dates import get_date_parts, folder_date
from storylake.plans.archive import fields
from storylake.schemas import DATE_PARTITION_SCHEMA, STRING, build_schema
from storylake.sources import catalog
from storylake.sources.day_table import DatePartitionedTable
from storylake.sources.literals import create_literal_df

log = logging.getLogger(__name__)

# Table property for type details that a column type cannot express, such as a field being all null
# so far. It is hex-encoded because Spark redacts values containing words like "token" or "secret".
FIELD_TYPES_PROPERTY = "storylake.field_types"


@dataclass(frozen=True)
class PartitionChanges:
    """Partition dates found only in storage (``new``) or only in the catalog (``vanished``)."""

    new: list[str]
    vanished: list[str]


def bootstrap(
    spark: SparkSession, root: str, database: str, location: str | None = None
) -> str:
    """Create ``database``, register the lake at ``root`` in it, and return the table's name.

    Only date directories are registered as partitions, which excludes manifests. ``location`` is
    the database's own directory. This operation is idempotent.
    """
    table = f"{database}.stories"
    catalog.create_database(spark, database, location)
    catalog.register_table(spark, table, root)
    crawl_partitions(spark, table, root)
    return table


def compute_partition_totals(spark: SparkSession, table: str) -> DataFrame:
    """Compute counts and the maximum score for each registered partition, including empty ones."""
    dates = catalog.list_partition_dates(spark, table)
    partitions_df = create_literal_df(
        spark, (get_date_parts(day).values() for day in dates), DATE_PARTITION_SCHEMA
    )
    totals_df = (
        catalog.read_table(spark, table)
        .groupBy(*DATE_PARTITION_SCHEMA.names)
        .agg(
            count("*").alias("record_count"),
            count_distinct("id").alias("story_count"),
            F.max("score").alias("max_score"),
        )
    )
    joined_df = partitions_df.join(totals_df, DATE_PARTITION_SCHEMA.names, "left")
    return joined_df.fillna(0, ["record_count", "story_count"])


def detect_partition_changes(
    spark: SparkSession, table: str, root: str
) -> PartitionChanges:
    """Compare partition directories with the catalog, and log any that are missing from storage."""
    catalog.finish_redeclaration(spark, table)
    storage_dates = set(DatePartitionedTable(spark, root).dates())
    catalog_dates = set(
        catalog.list_partition_dates(spark, table)
        if catalog.table_exists(spark, table)
        else ()
    )
    changes = PartitionChanges(
        sorted(storage_dates - catalog_dates), sorted(catalog_dates - storage_dates)
    )
    if changes.vanished:
        log.warning(
            "Folders of %s have vanished: %s", table, ", ".join(changes.vanished)
        )
    return changes


def crawl_partitions(spark: SparkSession, table: str, root: str) -> PartitionChanges:
    """Register the new date partitions of an existing table, without reading any files."""
    changes = detect_partition_changes(spark, table, root)
    catalog.add_partitions(spark, table, changes.new)
    return changes


def crawl(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Register new date partitions and evolve the schema, creating the table if needed.

    Only new partitions are read, in a single pass. Their fields are added as columns in date order,
    column types are widened as needed, and older partitions read the new columns as null. Crawling
    incrementally or all at once gives the same table. A field whose name collides with another
    column is exposed in the ``<table>_all_fields`` view. Returns the new partitions' field profile.
    """
    new_dates = detect_partition_changes(spark, table, root).new
    counts_df = fields.count_fields(
        _read_records_for_dates(spark, root, new_dates), "folder_date"
    )
    types = _get_registered_types(spark, table)
    tables = []
    for field in fields.discover_fields(counts_df):
        types[field.name] = fields.wider_type(
            types.get(field.name, fields.VOID), field.sql_type
        )
    if types:
        schema = fields.build_table_schema(types, DATE_PARTITION_SCHEMA.names)
        tables = catalog.register_or_evolve_table(spark, table, root, schema)
        catalog.set_table_property(
            spark, table, FIELD_TYPES_PROPERTY, json.dumps(types).encode().hex()
        )
    # Register the main table's partitions last, since they mark the directories as crawled.
    for name in reversed(tables):
        unregistered_dates = (
            new_dates
            if name == table
            else detect_partition_changes(spark, name, root).new
        )
        catalog.add_partitions(spark, name, unregistered_dates)
    return fields.profile_fields(counts_df).filter(
        ~col("column_name").isin(DATE_PARTITION_SCHEMA.names)
    )


def _get_registered_types(spark: SparkSession, table: str) -> dict[str, str]:
    if not catalog.table_exists(spark, table):
        return {}
    encoded_types = catalog.get_table_property(spark, table, FIELD_TYPES_PROPERTY)
    types = json.loads(bytes.fromhex(encoded_types)) if encoded_types else {}
    for column in catalog.get_data_schema(spark, table):
        types.setdefault(column.name, column.dataType.simpleString())
    return types


def _read_records_for_dates(
    spark: SparkSession, root: str, dates: list[str]
) -> DataFrame:
    lines_df = DatePartitionedTable(
        spark, root, build_schema(line=STRING), "text"
    ).read(dates)
    parsed_df = json_objects.with_json_object(lines_df, "line", "record")
    return parsed_df.filter(col("record").isNotNull()).withColumn(
        "folder_date", folder_date()
    )
