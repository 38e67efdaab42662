"""Register directories of newline-delimited JSON as tables in the Spark catalog.

Tables are external: data files are never copied, rewritten or deleted. All functions are
idempotent.
"""

import json
import logging
from collections.abc import Iterable
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from storylake.functions.dates import date_of_folder, get_date_parts
from storylake.functions.json_objects import UNLIMITED_PARSER_OPTIONS
from storylake.functions.quoting import quoted, quote_table_name, string_literal
from storylake.schemas import DATE_PARTITION_SCHEMA, STORY_SCHEMA, STRING, build_schema
from storylake.sources import scratch, storage
from storylake.sources.day_table import NDJSON_OPTIONS

log = logging.getLogger(__name__)

# Name suffixes for a replacement table and for the view that includes renamed columns.
SUCCESSOR = "__successor"
ALL_FIELDS = "_all_fields"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, by default in the session's warehouse."""
    location_clause = (
        f"LOCATION {string_literal(storage.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_table_name(database)} {location_clause}"
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database for jobs run without an explicit one."""
    database = scratch.generate_unique_name("storylake")
    create_database(spark, database, scratch.generate_scratch_path(spark, "database"))
    return database


def allocate_scratch_table_name(spark: SparkSession) -> str:
    """Create a scratch database and return an unused story table name in it."""
    return f"{create_scratch_database(spark)}.stories"


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table is registered in the catalog."""
    return spark.catalog.tableExists(quote_table_name(table))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table's registered partitions, skipping files from incomplete uploads."""
    # Spark ignores the pathGlobFilter option for partitions listed by the catalog.
    return spark.table(quote_table_name(table)).filter(
        ~col("_metadata.file_name").endswith(".tmp")
    )


def _describe_table(spark: SparkSession, table: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {quote_table_name(table)} AS JSON").first()[0]
    )


def get_table_location(spark: SparkSession, table: str) -> str:
    """The folder that a table is registered over."""
    return unquote(_describe_table(spark, table)["location"])


def register_table(
    spark: SparkSession,
    table: str,
    root: str,
    schema: StructType = STORY_SCHEMA,
    partitions: StructType = DATE_PARTITION_SCHEMA,
    file_format: str = "json",
) -> None:
    """Register ``table`` as an external table at ``root``, creating its database if needed.

    Raises ``ValueError`` if the table already exists with a different location.
    """
    location = storage.qualify_path(spark, root)
    if table_exists(spark, table):
        existing_location = get_table_location(spark, table)
        if storage.qualify_path(spark, existing_location) != location:
            raise ValueError(
                f"{table} is registered over {existing_location}, not {location}"
            )
        return
    if database := table.rpartition(".")[0]:
        create_database(spark, database)
    storage.make_folder(spark, root)
    options = ", ".join(
        f"{key} {string_literal(value)}" for key, value in NDJSON_OPTIONS.items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(table)} "
        f"({build_schema(schema, partitions).toDDL()}) USING {file_format} OPTIONS ({options}) "
        f"PARTITIONED BY ({', '.join(map(quoted, partitions.names))}) "
        f"LOCATION {string_literal(location)}"
    )
    log.info("Registered %s over %s", table, location)


def build_partition_clause(partition_spec: dict[str, str]) -> str:
    """Build the SQL ``PARTITION`` clause for a single partition."""
    assignments = (
        f"{quoted(name)} = {string_literal(value)}"
        for name, value in partition_spec.items()
    )
    return f"PARTITION ({', '.join(assignments)})"


def add_partitions(spark: SparkSession, table: str, dates: Iterable[str]) -> None:
    """Register the partitions for ``dates`` and refresh the table's cached file listing."""
    clauses = " ".join(build_partition_clause(get_date_parts(day)) for day in dates)
    if clauses:
        spark.sql(f"ALTER TABLE {quote_table_name(table)} ADD IF NOT EXISTS {clauses}")
        spark.catalog.refreshTable(quote_table_name(table))


def repair_partitions(spark: SparkSession, table: str) -> None:
    """Register all partitions found under the table's root, without dropping any."""
    spark.sql(f"MSCK REPAIR TABLE {quote_table_name(table)} ADD PARTITIONS")


def list_partition_dates(spark: SparkSession, table: str) -> list[str]:
    """Return the table's partition dates in ascending order."""
    partitions = spark.sql(f"SHOW PARTITIONS {quote_table_name(table)}").collect()
    return sorted(date_of_folder(row.partition) for row in partitions)


def get_data_schema(spark: SparkSession, table: str) -> StructType:
    """Return the table's schema without its partition columns."""
    partition_columns = _describe_table(spark, table).get("partition_columns", [])
    schema = spark.table(quote_table_name(table)).schema
    return StructType(
        [column for column in schema if column.name not in partition_columns]
    )


def get_table_property(spark: SparkSession, table: str, name: str) -> str | None:
    """Return the value of a table property, or ``None`` if it is not set."""
    properties_df = spark.sql(f"SHOW TBLPROPERTIES {quote_table_name(table)}")
    return dict(properties_df.collect()).get(name)


def set_table_property(spark: SparkSession, table: str, name: str, value: str) -> None:
    """Set a table property in the catalog."""
    assignment = f"{string_literal(name)} = {string_literal(value)}"
    spark.sql(f"ALTER TABLE {quote_table_name(table)} SET TBLPROPERTIES ({assignment})")


def evolve_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Apply the columns and types of ``schema`` to a date-partitioned table, keeping other columns."""
    existing_columns = {column.name: column for column in get_data_schema(spark, table)}
    new_columns = StructType(
        [column for column in schema if column.name not in existing_columns]
    )
    retyped_columns = {
        column.name: column
        for column in schema
        if column.name in existing_columns
        and column.dataType != existing_columns[column.name].dataType
    }
    if retyped_columns:
        _recreate_table(
            spark,
            table,
            StructType(list((existing_columns | retyped_columns).values())),
        )
        log.info("Widened columns of %s: %s", table, ", ".join(retyped_columns))
    if new_columns:
        spark.sql(
            f"ALTER TABLE {quote_table_name(table)} ADD COLUMNS ({new_columns.toDDL()})"
        )
        log.info("Added columns to %s: %s", table, ", ".join(new_columns.names))


def _recreate_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Build and swap in a new catalog entry, since Spark cannot alter a file table's column types."""
    if spark.catalog.getTable(quote_table_name(table)).tableType != "EXTERNAL":
        raise ValueError(f"Cannot change column types of the managed table {table}")
    new_table = table + SUCCESSOR
    old_table = scratch.generate_unique_name(table)
    spark.sql(f"DROP TABLE IF EXISTS {quote_table_name(new_table)}")
    register_table(spark, new_table, get_table_location(spark, table), schema)
    add_partitions(spark, new_table, list_partition_dates(spark, table))
    for name, value in spark.sql(
        f"SHOW TBLPROPERTIES {quote_table_name(table)}"
    ).collect():
        set_table_property(spark, new_table, name, value)
    try:
        _rename(spark, table, old_table)
    finally:
        finish_redeclaration(spark, table)
    spark.sql(f"DROP TABLE {quote_table_name(old_table)}")


def finish_redeclaration(spark: SparkSession, table: str) -> None:
    """Complete the table swap for a type change if it was interrupted between the two renames."""
    if not table_exists(spark, table) and table_exists(spark, table + SUCCESSOR):
        _rename(spark, table + SUCCESSOR, table)


def _rename(spark: SparkSession, table: str, name: str) -> None:
    spark.sql(
        f"ALTER TABLE {quote_table_name(table)} RENAME TO {quote_table_name(name)}"
    )


def register_or_evolve_table(
    spark: SparkSession,
    table: str,
    root: str,
    schema: StructType,
    partitions: StructType = DATE_PARTITION_SCHEMA,
) -> list[str]:
    """Register or evolve ``table`` from a schema with each column's JSON ``key`` in its metadata.

    A JSON table's column names must match their keys. If any column was renamed, such as ``ID``
    to ``ID_`` to avoid colliding with ``id``, the view ``<table>_all_fields`` exposes all columns
    through a text table over the same files. Returns the tables that need partitions registered.
    """
    direct_columns = [
        column for column in schema if column.name == column.metadata["key"]
    ]
    register_table(spark, table, root, StructType(direct_columns), partitions)
    evolve_table(spark, table, StructType(direct_columns))
    if len(direct_columns) == len(schema):
        return [table]

    lines_table = f"{table}_lines"
    options = ", ".join(map(string_literal, chain(*UNLIMITED_PARSER_OPTIONS.items())))
    register_table(
        spark, lines_table, root, build_schema(line=STRING), partitions, "text"
    )

    def build_from_json_expr(columns: list[StructField]) -> str:
        json_schema = StructType(
            [StructField(c.metadata["key"], c.dataType) for c in columns]
        )
        return f"from_json(line, {string_literal(json_schema.json())}, map({options}))"

    renamed_exprs = (
        f"{build_from_json_expr([column])}[{string_literal(column.metadata['key'])}] AS {quoted(column.name)}"
        for column in schema
        if column.name != column.metadata["key"]
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_table_name(table + ALL_FIELDS)} AS "
        f"SELECT inline(array({build_from_json_expr(direct_columns)})), {', '.join([*renamed_exprs, *partitions.names])} "
        f"FROM {quote_table_name(lines_table)} WHERE contains(line, '}}')"
    )
    return [table, lines_table]
