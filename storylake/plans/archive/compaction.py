"""Compaction of the archive's many small JSON files into a few Parquet files per day.

Each compaction writes a new snapshot of the table, which becomes visible to readers only after its
record counts have been validated against the source.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    concat,
    count,
    count_distinct,
    from_json,
    inline,
    lit,
    map_from_entries,
    regexp_extract,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from storylake.functions import json_objects
from storylake.functions.dates import folder_date
from storylake.functions.json_objects import UNLIMITED_PARSER_OPTIONS
from storylake.functions.numbers import zero_if_null
from storylake.plans.archive import fields, files
from storylake.schemas import DATE_PARTITION_SCHEMA, STORY_SCHEMA, STRING, build_schema
from storylake.sources.commits import CommitLog
from storylake.sources.day_table import STORY_PREFIX, rebalance_by_day, day_writer
from storylake.sources.literals import create_literal_df


class CompactionError(RuntimeError):
    """The written table's record counts do not match the source, so it was not published."""


def _build_schema(discovered_fields: list[fields.Field]) -> StructType:
    """Merge the story schema with the discovered fields, widening types as needed."""
    types = {column.name: column.dataType.simpleString() for column in STORY_SCHEMA}
    for field in discovered_fields:
        types[field.name] = fields.wider_type(
            types.get(field.name, fields.VOID), field.sql_type
        )
    return fields.build_table_schema(
        types, ["source_path", "folder_date", *DATE_PARTITION_SCHEMA.names]
    )


def _apply_schema(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into the columns of ``schema``, plus ``source_path`` and ``folder_date``.

    Each record is rewritten with column ordinals as keys and then parsed once, so the cost scales
    with its own field count rather than the table width. String columns keep values verbatim.
    """
    mapping_entries = [
        {
            "key": c.metadata["key"],
            "to": {"label": f'"{i}":', "is_text": c.dataType == STRING},
        }
        for i, c in enumerate(schema)
    ]
    mapping_schema = (
        "array<struct<key: string, to: struct<label: string, is_text: boolean>>>"
    )
    column_mapping = map_from_entries(
        from_json(
            lit(json.dumps(mapping_entries)), mapping_schema, UNLIMITED_PARSER_OPTIONS
        )
    )

    def rewrite_member(member: Column) -> Column:
        target = col("targets")[member.key]
        needs_quoting = (
            ~member.value.startswith('"') & (member.value != "null") & target.is_text
        )
        quoted_value = regexp_extract(
            to_json(array(member.value)), json_objects.QUOTED_STRING_PATTERN, 0
        )
        value = when(needs_quoting, quoted_value).otherwise(member.value)
        return concat(target.label, value)

    members = array_join(
        transform(json_objects.extract_raw_members(col("line")), rewrite_member), ","
    )
    ordinal_schema = StructType(
        [StructField(str(i), column.dataType) for i, column in enumerate(schema)]
    )
    parsed_row = from_json(
        concat(lit("{"), members, lit("}")), ordinal_schema, UNLIMITED_PARSER_OPTIONS
    )
    # Use a scalar subquery so the column mapping is built once rather than for every record.
    mapping_subquery = (
        records_df.sparkSession.range(1, numPartitions=1)
        .select(column_mapping)
        .scalar()
    )
    with_mapping_df = records_df.withColumn("targets", mapping_subquery)
    parsed_df = with_mapping_df.select(inline(array(parsed_row)), "path", "folder_date")
    return parsed_df.toDF(*schema.names, "source_path", "folder_date")


def check_record_counts(written_df: DataFrame, source_counts_df: DataFrame) -> None:
    """Raise ``CompactionError`` if any day's row count differs from the source record count."""
    written_counts_df = written_df.select(
        folder_date().alias("folder_date"), lit(1).alias("rows")
    )
    signed_counts_df = written_counts_df.union(
        source_counts_df.select("folder_date", -col("records"))
    )
    daily_diff_df = signed_counts_df.groupBy("folder_date").agg(
        F.sum("rows").alias("surplus")
    )
    if mismatch := daily_diff_df.filter(col("surplus") != 0).first():
        raise CompactionError(
            f"{mismatch.folder_date} is off by {mismatch.surplus:+d} records"
        )


def compact(objects_df: DataFrame, root: str, prefix: str = STORY_PREFIX) -> None:
    """Publish all current records under ``root``, with all their fields and their source path.

    Each column's metadata stores its original JSON ``key``, since colliding keys must be renamed.
    """
    spark = objects_df.sparkSession
    records_df = files.records(files.get_current_files(objects_df, prefix))
    counts_df = fields.count_fields(records_df, "folder_date")
    schema = _build_schema(fields.discover_fields(counts_df))
    partitioned_df = rebalance_by_day(
        _apply_schema(records_df, schema), "folder_date"
    ).drop("folder_date")
    empty_df = create_literal_df(
        spark,
        [],
        build_schema(build_schema(schema, source_path=STRING), DATE_PARTITION_SCHEMA),
    )

    def write_and_validate(folder: str) -> None:
        day_writer(partitioned_df, "parquet").save(f"{folder}/days")
        empty_df.write.parquet(f"{folder}/schema")
        check_record_counts(_read_snapshot(spark, folder), counts_df)

    commit_log = CommitLog(spark, root)
    commit_log.commit(commit_log.next_number(), write_and_validate)


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest published snapshot of the table."""
    snapshot_paths = CommitLog(spark, root).folders()
    if not snapshot_paths:
        raise FileNotFoundError(f"No compacted table has been published under {root}")
    return _read_snapshot(spark, snapshot_paths[max(snapshot_paths)])


def _read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    # Schema inference would read partition values as numbers, and fails if there are no partitions.
    schema = spark.read.parquet(f"{folder}/schema").schema
    return spark.read.schema(schema).parquet(f"{folder}/days")


def summarize_by_day(compacted_df: DataFrame) -> DataFrame:
    """Compute daily source file, record and story counts and totals for the compacted table."""
    column_by_key = {
        column.metadata.get("key"): column.name for column in compacted_df.schema
    }
    views = col(column_by_key["views"]) if "views" in column_by_key else lit(None)
    return compacted_df.groupBy(*DATE_PARTITION_SCHEMA.names).agg(
        count_distinct("source_path").alias("source_files"),
        count("*").alias("record_count"),
        count_distinct("id").alias("story_count"),
        zero_if_null(F.sum("score")).alias("total_score"),
        zero_if_null(F.sum(array_size("kids"))).alias("total_kids"),
        zero_if_null(F.sum(views.try_cast("bigint"))).alias("total_views"),
    )
