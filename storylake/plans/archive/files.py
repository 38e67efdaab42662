"""Extraction of data files, lines and records from versioned storage objects.

A *data file* is a bucket's ``stories.json`` in a date partition. A *record* is a line of that file
containing one complete JSON object. A version with a null body is a delete marker.
"""

import logging
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from storylake.functions import json_objects
from storylake.functions.dates import date_partition_columns
from storylake.functions.numbers import zero_if_null
from storylake.functions.text import stripped
from storylake.operators.calendar import run_dates
from storylake.operators.latest import latest_per_key
from storylake.schemas import (
    DATE_PARTITION_SCHEMA,
    INT,
    STORY_SCHEMA,
    STRING,
    build_schema,
)
from storylake.sources.day_table import (
    STORY_PREFIX,
    DatePartitionedTable,
    rebalance_by_day,
    day_writer,
)
from storylake.sources.scratch import materialize

log = logging.getLogger(__name__)

DATA_FILE_PATTERN = r"year=(\d{4})/month=(\d\d)/day=(\d\d)/stories\.json\z"

MALFORMED_LINE_SCHEMA = build_schema(path=STRING, line_number=INT, line=STRING)


def filter_written_before(objects_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the object versions written strictly before ``cutoff``."""
    return objects_df.filter(col("written_at") < lit(cutoff))


def build_lake_root_pattern(prefix: str) -> str:
    """Build a regex that matches the start of a path under ``prefix`` and captures the bucket."""
    return r"\As3://([^/]+)/" + "".join(
        f"{re.escape(part)}/" for part in prefix.split("/") if part
    )


def get_data_file_versions(
    objects_df: DataFrame, prefix: str = STORY_PREFIX
) -> DataFrame:
    """Return all data file versions, with ``bucket``, ``folder_date`` and ``deleted`` added."""
    path_pattern = build_lake_root_pattern(prefix) + DATA_FILE_PATTERN
    versions_df = objects_df.filter(col("path").rlike(path_pattern)).withColumns(
        {
            "bucket": regexp_extract("path", path_pattern, 1),
            "folder_date": regexp_replace("path", path_pattern, "$2-$3-$4"),
            "deleted": col("body").isNull(),
        }
    )
    return versions_df.filter(col("folder_date").try_cast("date").isNotNull())


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each path, including delete markers."""
    return latest_per_key(versions_df, ["path"], ["version_id"])


def get_current_files(objects_df: DataFrame, prefix: str = STORY_PREFIX) -> DataFrame:
    """Return the latest version of each data file that still exists, including empty files."""
    versions_df = get_data_file_versions(objects_df, prefix).select(
        "path", "version_id", "folder_date", "body"
    )
    return get_latest_versions(versions_df).filter(col("body").isNotNull())


def compute_current_file_totals(
    objects_df: DataFrame, prefix: str = STORY_PREFIX
) -> DataFrame:
    """Return ``compute_file_totals`` for each data file's latest version, including delete markers.

    Aggregating every version map-side is cheaper than shuffling file bodies to find the latest.
    """
    return get_latest_versions(
        compute_file_totals(get_data_file_versions(objects_df, prefix))
    )


def parse_lines(files_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Explode ``body`` into a 1-based ``line_number``, ``line`` and its parsed ``record`` or null.

    ``record`` holds the values of ``keys``. An empty or deleted file yields one blank line, so
    every file still appears in downstream aggregations.
    """
    lines = split(coalesce("body", lit("")), "\n")
    exploded_df = files_df.select(
        "*", posexplode(lines).alias("line_number", "line")
    ).drop("body")
    numbered_df = exploded_df.withColumn("line_number", col("line_number") + 1)
    return json_objects.with_json_object(numbered_df, "line", "record", keys)


def records(files_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the rows of ``parse_lines`` that contain a valid record."""
    return parse_lines(files_df, keys).filter(col("record").isNotNull())


def extract_story_field(name: str) -> Column:
    """Extract a story field from ``record`` as its declared type."""
    return json_objects.field("record", name, STORY_SCHEMA[name].dataType)


def compute_file_totals(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with its ``record_count``, ``top_score`` and ``total_score``."""
    group_cols = [name for name in files_df.columns if name != "body"]
    return (
        parse_lines(files_df, ["score"])
        .groupBy(*group_cols)
        .agg(
            count("record").alias("record_count"),
            zero_if_null(F.max(extract_story_field("score"))).alias("top_score"),
            zero_if_null(F.sum(extract_story_field("score"))).alias("total_score"),
        )
    )


def scan_stories(
    objects_df: DataFrame, quarantine_root: str, prefix: str = STORY_PREFIX
) -> DataFrame:
    """Return the current records as story rows, and quarantine malformed non-blank lines."""
    is_malformed = col("record").isNull() & (stripped(col("line")) != "")
    parsed_df = materialize(
        parse_lines(get_current_files(objects_df, prefix), STORY_SCHEMA.names).select(
            "path",
            "folder_date",
            "line_number",
            when(is_malformed, col("line")).alias("line"),
            json_objects.as_struct("record", STORY_SCHEMA).alias("story"),
        )
    )
    quarantine = DatePartitionedTable(
        objects_df.sparkSession, quarantine_root, MALFORMED_LINE_SCHEMA
    )
    scanned_dates = run_dates(parsed_df, "folder_date")
    if quarantine.replace(
        parsed_df.filter(col("line").isNotNull()), scanned_dates, "folder_date"
    ):
        log.warning("Some lines of the archive are unreadable; see %s", quarantine_root)
    stories_df = parsed_df.filter(col("story").isNotNull())
    with_partition_cols_df = stories_df.withColumns(
        date_partition_columns(col("folder_date"))
    )
    return with_partition_cols_df.select(
        "path", "story.*", *DATE_PARTITION_SCHEMA.names
    )


def write_partitioned_lake(
    files_df: DataFrame,
    root: str,
    mode: str = "errorifexists",
    for_story_table: bool = False,
) -> None:
    """Write the files of all buckets to one date-partitioned lake, keeping records verbatim.

    Other lines are written as blank lines, which readers skip, so a day without valid records still
    gets a partition directory. Spark's JSON tables skip records with very long keys, so
    ``for_story_table`` truncates those keys; the story table has no columns for them anyway.
    """
    line = (
        json_objects.truncate_long_keys(col("line")) if for_story_table else col("line")
    )
    output_line = when(col("record").isNotNull(), line).otherwise("")
    partitioned_df = rebalance_by_day(
        parse_lines(files_df).select(output_line.alias("line"), "folder_date"),
        "folder_date",
    )
    writer = day_writer(partitioned_df.drop("folder_date"), "text")
    writer.option("partitionOverwriteMode", "static").mode(mode).save(root)
