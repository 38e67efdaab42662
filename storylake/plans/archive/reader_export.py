"""Refresh each bucket's offline reader from one day's data file."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
    url_encode,
    when,
)

from storylake.functions.dates import validate_date
from storylake.functions.json_objects import JSON_WHITE_SPACE
from storylake.functions.numbers import zero_if_null
from storylake.plans.archive import files
from storylake.plans.reports import reader
from storylake.sources.scratch import materialize
from storylake.sources.task_files import write_text_files

log = logging.getLogger(__name__)


def export_day(versions: DataFrame, day: str, template: str, root: str) -> DataFrame:
    """Write ``root/<bucket>.html`` with all records of the bucket's file for ``day``, verbatim.

    A bucket without that file keeps any existing page and is reported as ``no_stories_yet``. Each
    page is about the size of its single source file. File bodies for other days are not shuffled
    or parsed.
    """
    day_versions = versions.filter(col("folder_date") == validate_date(day))
    current_files = files.get_latest_versions(
        day_versions.select("path", "version_id", "bucket", "body")
    ).dropna()
    record = struct("line_number", btrim("line", lit(JSON_WHITE_SPACE)).alias("text"))
    records = sort_array(collect_list(when(col("record").isNotNull(), record)))["text"]
    json_array = concat(lit("["), array_join(records, ","), lit("]"))
    payloads = materialize(
        files.parse_lines(current_files)
        .groupBy("path", "bucket")
        .agg(count("record").alias("story_count"), json_array.alias("stories_json"))
        .withColumn("stories_json", reader.escape_json_for_script(col("stories_json")))
    )
    file_name = concat(url_encode("bucket"), lit(".html"))
    location = write_text_files(
        payloads, root, file_name, reader.filled(template, col("stories_json"))
    )

    is_ready = col("stories_json").isNotNull()
    buckets = materialize(versions.select("bucket").distinct())
    if missing_count := buckets.count() - payloads.count():
        log.warning("No stories yet for %s in %d buckets", day, missing_count)
    return buckets.join(payloads, "bucket", "left").select(
        "bucket",
        when(is_ready, "ready").otherwise("no_stories_yet").alias("status"),
        zero_if_null("story_count").alias("story_count"),
        "stories_json",
        when(is_ready, location).alias("location"),
    )
