"""Archive completeness checks and reconciliation of manifests against data files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    unix_date,
    unix_seconds,
    when,
)

from storylake.functions import json_objects
from storylake.functions.dates import utc_date
from storylake.operators.latest import latest_per_key
from storylake.plans.archive import files
from storylake.schemas import MANIFEST_SCHEMA, MANIFEST_VERSION_SCHEMA
from storylake.sources.day_table import STORY_PREFIX, DatePartitionedTable


def get_latest_manifest_entries(
    manifests_df: DataFrame, quarantine_root: str
) -> DataFrame:
    """Return the latest valid manifest entry for each path, and quarantine malformed manifests."""
    parsed_df = json_objects.with_json_object(
        manifests_df, "body", "claim", MANIFEST_SCHEMA.names
    )
    parsed_df = parsed_df.withColumn(
        "claim", json_objects.as_struct("claim", MANIFEST_SCHEMA)
    )
    is_valid = col("claim.s3_path").isNotNull()
    malformed_df = parsed_df.filter(~is_valid).withColumn(
        "date", utc_date(unix_seconds("written_at"))
    )
    quarantine = DatePartitionedTable(
        manifests_df.sparkSession, quarantine_root, MANIFEST_VERSION_SCHEMA
    )
    quarantine.overwrite(malformed_df, date_column="date")
    entries_df = parsed_df.filter(is_valid).select(
        col("claim.s3_path").alias("path"),
        "manifest_id",
        col("claim.record_count").alias("claimed_count"),
        col("claim.top_score").alias("claimed_top"),
    )
    return latest_per_key(entries_df, ["path"], ["manifest_id"])


def reconcile(
    manifests_df: DataFrame,
    objects_df: DataFrame,
    quarantine_root: str,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Return manifest and actual metrics and a ``verdict`` for each path with a file or manifest."""
    existing_df = files.compute_current_file_totals(objects_df, prefix).filter(
        ~col("deleted")
    )
    actual_df = existing_df.select(
        "path",
        col("record_count").alias("actual_count"),
        col("top_score").alias("actual_top"),
    )
    verdict = (
        when(col("actual_count").isNull(), "no_file")
        .when(col("manifest_id").isNull(), "no_manifest")
        .when(~col("claimed_count").eqNullSafe(col("actual_count")), "count_differs")
        .when(col("claimed_top") != col("actual_top"), "score_differs")
        .otherwise("ok")
    )
    joined_df = get_latest_manifest_entries(manifests_df, quarantine_root).join(
        actual_df, "path", "full"
    )
    return joined_df.withColumn("verdict", verdict).select(
        "path", "claimed_count", "actual_count", "claimed_top", "actual_top", "verdict"
    )


def missing_days(objects_df: DataFrame, prefix: str = STORY_PREFIX) -> DataFrame:
    """Return the dates in the archive's range for which a bucket has no records, with a reason."""
    state = (
        when(col("deleted"), "deleted")
        .when(col("record_count") == 0, "empty")
        .otherwise("loaded")
    )
    # A bucket has one data file per date, so the map size is bounded by the number of dates.
    state_by_date = map_from_entries(collect_list(struct("folder_date", state)))
    buckets_df = (
        files.compute_current_file_totals(objects_df, prefix)
        .groupBy("bucket")
        .agg(state_by_date.alias("states"))
    )

    epoch_day = unix_date(col("folder_date").try_cast("date"))
    day_range = (
        files.get_data_file_versions(objects_df, prefix)
        .agg(sequence(F.min(epoch_day), F.max(epoch_day)))
        .scalar()
    )
    expected_df = buckets_df.withColumn("span", day_range).withColumn(
        "day", explode("span")
    )
    run_date = date_from_unix_date("day").cast("string")
    reason = coalesce(col("states")[run_date], lit("never_written"))
    daily_status_df = expected_df.select(
        "bucket", run_date.alias("run_date"), reason.alias("reason")
    )
    return daily_status_df.filter(col("reason") != "loaded")
