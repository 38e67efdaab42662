"""Point-in-time restores and diffs between file versions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, when

from storylake.operators.ordered import with_previous_value
from storylake.plans.archive import files
from storylake.sources.day_table import STORY_PREFIX


def restore_as_of(
    objects: DataFrame, as_of: datetime, root: str, prefix: str = STORY_PREFIX
) -> DataFrame:
    """Write a snapshot of the lake from just before ``as_of`` under a new ``root``.

    Returns each restored file's version and totals. The ``since`` column shows whether the file
    is unchanged or has since been deleted or replaced.
    """
    earlier_objects = files.filter_written_before(objects, as_of)
    files.write_partitioned_lake(files.get_current_files(earlier_objects, prefix), root)

    restored = files.compute_current_file_totals(earlier_objects, prefix).filter(
        ~col("deleted")
    )
    versions = files.get_data_file_versions(objects, prefix)
    latest_versions = files.get_latest_versions(
        versions.select("path", "version_id", "deleted")
    )
    change_status = (
        when(col("head_id") == col("version_id"), "unchanged")
        .when(col("head_deleted"), "deleted")
        .otherwise("replaced")
    )
    return restored.join(
        latest_versions.toDF("path", "head_id", "head_deleted"), "path"
    ).select(
        "path",
        "version_id",
        "record_count",
        "total_score",
        change_status.alias("since"),
    )


def diff_versions(objects: DataFrame, prefix: str = STORY_PREFIX) -> DataFrame:
    """Count the stories added, removed, rescored and unchanged between consecutive file versions.

    Versions are paired using only their ids, so files with a single version are never parsed.
    """
    versions = files.get_data_file_versions(objects, prefix).select(
        "version_id", "path"
    )
    version_pairs = with_previous_value(
        versions, ["path"], "version_id", "previous_version_id"
    )
    pair_keys = ["version_id", "path", "previous_version_id"]
    pair_bodies = (
        version_pairs.filter(col("previous_version_id").isNotNull())
        .withColumn("side", explode(array("previous_version_id", "version_id")))
        .join(objects.select(col("version_id").alias("side"), "body"), "side")
    )
    is_newer = col("side") == col("version_id")
    score = files.extract_story_field("score")
    flagged = pair_bodies.withColumn("is_deletion", is_newer & col("body").isNull())
    stories = (
        files.parse_lines(flagged, ["id", "score"])
        .groupBy(*pair_keys, files.extract_story_field("id").alias("id"))
        .agg(
            bool_or(~is_newer).alias("was_in"),
            bool_or(is_newer).alias("is_in"),
            F.max(when(is_newer, score))
            .eqNullSafe(F.max(when(~is_newer, score)))
            .alias("same"),
            bool_or("is_deletion").alias("is_deletion"),
        )
    )
    in_old = col("was_in")
    in_new = col("is_in")
    same_score = col("same")
    change_conditions = {
        "added": ~in_old,
        "removed": ~in_new,
        "rescored": in_old & in_new & ~same_score,
        "unchanged": in_old & in_new & same_score,
    }
    return stories.groupBy(*pair_keys).agg(
        *(
            count(when(condition, col("id"))).alias(name)
            for name, condition in change_conditions.items()
        ),
        bool_or("is_deletion").alias("is_deletion"),
    )
