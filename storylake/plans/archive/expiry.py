"""Expiry of object versions that are not needed to restore to a cutoff time or later."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, when

from storylake.functions.numbers import zero_if_null
from storylake.operators.joins import salted_join
from storylake.plans.archive import files
from storylake.sources.scratch import materialize


def expire_versions(objects_df: DataFrame, cutoff: datetime, root: str) -> DataFrame:
    """Write retained versions to ``root/archive`` and a log of expired ones to ``root/expired``.

    A path's base is its latest version before ``cutoff``. Older versions expire as superseded. A
    base that is a delete marker also expires, since no older version remains for it to mask.
    Returns every version's ``action`` and ``size_bytes``. Actions are computed without shuffling
    file bodies. The output directories must not already exist.
    """
    size_bytes = octet_length("body").cast("bigint").alias("size_bytes")
    versions_df = materialize(
        objects_df.select("version_id", "path", "written_at", size_bytes)
    )
    before_cutoff_df = files.filter_written_before(versions_df, cutoff)
    base_versions_df = before_cutoff_df.groupBy("path").agg(
        F.max("version_id").alias("base")
    )
    version = col("version_id")
    base_version = col("base")
    action = (
        when(version < base_version, "expire_superseded")
        .when((version == base_version) & col("size_bytes").isNull(), "expire_marker")
        .otherwise("keep")
    )
    actions_df = materialize(
        salted_join(
            versions_df, base_versions_df, "path", spread_by="version_id", how="left"
        ).select(
            "version_id",
            "path",
            action.alias("action"),
            zero_if_null("size_bytes").alias("size_bytes"),
        )
    )
    expired_df = actions_df.filter(col("action") != "keep")
    objects_df.join(expired_df, "version_id", "left_anti").write.parquet(
        f"{root}/archive"
    )
    expired_df.write.parquet(f"{root}/expired")
    return actions_df
