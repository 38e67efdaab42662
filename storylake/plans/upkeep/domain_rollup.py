"""An incrementally refreshed daily summary per domain that handles late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from storylake.functions.dates import build_date_filter
from storylake.functions.text import is_non_empty
from storylake.operators.calendar import run_dates
from storylake.schemas import BIGINT, STRING, build_schema
from storylake.sources.day_table import DatePartitionedTable

DOMAIN_ROLLUP_SCHEMA = build_schema(
    run_date=STRING,
    domain=STRING,
    story_count=BIGINT,
    distinct_stories=BIGINT,
    total_score=BIGINT,
    best_score=BIGINT,
    total_comments=BIGINT,
)


class DomainRollup:
    """Daily domain aggregates, stored as date-partitioned Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = DatePartitionedTable(spark, root, DOMAIN_ROLLUP_SCHEMA, "parquet")

    def read(self) -> DataFrame:
        """Return one row per run date and domain."""
        return self.table.read().select(*DOMAIN_ROLLUP_SCHEMA.names)

    def refresh(self, stories: DataFrame, batch: DataFrame) -> list[str]:
        """Recompute the dates in ``batch`` from ``stories``, which must already include the batch.

        Distinct counts are not additive across batches, and recomputing whole days makes the
        refresh idempotent. Other dates are not written, nor read if ``stories`` is partitioned
        by date. Returns the refreshed dates.
        """
        affected_dates = run_dates(batch)
        summary = (
            stories.filter(
                build_date_filter(lambda day: day.isin(affected_dates))
                & is_non_empty("domain")
            )
            .groupBy("run_date", "domain")
            .agg(
                count("*").alias("story_count"),
                count_distinct("id").alias("distinct_stories"),
                F.sum("score").alias("total_score"),
                F.max("score").alias("best_score"),
                F.sum("descendants").alias("total_comments"),
            )
        )
        self.table.replace(summary, affected_dates)
        return affected_dates
