"""Validate or deduplicate stories, writing clean and quarantined rows to separate tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    size,
    split,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from storylake.functions.dates import epoch_seconds
from storylake.functions.text import is_non_empty
from storylake.operators.latest import latest_per_key
from storylake.schemas import BIGINT, STORY_SCHEMA, STRING, build_schema
from storylake.sources.day_table import DatePartitionedTable

# Among duplicates for a story and date, the row that sorts highest on these columns is the latest.
DEDUP_ORDER_COLUMNS = ("run_ts", "score", "descendants", "title", "url", "by")

REJECTED_STORY_SCHEMA = build_schema(STORY_SCHEMA, reasons=ArrayType(STRING))
DEDUPLICATED_STORY_SCHEMA = build_schema(STORY_SCHEMA, copies=BIGINT)


class CleaningOutput:
    """Two date-partitioned Parquet tables under ``root``: ``kept`` and ``quarantine``."""

    def __init__(self, spark: SparkSession, root: str, valid_schema: StructType):
        self.kept = DatePartitionedTable(
            spark, f"{root}/stories", valid_schema, "parquet"
        )
        self.quarantine = DatePartitionedTable(
            spark, f"{root}/quarantine", REJECTED_STORY_SCHEMA, "parquet"
        )

    def replace(self, valid_rows: DataFrame, rejected_rows: DataFrame) -> None:
        """Overwrite both tables' partitions for every date present in either input."""
        valid_dates = self.kept.replace(valid_rows)
        rejected_dates = self.quarantine.replace(rejected_rows)
        self.kept.empty((rejected_dates - valid_dates) & set(self.kept.dates()))
        self.quarantine.empty(
            (valid_dates - rejected_dates) & set(self.quarantine.dates())
        )


def build_validation_rules() -> dict[str, Column]:
    """Map each violation name to the predicate a valid row must satisfy. A null result fails."""
    kids_count_matches = col("kids_count") == size("kids")
    return {
        "no_id": col("id").isNotNull(),
        "no_title": is_non_empty("title"),
        "no_author": is_non_empty("by"),
        "bad_counts": (col("score") >= 0)
        & (col("descendants") >= 0)
        & kids_count_matches,
        "bad_time": col("time") <= epoch_seconds(col("run_ts")),
    }


def validate(stories: DataFrame, root: str) -> CleaningOutput:
    """Write valid rows unchanged and quarantine the rest, listing all violations in ``reasons``."""
    violations = (
        when(rule, None).otherwise(name)
        for name, rule in build_validation_rules().items()
    )
    checked_rows = stories.withColumn("reasons", concat_ws(",", *violations))
    is_valid = col("reasons") == ""
    output = CleaningOutput(stories.sparkSession, root, STORY_SCHEMA)
    output.replace(
        checked_rows.filter(is_valid),
        checked_rows.filter(~is_valid).withColumn("reasons", split("reasons", ",")),
    )
    return output


def build_validation_report(output: CleaningOutput) -> DataFrame:
    """Count valid rows, rejected rows and each violation per run date from the output tables."""
    rejected_rows = output.quarantine.read().select("run_date", "reasons")
    all_rows = rejected_rows.unionByName(
        output.kept.read().select("run_date"), allowMissingColumns=True
    )
    return all_rows.groupBy("run_date").agg(
        count_if(col("reasons").isNull()).alias("valid_rows"),
        count("reasons").alias("rejected_rows"),
        *(
            count_if(array_contains("reasons", name)).alias(name)
            for name in build_validation_rules()
        ),
    )


def deduplicate(stories: DataFrame, root: str) -> CleaningOutput:
    """Write the latest row for each story and date, and quarantine rows with a null id."""
    has_id = col("id").isNotNull()
    rows = stories.select(*STORY_SCHEMA.names)
    latest_rows = latest_per_key(
        rows.filter(has_id), ["id", "run_date"], DEDUP_ORDER_COLUMNS, copies=count("*")
    )
    output = CleaningOutput(stories.sparkSession, root, DEDUPLICATED_STORY_SCHEMA)
    output.replace(
        latest_rows, rows.filter(~has_id).withColumn("reasons", lit(["no_id"]))
    )
    return output
