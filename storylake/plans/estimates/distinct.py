"""Approximate distinct counts using theta sketches.

A theta sketch retains the smallest hashes of its input. It is exact until it reaches capacity,
can be merged with other sketches, and is unaffected by duplicates or row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)
from pyspark.sql.types import BinaryType

from storylake.functions.dates import utc_date
from storylake.functions.text import null_if_empty, is_non_empty
from storylake.plans.estimates.lanes import group_with_salt
from storylake.schemas import STRING, build_schema
from storylake.sources.commits import MergeOnReadTable

# 2 ** 14 hashes take 128 KiB and give a relative standard error of 0.8%.
LG_SKETCH_SIZE = 14


def _build_sketch(column: Column | str) -> Column:
    return theta_sketch_agg(column, LG_SKETCH_SIZE)


def _merge_sketches(sketches: Column | str) -> Column:
    return theta_union_agg(sketches, LG_SKETCH_SIZE)


def estimate_daily_reach(stories: DataFrame) -> DataFrame:
    """Return each day's exact row count and approximate distinct stories, authors and domains.

    Sketches are shuffled instead of raw values.
    """
    metric_columns = {
        "approx_stories": col("id"),
        "approx_authors": null_if_empty("by"),
        "approx_domains": null_if_empty("domain"),
    }
    partial_sketches = group_with_salt(stories, "run_date").agg(
        count("*").alias("row_count"),
        *(_build_sketch(column).alias(name) for name, column in metric_columns.items()),
    )
    return partial_sketches.groupBy("run_date").agg(
        F.sum("row_count").alias("row_count"),
        *(
            theta_sketch_estimate(_merge_sketches(name)).alias(name)
            for name in metric_columns
        ),
    )


class CommenterSketches:
    """A table under ``root`` with one sketch of the active commenters per UTC date."""

    def __init__(self, spark: SparkSession, root: str):
        schema = build_schema(activity_date=STRING, authors=BinaryType())
        self.table = MergeOnReadTable(spark, root, schema, ["activity_date"])

    def add(self, comments: DataFrame) -> None:
        """Merge comments into the daily sketches. Late and duplicate comments are safe to add."""
        valid_comments = comments.filter(col("time").isNotNull() & is_non_empty("by"))
        dated_comments = valid_comments.withColumn(
            "activity_date", utc_date(col("time"))
        )
        partial_sketches = group_with_salt(dated_comments, "activity_date").agg(
            _build_sketch("by").alias("authors")
        )
        merged = (
            partial_sketches.withColumn("touched", lit(True))
            .unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy("activity_date")
            .agg(
                _merge_sketches("authors").alias("authors"),
                bool_or("touched").alias("touched"),
            )
        )
        self.table.merge(self.table.log.next_number(), merged.filter("touched"))

    def active_authors(self, window_days: Sequence[int] = (1, 7, 30)) -> DataFrame:
        """Estimate distinct commenters over trailing windows ending on each date with comments."""
        day_offsets = explode(sequence(lit(0), lit(max(window_days) - 1)))
        age = col("age")
        estimates = (
            theta_sketch_estimate(
                _merge_sketches(when(age < days, col("authors")))
            ).alias(f"authors_{days}d")
            for days in window_days
        )
        return (
            self.table.read()
            .withColumn("age", day_offsets)
            .groupBy(
                date_add("activity_date", age).cast("string").alias("activity_date")
            )
            .agg(F.min(age).alias("youngest"), *estimates)
            .filter(col("youngest") == 0)
            .drop("youngest")
        )
