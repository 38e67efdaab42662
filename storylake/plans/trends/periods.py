"""Story aggregates by day, month, year, weekday and hour."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from storylake.functions.dates import utc_hour, utc_weekday
from storylake.functions.numbers import HIT_SCORE_THRESHOLD, zero_if_null
from storylake.functions.text import null_if_empty
from storylake.operators.ordered import value_at_position, with_cumulative_counts
from storylake.schemas import DATE_PARTITION_SCHEMA


def compute_calendar_totals(stories: DataFrame) -> DataFrame:
    """Roll up row count, mean score and distinct counts by day, month, year and overall.

    Distinct stories, authors and domains each use a separate rollup over one narrow column. In a
    single rollup, Spark would copy the whole row for every combination of level and distinct count.
    """
    date_columns = DATE_PARTITION_SCHEMA.names
    rollup = stories.rollup(*date_columns)
    aggregates = [
        rollup.agg(count("*").alias("row_count"), avg("score").alias("avg_score")),
        rollup.agg(count_distinct("id").alias("story_count")),
        rollup.agg(count_distinct(null_if_empty("by")).alias("author_count")),
        rollup.agg(count_distinct(null_if_empty("domain")).alias("domain_count")),
        # Guarantee a grand total row, which a rollup omits on empty input.
        stories.limit(0).agg(count("*").alias("row_count")),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aggregates
    )
    count_columns = ("row_count", "story_count", "author_count", "domain_count")
    level_candidates = (
        when(col(name).isNotNull(), name) for name in reversed(date_columns)
    )
    return metrics.groupBy(
        coalesce(*level_candidates, lit("all")).alias("level"), *date_columns
    ).agg(
        *(zero_if_null(F.max(name)).alias(name) for name in count_columns),
        F.max("avg_score").alias("avg_score"),
    )


def compute_score_percentiles(
    stories: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles from each day's score histogram."""
    histogram = stories.groupBy("run_date", "score").agg(count("score").alias("count"))
    percentile_columns = (
        value_at_position("score", col("group_count") * percent / 100).alias(
            f"p{percent}"
        )
        for percent in percentiles
    )
    return (
        with_cumulative_counts(histogram, ["run_date"], "score")
        .groupBy("run_date")
        .agg(F.sum("count").alias("scored_rows"), *percentile_columns)
    )


def summarize_posting_hours(
    stories: DataFrame, hit_threshold: int = HIT_SCORE_THRESHOLD
) -> DataFrame:
    """Summarize story counts and peak scores by UTC weekday and hour of submission."""
    submissions = (
        stories.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("time").alias("time"), F.max("score").alias("peak"))
        .dropna(subset="time")
    )
    submitted_at = col("time")
    return submissions.groupBy(
        utc_weekday(submitted_at).alias("weekday"), utc_hour(submitted_at).alias("hour")
    ).agg(
        count("*").alias("story_count"),
        avg("peak").alias("avg_peak_score"),
        count_if(col("peak") > hit_threshold).alias("hit_count"),
    )
