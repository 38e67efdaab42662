"""Story author metrics: totals, top domains and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    trunc,
)

from storylake.functions.numbers import zero_if_null, descending_sort_key
from storylake.functions.text import is_non_empty
from storylake.operators.joins import salted_join
from storylake.operators.ordered import value_at_position, with_cumulative_counts


def _filter_authored_stories(stories: DataFrame) -> DataFrame:
    return stories.filter(is_non_empty("by")).withColumnRenamed("by", "author")


def compute_author_totals(stories: DataFrame) -> DataFrame:
    """Compute per-author totals, counting each story once at its peak score and comment count.

    The median is computed from a histogram of peak scores, which avoids collecting all of a
    prolific author's stories in a single task.
    """
    run_date = col("run_date").cast("date")
    story_peaks = (
        _filter_authored_stories(stories)
        .filter(col("id").isNotNull())
        .groupBy("author", "id")
        .agg(
            F.max(zero_if_null("score")).alias("peak"),
            F.max(zero_if_null("descendants")).alias("comments"),
            F.min(run_date).alias("first"),
            F.max(run_date).alias("last"),
        )
    )
    histogram = story_peaks.groupBy("author", "peak").agg(
        count("*").alias("count"),
        F.sum("comments").alias("comments"),
        F.min("id").alias("id"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    median_low, median_high = (
        value_at_position("peak", (col("group_count") + offset) / 2)
        for offset in (0, 1)
    )
    return (
        with_cumulative_counts(histogram, ["author"], "peak")
        .groupBy("author")
        .agg(
            F.sum("count").alias("story_count"),
            F.sum(col("peak") * col("count")).alias("total_score"),
            F.sum("comments").alias("total_comments"),
            (median_low / 2 + median_high / 2).alias("median_score"),
            max_by("id", "peak").alias("best_id"),
            F.min("first").cast("string").alias("first_seen"),
            F.max("last").cast("string").alias("last_seen"),
        )
    )


def get_top_domain_per_author(stories: DataFrame) -> DataFrame:
    """Return each author's most-linked domain and that pair's share of author and domain stories.

    High values for both ``author_share`` and ``domain_share`` suggest self-promotion.
    """
    pair_counts = (
        _filter_authored_stories(stories)
        .filter(col("id").isNotNull() & is_non_empty("domain"))
        .groupBy("author", "domain")
        .agg(count_distinct("id").alias("pair_stories"))
    )
    top_domain = F.min(struct(descending_sort_key("pair_stories"), "domain"))
    author_stats = pair_counts.groupBy("author").agg(
        top_domain["domain"].alias("domain"),
        F.max("pair_stories").alias("pair_stories"),
        F.sum("pair_stories").alias("author_stories"),
        count("*").alias("domain_count"),
    )
    domain_totals = pair_counts.groupBy("domain").agg(
        F.sum("pair_stories").alias("domain_stories")
    )
    return salted_join(
        author_stats, domain_totals, "domain", spread_by="author"
    ).select(
        "author",
        "domain",
        "pair_stories",
        (col("pair_stories") / col("author_stories")).alias("author_share"),
        (col("pair_stories") / col("domain_stories")).alias("domain_share"),
        "domain_count",
    )


def compute_cohort_retention(stories: DataFrame) -> DataFrame:
    """Compute weekly author retention, with cohorts defined by first active week."""
    week_start = trunc("run_date", "week")
    active_weeks = (
        _filter_authored_stories(stories)
        .select("author", week_start.alias("week"))
        .distinct()
    )
    cohort_week = F.min("week").over(Window.partitionBy("author"))

    def weeks_since_cohort(week: Column | str) -> Column:
        return (datediff(week, "cohort") / 7).cast("int")

    # Each cohort's map has one entry per week, so its size is bounded by the date range.
    cohorts = (
        active_weeks.withColumn("cohort", cohort_week)
        .groupBy("cohort", weeks_since_cohort("week").alias("offset"))
        .count()
        .groupBy("cohort")
        .agg(map_from_entries(collect_list(struct("offset", "count"))).alias("active"))
        .withColumn(
            "last_offset", weeks_since_cohort(stories.agg(F.max(week_start)).scalar())
        )
    )
    cohort_size = col("active")[0]
    active_count = zero_if_null(col("active")[col("week_offset")])
    return cohorts.withColumn(
        "week_offset", explode(sequence(lit(0), "last_offset"))
    ).select(
        col("cohort").cast("string").alias("cohort_week"),
        "week_offset",
        cohort_size.alias("cohort_size"),
        active_count.alias("active_authors"),
        (active_count / cohort_size).alias("retention"),
    )
