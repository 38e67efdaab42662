"""Domain growth and share metrics, computed from per-domain aggregates rather than raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from storylake.functions.dates import LAST_WEEK_LOOKBACK_DAYS, THIS_WEEK_LOOKBACK_DAYS
from storylake.functions.numbers import zero_if_null
from storylake.functions.text import is_non_empty
from storylake.operators.calendar import with_calendar
from storylake.operators.ordered import top_per_group, with_prefix_sums


def compute_velocity_history(
    stories: DataFrame, min_stories: int = 3, top_n: int = 20
) -> DataFrame:
    """Rank the top domains by week-over-week change in row count, as of each run date."""
    daily_counts = (
        stories.filter(is_non_empty("domain"))
        .groupBy("domain", "run_date")
        .count()
        .withColumn("ever", F.sum("count").over(Window.partitionBy("domain")))
        .filter(col("ever") >= min_stories)
    )
    # Explode each daily count to every date whose two-week lookback includes it. The window has
    # already partitioned the data by domain, so summing the exploded rows needs no extra shuffle.
    exploded = daily_counts.withColumn(
        "age", explode(sequence(lit(0), lit(LAST_WEEK_LOOKBACK_DAYS)))
    )
    exploded = exploded.withColumn(
        "run_date", date_add("run_date", "age").cast("string")
    )
    is_this_week = col("age") <= THIS_WEEK_LOOKBACK_DAYS
    this_week_count = zero_if_null(F.sum(when(is_this_week, col("count"))))
    last_week_count = zero_if_null(F.sum(when(~is_this_week, col("count"))))
    weekly_counts = (
        with_calendar(exploded, stories)
        .groupBy(col("run_date").alias("as_of"), "domain")
        .agg(
            this_week_count.alias("stories_this_week"),
            last_week_count.alias("stories_last_week"),
            (this_week_count - last_week_count).alias("week_delta"),
        )
        .filter(col("stories_this_week") >= min_stories)
    )
    top_domains = top_per_group(
        weekly_counts, ["as_of"], [desc("week_delta"), "domain"], top_n
    )
    return top_domains.select("as_of", "rank", *weekly_counts.columns[1:])


def detect_spike_days(
    stories: DataFrame, min_stories: int = 3, factor: float = 3, baseline_days: int = 7
) -> DataFrame:
    """Find days when a domain's story count exceeds ``factor`` times its mean over prior run dates."""
    daily_counts = (
        stories.filter(is_non_empty("domain"))
        .groupBy("domain", "run_date")
        .agg(count_distinct("id").alias("story_count"))
    )
    baseline_window = (
        Window.partitionBy("domain")
        .orderBy("day_number")
        .rangeBetween(-baseline_days, -1)
    )
    story_count = col("story_count")
    baseline_total = col("earlier")
    return (
        with_calendar(daily_counts, stories)
        .withColumn("earlier", zero_if_null(F.sum(story_count).over(baseline_window)))
        .filter(col("day_number") >= baseline_days)
        .filter(
            (story_count >= min_stories)
            & (story_count * baseline_days > baseline_total * factor)
        )
        .select(
            *daily_counts.columns, (baseline_total / baseline_days).alias("baseline")
        )
    )


def compute_monthly_shares(stories: DataFrame) -> DataFrame:
    """Rank each month's domains by total story score, with their share and cumulative share."""
    month_keys = ["year", "month"]
    domain_totals = (
        stories.filter(col("id").isNotNull() & is_non_empty("domain"))
        .groupBy(*month_keys, "domain", "id")
        .agg(F.max(zero_if_null("score")).alias("score"))
        .groupBy(*month_keys, "domain")
        .agg(count("*").alias("story_count"), F.sum("score").alias("total_score"))
    )
    total_score = col("total_score")
    ranked = with_prefix_sums(
        domain_totals,
        month_keys,
        [total_score.desc(), "domain"],
        domains_ahead=lit(1),
        points_ahead=total_score,
    )
    monthly_totals = ranked.groupBy(*month_keys).agg(
        F.sum(total_score).alias("month_points")
    )
    return ranked.join(broadcast(monthly_totals), month_keys).select(
        *domain_totals.columns,
        (col("domains_ahead") + 1).alias("rank"),
        try_divide(total_score, "month_points").alias("share"),
        try_divide(col("points_ahead") + total_score, "month_points").alias(
            "cumulative_share"
        ),
    )
