"""The thirteen standard reports. Each takes story rows and returns results in display order.

Stories are not deduplicated, so one that stays listed for three days is counted three times.
Every ranking has tie-breakers, which makes the reports deterministic. A sort with a limit
keeps only that many rows per task, so no report performs a full sort of the lake.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from storylake.functions.dates import (
    in_date_partition,
    in_this_or_last_week,
    in_this_week,
)
from storylake.functions.numbers import (
    HIT_SCORE_THRESHOLD,
    descending_sort_key,
    rounded_quotient,
)
from storylake.functions.text import is_non_empty
from storylake.operators.calendar import prune_to_latest_days

# Exclusive upper bounds of the score buckets (the last is unbounded), and their labels.
SCORE_BUCKET_BOUNDARIES = (50, 100, 200, 500, 1000)
SCORE_BUCKET_LABELS = ("0-49", "50-99", "100-199", "200-499", "500-999", "1000+")


def _get_top_n(df: DataFrame, sort_col: str, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``sort_col``; other columns break ties, left to right."""
    tie_breakers = (asc_nulls_last(name) for name in df.columns if name != sort_col)
    return df.orderBy(desc_nulls_last(sort_col), *tie_breakers).limit(limit)


def get_top_stories(
    stories_df: DataFrame, snapshot_date: str, limit: int = 10
) -> DataFrame:
    """Return the highest-scoring rows for one snapshot date."""
    snapshot_df = stories_df.filter(in_date_partition(snapshot_date)).select(
        "id",
        "title",
        "url",
        "domain",
        col("by").alias("author"),
        "score",
        col("descendants").alias("total_comments"),
        col("kids_count").alias("direct_replies"),
    )
    return _get_top_n(snapshot_df, "score", limit)


def get_headlines(
    stories_df: DataFrame, snapshot_date: str, limit: int = 10
) -> DataFrame:
    """Return a compact version of ``get_top_stories`` for display, without ids or URLs."""
    snapshot_df = stories_df.filter(in_date_partition(snapshot_date)).select(
        "id",
        "title",
        "domain",
        col("by").alias("author"),
        "score",
        col("descendants").alias("comments"),
    )
    return _get_top_n(snapshot_df, "score", limit).drop("id")


def compute_daily_metrics(stories_df: DataFrame) -> DataFrame:
    """Compute volume, score and data quality metrics per run date. Also supports streaming."""
    return stories_df.groupBy("run_date").agg(
        count("*").alias("story_count"),
        avg("score").alias("avg_score"),
        F.max("score").alias("max_score"),
        F.sum("descendants").alias("total_comments"),
        count_if(~is_non_empty("url")).alias("missing_url"),
        count_if(~is_non_empty("by")).alias("missing_author"),
        count_if(~is_non_empty("title")).alias("missing_title"),
        count_if(col("score") == 0).alias("zero_score"),
    )


def compute_snapshot_stats(
    stories_df: DataFrame, year: str, months: Sequence[str], limit: int = 30
) -> DataFrame:
    """Compute row count, mean and max score and comment total for the latest days in ``months``."""
    period_df = stories_df.filter((col("year") == year) & col("month").isin(*months))
    daily_df = compute_daily_metrics(period_df).select(
        "run_date", "story_count", "avg_score", "max_score", "total_comments"
    )
    return _get_top_n(daily_df, "run_date", limit)


def field_audit(stories_df: DataFrame) -> DataFrame:
    """Count rows with a missing URL, author or title or a zero score per day, newest first."""
    daily_df = compute_daily_metrics(stories_df).select(
        "run_date",
        col("story_count").alias("total"),
        "missing_url",
        "missing_author",
        "missing_title",
        "zero_score",
    )
    return daily_df.orderBy(desc("run_date"))


def get_top_domains(stories_df: DataFrame, as_of: str, limit: int = 20) -> DataFrame:
    """Return the domains with the highest total score since seven days before ``as_of``."""
    domains_df = (
        stories_df.filter(is_non_empty("domain") & in_this_week(as_of))
        .groupBy("domain")
        .agg(
            count("*").alias("story_count"),
            F.sum("score").alias("total_score"),
            avg("score").alias("avg_score"),
            F.max("score").alias("best_score"),
        )
    )
    return _get_top_n(domains_df, "total_score", limit)


def domain_velocity(
    stories_df: DataFrame, as_of: str, min_stories: int = 3, limit: int = 20
) -> DataFrame:
    """Return the top domains by week-over-week row growth, counting both weeks in one scan."""
    is_this_week = in_this_week(as_of)
    recent_score = when(is_this_week, col("score"))
    mean_score = rounded_quotient(F.sum(recent_score), count(recent_score), 1)
    domains_df = (
        stories_df.filter(is_non_empty("domain") & in_this_or_last_week(as_of))
        .groupBy("domain")
        .agg(
            count_if(is_this_week).alias("stories_this_week"),
            count_if(~is_this_week).alias("stories_last_week"),
            (count_if(is_this_week) - count_if(~is_this_week)).alias("week_delta"),
            mean_score.alias("avg_score_this_week"),
        )
        .filter(col("stories_this_week") >= min_stories)
    )
    return _get_top_n(domains_df, "week_delta", limit)


def self_posts(
    stories_df: DataFrame, score_above: int = 100, limit: int = 50
) -> DataFrame:
    """Return the highest-scoring posts without a URL."""
    posts_df = stories_df.filter(
        ~is_non_empty("url") & (col("score") > score_above)
    ).select(
        "id",
        "title",
        col("by").alias("author"),
        "score",
        col("descendants").alias("comments"),
        "run_date",
    )
    return _get_top_n(posts_df, "score", limit)


def prolific_authors(
    stories_df: DataFrame, score_above: int = 50, limit: int = 25
) -> DataFrame:
    """Return the authors with the most rows whose score exceeds ``score_above``."""
    authors_df = (
        stories_df.filter(is_non_empty("by") & (col("score") > score_above))
        .groupBy(col("by").alias("author"))
        .agg(
            count("*").alias("stories_in_top"),
            avg("score").alias("avg_score"),
            F.max("score").alias("best_score"),
            F.sum("descendants").alias("total_comments_generated"),
        )
    )
    return _get_top_n(authors_df, "stories_in_top", limit)


def author_consistency(
    stories_df: DataFrame, days_above: int = 3, limit: int = 20
) -> DataFrame:
    """Return the authors who appear on the most distinct run dates."""
    authors_df = (
        stories_df.filter(is_non_empty("by"))
        .groupBy(col("by").alias("author"))
        .agg(
            count_distinct("run_date").alias("days_active"),
            count("*").alias("total_stories"),
            avg("score").alias("avg_score"),
        )
        .filter(col("days_active") > days_above)
    )
    return _get_top_n(authors_df, "days_active", limit)


def score_per_comment(
    stories_df: DataFrame, score_above: int = HIT_SCORE_THRESHOLD, limit: int = 20
) -> DataFrame:
    """Return the high-scoring stories with the highest score-to-comment ratio."""
    score = col("score")
    comments = col("descendants")
    ratios_df = stories_df.filter((score > score_above) & (comments > 0)).select(
        "id",
        "title",
        "domain",
        "score",
        comments.alias("comments"),
        rounded_quotient(score, comments, 2).alias("score_per_comment"),
        "run_date",
    )
    return _get_top_n(ratios_df, "score_per_comment", limit)


def reply_structure(
    stories_df: DataFrame, comments_above: int = 50, limit: int = 20
) -> DataFrame:
    """Compare direct and nested reply counts for the large threads with the most direct replies."""
    threads_df = stories_df.filter(col("descendants") > comments_above).select(
        "id",
        "title",
        "score",
        col("kids_count").alias("direct_replies"),
        col("descendants").alias("total_tree"),
        (col("descendants") - col("kids_count")).alias("nested_comments"),
        "run_date",
    )
    return _get_top_n(threads_df, "direct_replies", limit)


def score_buckets(stories_df: DataFrame) -> DataFrame:
    """Compute row count and mean comments per score bucket. Null scores go in the last bucket."""
    bucket_index = coalesce(
        *(
            when(col("score") < bound, index)
            for index, bound in enumerate(SCORE_BUCKET_BOUNDARIES)
        ),
        lit(len(SCORE_BUCKET_BOUNDARIES)),
    )
    label = lit(list(SCORE_BUCKET_LABELS))[col("band")]
    return (
        stories_df.groupBy(bucket_index.alias("band"))
        .agg(count("*").alias("story_count"), avg("descendants").alias("avg_comments"))
        .orderBy("band")
        .select(label.alias("score_bucket"), "story_count", "avg_comments")
    )


def daily_winner(stories_df: DataFrame, limit: int = 30) -> DataFrame:
    """Return the top-scoring row for each of the latest days, or nulls if a day has no scores."""
    # Structs sort nulls first, so an is-null flag before each tie-breaker sorts them last.
    sort_keys = [descending_sort_key("score").alias("behind"), col("score")]
    for name in ("id", "title", "domain", "by"):
        sort_keys += [col(name).isNull().alias(f"no_{name}"), col(name)]
    top_story = F.min(when(col("score").isNotNull(), struct(*sort_keys)))
    recent_df = prune_to_latest_days(stories_df, limit)
    daily_top_df = recent_df.groupBy("run_date").agg(
        top_story["title"].alias("top_story"),
        top_story["domain"].alias("top_domain"),
        top_story["by"].alias("top_author"),
        top_story["score"].alias("top_score"),
    )
    return _get_top_n(daily_top_df, "run_date", limit)


def duplicate_ids(stories_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ids loaded on the most dates. Rows with a null id are ranked as one group."""
    # Cast strings to dates so that min and max can use a hash aggregate.
    by_id_and_date = stories_df.groupBy(
        "id", col("run_date").cast("date").alias("date")
    )
    duplicates_df = (
        by_id_and_date.agg(F.max("score").alias("score"))
        .groupBy("id")
        .agg(
            count("*").alias("run_dates"),
            F.min("date").cast("string").alias("first_seen"),
            F.max("date").cast("string").alias("last_seen"),
            F.max("score").alias("max_score"),
        )
        .filter(col("run_dates") > 1)
    )
    return _get_top_n(duplicates_df, "run_dates", limit)
