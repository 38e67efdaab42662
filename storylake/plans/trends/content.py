"""Content trends: post kinds, title terms and resubmitted links."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    max_by,
    struct,
    when,
)

from storylake.functions import urls
from storylake.functions.dates import in_this_or_last_week, in_this_week
from storylake.functions.numbers import descending_sort_key
from storylake.functions.text import null_if_empty, post_kind, terms


def summarize_post_kinds(stories: DataFrame) -> DataFrame:
    """Aggregate monthly metrics by post kind: question, showcase, other text post or link."""
    kind_stats = stories.groupBy("year", "month", post_kind().alias("kind")).agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("story_count"),
        avg("score").alias("avg_score"),
        avg("descendants").alias("avg_comments"),
    )
    monthly_row_count = F.sum("row_count").over(Window.partitionBy("year", "month"))
    return kind_stats.withColumn("row_share", col("row_count") / monthly_row_count)


def find_trending_terms(
    stories: DataFrame, as_of: str, min_stories: int = 3
) -> DataFrame:
    """Return the title terms that occur in more stories this week than last week."""
    mentions = stories.filter(
        col("id").isNotNull() & in_this_or_last_week(as_of)
    ).select(
        "id",
        in_this_week(as_of).alias("recent"),
        explode(terms(col("title"))).alias("term"),
    )
    this_week_count = count_if("recent")
    last_week_count = count_if(~col("recent"))
    term_counts = (
        mentions.distinct()
        .groupBy("term")
        .agg(
            this_week_count.alias("stories_this_week"),
            last_week_count.alias("stories_last_week"),
            (this_week_count - last_week_count).alias("week_delta"),
        )
    )
    return term_counts.filter(
        (col("stories_this_week") >= min_stories) & (col("week_delta") > 0)
    )


def find_resubmitted_links(stories: DataFrame) -> DataFrame:
    """Return links submitted as more than one story, each with its highest-scoring submission."""
    run_date = col("run_date").cast("date")
    # One row per (link, id) and one per (link, author), so plain counts give distinct counts.
    link_groups = (
        stories.withColumns({"link": urls.link("url"), "author": null_if_empty("by")})
        .filter(col("id").isNotNull() & (col("link") != ""))
        .groupingSets([["link", "id"], ["link", "author"]], "link", "id", "author")
        .agg(
            F.min(run_date).alias("first"),
            F.max(run_date).alias("last"),
            F.max("score").alias("score"),
        )
    )
    is_scored_story = col("id").isNotNull() & col("score").isNotNull()
    sort_key = when(is_scored_story, struct("score", descending_sort_key("id")))
    link_stats = link_groups.groupBy("link").agg(
        count("id").alias("submissions"),
        count("author").alias("authors"),
        F.min("id").alias("first_id"),
        F.min("first").cast("string").alias("first_seen"),
        F.max("last").cast("string").alias("last_seen"),
        F.max("score").alias("best_score"),
        max_by("id", sort_key).alias("best_id"),
    )
    return link_stats.filter(col("submissions") > 1)
