"""Direct reply metrics, missing item detection and reply edges between authors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from storylake.functions.text import null_if_empty, is_non_empty
from storylake.operators.joins import salted_join


def direct_replies(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Return listed and fetched reply counts, replier count and time to first reply per story.

    Both sides are shuffled by reply id only for the join, so adaptive query execution can split
    the skewed partition when many stories list the same reply.
    """
    valid_stories = stories.filter(col("id").isNotNull())
    listed_replies = valid_stories.select(
        "id", explode("kids").alias("reply")
    ).distinct()
    fetched_replies = comments.select(
        col("id").alias("reply"), null_if_empty("by").alias("author"), "time"
    ).distinct()
    fetched_replies = fetched_replies.withColumn("found", lit(True))
    reply_stats = (
        listed_replies.join(fetched_replies, "reply", "left")
        .groupBy("id")
        .agg(
            count("*").alias("listed_replies"),
            count("found").alias("found_replies"),
            count_distinct("author").alias("repliers"),
            F.min("time").alias("first_reply"),
        )
    )
    submissions = valid_stories.groupBy("id").agg(F.min("time").alias("submitted"))
    count_cols = ["listed_replies", "found_replies", "repliers"]
    latency = (col("first_reply") - col("submitted")).alias("first_reply_seconds")
    return (
        submissions.join(reply_stats, "id", "left")
        .fillna(0, count_cols)
        .select("id", *count_cols, latency)
    )


def find_missing_items(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Return the ids referenced by ``kids`` or ``parent`` that are missing from both tables.

    ``listed_by`` is the newest post that lists the id, if any. ``waiting_replies`` counts the
    item's orphaned replies, which fetching it would reconnect to their thread.
    """
    posts = stories.select("id", "kids").union(comments.select("id", "kids"))
    child_refs = posts.select(col("id").alias("listed_by"), explode("kids").alias("id"))
    parent_refs = comments.select("id", "parent").distinct().toDF("reply", "id")
    fetched_ids = posts.select("id", lit(True).alias("held"))
    references = child_refs.unionByName(parent_refs, allowMissingColumns=True)
    return (
        references.unionByName(fetched_ids, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("listed_by").alias("listed_by"),
            count("reply").alias("waiting_replies"),
            count("held").alias("held"),
        )
        .filter(col("held") == 0)
        .drop("held")
    )


def resolve_reply_recipients(
    comments: DataFrame, stories: DataFrame | None = None
) -> DataFrame:
    """Return ``replier``, ``recipient`` and ``time`` for replies between distinct known authors.

    If ``stories`` is given, replies to stories are included and flagged with ``to_story``.
    """

    def select_authors(posts: DataFrame, to_story: bool) -> DataFrame:
        return posts.filter(is_non_empty("by")).select(
            col("id").alias("parent"),
            struct(lit(to_story).alias("to_story"), col("by").alias("name")).alias(
                "author"
            ),
        )

    post_authors = select_authors(comments, False)
    if stories is not None:
        post_authors = post_authors.union(select_authors(stories, True))
    recipients = post_authors.groupBy("parent").agg(
        F.min("author")["name"].alias("recipient"),
        F.min("author")["to_story"].alias("to_story"),
    )
    replies = comments.filter(is_non_empty("by")).select(
        "id", "parent", col("by").alias("replier"), "time"
    )
    resolved_replies = salted_join(
        replies.distinct(), recipients, "parent", spread_by="id"
    )
    return resolved_replies.filter(col("replier") != col("recipient"))


def build_reply_edges(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Build one edge per (replier, recipient), flagged ``mutual`` if the reverse edge exists."""
    edges = (
        resolve_reply_recipients(comments, stories)
        .groupBy("replier", "recipient")
        .agg(
            count_if("to_story").alias("story_replies"),
            count_if(~col("to_story")).alias("comment_replies"),
            F.max("time").alias("last_reply_time"),
        )
    )
    pair_window = Window.partitionBy(
        least("replier", "recipient"), greatest("replier", "recipient")
    )
    return edges.withColumn("mutual", count("*").over(pair_window) == 2)
