"""Reconstruct comment trees of arbitrary depth and size from ``parent`` references."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    when,
)

from storylake.functions.text import null_if_empty
from storylake.operators.forest import paths_to_top, subtree_totals
from storylake.operators.joins import salted_join
from storylake.operators.latest import latest_per_key
from storylake.operators.ordered import with_prefix_sums
from storylake.operators.task_sizes import in_small_tasks
from storylake.sources.scratch import materialize


def _get_parent_edges(comments: DataFrame) -> DataFrame:
    return comments.select("id", "parent").distinct()


def find_thread_roots(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Return each comment's top comment, story and depth; story and depth are null for orphans."""
    story_ids = stories.select(
        col("id").alias("anchor"), col("id").alias("story_id")
    ).distinct()
    paths = paths_to_top(_get_parent_edges(comments))
    return salted_join(paths, story_ids, "anchor", spread_by="id", how="left").select(
        "id",
        col("top").alias("top_comment_id"),
        "story_id",
        when(col("story_id").isNotNull(), col("depth")).alias("depth"),
    )


def compute_thread_sizes(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Compute each story's comment tree metrics and reconcile them with the reported count."""
    is_live = ~(col("deleted").eqNullSafe(True) | col("dead").eqNullSafe(True))
    details = comments.select(
        "id", null_if_empty("by").alias("author"), is_live.alias("live")
    )
    tree_stats = (
        paths_to_top(_get_parent_edges(comments))
        .join(details.distinct(), "id")
        .groupBy(col("anchor").alias("id"))
        .agg(
            count("*").alias("tree_size"),
            count_if("live").alias("live_comments"),
            F.max("depth").alias("max_depth"),
            count_distinct("author").alias("participants"),
        )
    )
    reported_counts = stories.groupBy("id").agg(F.max("descendants").alias("reported"))
    difference = col("live_comments") - col("reported")
    return tree_stats.join(reported_counts, "id").withColumn("difference", difference)


def compute_subtree_sizes(comments: DataFrame) -> DataFrame:
    """Compute the descendant count, height and latest activity of each comment's subtree."""
    return subtree_totals(
        comments.select("id", "parent", "time").distinct(), ["time"]
    ).select(
        "id",
        (col("size") - 1).alias("subtree_size"),
        "height",
        col("time").alias("last_activity"),
    )


@in_small_tasks
def reading_order(comments: DataFrame, stories: DataFrame) -> DataFrame:
    """Number each story's comments in depth-first order, with siblings in ``kids`` order.

    This avoids traversing or sorting a whole thread. A comment's offset from its parent is one plus
    its preceding siblings' subtree sizes, so its position is the sum of offsets along its path.
    """
    latest_stories = latest_per_key(
        stories.filter(col("id").isNotNull()).select(
            "id", "run_date", "run_ts", "kids"
        ),
        ["id"],
        ["run_date", "run_ts", "kids"],
    )
    sibling_indexes = (
        latest_stories.select("id", "kids")
        .union(comments.select("id", "kids"))
        .select(col("id").alias("parent"), posexplode("kids").alias("place", "id"))
        .groupBy("parent", "id")
        .agg(F.min("place").alias("place"))
    )
    edges = materialize(_get_parent_edges(comments))
    siblings = (
        edges.join(subtree_totals(edges), "id")
        .join(sibling_indexes, ["parent", "id"], "left")
        .select("id", "parent", "place", "size")
    )
    sibling_order = [asc_nulls_last("place"), "id"]
    offsets = with_prefix_sums(siblings, ["parent"], sibling_order, skipped=col("size"))
    paths = paths_to_top(
        offsets.withColumn("position", col("skipped") + 1), ["position"]
    )
    story_ids = stories.select(col("id").alias("anchor")).distinct()
    positions = salted_join(paths, story_ids, "anchor", spread_by="id").select(
        col("anchor").alias("story_id"),
        "position",
        col("id").alias("comment_id"),
        "depth",
    )
    # Materialize before returning so that the final join also runs under ``in_small_tasks``.
    return materialize(positions)
