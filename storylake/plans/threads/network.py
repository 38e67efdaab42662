"""PageRank and connected components over the author reply graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, greatest, least

from storylake.operators.components import connected_components
from storylake.operators.joins import salted_join
from storylake.operators.pagerank import page_rank
from storylake.plans.threads.replies import resolve_reply_recipients
from storylake.sources.scratch import materialize


def influence(
    comments: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute commenter PageRank over replier-to-recipient edges weighted by reply count."""
    edges = (
        resolve_reply_recipients(comments)
        .groupBy(col("replier").alias("src"), col("recipient").alias("dst"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, damping, tolerance).toDF(
        "author", "influence", "replies_received"
    )


def find_conversation_groups(comments: DataFrame) -> DataFrame:
    """Group commenters into the connected components of the mutual reply graph."""
    endpoints = ("replier", "recipient")
    mutual_edges = materialize(
        resolve_reply_recipients(comments)
        .groupBy(least(*endpoints).alias("src"), greatest(*endpoints).alias("dst"))
        .agg(
            bool_or(col("replier") < col("recipient")).alias("there"),
            bool_or(col("replier") > col("recipient")).alias("back"),
        )
        .filter(col("there") & col("back"))
        .select("src", "dst")
    )
    members = connected_components(mutual_edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    edges_by_node = mutual_edges.select(
        explode(array("src", "dst")).alias("node")
    ).groupBy("node")
    return (
        salted_join(members, groups, "component", spread_by="node")
        .join(edges_by_node.agg(count("*").alias("partners")), "node")
        .select(col("node").alias("author"), "group_name", "group_size", "partners")
    )
