"""Thread and reply graph queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from storylake.plans.threads import network, replies, trees
from storylake.sources.tables import STORIES, THREAD_COMMENTS


def _read_comments_and_stories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return THREAD_COMMENTS.read(spark, data_dir), STORIES.read(spark, data_dir)


def direct_reply_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return direct reply coverage, replier count and time to first reply for each story."""
    return replies.direct_replies(*_read_comments_and_stories(spark, data_dir))


def unfetched_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that are referenced in threads but have not been fetched yet."""
    return replies.find_missing_items(*_read_comments_and_stories(spark, data_dir))


def comment_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's root story and depth in the thread."""
    return trees.find_thread_roots(*_read_comments_and_stories(spark, data_dir))


def thread_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each story's reconstructed comment tree with the size reported by the source."""
    return trees.compute_thread_sizes(*_read_comments_and_stories(spark, data_dir))


def comment_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descendant count, height and latest activity of each comment's subtree."""
    return trees.compute_subtree_sizes(THREAD_COMMENTS.read(spark, data_dir))


def thread_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each comment tree into depth-first display order, with indentation depth."""
    return trees.reading_order(*_read_comments_and_stories(spark, data_dir))


def author_reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author reply graph's edges from replies to both stories and comments."""
    return replies.build_reply_edges(*_read_comments_and_stories(spark, data_dir))


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score commenters by weighted PageRank over the reply graph."""
    return network.influence(THREAD_COMMENTS.read(spark, data_dir))


def author_conversation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group commenters who are connected by mutual replies."""
    return network.find_conversation_groups(THREAD_COMMENTS.read(spark, data_dir))
