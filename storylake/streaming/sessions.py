"""Sessionization of comment activity by author."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod

from storylake.functions.text import is_non_empty
from storylake.schemas import BIGINT, STRING, build_schema
from storylake.sources.commits import MergeOnReadTable
from storylake.sources.ledger import CompactingAppendTable
from storylake.streaming.job import StreamJob, filter_unseen_rows

ACTIVITY = build_schema(id=BIGINT, author=STRING, time=BIGINT)
SESSION = build_schema(
    author=STRING, start_time=BIGINT, end_time=BIGINT, comment_count=BIGINT
)

GAP_SECONDS = 1800


def build_activity_spans(activity_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate comments into one span per author and time bucket of ``gap_seconds``.

    An author's comments in the same bucket always belong to the same session. This caps even the
    most active author at one span per bucket, or 48 per day by default.
    """
    time_bucket = col("time") - pmod("time", lit(gap_seconds))
    spans_df = activity_df.groupBy("author", time_bucket).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        count("*").alias("comment_count"),
    )
    return spans_df.select(*SESSION.names)


def merge_spans(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each author's spans that overlap or are at most ``gap_seconds`` apart."""
    author_window = Window.partitionBy("author").orderBy("start_time")
    prev_max_end = F.max("end_time").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("start_time") - prev_max_end > gap_seconds
    return (
        spans_df.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(author_window))
        .groupBy("author", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("comment_count").alias("comment_count"),
        )
        .drop("session")
    )


class CommentSessions(StreamJob):
    """Maintain comment sessions that end after more than ``gap_seconds`` of inactivity.

    A late-arriving comment can extend a session or merge two, regardless of their age. Spark's
    session windows support this only by re-emitting all sessions in every batch; this job rewrites
    only the sessions that belong to the batch's authors and are near its time range.
    """

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = GAP_SECONDS):
        super().__init__(spark, root)
        self.gap_seconds = gap_seconds
        self.seen = CompactingAppendTable(spark, f"{root}/seen", ACTIVITY, "id")
        # Including both timestamps in the key lets filters on them be pushed down to the file scan.
        session_key = ["author", "start_time", "end_time"]
        self.sessions = MergeOnReadTable(
            spark, f"{root}/sessions", SESSION, session_key
        )

    def prepare(self, comments_df: DataFrame) -> DataFrame:
        valid_df = comments_df.filter(col("time").isNotNull() & is_non_empty("by"))
        return valid_df.select("id", col("by").alias("author"), "time")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_comments_df = self.seen.append(
            batch_id, filter_unseen_rows(batch_df, self.seen, "id", batch_id)
        )
        min_time, max_time = new_comments_df.agg(F.min("time"), F.max("time")).first()
        if min_time is None:
            return
        affected_sessions_df = (
            self.sessions.read(before=batch_id)
            .filter(col("end_time") >= min_time - self.gap_seconds)
            .filter(col("start_time") <= max_time + self.gap_seconds)
            .join(new_comments_df.select("author").distinct(), "author", "left_semi")
        )
        spans_df = build_activity_spans(new_comments_df, self.gap_seconds).unionByName(
            affected_sessions_df
        )
        self.sessions.merge(
            batch_id,
            merge_spans(spans_df, self.gap_seconds),
            deletions=affected_sessions_df,
        )

    def result(self) -> DataFrame:
        return self.sessions.read()
