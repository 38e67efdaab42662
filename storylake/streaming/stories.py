"""Streaming jobs over the stories table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    date_sub,
    size,
    struct,
    unix_date,
    when,
    window,
)

from storylake.functions.numbers import HIT_SCORE_THRESHOLD
from storylake.functions.text import is_non_empty
from storylake.plans.reports.library import compute_daily_metrics
from storylake.schemas import BIGINT, DOUBLE, STRING, build_schema
from storylake.sources.ledger import CompactingAppendTable
from storylake.streaming.job import AggregateJob, StreamJob, filter_unseen_rows


class DailyStats(AggregateJob):
    """Aggregate story metrics and data quality counts by run date."""

    key = ("run_date",)
    schema = build_schema(
        run_date=STRING,
        story_count=BIGINT,
        avg_score=DOUBLE,
        max_score=BIGINT,
        total_comments=BIGINT,
        missing_url=BIGINT,
        missing_author=BIGINT,
        zero_score=BIGINT,
    )

    def prepare(self, stories_df: DataFrame) -> DataFrame:
        return compute_daily_metrics(stories_df).select(*self.schema.names)


class DomainWeekWindows(AggregateJob):
    """Aggregate row counts and scores by domain over seven-day sliding windows ending on ``window_end``."""

    key = ("domain", "window_end")
    schema = build_schema(
        domain=STRING,
        window_end=STRING,
        story_count=BIGINT,
        total_score=BIGINT,
        best_score=BIGINT,
    )

    def prepare(self, stories_df: DataFrame) -> DataFrame:
        # Use timestamp_ntz so windows start at midnight regardless of the session time zone.
        week_window = window(col("run_date").cast("timestamp_ntz"), "7 days", "1 day")
        last_date = date_sub(col("window.end").cast("date"), 1)
        return (
            stories_df.filter(is_non_empty("domain"))
            .groupBy("domain", week_window)
            .agg(
                count("*").alias("story_count"),
                F.sum("score").alias("total_score"),
                F.max("score").alias("best_score"),
            )
            .withColumn("window_end", last_date.cast("string"))
        )


class StoryTracker(AggregateJob):
    """Track each story's lifespan, peak and latest score. A story's state has at most one entry per date."""

    key = ("id",)
    schema = build_schema(
        id=BIGINT,
        first_seen=STRING,
        last_seen=STRING,
        days_seen=BIGINT,
        peak_score=BIGINT,
        peak_date=STRING,
        latest_score=BIGINT,
    )

    def prepare(self, stories_df: DataFrame) -> DataFrame:
        run_date = col("run_date").cast("date")
        distinct_dates = collect_set(run_date)
        peak_sort_key = struct("score", -unix_date(run_date), "run_date")
        peak = F.max(when(col("score").isNotNull(), peak_sort_key))
        return (
            stories_df.filter(col("id").isNotNull())
            .groupBy("id")
            .agg(
                array_min(distinct_dates).cast("string").alias("first_seen"),
                array_max(distinct_dates).cast("string").alias("last_seen"),
                size(distinct_dates).cast("bigint").alias("days_seen"),
                peak["score"].alias("peak_score"),
                peak["run_date"].alias("peak_date"),
                F.max(struct(run_date, "score"))["score"].alias("latest_score"),
            )
        )


class HitAlerts(StreamJob):
    """Append one alert per story, in the first batch where its score exceeds ``hit_score``."""

    schema = build_schema(id=BIGINT, run_date=STRING, score=BIGINT, title=STRING)

    def __init__(
        self, spark: SparkSession, root: str, hit_score: int = HIT_SCORE_THRESHOLD
    ):
        super().__init__(spark, root)
        self.hit_score = hit_score
        self.alerts = CompactingAppendTable(spark, f"{root}/alerts", self.schema, "id")

    def prepare(self, stories_df: DataFrame) -> DataFrame:
        hits_df = stories_df.filter(
            col("id").isNotNull() & (col("score") > self.hit_score)
        )
        return hits_df.select(*self.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_hit = F.min(struct("run_date", "score", "title"))
        hits_df = (
            batch_df.groupBy("id").agg(earliest_hit.alias("row")).select("id", "row.*")
        )
        self.alerts.append(
            batch_id, filter_unseen_rows(hits_df, self.alerts, "id", batch_id)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
