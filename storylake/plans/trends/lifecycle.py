"""Story lifecycle metrics across daily snapshots.

Each analysis first deduplicates to one row per story and date, so a story's window partition is
bounded by the number of run dates, regardless of duplicates in the input.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    desc,
    lag,
    lead,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from storylake.functions.numbers import descending_sort_key
from storylake.operators.calendar import with_calendar
from storylake.operators.ordered import top_per_group


def story_days(stories: DataFrame) -> DataFrame:
    """Return one row per id and run date, with that day's maximum ``score`` and ``comments``."""
    return (
        stories.filter(col("id").isNotNull())
        .groupBy("id", "run_date")
        .agg(F.max("score").alias("score"), F.max("descendants").alias("comments"))
    )


def compute_score_growth(stories: DataFrame) -> DataFrame:
    """Compute each story's change in score and comment count since its previous snapshot."""
    story_window = Window.partitionBy("id").orderBy("run_date")
    deltas = story_days(stories).withColumns(
        {
            "previous_date": lag("run_date").over(story_window),
            "score_gain": col("score") - lag("score").over(story_window),
            "comment_gain": col("comments") - lag("comments").over(story_window),
        }
    )
    days_between = datediff("run_date", "previous_date")
    return deltas.withColumn("score_gain_per_day", col("score_gain") / days_between)


def find_listing_streaks(stories: DataFrame) -> DataFrame:
    """Find each story's streaks of consecutive snapshots. Days with no load don't end a streak."""
    # Gaps and islands: day number minus row number is constant within a streak.
    days_listed = row_number().over(Window.partitionBy("id").orderBy("day_number"))
    run_date = col("run_date").cast("date")
    return (
        with_calendar(story_days(stories), stories)
        .withColumn("streak", col("day_number") - days_listed)
        .groupBy("id", "streak")
        .agg(
            F.min(run_date).cast("string").alias("start_date"),
            F.max(run_date).cast("string").alias("end_date"),
            count("*").alias("days"),
            F.max("score").alias("peak_score"),
            bool_or(col("next_date").isNull()).alias("ongoing"),
        )
        .drop("streak")
    )


def compute_daily_turnover(stories: DataFrame) -> DataFrame:
    """Count new, returning, retained and dropped stories between consecutive run dates."""
    story_window = Window.partitionBy("id").orderBy("run_date")
    previous_seen = lag("run_date").over(story_window)
    next_seen = lead("run_date").over(story_window)
    listing_status = (
        when(previous_seen.isNull(), "new_stories")
        .when(previous_seen == col("previous_date"), "stayed")
        .otherwise("returned")
    )
    drop_status = when(~next_seen.eqNullSafe(col("next_date")), "dropped")
    # Rows with a null id are not counted, but their dates still appear in the report.
    listings = with_calendar(stories.select("id", "run_date").distinct(), stories)
    transitions = listings.withColumns(
        {"arrival": listing_status, "departure": drop_status}
    ).select(
        "id",
        stack(
            lit(2),
            "run_date",
            "previous_date",
            "arrival",
            "next_date",
            "run_date",
            "departure",
        ).alias("run_date", "previous_date", "move"),
    )
    status_counts = (
        count(when(col("move") == status, col("id"))).alias(status)
        for status in ("new_stories", "returned", "stayed", "dropped")
    )
    return (
        transitions.dropna(subset="move")
        .groupBy("run_date", "previous_date")
        .agg(*status_counts)
    )


def rank_daily_top_stories(stories: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top distinct stories by score, with a running count of days in the top N."""
    top_record = F.min(struct(descending_sort_key("score"), "title", "domain", "score"))
    candidates = (
        stories.dropna(subset=["id", "score"])
        .groupBy("run_date", "id")
        .agg(*(top_record[name].alias(name) for name in ("title", "domain", "score")))
    )
    top_stories = top_per_group(candidates, ["run_date"], [desc("score"), "id"], top_n)
    days_in_chart = count("*").over(Window.partitionBy("id").orderBy("run_date"))
    return top_stories.select(
        "run_date",
        "rank",
        "id",
        "title",
        "domain",
        "score",
        days_in_chart.alias("days_in_chart"),
    )
