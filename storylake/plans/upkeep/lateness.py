"""Schedule delay metrics for the daily load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, when

from storylake.functions.dates import (
    DAY_SECONDS,
    HOUR_SECONDS,
    day_start,
    epoch_seconds,
)
from storylake.functions.numbers import zero_if_null
from storylake.operators.calendar import with_calendar

SCHEDULED_HOUR = 6


def compute_lateness_by_day(
    stories: DataFrame, scheduled_hour: int = SCHEDULED_HOUR
) -> DataFrame:
    """Compute each run date's delays from the scheduled UTC hour and the days skipped before it.

    A run is late if it executed on a UTC date after its ``run_date``.
    """
    runs = stories.groupBy("run_date", "run_ts").count()
    seconds_since_day_start = epoch_seconds(col("run_ts")) - day_start(col("run_date"))
    delay_seconds = seconds_since_day_start - scheduled_hour * HOUR_SECONDS
    is_late = seconds_since_day_start >= DAY_SECONDS
    daily_stats = runs.groupBy("run_date").agg(
        count("*").alias("runs"),
        count_if(is_late).alias("late_runs"),
        zero_if_null(F.sum(when(is_late, col("count")))).alias("late_rows"),
        avg(delay_seconds).alias("avg_delay_seconds"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
    days_skipped = zero_if_null(datediff("run_date", "previous_date") - 1)
    return with_calendar(daily_stats, stories).select(
        *daily_stats.columns, days_skipped.alias("days_skipped_before")
    )
