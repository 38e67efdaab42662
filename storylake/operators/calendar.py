"""Operators on the distinct dates present in a table.

Regardless of table size, there is one entry per calendar day, a few thousand for decades of
data. This makes the dates safe to broadcast or collect to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    posexplode,
    sort_array,
)

from storylake.functions.dates import date_of_folder, is_date, build_date_filter


def run_dates(df: DataFrame, column: str = "run_date") -> list[str]:
    """Return the distinct non-null dates in ``column``, in ascending order."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def prune_to_latest_days(stories: DataFrame, num_days: int) -> DataFrame:
    """Prune old partitions, keeping at least all rows of the latest ``num_days`` dates.

    If the table is partitioned by date, older partitions are not scanned. The cutoff comes from
    the directory names, and the lookback is extended only when partitions turn out to be empty.
    """
    folder_dates = {
        date_of_folder(path.rpartition("/")[0]) for path in stories.inputFiles()
    }
    partition_dates, lookback = sorted(filter(is_date, folder_dates)), num_days
    while 0 < lookback < len(partition_dates):
        recent = stories.filter(
            build_date_filter(lambda day: day >= partition_dates[-lookback])
        )
        if (missing_days := num_days - len(run_dates(recent))) <= 0:
            return recent
        lookback += missing_days
    return stories


def with_calendar(df: DataFrame, table: DataFrame) -> DataFrame:
    """Join ``df`` on ``run_date`` to a calendar of ``table``'s dates, skipping days without a load.

    Adds a 0-based ``day_number``, plus ``previous_date`` and ``next_date`` (null at the ends).
    """
    indexed_dates = (
        table.select("run_date")
        .distinct()
        .agg(sort_array(collect_list("run_date")).alias("dates"))
        .select("dates", posexplode("dates").alias("day_number", "run_date"))
    )
    calendar = indexed_dates.select(
        "run_date",
        "day_number",
        get("dates", col("day_number") - 1).alias("previous_date"),
        get("dates", col("day_number") + 1).alias("next_date"),
    )
    return df.join(broadcast(calendar), "run_date")
