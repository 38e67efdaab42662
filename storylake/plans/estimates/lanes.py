"""Two-stage sketch aggregation with salting.

Every scan task emits one sketch per group. With a million tasks, merging a hot key's sketches in
a single reducer would take longer than the scan. Sketches are therefore merged in parallel by
group and salt bucket first, and those partial results are then merged by group.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

NUM_SALT_BUCKETS = 256


def group_with_salt(df: DataFrame, *group_keys: str) -> GroupedData:
    """Group by ``group_keys`` and a salt derived from the partition id.

    All rows in a task share one salt value, so salting adds no extra sketches to the shuffle.
    """
    return df.withColumn("_lane", spark_partition_id() % NUM_SALT_BUCKETS).groupBy(
        *group_keys, "_lane"
    )
