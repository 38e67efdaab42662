"""Ranking, prefix sums and lag values within groups that may be too large for one task.

A window function sends a whole group to one task. These operators avoid that skew by either
limiting each group before the shuffle, or range partitioning it, processing each partition
independently and carrying one aggregate across each partition boundary.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from storylake.functions.numbers import zero_if_null
from storylake.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank`` column.

    Spark pushes a small limit down to every task before the shuffle. For a larger limit it would
    send each group to a single task, so the rows are ranked across range partitions instead.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    else:
        df = with_prefix_sums(df, group_cols, order_by, rank=lit(1))
        rank = (col("rank") + 1).cast("int")
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def with_prefix_sums(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add the sum of each of ``values`` over the preceding rows of the group (0 for the first row).

    ``order_by`` must be unique within a group, and ``group_cols`` must not contain nulls.
    """
    return _with_prefix_aggregates(
        df,
        group_cols,
        order_by,
        values,
        F.sum,
        lambda a, b: zero_if_null(a) + zero_if_null(b),
    )


def with_previous_value(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the next smaller value of a unique ``value_col`` in the group, or null."""
    return _with_prefix_aggregates(
        df, group_cols, [value_col], {output_col: col(value_col)}, F.max, greatest
    )


def _with_prefix_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    values: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitions before using them twice.
    repartitioned_df = df.repartitionByRange(*group_cols, *order_by)
    materialized_df = materialize(
        repartitioned_df.withColumn("_slice", spark_partition_id())
    )
    partition_keys = [*group_cols, "_slice"]
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    carry_window = (
        Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(*preceding_frame)
    )

    # Only a partition's first group can start in an earlier one, so each has at most one carry row.
    carry_df = (
        materialized_df.groupBy(*partition_keys)
        .agg(*(agg_func(value).alias(name) for name, value in values.items()))
        .select(
            *partition_keys,
            count("*").over(carry_window).alias("_slices_before"),
            struct(*(agg_func(n).over(carry_window).alias(n) for n in values)).alias(
                "_carry"
            ),
        )
        .filter(col("_slices_before") > 0)
    )
    prefix_exprs = {
        name: merge_func(agg_func(value).over(row_window), col("_carry")[name])
        for name, value in values.items()
    }
    joined_df = materialized_df.join(broadcast(carry_df), partition_keys, "left")
    return joined_df.withColumns(prefix_exprs).select(*df.columns, *values)


def with_cumulative_counts(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative counts to a histogram that has one ``count`` per group and ``value_col``.

    Adds ``last_position``, the 1-based position of the value's last occurrence in ascending order,
    and ``group_count``. The window covers distinct values rather than source rows, which suits
    small counts such as scores: a group's number of bins is bounded by its highest score.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    return histogram_df.withColumns(
        {
            "last_position": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "group_count": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def value_at_position(value_col: str, position: Column) -> Column:
    """Aggregate ``with_cumulative_counts`` output to a group's value at ``ceil(position)``."""
    return F.min(when(col("last_position") >= position, col(value_col)))
