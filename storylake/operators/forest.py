"""Path and subtree aggregations over a forest of ``(id, parent)`` rows.

Both operators use pointer jumping (Wyllie, 1979): every pass quadruples the distance that a node's
pointer covers, so depth 60 takes three passes and depth one million takes ten. They keep one row
per node, never one per ancestor, and never collect a tree into one task. Each pass joins
materialised tables, the plan shape that lets Spark's skew join handling cover hot parents.

Ids must be unique and non-null. A ``parent`` with no matching ``id`` is outside the forest.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    struct,
    when,
)

from storylake.functions.numbers import zero_if_null
from storylake.operators.task_sizes import in_small_tasks
from storylake.sources.scratch import materialize

# Pointer jumps per pass. They reuse a single shuffle of the lookup table.
JUMPS = 3
# Supports a depth of 4 ** 15, about a billion, which still fits in 32 bits.
MAX_PASSES = 15


@in_small_tasks
def paths_to_top(nodes: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Follow each node's parent pointers to the root of its tree.

    Returns ``id``; ``top``, the root; ``anchor``, the root's parent; ``depth``, the number of
    nodes on the path; and the sum of each ``summed`` column over those nodes.
    """
    sum_cols = ["depth", *summed]
    active = materialize(
        nodes.select(
            "id",
            col("id").alias("top"),
            col("parent").alias("anchor"),
            lit(1).alias("depth"),
            *summed,
            lit(False).alias("arrived"),
        )
    )
    # All paths in a tree end at the same anchor, which would skew the join. Completed paths are
    # therefore shuffled by their own id and match nothing.
    join_key = when(col("arrived"), col("id")).otherwise(col("anchor"))
    join_condition = (join_key == col("ancestor")) & ~col("arrived")
    completed = []
    for _ in range(MAX_PASSES):
        all_paths = reduce(DataFrame.unionByName, completed, active)
        lookup = all_paths.select(
            col("id").alias("ancestor"), struct("*").alias("rest")
        )
        for _ in range(JUMPS):
            active = active.join(lookup, join_condition, "left").select(
                "id",
                coalesce("rest.top", "top").alias("top"),
                coalesce("rest.anchor", "anchor").alias("anchor"),
                *(
                    (col(name) + zero_if_null(f"rest.{name}")).alias(name)
                    for name in sum_cols
                ),
                coalesce("rest.arrived", lit(True)).alias("arrived"),
            )
        checkpoint = materialize(active)
        completed.append(checkpoint.filter("arrived"))
        active = checkpoint.filter("NOT arrived")
        if active.isEmpty():
            return reduce(DataFrame.unionByName, completed).drop("arrived")
    raise ValueError("Following parents leads in a circle")


@in_small_tasks
def subtree_totals(nodes: DataFrame, greatest: Sequence[str] = ()) -> DataFrame:
    """Aggregate over each node and all its descendants.

    Returns ``id``; ``size``, which includes the node itself; ``height``, 0 for a leaf; and the
    maximum of each ``greatest`` column.

    Before a pass, a node holds the aggregates of the top ``stride`` levels of its subtree and
    points to the ancestor ``stride`` levels up. It propagates them to the ancestors one, two and
    three strides up, which then cover four times as many levels. A node without such an ancestor
    becomes inactive, and any later contributions to it are merged in the final aggregation.
    """
    agg_exprs = [
        F.sum("size").alias("size"),
        *(F.max(name).alias(name) for name in ("height", "is_node", *greatest)),
    ]
    active = materialize(
        nodes.select(
            "id",
            col("parent").alias("up"),
            lit(1).cast("bigint").alias("size"),
            lit(0).cast("bigint").alias("height"),
            lit(True).alias("is_node"),
            *greatest,
        )
    )
    completed = []
    for iteration in range(MAX_PASSES):
        messages = _hand_up(active, (JUMPS + 1) ** iteration, greatest)
        checkpoint = materialize(
            messages.groupBy("id").agg(F.max("up").alias("up"), *agg_exprs)
        )
        completed.append(checkpoint.filter(col("up").isNull()))
        active = checkpoint.filter(col("up").isNotNull())
        if active.isEmpty():
            totals = (
                reduce(DataFrame.unionByName, completed).groupBy("id").agg(*agg_exprs)
            )
            return totals.filter("is_node").select(
                "id", "size", col("height").cast("int"), *greatest
            )
    raise ValueError("Following parents leads in a circle")


def _hand_up(active: DataFrame, stride: int, greatest: Sequence[str]) -> DataFrame:
    """Emit each node's aggregates to itself, with its updated pointer, and to its next ancestors."""
    pointers = active.select(col("id").alias("ancestor"), col("up").alias("further"))
    # Most paths end early, and null join keys would all land in one partition. Completed paths are
    # therefore shuffled by their own id and match nothing.
    join_condition = (coalesce("up", "id") == col("ancestor")) & col("up").isNotNull()
    paths = active.withColumn("route", array("id"))
    for _ in range(JUMPS):
        paths = (
            paths.join(pointers, join_condition, "left")
            .withColumns({"route": concat("route", array("up")), "up": col("further")})
            .drop("ancestor", "further")
        )
    exploded = paths.select("*", posexplode("route").alias("strides", "receiver"))
    is_self = col("strides") == 0
    return exploded.filter(col("receiver").isNotNull()).select(
        col("receiver").alias("id"),
        when(is_self, col("up")).alias("up"),
        "size",
        (col("height") + col("strides").cast("bigint") * stride).alias("height"),
        is_self.alias("is_node"),
        *greatest,
    )
