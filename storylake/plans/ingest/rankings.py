"""Transformations on the ranked id lists that determine which items a run loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    explode,
    lag,
    lit,
    nullif,
    posexplode,
    when,
)

from storylake.operators.latest import latest_per_key

# Number of ids fetched per feed in each run.
TOP_N = 200


def truncate_to_top_n(lists_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Truncate ``ids`` to its first ``top_n`` elements; a null array becomes an empty one."""
    if top_n < 0:
        raise ValueError(f"top_n must not be negative, got {top_n}")
    return lists_df.withColumn("ids", F.slice(coalesce("ids", array()), 1, top_n))


def get_latest_lists(lists_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the latest top-N list per feed and date. A retry takes precedence, even if empty."""
    top_n_df = truncate_to_top_n(
        lists_df.select("feed_id", "run_date", "list_id", "ids"), top_n
    )
    return latest_per_key(top_n_df, ["feed_id", "run_date"], ["list_id"])


def positions(lists_df: DataFrame) -> DataFrame:
    """Explode ``ids`` into one row per element, with its 1-based ``rank`` and ``item_id``."""
    exploded_df = lists_df.select("*", posexplode("ids").alias("rank", "item_id"))
    return exploded_df.withColumn("rank", col("rank") + 1).drop("ids")


def explode_ranked_ids(lists_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the ids each run fetches, with their ranks. Duplicate ids keep one row per rank."""
    ranked_df = positions(get_latest_lists(lists_df, top_n))
    return ranked_df.select("feed_id", "run_date", "rank", "list_id", "item_id")


def compute_rank_changes(lists_df: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute the change in each item's best rank since the feed's previous list.

    All items in a feed's first list are marked ``entered``. Lists are paired before they are
    exploded, as one array per feed and day, which avoids shuffling individual ids.
    """
    prev_ids = lag("ids").over(Window.partitionBy("feed_id").orderBy("run_date"))
    pairs_df = get_latest_lists(lists_df, top_n).withColumn(
        "earlier", coalesce(prev_ids, array())
    )
    items_df = pairs_df.withColumn("item_id", explode(array_union("ids", "earlier")))
    ranks_df = items_df.select(
        "feed_id",
        "run_date",
        "item_id",
        *(
            nullif(array_position(ids_col, col("item_id")), lit(0))
            .cast("int")
            .alias(name)
            for name, ids_col in (("rank", "ids"), ("previous_rank", "earlier"))
        ),
    )
    rank_gain = col("previous_rank") - col("rank")
    movement = (
        when(col("previous_rank").isNull(), "entered")
        .when(col("rank").isNull(), "left")
        .when(rank_gain > 0, "up")
        .when(rank_gain < 0, "down")
        .otherwise("same")
    )
    return ranks_df.withColumns({"places_gained": rank_gain, "movement": movement})
