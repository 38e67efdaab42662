"""Deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls lowest.

    Ties are broken by the remaining columns, so the result never depends on row order.
    ``aggregates`` are computed over all rows of the key and replace columns of the same name.
    Uses an aggregate rather than a window, so each task shuffles one row per key even under skew.
    """
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = dict.fromkeys([*df.columns, *aggregates])
    return grouped.select(
        *(f"_row.{n}" if n in (*order_by, *other_cols) else n for n in columns)
    )
