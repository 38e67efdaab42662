"""Shards cut from a Hilbert curve through several metadata columns.

Sorting by columns in turn clusters only the first. Along a Hilbert curve every run of rows covers a
compact region in all of them, so a reader who filters on any column can skip most files by their
statistics. Columns are quantised by exact quantiles, so that each uses its whole axis whatever its
type or skew. The order is computed in range slices: no cell or shard has to fit one task.
"""

from collections.abc import Sequence
from operator import le, lt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from storylake.llm.runtime import prepare
from storylake.operators.ordered import with_prefix_sums
from storylake.sources.scratch import materialize

AXIS_BITS = 8


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    tie_break: str = "doc_id",
    axis_bits: int = AXIS_BITS,
) -> DataFrame:
    """Add ``curve_index``, ``shard``, and ``slot``, the place from 0 within the shard.

    Shards are consecutive runs of the curve whose row counts are at most one apart. Dimensions have
    any sortable type, and null sorts first. Rows in one cell follow ``tie_break``, nulls first;
    repeated rows take neighbouring places. All rows and columns are kept, except that columns with
    the three new names are replaced. An empty table stays empty.
    """
    if shards < 1 or not 0 < axis_bits * len(dimensions) < 64:
        raise ValueError("There must be a shard, and a curve index of 1 to 63 bits")
    prepare(rows.sparkSession)
    stored = materialize(
        rows.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    total = stored.count()
    axes = [col("row")[name] for name in dimensions]
    located = _with_grid_cells(stored, axes, total, axis_bits)

    @arrow_udf("long")
    def curve_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index([column.to_numpy() for column in columns], axis_bits)
        )

    cells = located.drop(*stored.columns).columns
    indexed = located.select(*stored.columns, curve_index(*cells).alias("curve_index"))
    order = ["curve_index", col("row")[tie_break], "serial"]
    placed = with_prefix_sums(indexed, [], order, place=lit(1))
    shard = expr(f"place * {shards} div {max(total, 1)}")
    first_place = call_function("div", shard * total + shards - 1, lit(shards))
    added = {
        "curve_index": col("curve_index"),
        "shard": shard.cast("int"),
        "slot": col("place") - first_place,
    }
    kept = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in added
    ]
    return placed.select(*kept, *(column.alias(name) for name, column in added.items()))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a new Parquet folder per shard, each file of which is one run of the curve."""
    in_order = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(folder)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Each shard's ``min`` and ``max`` in every dimension, by which readers can leave it out."""
    bounds = [
        struct(F.min(d).alias("min"), F.max(d).alias("max")).alias(d)
        for d in dimensions
    ]
    return sharded.groupBy("shard").agg(*bounds)


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """The place of each point along the curve through a grid of ``bits`` per axis.

    From the coarsest level down, the axes are reflected and exchanged into the orientation of the
    point's sub-cube. Their interleaved bits are then a Gray code of the place (Skilling, 2004).
    """
    axes = [cell.astype(np.int64) for cell in cells]
    for level in range(bits - 1, 0, -1):
        finer = 2**level - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1).astype(bool)
            exchanged = np.where(in_upper_half, 0, (axes[0] ^ axis) & finer)
            axes[0] ^= np.where(in_upper_half, finer, exchanged)
            axis ^= exchanged
    index = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _compute_quantiles(rows: DataFrame, axis: Column, total: int, cells: int) -> Column:
    """The ``cells - 1`` values that cut an axis into parts of equal row count, as one array."""
    histogram = rows.groupBy(axis.alias("value")).count()
    placed = with_prefix_sums(histogram, [], ["value"], before=col("count"))
    first, last = (
        expr(f"least(({rank}) * {cells} div {max(total, 1)}, {cells - 1})")
        for rank in ("before", "before + count")
    )
    crossing = placed.filter(last > first).select(
        "value", explode(sequence(first + 1, last))
    )
    borders = sort_array(collect_list(struct("value"))).alias("borders")
    return materialize(crossing.agg(borders)).scalar()


def _with_grid_cells(
    rows: DataFrame, axes: Sequence[Column], total: int, bits: int
) -> DataFrame:
    """Add a column per axis: the middle of the cells that the value spans, found by bisection."""
    located, searches = rows, {}
    for n, axis in enumerate(axes):
        located = located.withColumn(
            f"borders_{n}", _compute_quantiles(rows, axis, total, 2**bits)
        )
        for side, precedes in (("below", lt), ("up_to", le)):
            searches[f"{side}_{n}"] = (
                col(f"borders_{n}"),
                precedes,
                struct(axis.alias("value")),
            )

    def advanced(name: str, step: int) -> Column:
        borders, precedes, value = searches[name]
        passes = precedes(borders[col(name) + step - 1], value)
        return col(name) + when(passes, step).otherwise(0)

    located = located.withColumns(dict.fromkeys(searches, lit(0)))
    for level in reversed(range(bits)):
        located = located.withColumns(
            {name: advanced(name, 2**level) for name in searches}
        )
    middles = [
        shiftright(col(f"below_{n}") + col(f"up_to_{n}"), 1) for n in range(len(axes))
    ]
    # No expression is merged across a generator, so the borders do not travel on with every row.
    return located.select(*rows.columns, inline(array(struct(*middles))))
