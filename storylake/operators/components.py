"""Connected components of an edge table with ``src`` and ``dst`` columns."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from storylake.sources.scratch import Materializer, materialize

# The representative of a high-degree node has a very small hash. While the hash seed is unchanged,
# it absorbs all its neighbours in each pass.
PASSES_PER_HASH = 4


def connected_components(
    edges: DataFrame, store: Materializer | None = None
) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the id of one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the member
    of its neighbourhood with the smallest hash. Each new hash shrinks the graph by a constant
    factor regardless of topology, so even a long chain takes few passes. All joins are between
    materialised tables, so Spark's skew join handling covers high-degree nodes. ``store``
    materialises those tables and defaults to scratch storage.
    """
    store = store or materialize
    mappings = []
    edges = store(edges.select("src", "dst"))
    for iteration in count():
        mapping = store(_find_min_neighbours(edges, iteration // PASSES_PER_HASH))
        mappings.append(mapping)
        edges = store(_contract_edges(edges, mapping))
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = components.toDF("component", "merged_into")
        components = mapping.join(resolved, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return store(components)


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    src, dst = (
        struct(xxhash64(lit(seed), column).alias("lot"), col(column).alias("node"))
        for column in ("src", "dst")
    )
    endpoints = edges.select(
        explode(array("src", "dst")).alias("node"), least(src, dst).alias("least")
    )
    return endpoints.groupBy("node").agg(F.min("least")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped = edges.join(mapping.toDF("src", "one"), "src").join(
        mapping.toDF("dst", "other"), "dst"
    )
    without_self_loops = mapped.filter(col("one") != col("other"))
    return without_self_loops.select(
        least("one", "other").alias("src"), greatest("one", "other").alias("dst")
    ).distinct()
