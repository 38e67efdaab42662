"""Weighted PageRank with a guaranteed relative error bound for every node.

The iteration is ``x = 1 + damping * (x propagated along the edges)``. Its solution, normalized to
sum to 1, is PageRank in which dangling nodes distribute their rank uniformly to all nodes.

If an iteration changes no value by more than ``e``, every value has a relative error of at most
``e``, and normalization at most doubles that. This convergence criterion holds for both small and
large ranks.

Closed cycles in the graph make plain iteration converge slowly. Every few steps, the iterates are
therefore combined so that their residuals cancel (reduced rank extrapolation; Sidi, 2008), which
saves about two thirds of the iterations.
"""

from itertools import product

import numpy
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from storylake.functions.numbers import zero_if_null
from storylake.sources.scratch import materialize

EDGES_PER_SHARD = 250_000
STEPS_PER_CYCLE = 7
MAX_CYCLES = 100


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank and return ``node``, ``rank`` and ``weight_in``.

    ``edges`` must hold distinct ``(src, dst, weight)`` edges without self-loops. Every rank has a
    relative error of at most ``tolerance``.
    """
    edges = materialize(edges)
    nodes_df = materialize(_compute_node_degrees(edges, edges_per_shard))
    if nodes_df.isEmpty():
        return nodes_df.select("node", lit(0.0).alias("rank"), "weight_in")

    links_df = materialize(_shard_edges(edges, nodes_df))
    ranks_df = nodes_df.select("node", "shards", lit(1 / (1 - damping)).alias("rank"))
    for _ in range(MAX_CYCLES):
        iterates_df = ranks_df.select("node", "shards", col("rank").alias("x0"))
        for step in range(STEPS_PER_CYCLE):
            iterates_df = _with_next_iterate(iterates_df, step, links_df, damping)
        ranks_df, total_rank, max_residual = _extrapolate_ranks(
            materialize(iterates_df)
        )
        if max_residual <= tolerance / (2 + tolerance):
            normalized_df = ranks_df.select(
                "node", (col("rank") / total_rank).alias("rank")
            )
            return normalized_df.join(nodes_df.select("node", "weight_in"), "node")
    raise RuntimeError(
        f"PageRank did not converge in {MAX_CYCLES * STEPS_PER_CYCLE} steps"
    )


def _compute_node_degrees(edges: DataFrame, edges_per_shard: int) -> DataFrame:
    """Compute each node's weighted degrees and its number of outgoing edge shards (at least 1)."""
    endpoints_df = edges.select(
        "weight", posexplode(array("src", "dst")).alias("end", "node")
    )
    is_outgoing = col("end") == 0
    return endpoints_df.groupBy("node").agg(
        zero_if_null(F.sum(when(is_outgoing, col("weight")))).alias("weight_out"),
        zero_if_null(F.sum(when(~is_outgoing, col("weight")))).alias("weight_in"),
        (floor(count_if(is_outgoing) / edges_per_shard) + 1).alias("shards"),
    )


def _shard_edges(edges: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Normalize edge weights per source and shard the edges of high-degree nodes to limit skew.

    Every node also gets a self-loop with ``share`` 0, which preserves its row across iterations.
    """
    links_df = edges.withColumnRenamed("src", "node").join(nodes_df, "node")
    links_df = links_df.select(
        "node",
        pmod(xxhash64("dst"), "shards").alias("shard"),
        "dst",
        (col("weight") / col("weight_out")).alias("share"),
    )
    return links_df.union(nodes_df.select("node", lit(0), "node", lit(0.0)))


def _with_next_iterate(
    iterates_df: DataFrame, step: int, links_df: DataFrame, damping: float
) -> DataFrame:
    """Add column ``x<step + 1>`` to the nodes' iterates ``x0`` to ``x<step>``."""
    replicated_df = iterates_df.withColumn(
        "shard", explode(sequence(lit(0), col("shards") - 1))
    )
    is_self_loop = col("node") == col("dst")
    passthrough_cols = (
        F.max(when(is_self_loop, col(name))).alias(name)
        for name in iterates_df.columns[1:]
    )
    incoming_rank = F.sum(col(f"x{step}") * col("share"))
    return (
        links_df.join(replicated_df, ["node", "shard"])
        .groupBy("dst")
        .agg(*passthrough_cols, (1 + damping * incoming_rank).alias(f"x{step + 1}"))
        .withColumnRenamed("dst", "node")
    )


def _extrapolate_ranks(iterates_df: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the best combination of the iterates as ``rank``, its sum and its maximum residual."""
    steps = range(STEPS_PER_CYCLE)
    iterates = [col(f"x{step + 1}") for step in steps]
    residuals = [col(f"x{step + 1}") - col(f"x{step}") for step in steps]
    inner_products = iterates_df.agg(
        array(*(F.sum(a * b) for a, b in product(residuals, residuals)))
    ).first()[0]
    gram = numpy.reshape(inner_products, (STEPS_PER_CYCLE, STEPS_PER_CYCLE))

    # Include the last iterate as a candidate to keep the convergence guarantee of plain iteration.
    candidate_weights = [
        _solve_extrapolation_weights(gram),
        numpy.eye(STEPS_PER_CYCLE)[-1],
    ]
    metric_exprs = (
        struct(
            F.sum(F.abs(_weighted_sum(residuals, weights))).alias("overall"),
            F.max(F.abs(_weighted_sum(residuals, weights))).alias("largest"),
            F.sum(_weighted_sum(iterates, weights)).alias("total"),
        )
        for weights in candidate_weights
    )
    candidates = zip(
        candidate_weights, iterates_df.agg(*metric_exprs).first(), strict=True
    )
    weights, metrics = min(candidates, key=lambda candidate: candidate[1].overall)
    return (
        iterates_df.withColumn("rank", _weighted_sum(iterates, weights)),
        metrics.total,
        metrics.largest,
    )


def _solve_extrapolation_weights(gram: numpy.ndarray) -> numpy.ndarray:
    """Given a Gram matrix, find weights summing to 1 that minimize the combined vector's norm."""
    norms = numpy.sqrt(gram.diagonal()) + 1e-30
    cosines = gram / numpy.outer(norms, norms) + 1e-12 * numpy.eye(len(gram))
    weights = numpy.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum(columns: list[Column], weights: numpy.ndarray) -> Column:
    return sum(
        column * float(weight) for column, weight in zip(columns, weights, strict=True)
    )
