"""Approximate per-domain statistics, each computed in a single pass over the lake."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from storylake.functions.text import is_non_empty
from storylake.plans.estimates.lanes import group_with_salt

# A KLL sketch is exact for up to this many scores. Above that, its rank error is about 0.15%.
KLL_SIZE = 2048
# The error of a frequent-items sketch with n counters is at most this factor times rows / n.
COUNTER_ERROR_FACTOR = 3.5


def estimate_score_quantiles(
    stories: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate score percentiles per domain. Results are observed scores, never interpolated."""
    scored_stories = stories.filter(is_non_empty("domain") & col("score").isNotNull())
    sketches = (
        group_with_salt(scored_stories, "domain")
        .agg(kll_sketch_agg_bigint("score", KLL_SIZE).alias("scores"))
        .groupBy("domain")
        .agg(kll_merge_agg_bigint("scores", KLL_SIZE).alias("scores"))
    )
    probabilities = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_bigint("scores", probabilities)
    return sketches.select(
        "domain",
        kll_sketch_get_n_bigint("scores").alias("scored_rows"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_domains(
    stories: DataFrame, share: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Return all domains that account for at least ``share`` of the rows with a domain.

    No domain below ``share - error`` is returned. Each task keeps a fixed number of counters,
    sized to keep the estimation error under ``error / 2``, and the threshold is the midpoint of
    the two bounds.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    num_counters = math.ceil(COUNTER_ERROR_FACTOR / (error / 2))
    num_candidates = min(math.ceil(1 / (share - error)), num_counters)
    partial_sketches = group_with_salt(stories.filter(is_non_empty("domain"))).agg(
        expr(f"approx_top_k_accumulate(domain, {num_counters})").alias("counts"),
        count("*").alias("rows"),
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input yields no rows.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(counts, {num_counters})").alias("counts"),
        F.sum("rows").alias("total_rows"),
    )
    top_k = inline(expr(f"approx_top_k_estimate(counts, {num_candidates})"))
    domains = merged.select(top_k.alias("domain", "approx_rows"), "total_rows")
    return domains.filter(col("approx_rows") >= col("total_rows") * (share - error / 2))
