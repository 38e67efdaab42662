"""Recommend domains to authors based on what similar authors have linked to.

Pairwise author comparison, or scoring every domain for every author, scales quadratically.
Instead, a few communities are seeded with the most popular domains, and their weights are
propagated over the author-domain graph. Each author is assigned to one community and is recommended
its top domains that they have not linked to. The cost is linear in the number of links. Every
iteration joins materialised tables, so Spark's skew join handling covers hot authors and domains.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    array_prepend,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from storylake.functions.text import is_non_empty
from storylake.operators.joins import salted_join
from storylake.operators.ordered import top_per_group, with_prefix_sums
from storylake.schemas import DOUBLE, STRING, build_schema
from storylake.sources.literals import create_literal_df
from storylake.sources.scratch import materialize

NUM_COMMUNITIES = 32
ITERATIONS = 2
# Smoothing prior: each community gets this many pseudo-links, distributed by global popularity.
PRIOR_LINKS = 5
# Round weights to this many decimals so that floating-point summation order cannot break ties.
DECIMALS = 9
RANKS_PER_BLOCK = 1024


def suggest_domains(
    stories: DataFrame, suggestions: int = 5, communities: int = NUM_COMMUNITIES
) -> DataFrame:
    """Return, per author, ranked domains from ``stories`` that the author has not linked to."""
    valid_stories = stories.filter(is_non_empty("by") & is_non_empty("domain"))
    links = materialize(
        valid_stories.select(col("by").alias("author"), "domain").distinct()
    )
    seeds = (
        links.groupBy("domain")
        .count()
        .orderBy(desc("count"), "domain")
        .take(communities)
    )
    if not seeds:
        return links.select("author", lit(1).alias("rank"), "domain")
    authors, domains = _propagate_communities(links, seeds)
    candidates = _generate_candidates(
        authors, _rank_domains_by_community(domains), suggestions
    )
    deduplicated = candidates.groupBy("author", "domain").agg(
        F.min("standing").alias("standing")
    )
    unseen = deduplicated.join(links, ["author", "domain"], "left_anti")
    top_domains = top_per_group(unseen, ["author"], ["standing", "domain"], suggestions)
    return top_domains.select("author", "rank", "domain")


def _propagate_communities(
    links: DataFrame, seeds: list[Row]
) -> tuple[DataFrame, DataFrame]:
    """Return authors and domains with their ``links`` count and per-community ``weights``."""
    community_ids = range(len(seeds))
    sums_sql = ", ".join(f"coalesce(sum(weights[{n}]), 0)" for n in community_ids)
    weight_sums = expr(f"array({sums_sql})").alias("weights")

    def propagate(weighted: DataFrame, source: str, target: str) -> DataFrame:
        joined = links.join(weighted.select(source, "weights"), source, "left")
        return materialize(
            joined.groupBy(target).agg(weight_sums, F.count("*").alias("links"))
        )

    # Each seed domain splits a unit weight for its own community evenly among its authors.
    seed_rows = (
        (domain, [1 / count if n == seed_index else 0.0 for n in community_ids])
        for seed_index, (domain, count) in enumerate(seeds)
    )
    schema = build_schema(domain=STRING, weights=ArrayType(DOUBLE))
    authors = propagate(
        create_literal_df(links.sparkSession, seed_rows, schema), "domain", "author"
    )
    for _ in range(ITERATIONS):
        # Squaring favours an author's dominant community, which keeps the communities distinct.
        membership = _normalize_weights(
            transform("weights", lambda weight: weight * weight)
        )
        domains = propagate(
            authors.withColumn("weights", membership), "author", "domain"
        )
        sizes = domains.agg(weight_sums).first().weights
        # Divide by sqrt(size) so that the largest community does not absorb the others.
        damped = zip_with(
            _normalize_weights(col("weights")), lit(sizes), lambda w, n: w / sqrt(n)
        )
        authors = propagate(domains.withColumn("weights", damped), "domain", "author")
    return authors, domains


def _normalize_weights(weights: Column) -> Column:
    """Scale an array to sum to 1. An all-zero array is left unchanged."""
    return aggregate(
        weights,
        lit(0.0),
        lambda total, weight: total + weight,
        lambda total: transform(
            weights, lambda w: when(total > 0, w / total).otherwise(0.0)
        ),
    )


def _rank_domains_by_community(domains: DataFrame) -> DataFrame:
    """Rank each community's linked domains, with sort key ``standing`` and 0-based rank ``place``.

    Community 0 is the global ranking: all domains, ordered by popularity alone.
    """
    prior = PRIOR_LINKS * col("links") / domains.agg(F.sum("links")).first()[0]
    exploded = domains.select(
        "*", posexplode(array_prepend("weights", 0.0)).alias("community", "weight")
    )
    score = F.round(col("weight") + prior, DECIMALS)
    sort_key = struct((-score).alias("appeal"), (-col("links")).alias("links"))
    eligible = exploded.filter((col("community") == 0) | (col("weight") > 0))
    scored = eligible.select("community", "domain", sort_key.alias("standing"))
    return with_prefix_sums(scored, ["community"], ["standing", "domain"], place=lit(1))


def _generate_candidates(
    authors: DataFrame, rankings: DataFrame, suggestions: int
) -> DataFrame:
    """Select enough top community and global domains per author to cover ``suggestions`` new ones."""
    weights = transform(
        _normalize_weights(col("weights")), lambda w: F.round(w, DECIMALS)
    )
    top_community = array_position("weights", array_max("weights")).cast("int") - 1
    memberships = authors.withColumn("weights", array_prepend(weights, 0.0)).withColumn(
        "community", explode(array_distinct(array(top_community, lit(0))))
    )
    max_rank = col("links") + suggestions - 1
    # Generate ranks in blocks to distribute authors with very many domains across tasks.
    blocks = memberships.select(
        "author",
        "links",
        "community",
        explode(sequence(lit(0), max_rank, lit(RANKS_PER_BLOCK))).alias("start"),
    ).repartition("author", "start")
    ranks = sequence("start", least(col("start") + RANKS_PER_BLOCK - 1, max_rank))
    candidate_ranks = blocks.select(
        "author", "community", explode(ranks).alias("place")
    )
    return salted_join(
        candidate_ranks, rankings, "community", "place", spread_by="author"
    )
