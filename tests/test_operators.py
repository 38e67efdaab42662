"""Test the generic operators against brute-force results on skewed and edge-case inputs."""

import random
from collections import defaultdict
from itertools import accumulate, pairwise

import numpy
import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from storylake.operators import forest, ordered
from storylake.operators.calendar import with_calendar
from storylake.operators.components import connected_components
from storylake.operators.joins import salted_join
from storylake.operators.latest import latest_per_key
from storylake.operators.pagerank import page_rank
from storylake.schemas import BIGINT, STRING, build_schema
from storylake.sources.literals import create_literal_df
from tests.helpers import assert_same_rows, exact_page_rank, settings, collect_tuples

MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def numbers(spark, rows, *columns):
    return create_literal_df(
        spark, rows, build_schema(**dict.fromkeys(columns, BIGINT))
    )


@pytest.fixture(scope="module")
def parents():
    """Return a parent map of a chain, a star and random trees (300 nodes each, shuffled IDs)."""
    rng = random.Random(2)
    ids = rng.sample(range(1, 10_000), 900)
    chain = dict(zip(ids[:300], [-1, *ids[:299]], strict=True))
    star = dict.fromkeys(ids[300:600], ids[150])
    random_trees = {ids[n]: rng.choice([-2, -3, *ids[600:n]]) for n in range(600, 900)}
    return chain | star | random_trees


def get_ancestor_path(node, parents):
    path = [node]
    while parents[path[-1]] in parents:
        path.append(parents[path[-1]])
    return path


def test_latest_per_key_ranks_nulls_lowest_and_breaks_ties(spark):
    rows = [(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, None), (None, 1, 1)]
    latest = latest_per_key(
        numbers(spark, rows, "k", "t", "v"), ["k"], ["t"], n=count("*")
    )
    assert set(collect_tuples(latest)) == {
        (1, 5, 2, 3),
        (2, None, None, 1),
        (None, 1, 1, 1),
    }


def test_calendar_skips_days_without_rows(spark):
    days = [("2024-03-01",), ("2024-02-27",), ("2024-02-27",)]
    df = create_literal_df(spark, days, build_schema(run_date=STRING))
    assert set(collect_tuples(with_calendar(df, df))) == {
        ("2024-02-27", 0, None, "2024-03-01"),
        ("2024-03-01", 1, "2024-02-27", None),
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    facts = numbers(
        spark, [(n, 0 if n % 2 else n % 50 or None) for n in range(4000)], "id", "k"
    )
    dimension = numbers(spark, [(k, -k) for k in range(40)], "k", "v")
    with settings(spark, MANY_PARTITIONS):
        joined = salted_join(facts, dimension, "k", spread_by="id", how=how)
        assert_same_rows(joined, facts.join(dimension, "k", how))
        partition_ids = [
            row[0] for row in collect_tuples(joined.select(spark_partition_id(), "v"))
        ]
    assert max(numpy.bincount(partition_ids)) < len(partition_ids) / 8


def test_prefix_sums_and_previous_values_span_partition_boundaries(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, 0, 1, n]), n, rng.randint(-5, 5)) for n in range(2, 1500)
    ]
    groups = defaultdict(list)
    for group, position, value in rows:
        groups[group].append((position, value))
    expected_sums, expected_previous = {}, {}
    for members in groups.values():
        positions, values = zip(*members, strict=True)
        expected_sums |= zip(positions, accumulate(values[:-1], initial=0), strict=True)
        expected_previous |= zip(positions, [None, *positions[:-1]], strict=True)

    df = numbers(spark, rng.sample(rows, len(rows)), "g", "place", "value")
    with settings(spark, MANY_PARTITIONS):
        sums_df = ordered.with_prefix_sums(df, ["g"], ["place"], before=col("value"))
        lagged_df = ordered.with_previous_value(df, ["g"], "place", "before")
        assert dict(collect_tuples(sums_df.select("place", "before"))) == expected_sums
        assert (
            dict(collect_tuples(lagged_df.select("place", "before")))
            == expected_previous
        )


def test_paths_to_top(spark, parents):
    nodes = numbers(
        spark, [(n, p, n % 7) for n, p in parents.items()], "id", "parent", "cost"
    )
    paths = (get_ancestor_path(node, parents) for node in parents)
    expected = [
        (p[0], p[-1], parents[p[-1]], len(p), sum(n % 7 for n in p)) for p in paths
    ]
    assert sorted(collect_tuples(forest.paths_to_top(nodes, ["cost"]))) == sorted(
        expected
    )


def test_subtree_totals(spark, parents):
    values = {node: node if node % 3 else None for node in parents}
    subtrees = defaultdict(list)
    for node in parents:
        for distance, ancestor in enumerate(get_ancestor_path(node, parents)):
            subtrees[ancestor].append((distance, values[node]))
    expected = [
        (
            node,
            len(tree),
            max(d for d, _ in tree),
            max((v for _, v in tree if v), default=None),
        )
        for node, tree in subtrees.items()
    ]
    nodes = numbers(
        spark, [(n, p, values[n]) for n, p in parents.items()], "id", "parent", "v"
    )
    assert sorted(collect_tuples(forest.subtree_totals(nodes, ["v"]))) == sorted(
        expected
    )


@pytest.mark.parametrize("operator", [forest.paths_to_top, forest.subtree_totals])
def test_parent_cycle_raises(spark, operator):
    with pytest.raises(ValueError, match="circle"):
        operator(
            numbers(spark, [(1, 2), (2, 3), (3, 1), (4, 1), (5, 0)], "id", "parent")
        )


def test_page_rank_handles_hubs_dangling_nodes_chains_and_rank_sinks(spark):
    hub = [(n, 0, n) for n in range(1, 60)] + [(0, n, 1) for n in range(30, 90)]
    chain = [(a, b, 1) for a, b in pairwise([0, *range(100, 120)])]
    rank_sink = [(119, 200, 1), (200, 201, 3), (201, 200, 1)]
    edges = hub + chain + rank_sink
    ranks = page_rank(numbers(spark, edges, "src", "dst", "weight"), edges_per_shard=7)
    actual = collect_tuples(ranks)
    assert {n: rank for n, rank, _ in actual} == pytest.approx(
        exact_page_rank(edges), rel=0.01
    )
    assert sum(rank for _, rank, _ in actual) == pytest.approx(1)
    assert all(
        total == sum(w for _, dst, w in edges if dst == n) for n, _, total in actual
    )


def test_connected_components_of_chains_stars_and_pairs(spark):
    edges = [
        *pairwise(range(200)),
        *((300, n) for n in range(301, 400)),
        (501, 500),
        (500, 501),
    ]
    members = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(numbers(spark, edges, "src", "dst"))
    ):
        members[component].add(node)
    expected = [set(range(200)), set(range(300, 400)), {500, 501}]
    assert sorted(members.values(), key=min) == expected


def test_top_per_group_ranks_correctly_with_large_limit(spark):
    df = spark.range(5000).withColumn("group", col("id") % 2)
    top_df = ordered.top_per_group(df, ["group"], [desc("id")], 1500)
    assert sorted(collect_tuples(top_df)) == [
        (n, n % 2, 2500 - n // 2) for n in range(2000, 5000)
    ]
