"""Tests comparing estimates with exact results, including inputs beyond a sketch's exact mode."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, expr, lit, when

from storylake.functions.dates import add_days
from storylake.plans.estimates import distinct, domains, queries, sql
from storylake.sources.tables import THREAD_COMMENTS
from tests.helpers import assert_same_rows, run_sql, collect_tuples


def approx_counts(counts):
    return pytest.approx(counts, rel=0.05, abs=2)


def assert_dominant(actual, exact_counts):
    total = sum(exact_counts.values())
    estimates = {domain: count for domain, count, _ in actual}
    assert {row[2] for row in actual} == {total}
    assert {d for d, count in exact_counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    assert all(exact_counts[domain] >= 0.008 * total for domain in estimates)
    assert all(
        abs(count - exact_counts[d]) <= 0.002 * total for d, count in estimates.items()
    )


def test_daily_reach(spark, data_dir):
    actual = sorted(collect_tuples(queries.approx_daily_reach(spark, data_dir)))
    expected = collect_tuples(run_sql(sql.EXACT_DAILY_REACH, data_dir))
    for estimate, exact in zip(actual, expected, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == approx_counts(exact[2:])
        assert [n == 0 for n in estimate[2:]] == [n == 0 for n in exact[2:]]


def test_high_cardinality_sketches_are_accurate_and_ignore_duplicates_and_order(spark):
    df = spark.range(0, 300_000, numPartitions=1).select(
        lit("2024-01-01").alias("run_date"),
        "id",
        (col("id") % 90_000).cast("string").alias("by"),
        (col("id") % 20_000).cast("string").alias("domain"),
    )
    (baseline,) = collect_tuples(distinct.estimate_daily_reach(df))
    (with_duplicates,) = collect_tuples(
        distinct.estimate_daily_reach(df.union(df).repartition(7))
    )
    assert (
        baseline[2:] == with_duplicates[2:] == approx_counts((300_000, 90_000, 20_000))
    )


def test_rolling_commenters(spark, data_dir):
    authors_by_date = dict(collect_tuples(run_sql(sql.COMMENTERS_BY_DATE, data_dir)))
    actual = collect_tuples(queries.approx_rolling_commenters(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(authors_by_date)
    for day, *estimates in actual:
        daily_authors = [
            authors_by_date.get(add_days(day, -offset), []) for offset in range(30)
        ]
        assert estimates == approx_counts(
            [len(set().union(*daily_authors[:days])) for days in (1, 7, 30)]
        )


def test_stored_sketches_handle_late_and_duplicate_comments(
    spark, awkward_dir, tmp_path
):
    comments_df = THREAD_COMMENTS.read(spark, awkward_dir)
    sketches = distinct.CommenterSketches(spark, str(tmp_path))
    for batch_filter in ("id >= 250", "id < 300"):
        sketches.add(comments_df.filter(batch_filter))
    result_df = sketches.active_authors()
    assert all(str(tmp_path) in file for file in result_df.inputFiles())
    assert_same_rows(result_df, queries.approx_rolling_commenters(spark, awkward_dir))


@pytest.mark.parametrize("tables", ["awkward_dir", "large_dir"])
def test_score_quantiles(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    scores_by_domain = dict(collect_tuples(run_sql(sql.SCORES_BY_DOMAIN, tables_dir)))
    actual = collect_tuples(queries.approx_domain_score_quantiles(spark, tables_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (d, len(s)) for d, s in scores_by_domain.items()
    )
    for domain, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        scores = scores_by_domain[domain]
        tolerance = 0.005 * count + 1
        for probability, score in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(scores, score) + 1
            max_rank = bisect_right(scores, score)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_dominant_domains(spark, data_dir):
    exact_counts = dict(collect_tuples(run_sql(sql.ROWS_BY_DOMAIN, data_dir)))
    assert_dominant(
        collect_tuples(queries.approx_dominant_domains(spark, data_dir)), exact_counts
    )


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_dominant_domains_when_cardinality_exceeds_sketch_capacity(spark, order):
    row_id = col("id")
    domain = (
        when(row_id < 1000, "exactly.test")
        .when(row_id < 1799, "too-small.test")
        .when(row_id < 30_000, "large.test")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(100_000).repartition(3).sortWithinPartitions(expr(order))
    df = df.select(domain.alias("domain"))
    exact_counts = dict(collect_tuples(df.groupBy("domain").count()))
    assert_dominant(collect_tuples(domains.find_frequent_domains(df)), exact_counts)
