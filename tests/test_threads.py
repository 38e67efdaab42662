"""Tests for thread results that have no reference SQL, plus one hand-computed case."""

import pytest

from storylake.plans.threads import queries, sql, trees
from storylake.sources.tables import STORIES, THREAD_COMMENTS
from tests.helpers import (
    exact_page_rank,
    make_dataframe,
    run_sql,
    story,
    collect_tuples,
)


def test_influence_is_within_one_percent_of_exact_page_rank(spark, data_dir):
    edges = collect_tuples(run_sql(sql.REPLY_WEIGHTS, data_dir))
    actual = collect_tuples(queries.author_influence_rank(spark, data_dir))
    expected = exact_page_rank(edges)
    assert len(actual) == len(expected)
    assert {author: rank for author, rank, _ in actual} == pytest.approx(
        expected, rel=0.01
    )
    assert all(
        n == sum(w for _, dst, w in edges if dst == author) for author, _, n in actual
    )


def test_reading_order_uses_latest_kids_list_and_sorts_unlisted_replies_last(spark):
    stories = [story(1, "2024-01-14", kids=[10, 20]), story(1, kids=[20, 99, 10, 20])]
    parent_by_comment = {10: 1, 20: 1, 5: 1, 4: 1, 21: 20, 22: 20, 23: 21, 50: 49}
    comments = [
        {
            "id": comment_id,
            "parent": parent_id,
            "kids": [22] if comment_id == 20 else None,
        }
        for comment_id, parent_id in parent_by_comment.items()
    ]
    order_df = trees.reading_order(
        make_dataframe(spark, THREAD_COMMENTS, comments * 2),
        make_dataframe(spark, STORIES, stories),
    )
    expected = [(20, 1), (22, 2), (21, 2), (23, 3), (10, 1), (4, 1), (5, 1)]
    assert sorted(collect_tuples(order_df)) == [
        (1, n, *row) for n, row in enumerate(expected, start=1)
    ]
