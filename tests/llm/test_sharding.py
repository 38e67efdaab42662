"""Test Hilbert curve indexing and the balance and locality of the resulting shards."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from storylake.llm import queries
from storylake.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import load_sample_texts, table


def assert_balanced_contiguous_shards(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in sorted_rows] == [
        n for s in range(num_shards) for n in range(counts[s])
    ]
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(points.T, bits)
    assert sorted(index) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_prunes_three_quarters_of_shards(spark, tmp_path):
    grid = [
        (n, 2.0**x, f"s{y:02d}")
        for n, (x, y) in enumerate(product(range(32), repeat=2))
    ]
    sharded_df = assign_shards(
        table(spark, grid, "doc_id long, x double, y string"), ["x", "y"], 16
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    bounds = shard_bounds(
        spark.read.parquet(f"{tmp_path}/shards"), ["x", "y"]
    ).collect()
    assert sum(row.x.min <= 2.0**9 <= row.x.max for row in bounds) == 4
    assert sum(row.y.min <= "s20" <= row.y.max for row in bounds) == 4


@pytest.mark.parametrize("count", [3, 500])
def test_shards_are_balanced_and_deterministic_with_nulls_ties_and_duplicates(
    spark, count
):
    rows = [
        (n // 2 or None, n % 3 or None, "x" * 9999 * (n % 5 == 0), 0)
        for n in range(count)
    ]
    df = table(spark, rows, "doc_id long, a int, b string, shard int")
    sharded_df = assign_shards(df, ["a", "b"], 7)
    assert sharded_df.count() == count and set(df.columns) < set(sharded_df.columns)
    assert_balanced_contiguous_shards(sharded_df.collect(), 7)
    assert_same_rows(assign_shards(df.repartition(5), ["a", "b"], 7), sharded_df)


def test_empty_table(spark):
    assert assign_shards(table(spark, [], "doc_id long, a int"), ["a"], 4).count() == 0


def test_query_on_sample_data(spark, sample_dir):
    rows = queries.hilbert_shards(spark, sample_dir).collect()
    assert_balanced_contiguous_shards(rows, 16)
    encoded = {
        n: text.encode() for n, text in load_sample_texts(spark, sample_dir).items()
    }
    expected = [
        (n, len(data) + 1, zlib.crc32(data), "rows") for n, data in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
