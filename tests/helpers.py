"""Test helpers for building input rows and comparing results."""

import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql.pandas.types import to_arrow_schema


def get_required_path(env_var, name):
    """Return the path to ``name`` in the directory given by ``env_var``; fail the test if it is unset."""
    if env_var not in os.environ:
        pytest.fail(f"Set {env_var} to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ[env_var], name)


def parse_utc_timestamp(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def story(story_id, run_date="2024-01-15", **overrides):
    """Build a story row, using defaults for any fields not in ``overrides``."""
    year, month, day = run_date.split("-")
    return {
        "id": story_id,
        "title": "A title",
        "url": "https://a.test/page",
        "domain": "a.test",
        "by": "ann",
        "score": 1,
        "descendants": 0,
        "kids_count": 0,
        "kids": [],
        "text": "",
        "time": 1_700_000_000,
        "type": "story",
        "run_date": run_date,
        "run_ts": f"{run_date}T06:00:00+00:00",
        "year": year,
        "month": month,
        "day": day,
        **overrides,
    }


def make_arrow_table(table, rows):
    """Convert dicts to an Arrow table with the input table's schema; missing keys become null."""
    return pyarrow.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(spark, table, rows):
    """Convert dicts to a DataFrame with the input table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_table(output_dir, table, rows):
    """Write dicts to ``output_dir`` as a Parquet input table."""
    pyarrow.parquet.write_table(
        make_arrow_table(table, rows), Path(output_dir) / f"{table.name}.parquet"
    )


def get_reference_sql(query):
    """Return the DuckDB SQL named after ``query`` in its sibling ``sql`` module, if any."""
    module_name = query.__module__.removesuffix("queries") + "sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), query.__name__.upper(), None
    )


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pyarrow.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row):
    non_float_key = [
        (v is None, 0 if v is None else v) for v in row if not isinstance(v, float)
    ]
    return repr(non_float_key), [value for value in row if isinstance(value, float)]


def _normalize_rows(result):
    return [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in collect_tuples(result)
    ]


def _same(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other and type(one) is type(other)


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two results have the same rows, including duplicates, within float tolerance."""
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df, sql, data_dir, ordered=False):
    """Assert that ``df`` matches the DuckDB query's column names, numeric types and rows."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        if pyarrow.types.is_integer(actual_field.type) or pyarrow.types.is_floating(
            actual_field.type
        ):
            assert (
                actual_field.type == expected_field.type
            ), f"{actual_field} instead of {expected_field}"
    assert_same_rows(actual, expected, ordered)


def exact_page_rank(edges, damping=0.85):
    """Compute PageRank for ``(src, dst, weight)`` edges by solving the linear system directly."""
    nodes = sorted({node for src, dst, _ in edges for node in (src, dst)})
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = numpy.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[node_index[dst], node_index[src]] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = numpy.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    ranks = numpy.linalg.solve(
        coefficients, numpy.full(len(nodes), (1 - damping) / len(nodes))
    )
    return dict(zip(nodes, ranks, strict=True))


def get_file_mtimes(root):
    """Map each non-hidden file under ``root`` to its modification time."""
    files = (
        path
        for path in Path(str(root).removeprefix("file:")).rglob("*")
        if path.is_file()
    )
    return {path: path.stat().st_mtime_ns for path in files if path.name[0] not in "._"}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
