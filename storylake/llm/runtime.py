"""Spark session helpers for operators: size-bounded Arrow batches and temporary storage."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storylake.sources import scratch, storage
from storylake.sources.task_files import ship_package

BATCH_BYTES = 2 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[Sequence]


def prepare(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the session's Arrow batch size in bytes.

    Spark's default of 10,000 rows per batch suits narrow rows. With documents, the intermediate
    arrays for a batch that large would take gigabytes.
    """
    spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    ship_package(spark)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that builds a batch with ``schema`` from Arrow, NumPy or list columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(c, field.type)
            for c, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields the columns of output batches."""
    prepare(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(filter(len, batches)))
        # Python workers are reused, and the next task may need this memory outside of Arrow.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch of ``df`` to produce the columns of one output batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each group through ``func``, which yields the columns of output batches."""
    prepare(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create the directory ``path``, which must not exist, and return its fully qualified URI."""
    if storage.exists(spark, path):
        raise FileExistsError(path)
    storage.make_folder(spark, path)
    return storage.qualify_path(spark, path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    Materialized tables survive executor loss, so each table's shuffle files are cleaned up as soon
    as it is written. For a result that must outlive the ``with`` block, call
    ``scratch.materialize`` inside the block.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch.workspace(spark) as materialize_temp:
            yield materialize_temp
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
