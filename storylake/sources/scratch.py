"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from storylake.sources import storage

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storylake-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{prefix}_{uuid4().hex[:16]}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique output path for jobs run without an explicit one."""
    return f"{get_shared_root(spark)}/storylake/{generate_unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet files kept until the application exits, and read them back.

    Like a checkpoint, this truncates lineage and survives executor loss. It also provides size
    statistics for join planning and allows column pruning and row group skipping.
    """
    spark = rows.sparkSession
    temp_dir = generate_scratch_path(spark, "intermediate")
    storage.make_temporary_folder(spark, temp_dir)
    return _materialize_to_parquet(rows, temp_dir)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    with storage.folder_for_block(
        spark, get_shared_root(spark) + "/storylake"
    ) as temp_dir:
        yield lambda rows: _materialize_to_parquet(
            rows, f"{temp_dir}/{generate_unique_name('table')}"
        )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
