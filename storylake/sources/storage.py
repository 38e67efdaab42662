"""File operations using the Hadoop FileSystem API, supporting any URI that Spark can read."""

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

CONCURRENT_MOVES = 32


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths matching ``pattern``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. The path must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def folder_for_block(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
    path = f"{parent}/work_{uuid4().hex}"
    make_temporary_folder(spark, path)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        file_system.delete(hadoop_path, True)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. The path must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating the parent directory of ``target`` if needed."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def move_all(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move files to their targets concurrently, since renames are I/O-bound.

    Errors are raised only after all moves finish, so no in-flight move can race with a retry.
    """
    with ThreadPoolExecutor(CONCURRENT_MOVES) as pool:
        futures = [
            pool.submit(move, spark, source, target)
            for source, target in targets.items()
        ]
    for future in futures:
        future.result()
