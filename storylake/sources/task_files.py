"""Streaming file I/O between Python tasks and shared storage, where Spark's writers are unsuitable."""

import io
import os
import re
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4
from weakref import WeakSet

import pyarrow
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

import storylake
from storylake.sources import scratch, storage

_supplied_contexts = WeakSet()


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path, which is not percent-encoded."""
    if not re.match(r"\w+:/", path):
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def open_file(path: str) -> pyarrow.NativeFile:
    """Open a file for random-access reads."""
    file_system, resolved_path = _resolve(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pyarrow.NativeFile]:
    """Write to a temporary file and move it to ``path`` once it is complete.

    A failed task leaves at most a hidden temporary file, and its retry publishes to the same path.
    """
    file_system, resolved_path = _resolve(path)
    parent_dir = resolved_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(storylake.__file__).parent
    if spark.sparkContext in _supplied_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    temp_dir = storage.qualify_path(spark, scratch.generate_scratch_path(spark, "code"))
    storage.make_temporary_folder(spark, temp_dir)
    path = f"{temp_dir}/{scratch.generate_unique_name(package_dir.name)}.zip"
    with create_file(path) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _supplied_contexts.add(spark.sparkContext)


def write_text_files(
    df: DataFrame, output_dir: str, file_name: Column, text: Column
) -> Column:
    """Write each row's ``text`` to ``file_name`` from the executors, overwriting any existing file.

    Returns a column expression for each row's output path.
    """
    spark = df.sparkSession
    path = concat(lit(f"{storage.qualify_path(spark, output_dir)}/"), file_name)

    def write_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            for target, content in zip(batch["path"], batch["text"], strict=True):
                with create_file(target.as_py()) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    ship_package(spark)
    files_df = df.select(path.alias("path"), text.alias("text"))
    files_df.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()
    return path
