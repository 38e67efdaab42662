"""Batch and streaming readers for the Parquet input tables, using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storylake import schemas
from storylake.sources import storage

BATCH_BYTES_PER_PARTITION = 128 * 2**20
# By default, a file stream ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class InputTable:
    """A table stored as ``<data_dir>/<name>.parquet``, which may be a file or a directory."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream files as they arrive, splitting any backlog into micro-batches sized for the cluster."""
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        reader = spark.readStream.schema(self.schema).options(
            maxBytesPerTrigger=num_partitions * BATCH_BYTES_PER_PARTITION,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        path = f"{data_dir}/{self.name}.parquet"
        if storage.is_folder(spark, path):
            return reader.parquet(path).select(*self.schema.names)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


RANK_LISTS = InputTable("rank_lists", schemas.RANK_LIST_SCHEMA)
ITEM_RESPONSES = InputTable("item_responses", schemas.ITEM_RESPONSE_SCHEMA)
STORIES = InputTable(
    "stories", schemas.build_schema(schemas.STORY_SCHEMA, schemas.DATE_PARTITION_SCHEMA)
)
THREAD_COMMENTS = InputTable("thread_comments", schemas.COMMENT_SCHEMA)
LAKE_OBJECTS = InputTable("lake_objects", schemas.OBJECT_VERSION_SCHEMA)
RUN_MANIFESTS = InputTable("run_manifests", schemas.MANIFEST_VERSION_SCHEMA)
ZONE_OBJECTS = InputTable("zone_objects", schemas.OBJECT_VERSION_SCHEMA)

ALL_TABLES = (
    RANK_LISTS,
    ITEM_RESPONSES,
    STORIES,
    THREAD_COMMENTS,
    LAKE_OBJECTS,
    RUN_MANIFESTS,
    ZONE_OBJECTS,
)
