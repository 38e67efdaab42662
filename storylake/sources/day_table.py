"""Tables partitioned as ``year=YYYY/month=MM/day=DD``, with partition-level overwrites."""

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from storylake.functions.dates import (
    date_of_folder,
    get_date_parts,
    date_partition_columns,
    folder_date,
    is_date,
)
from storylake.functions.json_objects import UNLIMITED_PARSER_OPTIONS
from storylake.operators.calendar import run_dates
from storylake.schemas import DATE_PARTITION_SCHEMA, STORY_SCHEMA, build_schema
from storylake.sources import storage
from storylake.sources.commits import CommitLog
from storylake.sources.literals import create_literal_df

# Default prefix of the story table within a lake or bucket.
STORY_PREFIX = "raw/stories"
DATE_PARTITION_GLOB = "year=[0-9][0-9][0-9][0-9]/month=[0-9][0-9]/day=[0-9][0-9]"

# Split on line feeds only, drop lines that are not JSON objects, and disable parser size limits.
NDJSON_OPTIONS = {"lineSep": "\n", "mode": "DROPMALFORMED", **UNLIMITED_PARSER_OPTIONS}
# Excludes incomplete uploads, whose file names end in ".tmp".
COMPLETED_FILES_GLOB = "*{[!p],[!m]p,[!t]mp,[!.]tmp}"


def rebalance_by_day(rows: DataFrame, date_column: str) -> DataFrame:
    """Add the date partition columns and rebalance on them to produce fewer, well-sized files.

    A rebalance coalesces small partitions into one task and, unlike a repartition, splits large ones.
    """
    return rows.withColumns(date_partition_columns(col(date_column))).hint(
        "rebalance", *DATE_PARTITION_SCHEMA.names
    )


def day_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    """Return a date-partitioned writer that keeps null fields in JSON output."""
    writer = rows.write.format(file_format).partitionBy(*DATE_PARTITION_SCHEMA.names)
    return writer.option("ignoreNullFields", False)


def with_run_date_from_partition(stories_df: DataFrame) -> DataFrame:
    """Derive ``run_date`` from the partition columns so that filters on it prune partitions."""
    return stories_df.withColumn("run_date", folder_date())


@dataclass(frozen=True)
class DatePartitionedTable:
    """A date-partitioned table at ``root``. Defaults to stories in newline-delimited JSON."""

    spark: SparkSession
    root: str
    schema: StructType = field(default_factory=lambda: STORY_SCHEMA)
    file_format: str = "json"

    def folder(self, day: str) -> str:
        """Return the partition path for a date."""
        segments = (f"{name}={value}" for name, value in get_date_parts(day).items())
        return "/".join([self.root.rstrip("/"), *segments])

    def dates(self) -> list[str]:
        """Return the dates of all partitions, including empty ones, in ascending order."""
        partition_paths = storage.glob(self.spark, f"{self.root}/{DATE_PARTITION_GLOB}")
        return [day for day in map(date_of_folder, partition_paths) if is_date(day)]

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read rows with their partition columns, listing only the partitions for ``dates`` if given."""
        paths = [self.root] if dates is None else [self.folder(day) for day in dates]
        schema = build_schema(self.schema, DATE_PARTITION_SCHEMA)
        if not paths or not storage.exists(self.spark, self.root):
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.options(basePath=self.root, **NDJSON_OPTIONS)
        return reader.load(
            paths, self.file_format, schema, pathGlobFilter=COMPLETED_FILES_GLOB
        )

    def overwrite(self, rows: DataFrame, date_column: str = "run_date") -> None:
        """Overwrite only the date partitions present in ``rows``.

        New files are staged and swapped in when the job commits, so a failed job leaves the
        existing partitions intact.
        """
        writer = self._writer(rows, date_column).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.root)

    def replace(
        self, rows: DataFrame, dates: Iterable[str] = (), date_column: str = "run_date"
    ) -> set[str]:
        """Run ``overwrite``, truncate ``dates`` absent from ``rows``, and return the dates written."""
        written_dates = set(run_dates(rows, date_column))
        self.overwrite(rows, date_column)
        self.empty(set(dates) - written_dates)
        return written_dates

    def empty(self, dates: Iterable[str]) -> None:
        """Truncate the partitions for ``dates``, creating any that are missing."""
        for day in sorted(dates):
            partition_path = self.folder(day)
            if storage.exists(self.spark, partition_path):
                empty_df = create_literal_df(self.spark, [], self.schema)
                empty_df.write.mode("overwrite").save(partition_path, self.file_format)
            else:
                storage.make_folder(self.spark, partition_path)

    def append_once(self, batch_id: int, rows: DataFrame) -> None:
        """Idempotently append a batch to its ``run_date`` partitions.

        The batch is staged once, then its files are moved into the partition directories. Each
        file is either staged or published, so a retry completes a partially failed append.
        """
        staging_log = CommitLog(self.spark, f"{self.root}/_incoming")
        staging_path = staging_log.commit(batch_id, self._writer(rows, "run_date").save)
        targets = {}
        for path in storage.glob(
            self.spark, f"{staging_path}/{DATE_PARTITION_GLOB}/part-*"
        ):
            parent_dir, _, file_name = path.rpartition("/")
            targets[path] = f"{self.folder(date_of_folder(parent_dir))}/{file_name}"
        storage.move_all(self.spark, targets)

    def _writer(self, rows: DataFrame, date_column: str) -> DataFrameWriter:
        partitioned_df = rebalance_by_day(rows, date_column).select(
            *self.schema.names, *DATE_PARTITION_SCHEMA.names
        )
        return day_writer(partitioned_df, self.file_format)
