"""Parquet tables with versioned, atomic commits.

Plain Parquet has no MERGE, and rewriting files in place loses data if a job fails midway. Each
commit is written to a new directory and becomes visible once its marker exists, so write cost
scales with the change rather than the table. Files are immutable. Each table has a single writer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from storylake.operators.latest import latest_per_key
from storylake.schemas import BIGINT, BOOLEAN, build_schema
from storylake.sources import scratch, storage
from storylake.sources.literals import create_literal_df


class CommitLog:
    """Versioned commit directories under ``root``, visible only once fully written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def folders(self, before: int | None = None) -> dict[int, str]:
        """Return commit paths by ascending version, optionally only for versions below ``before``."""
        markers = storage.glob(self.spark, f"{self.root}/_committed/*")
        names = (marker.rpartition("/")[2] for marker in markers)
        commits = (
            (int(name.partition("_")[0]), f"{self.root}/{name}") for name in names
        )
        return {
            version: path
            for version, path in commits
            if before is None or version < before
        }

    def folder(self, version: int) -> str | None:
        """Return the path for ``version``, or ``None`` if it is not committed."""
        markers = storage.glob(self.spark, f"{self.root}/_committed/{version:012d}_*")
        return f"{self.root}/{markers[0].rpartition('/')[2]}" if markers else None

    def next_number(self) -> int:
        """Return the next commit version."""
        return max(self.folders(), default=-1) + 1

    def commit(self, version: int, write_fn: Callable[[str], None]) -> str:
        """Write a new directory with ``write_fn`` and commit it, unless ``version`` already exists."""
        if existing_path := self.folder(version):
            return existing_path
        name = scratch.generate_unique_name(f"{version:012d}")
        write_fn(f"{self.root}/{name}")
        storage.make_marker(self.spark, f"{self.root}/_committed/{name}")
        return f"{self.root}/{name}"


def scan(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths)


class AppendTable:
    """An append-only table. Appends are idempotent per commit version."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.log = CommitLog(spark, root)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was prior to version ``before``."""
        return scan(self.spark, list(self.log.folders(before).values()), self.schema)

    def append(self, version: int, df: DataFrame) -> DataFrame:
        """Append ``df`` as commit ``version`` and return the committed rows."""
        commit_path = self.log.commit(version, df.to(self.schema).write.parquet)
        return scan(self.spark, [commit_path], self.schema)


class MergeOnReadTable:
    """A table with one row per non-null ``key`` that supports upserts and deletes.

    Reads merge the latest snapshot with subsequent changes. A snapshot is written every
    ``snapshot_every`` commits to limit the number of changes to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.snapshot_every = snapshot_every
        self.log = CommitLog(spark, f"{root}/changes")
        self._snapshots = CommitLog(spark, f"{root}/snapshots")
        self._stored_schema = build_schema(schema, _commit=BIGINT, _deleted=BOOLEAN)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as it was prior to version ``before``."""
        paths = self._layers(before)
        df = scan(self.spark, paths[:1], self._stored_schema)
        if len(paths) > 1:
            changes_df = scan(self.spark, paths[1:], self._stored_schema)
            unchanged_df = df.join(changes_df, self.key, "left_anti")
            df = unchanged_df.unionByName(
                latest_per_key(changes_df, self.key, ["_commit"])
            )
        return df.filter(~col("_deleted")).select(*self.schema.names)

    def merge(
        self, version: int, upserts: DataFrame, deletions: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletions``, then apply ``upserts``, as commit ``version``.

        Each input must have at most one row per key. An already committed version is a no-op.
        """
        changes_df = upserts.withColumn("_deleted", lit(False))
        if deletions is not None:
            tombstones_df = deletions.select(*self.key).join(
                upserts, self.key, "left_anti"
            )
            tombstones_df = tombstones_df.withColumn("_deleted", lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._store(self.log, version, changes_df)
        if len(self._layers(version + 1)) > self.snapshot_every:
            snapshot_df = self.read(version + 1).withColumn("_deleted", lit(False))
            self._store(self._snapshots, version, snapshot_df)

    def _store(self, commit_log: CommitLog, version: int, df: DataFrame) -> None:
        versioned_df = df.withColumn("_commit", lit(version)).to(self._stored_schema)
        commit_log.commit(version, versioned_df.write.parquet)

    def _layers(self, before: int | None) -> list[str]:
        """Return the paths of the latest snapshot, if any, and subsequent commits, oldest first."""
        snapshots = self._snapshots.folders(before)
        snapshot_version = max(snapshots, default=-1)
        change_paths = [
            path
            for version, path in self.log.folders(before).items()
            if version > snapshot_version
        ]
        return (
            [snapshots[snapshot_version], *change_paths] if snapshots else change_paths
        )
