"""An append-only table with tiered compaction for key lookups without a full scan."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, log2, spark_partition_id
from pyspark.sql.types import StructType

from storylake.schemas import BIGINT, build_schema
from storylake.sources import scratch
from storylake.sources.commits import AppendTable, CommitLog, scan


class CompactingAppendTable(AppendTable):
    """An ``AppendTable`` with consecutive commit versions and a non-null integer ``key``.

    Every ``fan_in`` commits are compacted into a sorted run, every ``fan_in`` runs into a larger
    one, and so on. Both the directories per read and the rewrites per row are therefore logarithmic
    in the number of commits. Runs are range-partitioned by key, so a lookup reads only the
    partitions that overlap its key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: str,
        fan_in: int = 8,
    ):
        super().__init__(spark, root, schema)
        self.key = key
        self.fan_in = fan_in
        self._runs = CommitLog(spark, f"{root}/runs")
        self._filed_schema = build_schema(schema, _low=BIGINT, _high=BIGINT)

    def append(self, version: int, df: DataFrame) -> DataFrame:
        committed_df = super().append(version, df)
        if (span := self._span(version)) > 1:
            merged_df = self._layers(version + 1 - span, version + 1).select(
                *self.schema.names
            )
            self._runs.commit(version, lambda path: self._write_run(merged_df, path))
        return committed_df

    def read(self, before: int | None = None) -> DataFrame:
        before = self.log.next_number() if before is None else before
        return self._layers(0, before).select(*self.schema.names)

    def near(self, probe_df: DataFrame, before: int) -> DataFrame:
        """Return a superset of the rows matching keys in ``probe_df``, from versions below ``before``."""
        key = col(self.key)
        low = col("_low")
        high = col("_high")
        ranges = self._key_ranges(probe_df) if before else []
        partition_filter = reduce(
            or_, ((low <= end) & (high >= start) for start, end in ranges), lit(False)
        )
        key_filter = reduce(
            or_, (key.between(start, end) for start, end in ranges), lit(False)
        )
        return (
            self._layers(0, before)
            .filter(partition_filter & key_filter)
            .select(*self.schema.names)
        )

    def _key_ranges(self, probe_df: DataFrame) -> list[tuple[int, int]]:
        """Return up to 65 ranges covering the keys, bucketed by log2 distance from the maximum key."""
        keys_df = probe_df.select(self.key)
        max_key = keys_df.agg(F.max(self.key)).first()[0] or 0
        bucket = floor(log2(float(max_key) - col(self.key) + 1))
        ranges_df = keys_df.groupBy(bucket).agg(F.min(self.key), F.max(self.key))
        return [(low, high) for _, low, high in ranges_df.collect()]

    def _span(self, version: int) -> int:
        """Return the number of commits in the run ending at ``version``."""
        span = 1
        while (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _layers(self, start: int, before: int) -> DataFrame:
        """Read versions ``[start, before)`` from the fewest directories, with key bounds on each row."""
        run_dfs = []
        commit_paths = []
        version = before - 1
        while version >= start:
            if run_path := self._span(version) > 1 and self._runs.folder(version):
                run_dfs.append(scan(self.spark, [run_path], self._filed_schema))
                version -= self._span(version)
            else:
                commit_paths.extend(filter(None, [self.log.folder(version)]))
                version -= 1
        uncompacted_df = scan(self.spark, commit_paths, self.schema)
        with_bounds_df = uncompacted_df.withColumns(
            dict.fromkeys(["_low", "_high"], col(self.key))
        )
        return reduce(DataFrame.unionByName, run_dfs, with_bounds_df)

    def _write_run(self, df: DataFrame, path: str) -> None:
        with scratch.workspace(self.spark) as materialize:
            sorted_df = df.repartitionByRange(self.key).sortWithinPartitions(self.key)
            partitioned_df = materialize(
                sorted_df.withColumn("_slice", spark_partition_id())
            )
            bounds_df = partitioned_df.groupBy("_slice").agg(
                F.min(self.key).alias("_low"), F.max(self.key).alias("_high")
            )
            with_bounds_df = partitioned_df.join(broadcast(bounds_df), "_slice").drop(
                "_slice"
            )
            with_bounds_df.write.partitionBy("_low", "_high").parquet(path)
