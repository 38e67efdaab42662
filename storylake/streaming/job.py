"""Base classes for streaming jobs: startup, checkpoint recovery, and exactly-once batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storylake.sources.commits import MergeOnReadTable
from storylake.sources.ledger import CompactingAppendTable


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``root``.

    A job restarted with the same root resumes from its checkpoint, and Spark replays any
    interrupted micro-batch with the same batch ID. To stay idempotent, ``apply`` reads the table
    snapshots from before that batch ID and commits under that ID.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output as of the last committed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 hour"``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its result."""
        self.start(*streams, every=every).awaitTermination()
        return self.result()


class AggregateJob(StreamJob):
    """A streaming aggregation that upserts changed rows into a stored table.

    Partial aggregation runs in each task before the shuffle, so hot keys do not cause skew.
    """

    output_mode = "update"
    schema: StructType
    key: Sequence[str]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = MergeOnReadTable(spark, f"{root}/table", self.schema, self.key)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.log.folder(batch_id):
            # Already committed to the table, but the state store commits only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


def filter_unseen_rows(
    df: DataFrame, seen_table: CompactingAppendTable, key_col: str, batch_id: int
) -> DataFrame:
    """Return distinct rows whose ``key_col`` value was not in ``seen_table`` before ``batch_id``."""
    return df.distinct().join(
        seen_table.near(df, before=batch_id), key_col, "left_anti"
    )
