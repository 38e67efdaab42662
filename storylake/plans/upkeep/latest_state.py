"""A table with one row per story, holding its latest observed state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from storylake.operators.joins import in_range_of
from storylake.operators.latest import latest_per_key
from storylake.schemas import BIGINT, STRING, build_schema
from storylake.sources.commits import MergeOnReadTable

STORY_STATE_SCHEMA = build_schema(
    id=BIGINT,
    last_seen=STRING,
    run_ts=STRING,
    score=BIGINT,
    descendants=BIGINT,
    title=STRING,
    url=STRING,
    author=STRING,
    first_seen=STRING,
    peak_score=BIGINT,
)
RECENCY_ORDER_COLUMNS = (
    "last_seen",
    "run_ts",
    "score",
    "descendants",
    "title",
    "url",
    "author",
)


class LatestStories:
    """The latest state of each story, stored in a merge-on-read table under ``root``.

    State uses only min and max aggregates, so merges are idempotent and batches may arrive late
    or out of order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergeOnReadTable(spark, root, STORY_STATE_SCHEMA, ["id"])

    def read(self) -> DataFrame:
        """Return the latest state of each story."""
        return self.table.read()

    def merge(self, stories: DataFrame) -> None:
        """Upsert a batch of story rows, writing only new or changed states."""
        updates = stories.filter(col("id").isNotNull()).withColumns(
            {
                "last_seen": col("run_date"),
                "first_seen": col("run_date"),
                "author": col("by"),
                "peak_score": col("score"),
            }
        )
        stored_states = (
            self.read()
            .filter(in_range_of(updates, "id"))
            .withColumn("stored", struct("*"))
        )
        merged_states = latest_per_key(
            stored_states.unionByName(
                updates.select(*STORY_STATE_SCHEMA.names), allowMissingColumns=True
            ),
            ["id"],
            RECENCY_ORDER_COLUMNS,
            first_seen=F.min("first_seen"),
            peak_score=F.max("peak_score"),
            stored=F.max("stored"),
        )
        changed_states = merged_states.filter(
            ~struct(*STORY_STATE_SCHEMA.names).eqNullSafe(col("stored"))
        )
        self.table.merge(self.table.log.next_number(), changed_states)
