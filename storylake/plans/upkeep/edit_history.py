"""SCD Type 2 history of each story's title and URL, with a validity date range per version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from storylake.operators.joins import in_range_of
from storylake.operators.latest import latest_per_key
from storylake.schemas import BIGINT, INT, STRING, build_schema
from storylake.sources.commits import MergeOnReadTable
from storylake.sources.ledger import CompactingAppendTable

# The latest title and URL per story and run date within a single batch.
OBSERVATION_SCHEMA = build_schema(
    id=BIGINT, run_date=STRING, run_ts=STRING, title=STRING, url=STRING
)

# ``valid_to`` is exclusive, and null for the current version.
STORY_VERSION_SCHEMA = build_schema(
    id=BIGINT, version=INT, title=STRING, url=STRING, valid_from=STRING, valid_to=STRING
)


class EditHistory:
    """The version history table under ``root``, stored alongside its source observations."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = MergeOnReadTable(
            spark, root, STORY_VERSION_SCHEMA, ["id", "version"]
        )
        self._sightings = CompactingAppendTable(
            spark, f"{root}/sightings", OBSERVATION_SCHEMA, "id"
        )

    def read(self) -> DataFrame:
        """Return all versions of all stories."""
        return self.table.read()

    def merge(self, stories: DataFrame) -> None:
        """Merge a batch of new, late-arriving or duplicate rows into the history.

        A late row can split or remove a version, so each story in the batch is rebuilt from all
        its observations. The result does not depend on batch order.
        """
        commit_number = self._sightings.log.next_number()
        appended = self._sightings.append(
            commit_number, _get_latest_daily_observations(stories)
        )
        affected_ids = appended.select("id")
        observations = self._sightings.near(
            affected_ids, before=commit_number + 1
        ).join(affected_ids, "id", "left_semi")
        stored_versions = self.table.read().filter(in_range_of(affected_ids, "id"))
        stale_versions = stored_versions.join(affected_ids, "id", "left_semi")
        rebuilt_versions = _build_versions(_get_latest_daily_observations(observations))
        self.table.merge(self.table.log.next_number(), rebuilt_versions, stale_versions)


def _get_latest_daily_observations(df: DataFrame) -> DataFrame:
    observations = df.filter(col("id").isNotNull()).select(*OBSERVATION_SCHEMA.names)
    return latest_per_key(observations, ["id", "run_date"], ["run_ts", "title", "url"])


def _build_versions(observations: DataFrame) -> DataFrame:
    """Build a version for each story's first observation and each later title or URL change."""
    story_window = Window.partitionBy("id").orderBy("run_date")
    content = struct("title", "url")
    has_changed = ~content.eqNullSafe(lag(content).over(story_window))
    changes = observations.withColumn("edited", has_changed).filter("edited")
    return changes.withColumns(
        {
            "version": row_number().over(story_window),
            "valid_from": col("run_date"),
            "valid_to": lead("run_date").over(story_window),
        }
    )
