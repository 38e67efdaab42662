"""Change data capture for versioned object storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storylake.operators.joins import in_range_of
from storylake.plans.archive import files
from storylake.schemas import BIGINT, INT, STRING, build_schema
from storylake.sources.commits import MergeOnReadTable
from storylake.sources.day_table import STORY_PREFIX
from storylake.streaming.job import StreamJob

FILE_VERSION = build_schema(folder_date=STRING, path=STRING, version_id=BIGINT)
RECORD_FIELDS = build_schema(id=BIGINT, title=STRING, score=BIGINT, run_date=STRING)
FILE_RECORD = build_schema(FILE_VERSION, RECORD_FIELDS, line_number=INT)


class ObjectMirror(StreamJob):
    """Maintain a table of the records in the latest version of each data file.

    A new version replaces all rows of its file, and a deletion removes them. The latest version ID
    of each path is retained as a tombstone after a deletion, so a late-arriving older version
    cannot restore the file.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = STORY_PREFIX):
        super().__init__(spark, root)
        self.prefix = prefix
        # Including the date in the keys lets a batch skip stored rows outside its date range.
        file_key = ["folder_date", "path"]
        self.heads = MergeOnReadTable(spark, f"{root}/heads", FILE_VERSION, file_key)
        self.records = MergeOnReadTable(
            spark, f"{root}/records", FILE_RECORD, [*file_key, "line_number"]
        )

    def prepare(self, objects_df: DataFrame) -> DataFrame:
        return files.get_data_file_versions(objects_df, self.prefix).select(
            *FILE_VERSION.names, "body"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = files.get_latest_versions(batch_df).persist()
        try:
            in_date_range = in_range_of(incoming_df, "folder_date")
            heads_df = self.heads.read(before=batch_id).filter(in_date_range)
            stored_versions_df = heads_df.select(
                "path", col("version_id").alias("head")
            )
            is_newer = col("head").isNull() | (col("version_id") > col("head"))
            new_versions_df = incoming_df.join(
                stored_versions_df, "path", "left"
            ).filter(is_newer)

            fields = {
                name: files.extract_story_field(name) for name in RECORD_FIELDS.names
            }
            stored_records_df = self.records.read(before=batch_id).filter(in_date_range)
            stale_records_df = stored_records_df.join(
                new_versions_df, "path", "left_semi"
            )
            new_records_df = files.records(
                new_versions_df, RECORD_FIELDS.names
            ).withColumns(fields)
            self.records.merge(batch_id, new_records_df, stale_records_df)
            self.heads.merge(batch_id, new_versions_df)
        finally:
            incoming_df.unpersist()

    def result(self) -> DataFrame:
        return self.records.read().select(
            "path", "line_number", "version_id", *RECORD_FIELDS.names
        )
