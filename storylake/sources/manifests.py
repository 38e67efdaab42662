"""The load's audit trail: one JSON manifest per run date."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storylake.functions.dates import validate_date
from storylake.schemas import MANIFEST_SCHEMA
from storylake.sources import storage
from storylake.sources.literals import create_literal_df


@dataclass(frozen=True)
class Manifests:
    """Run manifests stored under ``root``, partitioned as ``date=YYYY-MM-DD``."""

    spark: SparkSession
    root: str

    def write(self, manifests_df: DataFrame) -> None:
        """Write one row per ``run_date``, overwriting any existing manifest for that date."""
        output_df = manifests_df.select(
            *MANIFEST_SCHEMA.names, col("run_date").alias("date")
        )
        writer = output_df.write.partitionBy("date").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").json(self.root)

    def withdraw(self, dates: Iterable[str]) -> None:
        """Clear the manifests for ``dates`` to mark those dates as incomplete."""
        for day in dates:
            partition_path = f"{self.root}/date={validate_date(day)}"
            if storage.exists(self.spark, partition_path):
                create_literal_df(self.spark, [], MANIFEST_SCHEMA).write.mode(
                    "overwrite"
                ).json(partition_path)

    def read(self) -> DataFrame:
        """Read all complete manifests, whether single-line or multiline JSON."""
        if not storage.exists(self.spark, self.root):
            return create_literal_df(self.spark, [], MANIFEST_SCHEMA)
        return self.spark.read.json(
            self.root,
            MANIFEST_SCHEMA,
            multiLine=True,
            mode="DROPMALFORMED",
            recursiveFileLookup=True,
        )
