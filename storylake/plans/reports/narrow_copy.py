"""A Parquet copy of the report columns, incrementally refreshed from the JSON lake by partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, regexp_replace, xxhash64
from pyspark.sql.types import StructType

from storylake.functions.dates import folder_date
from storylake.schemas import BIGINT, STRING, build_schema
from storylake.sources import catalog
from storylake.sources.commits import CommitLog, scan
from storylake.sources.day_table import DatePartitionedTable
from storylake.sources.literals import create_literal_df

REPORT_COLUMNS = set(
    "id title url domain by score descendants kids_count run_date".split()
)
PARTITION_SIGNATURE_SCHEMA = build_schema(day=STRING, signature=BIGINT)


def refresh_narrow_copy(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Return the copy of ``table`` under ``root``, rebuilding partitions whose files changed."""
    fields = [
        c for c in catalog.get_data_schema(spark, table) if c.name in REPORT_COLUMNS
    ]
    target_table = DatePartitionedTable(
        spark, f"{root}/days", StructType(fields), "parquet"
    )
    state_log = CommitLog(spark, f"{root}/states")
    saved_signatures = dict(
        scan(
            spark, list(state_log.folders().values())[-1:], PARTITION_SIGNATURE_SCHEMA
        ).collect()
    )
    signatures = _compute_partition_signatures(spark, table, target_table.schema)
    if changed_dates := [
        day for day in signatures if saved_signatures.get(day) != signatures[day]
    ]:
        source_df = catalog.read_table(spark, table).withColumn(
            "folder_date", folder_date()
        )
        target_table.empty(set(changed_dates) & set(target_table.dates()))
        target_table.overwrite(
            source_df.filter(col("folder_date").isin(changed_dates)), "folder_date"
        )
    if signatures != saved_signatures:
        target_table.empty(saved_signatures.keys() - signatures.keys())
        state_df = create_literal_df(
            spark, signatures.items(), PARTITION_SIGNATURE_SCHEMA
        ).coalesce(1)
        state_log.commit(state_log.next_number(), state_df.write.parquet)
    return target_table.read()


def _compute_partition_signatures(
    spark: SparkSession, table: str, schema: StructType
) -> dict[str, int]:
    """Hash ``schema`` and file paths, sizes and mtimes for each registered partition with files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    day = regexp_replace(
        "path", r"(?s).*/year=(\d+)/month=(\d+)/day=(\d+)/[^/]*", "$1-$2-$3"
    )
    signature = xxhash64(
        "path", "length", "modificationTime", lit(schema.simpleString())
    )
    files_by_day = reader.load(catalog.get_table_location(spark, table)).groupBy(
        day.alias("day")
    )
    is_registered = col("day").isin(catalog.list_partition_dates(spark, table))
    return dict(files_by_day.agg(bit_xor(signature)).filter(is_registered).collect())
