"""Input helpers for operators that read a documents table.

Operators select only the columns they need and return their own output columns, so extra input
columns cannot cause name collisions. Null text is treated as an empty string.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from every row, for operators that work row by row."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate ``df`` by ``key``, for operators whose results reference rows by id.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one
    with the greatest ``content_col`` value is kept. The duplicate check reads only the id column,
    so no content is shuffled when the ids are already unique.
    """
    non_null_df = df.filter(col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return non_null_df
    row_struct = struct("*")
    packed_df = non_null_df.select(col(key).alias("key"), row_struct.alias("row"))
    sort_key = struct(col("row")[content_col], to_json("row"))
    return (
        packed_df.groupBy("key")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_texts_with_unique_ids(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, keeping one row per id with ``deduplicate_by_id``."""
    return deduplicate_by_id(select_texts(documents))
