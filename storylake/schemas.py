"""Schemas for the data that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
ID_ARRAY = ArrayType(BIGINT)
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns`` as nullable fields."""
    fields = [field for schema in parts for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A raw item as returned by the news site. Any field may be null or missing.
ITEM_SCHEMA = build_schema(
    id=BIGINT,
    title=STRING,
    url=STRING,
    by=STRING,
    score=BIGINT,
    descendants=BIGINT,
    kids=ID_ARRAY,
    text=STRING,
    time=BIGINT,
    type=STRING,
)

# One row in the lake: a snapshot of a story from a single run.
STORY_SCHEMA = build_schema(
    id=BIGINT,
    title=STRING,
    url=STRING,
    domain=STRING,
    by=STRING,
    score=BIGINT,
    descendants=BIGINT,
    kids_count=BIGINT,
    kids=ID_ARRAY,
    text=STRING,
    time=BIGINT,
    type=STRING,
    run_date=STRING,
    run_ts=STRING,
)

# Zero-padded date components used as partition columns.
DATE_PARTITION_SCHEMA = build_schema(year=STRING, month=STRING, day=STRING)

# Load metadata for one date, as reported by the run.
MANIFEST_SCHEMA = build_schema(
    run_date=STRING,
    s3_path=STRING,
    record_count=BIGINT,
    top_score=BIGINT,
    attempt=INT,
)

RANK_LIST_SCHEMA = build_schema(
    list_id=BIGINT,
    feed_id=BIGINT,
    run_date=STRING,
    fetched_at=TIMESTAMP,
    ids=ID_ARRAY,
)

ITEM_RESPONSE_SCHEMA = build_schema(
    response_id=BIGINT,
    list_id=BIGINT,
    item_id=BIGINT,
    run_date=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)

COMMENT_SCHEMA = build_schema(
    id=BIGINT,
    parent=BIGINT,
    by=STRING,
    time=BIGINT,
    text=STRING,
    kids=ID_ARRAY,
    type=STRING,
    deleted=BOOLEAN,
    dead=BOOLEAN,
    fetched_at=TIMESTAMP,
)

OBJECT_VERSION_SCHEMA = build_schema(
    version_id=BIGINT, path=STRING, written_at=TIMESTAMP, body=STRING
)

MANIFEST_VERSION_SCHEMA = build_schema(
    manifest_id=BIGINT, path=STRING, written_at=TIMESTAMP, body=STRING
)
