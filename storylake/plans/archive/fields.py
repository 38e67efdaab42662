"""Schema inference and profiling for the top-level fields of JSON records.

Spark's built-in inference returns one schema for all input. Counting values instead shows when a
field first appeared, how often it is populated and how partitions differ, all in a single pass.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    btrim,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from storylake.functions import json_objects
from storylake.functions.numbers import zero_if_null
from storylake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING
from storylake.sources.scratch import materialize

# VOID is the type of an all-null field. LONG marks integers that may lose precision as a double.
VOID = "void"
LONG = "long"
DOUBLE_SAFE_INTEGER_PATTERN = r"\A-?\d{1,15}+\z"
DOUBLE_DIGITS = 17

COLUMN_TYPES = {
    VOID: STRING,
    "boolean": BOOLEAN,
    "bigint": BIGINT,
    LONG: BIGINT,
    "double": DOUBLE,
    "string": STRING,
}


@dataclass(frozen=True)
class Field:
    """A top-level JSON key, the first partition date it appears in, and its inferred type."""

    name: str
    first_date: str
    sql_type: str


def wider_type(one: str, other: str) -> str:
    """Return the narrowest lossless common type, falling back to string, which holds any JSON."""
    if one == other or other == VOID:
        return one
    if one == VOID:
        return other
    if one.startswith("array<") and other.startswith("array<"):
        return f"array<{wider_type(_element_type(one), _element_type(other))}>"
    non_bigint_types = {one, other} - {"bigint"}
    return (
        non_bigint_types.pop() if non_bigint_types in ({LONG}, {"double"}) else "string"
    )


def to_column_type(sql_type: str) -> DataType:
    """Convert ``sql_type`` to a Spark data type, using string where the type is still unknown."""
    if sql_type.startswith("array<"):
        return ArrayType(to_column_type(_element_type(sql_type)))
    return COLUMN_TYPES.get(sql_type) or DataType.fromDDL(sql_type)


def _element_type(sql_type: str) -> str:
    return sql_type.removeprefix("array<").removesuffix(">")


def build_table_schema(
    types: dict[str, str], reserved_names: Iterable[str]
) -> StructType:
    """Build a schema with one column per field, storing the field name as ``key`` in its metadata.

    Spark column names are case-insensitive, so underscores are appended to any name that collides
    with a reserved or earlier name, ignoring case.
    """
    used_names = {"", *(name.lower() for name in reserved_names)}
    columns = []
    for key, sql_type in types.items():
        name = key
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(
            StructField(name, to_column_type(sql_type), metadata={"key": key})
        )
    return StructType(columns)


def _infer_json_kind(value: Column) -> Column:
    return (
        when(value.startswith('"'), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d++\z"), "integer")
        .when(value != "null", "number")
    )


def _infer_scalar_type(value: Column) -> Column:
    """Infer the SQL type of a raw JSON value, treating nested values as strings."""
    kind = _infer_json_kind(value)
    bigint_value = value.try_cast("bigint")
    magnitude = F.abs(value.try_cast("double"))
    significant_digits = length(
        btrim(regexp_replace(value, r"[-.]|[eE].*", ""), lit("0"))
    )
    fits_double = (significant_digits == 0) | (
        significant_digits <= DOUBLE_DIGITS
    ) & magnitude.between(1e-300, 1e300)
    return (
        when(value.startswith('"'), "string")
        .when(value.rlike(DOUBLE_SAFE_INTEGER_PATTERN), "bigint")
        .when(kind.isNull(), VOID)
        .when(kind == "boolean", "boolean")
        .when((kind == "integer") & bigint_value.isNotNull(), LONG)
        .when((kind == "number") & fits_double, "double")
        .otherwise("string")
    )


def _infer_sql_types(value: Column) -> Column:
    """Infer the SQL types required by a raw JSON value, one per element type for a flat array."""
    elements = regexp_extract_all(
        substr(value, lit(2)),
        lit(rf'{json_objects.QUOTED_STRING_PATTERN}|[\[{{]|[^\s,\]"]++'),
        0,
    )
    is_flat = ~exists(elements, lambda element: element.isin("[", "{"))
    element_types = array_union(
        array(lit(VOID)), transform(elements, _infer_scalar_type)
    )
    array_types = transform(element_types, lambda t: concat(lit("array<"), t, lit(">")))
    scalar_types = array(_infer_scalar_type(value))
    return when(value.startswith("[") & is_flat, array_types).otherwise(scalar_types)


def count_fields(records_df: DataFrame, partition_col: str) -> DataFrame:
    """Count field ``values`` by ``partition_col``, ``field``, JSON ``kind`` and ``sql_types``.

    ``kind`` is null for null values. The ``records`` column counts each record once, under its
    first field, or under a null field if the record is empty.
    """
    exploded_members = posexplode_outer(
        json_objects.extract_raw_members(col("line"))
    ).alias("place", "member")
    value = col("member.value")
    typed_fields_df = records_df.select(partition_col, exploded_members).select(
        partition_col,
        "place",
        col("member.key").alias("field"),
        _infer_json_kind(value).alias("kind"),
        _infer_sql_types(value).alias("sql_types"),
    )
    return materialize(
        typed_fields_df.groupBy(partition_col, "field", "kind", "sql_types").agg(
            count("*").alias("values"),
            count_if(zero_if_null("place") == 0).alias("records"),
        )
    )


def field_types(counts_df: DataFrame) -> DataFrame:
    """Explode field counts into one row per inferred ``sql_type``."""
    return counts_df.filter(col("field").isNotNull()).withColumn(
        "sql_type", explode("sql_types")
    )


def profile_fields(counts_df: DataFrame) -> DataFrame:
    """Profile each field's first date, kind, non-null and null rows from ``folder_date`` counts."""
    kinds = col("kinds")
    kind = (
        when(size(kinds) == 0, "unknown")
        .when(size(kinds) == 1, kinds[0])
        .when(kinds == lit(["integer", "number"]), "number")
        .otherwise("mixed")
    )
    field_stats_df = (
        counts_df.filter(col("field").isNotNull())
        .groupBy("field")
        .agg(
            F.min("folder_date").alias("first_date"),
            sort_array(collect_set("kind")).alias("kinds"),
            F.sum(when(col("kind").isNull(), 0).otherwise(col("values"))).alias(
                "filled"
            ),
        )
    )
    return field_stats_df.select(
        col("field").alias("column_name"),
        "first_date",
        kind.alias("kind"),
        col("filled").alias("filled_rows"),
        (counts_df.agg(F.sum("records")).scalar() - col("filled")).alias("null_rows"),
    )


def discover_fields(counts_df: DataFrame) -> list[Field]:
    """Return the table schema's fields, oldest first, from counts grouped by ``folder_date``."""
    by_field = field_types(counts_df).groupBy("field")
    field_rows = by_field.agg(F.min("folder_date"), collect_set("sql_type")).collect()
    fields = (
        Field(name, first_date, reduce(wider_type, types))
        for name, first_date, types in field_rows
    )
    return sorted(fields, key=lambda field: (field.first_date, field.name))
