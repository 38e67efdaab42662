"""Group the folders under a lake prefix into tables by schema similarity.

Story folders drift slightly as fields are added and removed, but belong in one table. Unrelated
data under the prefix, such as misplaced manifests, gets a separate table to avoid polluting it.

A folder's schema (``shape``) maps its fields to type families. Schemas are clustered greedily in
descending order of record count: each one that is dissimilar to all earlier seed schemas seeds a
new table, and every schema is assigned to its most similar seed. Comparisons run in Spark; only
the seeds and the table schemas are collected to the driver.
"""

import re
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    first,
    from_json,
    get,
    greatest,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    regexp_extract,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    translate,
    when,
)

from storylake.functions import json_objects
from storylake.plans.archive import fields, files
from storylake.schemas import STRING, build_schema
from storylake.sources import catalog
from storylake.sources.day_table import STORY_PREFIX
from storylake.sources.scratch import materialize

MIN_SIMILARITY = 0.7

SOURCE_FOLDER_SCHEMA = build_schema(source_folder=STRING)
PARTITION_COLUMNS = ("table_name", "source_folder")


def similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two schemas, matching fields by name and compatible type."""
    compatibility = map_zip_with(
        left, right, lambda _, a, b: (a == b) | concat(a, b).contains(fields.VOID)
    )
    return (
        2
        * size(map_filter(compatibility, lambda _, is_compatible: is_compatible))
        / (size(left) + size(right))
    )


def extract_folder_records(objects: DataFrame, prefix: str = STORY_PREFIX) -> DataFrame:
    """Return the records of all current JSON files under ``prefix``, with their ``source_folder``.

    All buckets are treated as one lake. A file containing a single pretty-printed JSON object
    counts as one record.
    """
    path_pattern = (
        files.build_lake_root_pattern(prefix) + r"((?:[^/]+/)*)[^/_.][^/]*\.json\z"
    )
    versions = objects.filter(col("path").rlike(path_pattern)).select(
        "path", "version_id", "body"
    )
    latest_versions = files.get_latest_versions(versions)
    single_line_body = when(col("whole").isNotNull(), translate("body", "\n", " "))
    normalized = json_objects.with_json_object(latest_versions, "body", "whole").select(
        concat(lit("/"), regexp_extract("path", path_pattern, 2)).alias(
            "source_folder"
        ),
        coalesce(single_line_body, "body").alias("body"),
    )
    return files.records(normalized)


def _infer_folder_schemas(field_counts: DataFrame) -> DataFrame:
    """Return each folder's ``shape`` and ``records``. Mixed-type fields fall back to string."""
    kinds = collect_set(replace("kind", lit("integer"), lit("number")))
    type_family = when(size(kinds) > 1, "string").otherwise(get(kinds, 0))
    type_families = field_counts.groupBy("source_folder", "field").agg(
        coalesce(type_family, lit(fields.VOID)).alias("family"),
        F.sum("records").alias("records"),
    )
    entries = collect_list(when(col("field").isNotNull(), struct("field", "family")))
    schemas = type_families.groupBy("source_folder").agg(
        map_from_entries(sort_array(entries)).alias("shape"),
        F.sum("records").alias("records"),
    )
    return schemas.filter(size("shape") > 0).withColumn(
        "shape_id", sha2(to_json("shape"), 256)
    )


def _assign_schemas_to_tables(
    folder_schemas: DataFrame, main_table: str, min_similarity: float
) -> DataFrame:
    """Map each ``shape_id`` to a ``table_name``, with its ``similarity`` to that table's seed."""
    schemas = folder_schemas.groupBy("shape_id").agg(
        first("shape").alias("shape"),
        F.min("source_folder").alias("folder"),
        F.sum("records").alias("records"),
        lit(main_table).alias("table_name"),
        lit(-1.0).alias("similarity"),
    )
    for table_index in count():
        unmatched = schemas.filter(col("similarity") < min_similarity)
        candidates = unmatched.orderBy(desc("records"), "folder")
        seed = candidates.select("folder", to_json("shape").alias("shape")).first()
        if seed is None:
            return schemas.select("shape_id", "table_name", "similarity")
        name_parts = re.findall("[a-z0-9]+", seed.folder.lower())
        table_name = (
            "_".join([main_table, str(table_index), *name_parts])
            if table_index
            else main_table
        )
        seed_schema = from_json(lit(seed.shape), "map<string,string>")
        seed_similarity = similarity(col("shape"), seed_schema)
        is_better_match = seed_similarity > col("similarity")
        updates = {
            "table_name": when(is_better_match, table_name).otherwise(
                col("table_name")
            ),
            "similarity": greatest(seed_similarity, "similarity"),
        }
        schemas = materialize(schemas.withColumns(updates))


def _infer_table_types(
    field_counts: DataFrame, assignments: DataFrame
) -> dict[str, dict[str, str]]:
    typed_fields = fields.field_types(field_counts).join(assignments, "source_folder")
    observed_types = typed_fields.groupBy("table_name", "field").agg(
        collect_set("sql_type")
    )
    types_by_table = {}
    for table, field, types in sorted(observed_types.collect()):
        types_by_table.setdefault(table, {})[field] = reduce(fields.wider_type, types)
    return types_by_table


def rebalance_lines_by_table(records: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each record's ``line`` with its table and folder, rebalanced to avoid small files.

    Adaptive query execution splits skewed folders in both the join and the rebalance.
    """
    return (
        records.join(assignments, "source_folder")
        .select("line", *PARTITION_COLUMNS)
        .hint("rebalance", *PARTITION_COLUMNS)
    )


def register_grouped_tables(
    objects: DataFrame,
    root: str,
    database: str,
    min_similarity: float = MIN_SIMILARITY,
    prefix: str = STORY_PREFIX,
) -> DataFrame:
    """Group folders into tables, write them under a new ``root``, and register them in the catalog.

    The first table is named after the last word of ``prefix``. Returns one row per folder with its
    table, field count, similarity to the table's seed schema, and number of records written.
    """
    if not 0 <= min_similarity <= 1:
        raise ValueError("A similarity lies between 0 and 1")
    spark = objects.sparkSession
    records = extract_folder_records(objects, prefix)
    field_counts = fields.count_fields(records, "source_folder")
    folder_schemas = materialize(_infer_folder_schemas(field_counts))
    main_table = ["lake", *re.findall("[a-z0-9]+", prefix.lower())][-1]
    assignments = materialize(
        folder_schemas.join(
            _assign_schemas_to_tables(folder_schemas, main_table, min_similarity),
            "shape_id",
        ).select(
            "source_folder",
            "table_name",
            size("shape").alias("field_count"),
            "similarity",
        )
    )

    lines = rebalance_lines_by_table(records, assignments)
    lines.write.partitionBy(*PARTITION_COLUMNS).text(root)
    for table, types in _infer_table_types(field_counts, assignments).items():
        schema = fields.build_table_schema(types, SOURCE_FOLDER_SCHEMA.names)
        name = f"{database}.{table}"
        location = f"{root}/table_name={table}"
        for registered_table in catalog.register_or_evolve_table(
            spark, name, location, schema, SOURCE_FOLDER_SCHEMA
        ):
            catalog.repair_partitions(spark, registered_table)
    written_by_folder = (
        spark.read.schema(lines.schema)
        .text(root, lineSep="\n")
        .groupBy("source_folder")
    )
    return assignments.join(
        written_by_folder.agg(F.count("*").alias("record_count")), "source_folder"
    )
