"""Tests for archive crawling, grouping, compaction and restore. All file contents are synthetic."""

import json
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from storylake.plans.archive import compaction, crawler, fields, grouping, queries
from storylake.plans.reports.reader import STORIES_PLACEHOLDER
from storylake.schemas import DOUBLE, build_schema
from storylake.sources import catalog, scratch
from storylake.sources.day_table import DatePartitionedTable
from storylake.sources.tables import LAKE_OBJECTS, RUN_MANIFESTS, ZONE_OBJECTS
from tests.awkward_tables import data_path
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    make_dataframe,
    parse_utc_timestamp,
    collect_tuples,
    write_table,
)

DAY = "2023-11-01"


def versions(*files):
    return [
        {
            "version_id": version_id,
            "path": path,
            "written_at": parse_utc_timestamp(DAY),
            "body": body,
        }
        for version_id, (path, body) in enumerate(files)
    ]


def to_json_lines(*records):
    return "\n".join(map(json.dumps, records))


def write_day(spark, root, day, *records):
    partition_dir = Path(DatePartitionedTable(spark, str(root)).folder(day))
    partition_dir.mkdir(parents=True)
    (partition_dir / "stories.json").write_text(to_json_lines(*records))


def read_stored_records(root):
    lines = (
        line
        for path in get_file_mtimes(root)
        for line in path.read_bytes().split(b"\n")
    )
    return [json.loads(line) for line in lines if line.strip()]


@pytest.mark.parametrize(
    ("one", "other", "wider"),
    [
        ("void", "bigint", "bigint"),
        ("bigint", "double", "double"),
        ("long", "double", "string"),
        ("long", "bigint", "long"),
        ("boolean", "bigint", "string"),
        ("array<void>", "array<bigint>", "array<bigint>"),
        ("array<bigint>", "bigint", "string"),
    ],
)
def test_type_widening_is_commutative(one, other, wider):
    assert fields.wider_type(one, other) == fields.wider_type(other, one) == wider


def test_scan_quarantines_malformed_lines_and_skips_blank_lines(spark, tmp_path):
    path = data_path("one.test", DAY)
    write_table(
        tmp_path,
        LAKE_OBJECTS,
        versions((path, '{"id": 1}\n \r\n{"id": 2\n42\n{"id": 3}')),
    )
    stories_df = queries.ndjson_scan(spark, str(tmp_path), str(tmp_path / "aside"))
    assert sorted(collect_tuples(stories_df.select("id"))) == [(1,), (3,)]
    assert sorted(read_stored_records(tmp_path / "aside"), key=str) == [
        {"path": path, "line_number": 3, "line": '{"id": 2'},
        {"path": path, "line_number": 4, "line": "42"},
    ]


def test_invalid_manifests_are_quarantined(spark, awkward_dir, tmp_path):
    def is_valid_manifest(body):
        return body.endswith("}") and json.loads(body).get("s3_path") is not None

    queries.manifest_reconciliation(spark, awkward_dir, str(tmp_path))
    manifest_rows = collect_tuples(
        RUN_MANIFESTS.read(spark, awkward_dir).select("manifest_id", "body")
    )
    quarantined = sorted(
        (row["manifest_id"], row["body"]) for row in read_stored_records(tmp_path)
    )
    assert quarantined == sorted(
        row for row in manifest_rows if not is_valid_manifest(row[1])
    )


def test_bootstrap_is_idempotent(spark, awkward_dir, tmp_path):
    args = (spark, awkward_dir, str(tmp_path), scratch.generate_unique_name("news"))
    first_result = queries.catalog_bootstrap(*args).toArrow()
    mtimes_before = get_file_mtimes(tmp_path)
    assert_same_rows(queries.catalog_bootstrap(*args), first_result)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_missing_directory_is_logged_and_its_partition_stays_registered(
    spark, tmp_path, caplog
):
    write_day(spark, tmp_path, DAY, {"id": 1})
    table = crawler.bootstrap(
        spark, str(tmp_path), scratch.generate_unique_name("news")
    )
    (data_file,) = get_file_mtimes(tmp_path)
    data_file.unlink()
    data_file.parent.rmdir()
    write_day(spark, tmp_path, "2023-11-02", {"id": 2})
    (tmp_path / "year=2023/month=11/day=31").mkdir()

    changes = crawler.crawl_partitions(spark, table, str(tmp_path))
    assert changes == crawler.PartitionChanges(new=["2023-11-02"], vanished=[DAY])
    assert f"vanished: {DAY}" in caplog.text
    assert crawler.crawl_partitions(spark, table, str(tmp_path)).new == []
    assert catalog.list_partition_dates(spark, table) == [DAY, "2023-11-02"]
    assert collect_tuples(catalog.read_table(spark, table).select("id")) == [(2,)]


def test_crawl_evolves_schema_and_reads_only_new_partitions(spark, tmp_path):
    table = catalog.allocate_scratch_table_name(spark)
    write_day(spark, tmp_path, DAY, {"id": 1, "old": "x", "weight": 1})
    crawler.crawl(spark, table, str(tmp_path))
    write_day(spark, tmp_path, "2023-11-02", {"id": 2, "weight": 0.5, "views": 7})
    write_day(
        spark, tmp_path, "2023-11-03", {"id": 3, "tags": ["a"], "ID": 9, "day": "Fri"}
    )
    mtimes_before = get_file_mtimes(tmp_path)

    profile_df = crawler.crawl(spark, table, str(tmp_path))
    assert {row.column_name for row in profile_df.collect()} == {
        "id",
        "weight",
        "views",
        "tags",
        "ID",
    }
    assert crawler.crawl(spark, table, str(tmp_path)).isEmpty()
    df = catalog.read_table(spark, table).drop("year", "month")
    assert df.columns == ["id", "old", "weight", "views", "tags", "day"]
    assert sorted(collect_tuples(df)) == [
        (1, "x", 1.0, None, None, "01"),
        (2, None, 0.5, 7, None, "02"),
        (3, None, None, None, ["a"], "03"),
    ]
    all_fields_df = spark.table(table + catalog.ALL_FIELDS).select("id", "ID_", "day_")
    assert sorted(collect_tuples(all_fields_df)) == [
        (1, None, None),
        (2, None, None),
        (3, 9, "Fri"),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_incremental_crawl_matches_full_crawl(spark, tmp_path):
    incremental_table = catalog.allocate_scratch_table_name(spark)
    full_table = catalog.allocate_scratch_table_name(spark)
    records = [
        {"token": None, "tags": [], "n": 2**53 + 1},
        {"token": 1, "tags": [2], "n": 0.5},
    ]
    for day, record in enumerate(records, 1):
        write_day(spark, tmp_path, f"2023-11-0{day}", record)
        crawler.crawl(spark, incremental_table, str(tmp_path))
    crawler.crawl(spark, full_table, str(tmp_path))
    for table in (incremental_table, full_table):
        df = (
            catalog.read_table(spark, table).orderBy("day").select("n", "tags", "token")
        )
        assert collect_tuples(df) == [(str(2**53 + 1), [], None), ("0.5", [2], 1)]


@pytest.mark.parametrize("step", ["add_partitions", "_rename", "finish_redeclaration"])
def test_table_recovers_from_interrupted_schema_evolution(
    spark, tmp_path, monkeypatch, step
):
    def interrupt(*_):
        raise InterruptedError

    write_day(spark, tmp_path, DAY, {"id": 1})
    table = crawler.bootstrap(
        spark, str(tmp_path), scratch.generate_unique_name("news")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catalog, step, interrupt)
        catalog.evolve_table(spark, table, build_schema(id=DOUBLE))
    assert crawler.crawl_partitions(spark, table, str(tmp_path)).new == []
    catalog.evolve_table(spark, table, build_schema(id=DOUBLE))
    assert collect_tuples(catalog.read_table(spark, table).select("id")) == [(1.0,)]


def test_grouping_handles_many_distinct_schemas(spark, tmp_path):
    base_record = {f"field{n}": n for n in range(20)}
    records = [
        base_record | {f"extra{bit}": 1 for bit in range(10) if n >> bit & 1}
        for n in range(1001)
    ]
    files = [
        (f"s3://b/raw/teams/{n}/a.json", to_json_lines(record))
        for n, record in enumerate(records)
    ]
    write_table(tmp_path, ZONE_OBJECTS, versions(*files))
    assignments_df = queries.crawl_zone_tables(spark, str(tmp_path)).select(
        "table_name", "record_count"
    )
    assert collect_tuples(assignments_df) == [("raw", 1)] * 1001


def test_zone_crawl_assigns_record_types_to_separate_tables(spark, sample_dir):
    tables = defaultdict(set)
    for row in queries.crawl_zone_tables(spark, sample_dir).collect():
        assert row.similarity >= grouping.MIN_SIMILARITY
        if "manifest" not in row.source_folder:
            tables[row.source_folder.split("/")[1]].add(row.table_name)
    for type_a, type_b in combinations(["stories", "comments", "users"], 2):
        assert (
            tables[type_a]
            and tables[type_b]
            and tables[type_a].isdisjoint(tables[type_b])
        )


def test_directories_are_grouped_by_schema_similarity(spark, tmp_path):
    base_record = {"id": 1, "title": "t", "score": 2, "by": "ann"}
    root = "s3://one.test/raw/stories"
    objects = versions(
        (data_path("one.test", DAY), to_json_lines(base_record, base_record)),
        (data_path("two.test", DAY), to_json_lines(base_record)),
        (
            data_path("one.test", "2023-11-02"),
            to_json_lines(base_record | {"score": 2.5, "views": 3}),
        ),
        (
            data_path("one.test", "2023-11-03"),
            to_json_lines(*[dict.fromkeys(base_record, True)] * 2),
        ),
        (
            f"{root}/manifests/m.json",
            json.dumps({"run_date": DAY, "record_count": 3}, indent=2),
        ),
        (f"{root}/uploads/stories.json.tmp", to_json_lines({"partial": 1})),
    )
    database = catalog.create_scratch_database(spark)
    assignments_df = grouping.register_grouped_tables(
        make_dataframe(spark, LAKE_OBJECTS, objects), str(tmp_path / "tables"), database
    )
    assert sorted(collect_tuples(assignments_df)) == [
        ("/manifests/", "stories_2_manifests", 2, 1.0, 1),
        ("/year=2023/month=11/day=01/", "stories", 4, 1.0, 3),
        ("/year=2023/month=11/day=02/", "stories", 5, pytest.approx(8 / 9), 1),
        (
            "/year=2023/month=11/day=03/",
            "stories_1_year_2023_month_11_day_03",
            4,
            1.0,
            2,
        ),
    ]
    stories_df = catalog.read_table(spark, f"{database}.stories")
    assert set(collect_tuples(stories_df.select("score", "views"))) == {
        (2.0, None),
        (2.5, 3),
    }


def test_sample_archive_is_grouped_into_story_and_manifest_tables(spark, sample_dir):
    assignments = queries.crawl_group_compatible_schemas(spark, sample_dir).collect()
    assert {
        row.source_folder for row in assignments if row.table_name != "stories"
    } == {"/manifests/"}
    story_count = sum(
        row.record_count for row in assignments if row.table_name == "stories"
    )
    assert story_count == queries.ndjson_scan(spark, sample_dir).count()


def test_compaction_preserves_all_fields_and_is_idempotent(spark, tmp_path):
    evolved_record = {
        "id": 2,
        "ID": 3,
        "weight": 0.5,
        "meta": {"k": [1]},
        "day": "Fri",
        "huge": 10**25,
    }
    paths = [data_path("one.test", DAY), data_path("one.test", "2023-11-02")]
    bodies = [to_json_lines({"id": 1, "weight": 1}), to_json_lines(evolved_record)]
    objects_df = make_dataframe(
        spark, LAKE_OBJECTS, versions(*zip(paths, bodies, strict=True))
    )
    columns = ["id", "ID_", "weight", "meta", "day_", "huge", "source_path", "day"]
    for _ in range(2):
        compaction.compact(objects_df, str(tmp_path))
        assert sorted(
            collect_tuples(
                compaction.read_compacted(spark, str(tmp_path)).select(columns)
            )
        ) == [
            (1, None, 1.0, None, None, None, paths[0], "01"),
            (2, 3, 0.5, '{"k": [1]}', "Fri", str(10**25), paths[1], "02"),
        ]


def test_compaction_is_not_published_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    body = to_json_lines({"id": 1}, {"id": 2})
    objects_df = make_dataframe(
        spark, LAKE_OBJECTS, versions((data_path("one.test", DAY), body))
    )
    compaction.compact(objects_df, str(tmp_path))
    original_writer = compaction.day_writer
    monkeypatch.setattr(
        compaction, "day_writer", lambda df, fmt: original_writer(df.limit(1), fmt)
    )
    with pytest.raises(compaction.CompactionError, match="off by -1"):
        compaction.compact(objects_df, str(tmp_path))
    assert compaction.read_compacted(spark, str(tmp_path)).count() == 2


def test_restored_lake_matches_reported_totals(spark, awkward_dir, tmp_path):
    summary_df = queries.lake_restore_as_of(
        spark, awkward_dir, root=str(tmp_path / "then")
    )
    records = read_stored_records(tmp_path / "then")
    totals = (len(records), sum(record.get("score") or 0 for record in records))
    assert collect_tuples(
        summary_df.agg(F.sum("record_count"), F.sum("total_score"))
    ) == [totals]
    assert read_stored_records(tmp_path / "then/year=2023/month=10/day=28") == [
        {"id": 77, "score": 900}
    ]


def test_compaction_is_case_sensitive_and_preserves_integer_precision(spark, tmp_path):
    bodies = [
        to_json_lines({"Views": 100, "n": 2**53 + 1}),
        to_json_lines({"views": 7, "n": 0.5}),
    ]
    paths = [data_path("one.test", day) for day in (DAY, "2023-11-02")]
    write_table(tmp_path, LAKE_OBJECTS, versions(*zip(paths, bodies, strict=True)))
    daily_stats_df = queries.archive_compaction(
        spark, str(tmp_path), f"{tmp_path}/table"
    )
    assert sorted(collect_tuples(daily_stats_df.select("day", "total_views"))) == [
        ("01", 0),
        ("02", 7),
    ]
    compacted_df = compaction.read_compacted(spark, f"{tmp_path}/table").select("n")
    assert set(collect_tuples(compacted_df)) == {(str(2**53 + 1),), ("0.5",)}


def test_version_expiry_preserves_restore_at_cutoff_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    cutoff = queries.DEFAULT_AS_OF_TIMESTAMP
    decisions_df = queries.archive_version_expiry(
        spark, awkward_dir, cutoff, str(tmp_path)
    )
    expired_df = decisions_df.filter("action != 'keep'")
    assert not expired_df.isEmpty()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/expired"), expired_df)
    (tmp_path / "lake_objects.parquet").symlink_to(tmp_path / "archive")
    assert_same_rows(
        *(queries.lake_restore_as_of(spark, str(d)) for d in (tmp_path, awkward_dir))
    )
    rerun_df = queries.archive_version_expiry(spark, str(tmp_path), cutoff)
    assert_same_rows(rerun_df, decisions_df.filter("action = 'keep'"))


def test_reader_export_embeds_all_stories_and_skips_overwrite_when_data_is_missing(
    spark, tmp_path
):
    def export(*bodies):
        paths = (
            data_path(b, DAY).replace("raw/stories", "a.b/c")
            for b in ("one", "two", "three")
        )
        write_table(tmp_path, LAKE_OBJECTS, versions(*zip(paths, bodies, strict=True)))
        options = {
            "template": f"{tmp_path}/template",
            "root": f"{tmp_path}/out",
            "prefix": "a.b/c",
        }
        rows = queries.reader_day_export(spark, str(tmp_path), DAY, **options).collect()
        return {row.bucket: row for row in rows}

    (tmp_path / "template").write_bytes(f"<é>\r\n{STORIES_PLACEHOLDER}$1".encode())
    records = [
        {"id": n % 400 or None, "title": "\\</script>", "new": [n]} for n in range(450)
    ]
    first_export = export(to_json_lines(*records) + '\r\n{"cut', "", None)
    assert {
        bucket: (row.status, row.story_count) for bucket, row in first_export.items()
    } == {
        "one": ("ready", 450),
        "two": ("ready", 0),
        "three": ("no_stories_yet", 0),
    }
    assert (
        json.loads(first_export["one"].stories_json) == records
        and "<" not in first_export["one"].stories_json
    )
    assert (first_export["three"].stories_json, first_export["three"].location) == (
        None,
        None,
    )

    export(None, "{}", None)
    assert {
        path.name: path.read_bytes().decode()
        for path in get_file_mtimes(tmp_path / "out")
    } == {
        "one.html": f"<é>\r\n{first_export['one'].stories_json}$1",
        "two.html": "<é>\r\n[{}]$1",
    }
