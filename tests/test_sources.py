"""Test date-partitioned tables, commit-log tables, the catalog and scratch storage."""

import json
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from storylake.schemas import BIGINT, STORY_SCHEMA, build_schema
from storylake.sources import catalog, scratch, storage
from storylake.sources.commits import AppendTable, CommitLog, MergeOnReadTable
from storylake.sources.day_table import DatePartitionedTable
from storylake.sources.literals import create_literal_df
from storylake.sources.manifests import Manifests
from storylake.sources.tables import STORIES
from tests.helpers import get_file_mtimes, make_dataframe, story, collect_tuples

KEY_VALUE_SCHEMA = build_schema(key=BIGINT, value=BIGINT)


@pytest.fixture
def lake(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "my lake"))
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    table.replace(
        make_dataframe(
            spark, STORIES, [story(n, day, url=None) for n, day in enumerate(days, 1)]
        )
    )
    return table


def read_day_id_pairs(table):
    return sorted(collect_tuples(table.read().select("day", "id")))


def test_json_line_includes_all_story_fields_with_explicit_nulls(lake):
    (path,) = get_file_mtimes(Path(lake.root) / "year=2024/month=01/day=02")
    expected = story(2, "2024-01-02", url=None)
    assert json.loads(path.read_text()) == {
        name: expected[name] for name in STORY_SCHEMA.names
    }


def test_text_exceeding_default_json_limit_round_trips(spark, lake):
    length = 21_000_000
    lake.overwrite(make_dataframe(spark, STORIES, [story(9, text="a" * length)]))
    table = catalog.allocate_scratch_table_name(spark)
    catalog.register_table(spark, table, lake.root)
    catalog.repair_partitions(spark, table)
    for df in (lake.read(), catalog.read_table(spark, table)):
        assert collect_tuples(df.agg(F.max(F.length("text")))) == [(length,)]


def test_replace_clears_target_partitions_without_rows_and_preserves_others(
    spark, lake
):
    mtimes_before = get_file_mtimes(lake.folder("2024-01-01"))
    dates = ["2024-01-02", "2024-01-03", "2024-01-04"]
    assert lake.replace(
        make_dataframe(spark, STORIES, [story(9, "2024-01-02")]), dates
    ) == {"2024-01-02"}
    assert read_day_id_pairs(lake) == [("01", 1), ("02", 9)]
    assert lake.dates() == ["2024-01-01", *dates]
    assert get_file_mtimes(lake.folder("2024-01-01")) == mtimes_before


def test_failed_replace_preserves_existing_partition(spark, lake):
    rows_before = read_day_id_pairs(lake)
    failing_df = lake.read().withColumn("id", raise_error("lost").cast("bigint"))
    with pytest.raises(Exception, match="lost"):
        lake.replace(failing_df, ["2024-01-02"])
    assert read_day_id_pairs(lake) == rows_before


def test_retry_completes_partial_append_without_duplicates(spark, lake, monkeypatch):
    batch = make_dataframe(
        spark, STORIES, [story(7, "2024-01-03"), story(8, "2024-01-04")]
    )
    original_move = storage.move

    def move_first_day_only(session, source, target):
        if "day=04" in target:
            raise InterruptedError
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "move", move_first_day_only)
        lake.append_once(0, batch)
    assert read_day_id_pairs(lake) == [("01", 1), ("02", 2), ("03", 3), ("03", 7)]
    lake.append_once(0, batch)
    lake.append_once(0, batch)
    assert read_day_id_pairs(lake) == [
        ("01", 1),
        ("02", 2),
        ("03", 3),
        ("03", 7),
        ("04", 8),
    ]


def test_append_renames_files_concurrently(spark, lake, monkeypatch):
    barrier = Barrier(2, timeout=5)
    original_move = storage.move

    def move_after_barrier(*args):
        barrier.wait()
        original_move(*args)

    monkeypatch.setattr(storage, "move", move_after_barrier)
    lake.append_once(
        0,
        make_dataframe(
            spark, STORIES, [story(7, "2024-02-01"), story(8, "2024-02-04")]
        ),
    )
    assert lake.read(["2024-02-01", "2024-02-04"]).count() == 2


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    def write_and_fail(path):
        create_literal_df(spark, [(1, 1)], KEY_VALUE_SCHEMA).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        CommitLog(spark, str(tmp_path)).commit(0, write_and_fail)
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_tuples(table.read()) == []
    for commit_id in (0, 0, 1):
        table.append(
            commit_id, create_literal_df(spark, [(commit_id, 2)], KEY_VALUE_SCHEMA)
        )
    assert sorted(collect_tuples(table.read())) == [(0, 2), (1, 2)]
    assert collect_tuples(table.read(before=1)) == [(0, 2)]


def test_merge_on_read_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], snapshot_every=2
    )
    steps = [
        ({1: 5, 2: 5}, []),
        ({2: None}, [1]),
        ({1: 0, 3: 1}, [3]),
        ({}, [2, 9]),
        ({2: 2}, []),
    ]
    states = [{}]
    for commit_id, (upserts, deletions) in enumerate(steps):
        deletions_df = create_literal_df(
            spark, [(key, None) for key in deletions], KEY_VALUE_SCHEMA
        )
        table.merge(
            commit_id,
            create_literal_df(spark, upserts.items(), KEY_VALUE_SCHEMA),
            deletions_df,
        )
        states.append(
            {k: v for k, v in states[-1].items() if k not in deletions} | upserts
        )
    table.merge(1, create_literal_df(spark, [(8, 8)], KEY_VALUE_SCHEMA))

    for commit_id, state in enumerate(states):
        assert sorted(collect_tuples(table.read(before=commit_id))) == sorted(
            state.items()
        )
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_registered_table_skips_malformed_lines_and_non_data_files(spark, lake):
    # Simulate files left behind by an interrupted upload.
    partition = Path(lake.folder("2024-01-01"))
    (partition / "stories.json").write_text(
        '{"id": 4}\r\n\n{"id": 5, "title": "cut\nnull\n{"id": 6}'
    )
    (partition / "stories.json.tmp").write_text('{"id": 7}')
    (Path(lake.root) / "manifests").mkdir()
    (Path(lake.root) / "manifests" / "manifest.json").write_text('{"record_count": 1}')
    table = catalog.allocate_scratch_table_name(spark)
    for _ in range(2):
        catalog.register_table(spark, table, lake.root)
        catalog.repair_partitions(spark, table)
    df = catalog.read_table(spark, table)
    assert sorted(collect_tuples(df.select("id"))) == [(1,), (2,), (3,), (4,), (6,)]
    assert df.count() == lake.read(lake.dates()).count() == 5
    assert catalog.list_partition_dates(spark, table) == lake.dates()


def test_register_table_rejects_conflicting_location(spark, lake, tmp_path):
    table = catalog.allocate_scratch_table_name(spark)
    catalog.register_table(spark, table, lake.root)
    with pytest.raises(ValueError, match="is registered over"):
        catalog.register_table(spark, table, str(tmp_path / "elsewhere"))


def test_reads_multiline_manifests_and_skips_truncated_files(spark, tmp_path):
    # The second file is intentionally truncated.
    (tmp_path / "a.json").write_text(
        '{\n  "run_date": "2024-01-01",\n  "record_count": 3\n}'
    )
    (tmp_path / "b.json").write_text('{\n  "run_date": "2024-01-02",\n  "record_co')
    assert collect_tuples(
        Manifests(spark, str(tmp_path)).read().select("run_date")
    ) == [("2024-01-01",)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
