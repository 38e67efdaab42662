"""Tests that ``CompactingAppendTable`` key lookups scan few files regardless of batch count."""

from pyspark.sql.functions import explode, lit

from storylake.schemas import BIGINT, build_schema
from storylake.sources.ledger import CompactingAppendTable
from storylake.streaming.job import filter_unseen_rows
from tests.helpers import get_file_mtimes, settings, collect_tuples


def test_lookup_of_old_and_recent_keys_skips_intermediate_files(spark, tmp_path):
    table = CompactingAppendTable(
        spark, str(tmp_path), build_schema(id=BIGINT), "id", fan_in=3
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for batch_id in [*range(9), 8, *range(9, 13)]:
            table.append(
                batch_id, spark.range(100 * batch_id, 100 * batch_id + 100, 2, 1)
            )
    assert sorted(collect_tuples(table.read())) == [(n,) for n in range(0, 1300, 2)]
    assert table.read(before=8).count() == 400

    batch_df = spark.range(1).select(explode(lit([4, 5, 1298, 1299, 1300])).alias("id"))
    batch_df = batch_df.to(table.schema)
    mtimes = get_file_mtimes(tmp_path)
    oldest_files = [
        path
        for path in mtimes
        if "_low=0/" in str(path) and "runs/000000000008" in str(path)
    ]
    newest_files = [
        path for path in mtimes if path.parent.name.startswith("000000000012")
    ]
    assert len(oldest_files) == len(newest_files) == 1
    # Corrupt all other data files so that the query fails if it scans any of them.
    for path in mtimes.keys() - {*oldest_files, *newest_files}:
        if path.suffix == ".parquet":
            path.write_text("not Parquet")
    assert sorted(collect_tuples(filter_unseen_rows(batch_df, table, "id", 13))) == [
        (5,),
        (1299,),
        (1300,),
    ]


def test_compaction_handles_empty_batches(spark, tmp_path):
    table = CompactingAppendTable(
        spark, str(tmp_path), build_schema(id=BIGINT), "id", fan_in=2
    )
    for batch_id in range(2):
        table.append(batch_id, spark.range(0))
    assert collect_tuples(filter_unseen_rows(spark.range(1), table, "id", 2)) == [(0,)]
