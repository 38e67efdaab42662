"""Test the physical plan properties that let queries scale to very large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    format_string,
    lit,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from storylake.models import recommendations
from storylake.operators import components, forest, pagerank
from storylake.plans.archive import grouping
from storylake.plans.ingest import queries as ingest
from storylake.plans.reports import queries as reports
from storylake.plans.reports.sql import STANDARD_REPORTS
from storylake.plans.threads import replies, trees
from storylake.plans.trends import queries as trends
from storylake.registry import get_all_queries
from storylake.sources.day_table import DatePartitionedTable
from storylake.sources.scratch import materialize
from storylake.sources.tables import ITEM_RESPONSES, STORIES
from storylake.streaming.fetches import StoryIngest
from tests.helpers import get_file_mtimes, get_executed_plan, settings, collect_tuples

# Simulate large tables: disable auto-broadcast and treat a few kilobytes as a large partition.
LARGE_TABLES = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.maxMetadataStringLength": "1000",
}
# AQE splits skewed partitions by map task, so small inputs must not be coalesced into one task.
SEVERAL_TASKS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Disable skew splitting, which normally starts only at hundreds of MB (many millions of IDs).
UNSPLIT_TASKS = SEVERAL_TASKS | {"spark.sql.adaptive.skewJoin.enabled": "false"}
HUGE_TASKS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4g",
}
STORY_ESTIMATES = [
    "approx_daily_reach",
    "approx_domain_score_quantiles",
    "approx_dominant_domains",
]


@pytest.fixture(autouse=True)
def large_tables(spark):
    with settings(spark, LARGE_TABLES):
        yield


@pytest.mark.parametrize("name", [*STANDARD_REPORTS, *STORY_ESTIMATES])
def test_report_scans_once_and_prunes_large_columns(spark, sample_dir, name):
    plan = get_executed_plan(get_all_queries()[name](spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: (\S+)", plan)
    assert "text:" not in read_schema and "kids:" not in read_schema
    assert "Join" not in plan


def test_date_filters_are_pushed_down(spark, sample_dir):
    assert "EqualTo(day,15)" in get_executed_plan(
        reports.daily_top_by_score(spark, sample_dir)
    )
    velocity_plan = get_executed_plan(reports.domain_velocity(spark, sample_dir))
    assert "GreaterThanOrEqual(run_date,2024-01-28)" in velocity_plan


def test_json_body_is_parsed_once(spark, sample_dir):
    plan = get_executed_plan(ingest.transform_stories(spark, sample_dir))
    assert (plan.count("parseJson"), plan.count("from_json")) == (0, 1)


@pytest.mark.parametrize(
    "query", [trends.daily_top_all_days, trends.domain_velocity_history]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name", ["payload_field_profile", "missing_load_days", "author_cohort_retention"]
)
def test_dense_grid_report_avoids_cross_join(spark, sample_dir, name):
    plan = get_executed_plan(get_all_queries()[name](spark, sample_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    ("operator", "columns"),
    [
        (forest.paths_to_top, ["id", "parent"]),
        (components.connected_components, ["dst", "src"]),
        (pagerank.page_rank, ["dst", "src"]),
        (recommendations.suggest_domains, ["by", "domain"]),
        (forest.subtree_totals, ["id", "parent"]),
    ],
)
def test_hot_key_triggers_skew_join(spark, monkeypatch, operator, columns):
    def raise_on_skew_join(df):
        if "skew=true" in get_executed_plan(df):
            raise InterruptedError
        return materialize(df)

    monkeypatch.setattr(f"{operator.__module__}.materialize", raise_on_skew_join)
    skewed_key = when(col("id") % 3 == 0, 1).otherwise(-col("id"))
    endpoints = [
        c.cast("string" if "by" in columns else "long") for c in (col("id"), skewed_key)
    ]
    edges = spark.range(1, 60_000, numPartitions=8).select(*endpoints).toDF(*columns)
    with settings(spark, SEVERAL_TASKS), pytest.raises(InterruptedError):
        operator(edges.withColumn("weight", lit(1)))


@pytest.fixture
def handed_per_task(monkeypatch):
    """Record how many subtree totals each task propagates upward in each forest iteration."""
    counts_per_iteration = []
    original_hand_up = forest._hand_up

    def hand_up_spy(*args):
        totals = original_hand_up(*args)
        counts = Counter(
            row[0] for row in collect_tuples(totals.select(spark_partition_id(), "*"))
        )
        counts_per_iteration.append(list(counts.values()))
        return totals

    monkeypatch.setattr(forest, "_hand_up", hand_up_spy)
    return counts_per_iteration


def make_short_threads(spark):
    """Return (comments, stories) for threads of three consecutive IDs: story, comment, reply."""
    id_col = col("id")
    posts = spark.range(9000, numPartitions=8).withColumns(
        {
            "parent": id_col - 1,
            "time": id_col,
            "kids": when(id_col % 3 < 2, array(id_col + 1)),
        }
    )
    return posts.filter(id_col % 3 > 0), posts.filter(id_col % 3 == 0)


def test_subtree_sizes_balances_short_threads_across_tasks(spark, handed_per_task):
    comments, _ = make_short_threads(spark)
    with settings(spark, UNSPLIT_TASKS):
        sizes = sorted(collect_tuples(trees.compute_subtree_sizes(comments)))
    assert sizes == [
        (n + k, 2 - k, 2 - k, n + 2) for n in range(0, 9000, 3) for k in (1, 2)
    ]
    (rows_per_task,) = handed_per_task
    assert max(rows_per_task) < sum(rows_per_task) / 16


def test_reading_order_balances_short_threads_across_tasks(spark, handed_per_task):
    comments, stories = make_short_threads(spark)
    run_cols = {
        "run_date": lit("2024-03-01"),
        "run_ts": lit("2024-03-01T06:00:00+00:00"),
    }
    with settings(spark, UNSPLIT_TASKS):
        order = sorted(
            collect_tuples(trees.reading_order(comments, stories.withColumns(run_cols)))
        )
    assert order == [(n, k, n + k, k) for n in range(0, 9000, 3) for k in (1, 2)]
    (rows_per_task,) = handed_per_task
    assert max(rows_per_task) < sum(rows_per_task) / 16


def test_resolved_paths_of_large_thread_are_balanced_across_tasks(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df):
        row_counts.append(
            Counter(
                row[0] for row in collect_tuples(df.select(spark_partition_id(), "*"))
            )
        )
        return materialize(df)

    monkeypatch.setattr(forest, "materialize", materialize_spy)
    id_col = col("id")
    nodes = spark.range(6000).withColumn(
        "parent", when(id_col % 2 > 0, id_col - 1).otherwise(-1)
    )
    with settings(spark, UNSPLIT_TASKS):
        paths = sorted(collect_tuples(forest.paths_to_top(nodes)))
    assert paths == [(n, n - n % 2, -1, 1 + n % 2) for n in range(6000)]
    assert max(row_counts[-1].values()) < 6000 / 16


def test_reading_order_caps_partition_size_despite_session_config(spark, monkeypatch):
    file_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(forest, "materialize", materialize_spy)
    # Hashed IDs compress poorly, so relatively few rows produce many megabytes.
    base_df = spark.range(400_000, numPartitions=4).withColumn(
        "kids", array_repeat("id", 0)
    )
    story_id = xxhash64("id", lit(0))
    comment_id = xxhash64("id", lit(1))
    run_cols = {
        "run_date": lit("2024-03-01"),
        "run_ts": lit("2024-03-01T06:00:00+00:00"),
    }
    comments = base_df.withColumns({"id": comment_id, "parent": story_id})
    with settings(spark, HUGE_TASKS):
        order = trees.reading_order(
            comments, base_df.withColumns({"id": story_id, **run_cols})
        )
        assert {key: spark.conf.get(key) for key in HUGE_TASKS} == HUGE_TASKS
    assert collect_tuples(order.groupBy("position", "depth").count()) == [
        (1, 1, 400_000)
    ]
    assert file_counts[-1] > 1


@pytest.mark.parametrize("operator", [forest.paths_to_top, forest.subtree_totals])
def test_partition_sizes_are_only_lowered_and_restored_on_failure(
    spark, monkeypatch, operator
):
    scan_key = "spark.sql.files.maxPartitionBytes"
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

    def check_config_and_fail(df):
        assert (spark.conf.get(scan_key), spark.conf.get(advisory_key)) == (
            str(16 * 2**20),
            "16k",
        )
        raise InterruptedError

    monkeypatch.setattr(forest, "materialize", check_config_and_fail)
    with settings(spark, {scan_key: "1GB", advisory_key: "16k"}):
        with pytest.raises(InterruptedError):
            operator(nodes=spark.range(1).withColumn("parent", lit(-1)))
        assert (spark.conf.get(scan_key), spark.conf.get(advisory_key)) == (
            "1GB",
            "16k",
        )


def test_direct_replies_uses_skew_join_for_hot_reply_id(spark):
    id_col = col("id")
    base_df = spark.range(1, 60_000, numPartitions=8).withColumn("time", id_col)
    stories = base_df.withColumn(
        "kids", array(when(id_col % 3 == 0, -1).otherwise(-id_col))
    )
    comments = base_df.withColumns({"id": -id_col, "by": id_col.cast("string")})
    with settings(spark, SEVERAL_TASKS):
        plan = get_executed_plan(
            replies.direct_replies(materialize(comments), materialize(stories))
        )
    assert "skew=true" in plan
    assert plan.count("Exchange ") <= 7


def test_table_lookup_uses_skew_join_for_hot_folder(spark):
    id_col = col("id")
    folder = when(id_col % 3 == 0, 0).otherwise(id_col % 500)
    objects = spark.range(30_000, numPartitions=8).select(
        format_string("s3://feed/raw/stories/%d/%d.json", folder, id_col).alias("path"),
        id_col.alias("version_id"),
        to_json(struct(sha2(id_col.cast("string"), 256).alias("title"))).alias("body"),
    )
    records = grouping.extract_folder_records(objects)
    lookup_df = records.select(
        "source_folder", lit("stories").alias("table_name")
    ).distinct()
    assert "skew=true" in get_executed_plan(
        grouping.rebalance_lines_by_table(records, materialize(lookup_df))
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(
    spark, sample_dir, tmp_path
):
    skewed_date = when(col("id") % 3 == 0, "2024-03-01").otherwise(col("run_date"))
    lake = DatePartitionedTable(spark, str(tmp_path))
    multi_file_df = materialize(STORIES.read(spark, sample_dir).repartition(4))
    lake.replace(multi_file_df.withColumn("run_date", skewed_date))
    files_per_day = Counter(str(path.parent) for path in get_file_mtimes(tmp_path))
    assert files_per_day[lake.folder("2024-03-01")] > 1


def test_single_date_micro_batch_is_written_by_multiple_tasks(
    spark, sample_dir, tmp_path
):
    job = StoryIngest(spark, str(tmp_path))
    job.run(
        ITEM_RESPONSES.stream(spark, sample_dir).withColumn(
            "run_date", lit("2024-03-01")
        )
    )
    assert len(get_file_mtimes(job.lake.folder("2024-03-01"))) > 1
