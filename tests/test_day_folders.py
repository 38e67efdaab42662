"""Tests for a stories table partitioned by ``year=/month=/day=`` instead of stored as one file."""

import shutil

import pytest

from storylake.plans.reports import queries as reports
from storylake.plans.trends import queries as trends
from storylake.plans.upkeep.domain_rollup import DomainRollup
from storylake.schemas import DATE_PARTITION_SCHEMA
from storylake.sources.tables import STORIES
from storylake.streaming import queries as streams
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    get_reference_sql,
    story,
)


@pytest.fixture(scope="module")
def filed_dir(spark, awkward_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("filed")
    writer = STORIES.read(spark, awkward_dir).write.partitionBy(
        *DATE_PARTITION_SCHEMA.names
    )
    writer.parquet(f"{tables_dir}/stories.parquet")
    return str(tables_dir)


@pytest.fixture(scope="module")
def damaged_dir(filed_dir, tmp_path_factory):
    """Copy ``filed_dir`` and add a corrupt file to an old partition so that scanning it fails."""
    tables_dir = shutil.copytree(
        filed_dir, tmp_path_factory.mktemp("damaged") / "tables"
    )
    (tables_dir / "stories.parquet/year=2023/month=12/day=30/trap.parquet").write_text(
        "not Parquet"
    )
    return str(tables_dir)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_daily_stats,
        streams.stream_domain_week_windows,
        streams.stream_story_tracker,
    ],
)
def test_streams_read_partitioned_input(spark, filed_dir, awkward_dir, job):
    assert_matches_sql(job(spark, filed_dir), get_reference_sql(job), awkward_dir)


def test_alerts_match_for_partitioned_and_unpartitioned_input(
    spark, filed_dir, awkward_dir
):
    assert_same_rows(
        *(streams.stream_hit_alerts(spark, d) for d in (filed_dir, awkward_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_top_by_score,
        reports.top_domains_7d,
        reports.domain_velocity,
        reports.daily_winner,
        trends.trending_title_terms,
    ],
)
def test_date_filtered_query_prunes_partitions(spark, damaged_dir, awkward_dir, query):
    assert_matches_sql(query(spark, damaged_dir), get_reference_sql(query), awkward_dir)


def test_rollup_refresh_scans_only_affected_partitions(spark, damaged_dir, tmp_path):
    stories_df = STORIES.read(spark, damaged_dir)
    rollup = DomainRollup(spark, str(tmp_path))
    with pytest.raises(Exception, match="trap.parquet"):
        stories_df.count()
    rollup.refresh(stories_df, make_dataframe(spark, STORIES, [story(1, "2024-01-15")]))
    assert {row.run_date for row in rollup.read().collect()} == {"2024-01-15"}
