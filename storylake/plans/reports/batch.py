"""Run all standard reports against the registered lake table and write the results."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from storylake.plans.reports import library
from storylake.plans.reports.narrow_copy import refresh_narrow_copy
from storylake.schemas import BIGINT, STRING, build_schema
from storylake.sources import catalog
from storylake.sources.literals import create_literal_df

MAX_CONCURRENT_REPORTS = 8
REPORT_SUMMARY_SCHEMA = build_schema(report=STRING, row_count=BIGINT, location=STRING)


@dataclass(frozen=True)
class ReportPeriod:
    """Report date parameters: the end of "this week", a snapshot date, and the months to cover."""

    as_of: str
    snapshot_date: str
    year: str
    months: Sequence[str]


def build_standard_reports(
    stories_df: DataFrame, period: ReportPeriod
) -> dict[str, DataFrame]:
    """Return all standard reports, keyed by output directory name."""
    return {
        "daily_top_by_score": library.get_top_stories(stories_df, period.snapshot_date),
        "daily_snapshot_stats": library.compute_snapshot_stats(
            stories_df, period.year, period.months
        ),
        "top_domains_7d": library.get_top_domains(stories_df, period.as_of),
        "self_posts": library.self_posts(stories_df),
        "prolific_authors": library.prolific_authors(stories_df),
        "author_consistency": library.author_consistency(stories_df),
        "score_per_comment": library.score_per_comment(stories_df),
        "reply_structure": library.reply_structure(stories_df),
        "score_buckets": library.score_buckets(stories_df),
        "domain_velocity": library.domain_velocity(stories_df, period.as_of),
        "daily_winner": library.daily_winner(stories_df),
        "field_audit": library.field_audit(stories_df),
        "duplicate_ids": library.duplicate_ids(stories_df),
    }


def write_reports(
    spark: SparkSession, table: str, period: ReportPeriod, output: str
) -> DataFrame:
    """Overwrite each report as Parquet under ``output``; return names, row counts and locations.

    All reports read a narrow columnar copy of the lake stored alongside them, so JSON is parsed
    only for new and changed partitions. Reports run concurrently because each one ends in a single
    small task that would otherwise leave the cluster idle.
    """
    catalog.repair_partitions(spark, table)
    stories_df = refresh_narrow_copy(spark, table, f"{output}/_lake_copy")
    with ThreadPoolExecutor(MAX_CONCURRENT_REPORTS) as pool:
        # Wrap the target once per report so every thread gets its own copy of the job properties.
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_store), name, report_df, output
            )
            for name, report_df in build_standard_reports(stories_df, period).items()
        ]
        return create_literal_df(
            spark, (future.result() for future in futures), REPORT_SUMMARY_SCHEMA
        )


def _store(name: str, report: DataFrame, output: str) -> tuple[str, int, str]:
    location = f"{output}/{name}"
    report.write.mode("overwrite").parquet(location)
    return (
        name,
        report.sparkSession.read.schema(report.schema).parquet(location).count(),
        location,
    )
