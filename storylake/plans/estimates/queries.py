"""Entry points that run the approximate queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from storylake.plans.estimates import distinct, domains
from storylake.sources.scratch import generate_scratch_path
from storylake.sources.tables import STORIES, THREAD_COMMENTS


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stories, authors and domains per day."""
    return distinct.estimate_daily_reach(STORIES.read(spark, data_dir))


def approx_rolling_commenters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active commenters from daily sketches under ``root``."""
    sketches = distinct.CommenterSketches(
        spark, root or generate_scratch_path(spark, "commenter_sketches")
    )
    sketches.add(THREAD_COMMENTS.read(spark, data_dir))
    return sketches.active_authors()


def approx_domain_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper score percentiles for each domain."""
    return domains.estimate_score_quantiles(STORIES.read(spark, data_dir))


def approx_dominant_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which domains account for at least 1% of the rows with a domain."""
    return domains.find_frequent_domains(STORIES.read(spark, data_dir))
