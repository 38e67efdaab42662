"""Entry points that run the trend analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from storylake.plans.reports.queries import AS_OF
from storylake.plans.trends import authors, content, domains, lifecycle, periods
from storylake.sources.tables import STORIES


def snapshot_day_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, retained and dropped stories for each run date."""
    return lifecycle.compute_daily_turnover(STORIES.read(spark, data_dir))


def daily_top_all_days(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` stories by score for each run date."""
    return lifecycle.rank_daily_top_stories(STORIES.read(spark, data_dir), places)


def story_score_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each story's change in score and comment count between its snapshots."""
    return lifecycle.compute_score_growth(STORIES.read(spark, data_dir))


def story_listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each story's streaks of consecutive daily snapshots."""
    return lifecycle.find_listing_streaks(STORIES.read(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and distinct counts by day, month, year and overall."""
    return periods.compute_calendar_totals(STORIES.read(spark, data_dir))


def score_percentiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p90 and p99 scores for each run date."""
    return periods.compute_score_percentiles(STORIES.read(spark, data_dir))


def posting_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize story counts and peak scores by UTC weekday and hour of submission."""
    return periods.summarize_posting_hours(STORIES.read(spark, data_dir))


def post_kind_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ask, show, text and link posts by month."""
    return content.summarize_post_kinds(STORIES.read(spark, data_dir))


def trending_title_terms(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Find title terms whose story count grew week over week."""
    return content.find_trending_terms(STORIES.read(spark, data_dir), as_of)


def url_resubmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs submitted as multiple stories, with the highest-scoring submission of each."""
    return content.find_resubmitted_links(STORIES.read(spark, data_dir))


def domain_velocity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top domains by week-over-week growth, as of each run date."""
    return domains.compute_velocity_history(STORIES.read(spark, data_dir))


def domain_spike_days(
    spark: SparkSession, data_dir: str, min_stories: int = 3, factor: float = 3
) -> DataFrame:
    """Find days when a domain's story count exceeds ``factor`` times its trailing average."""
    return domains.detect_spike_days(STORIES.read(spark, data_dir), min_stories, factor)


def domain_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's domains by total story score, with their share and cumulative share."""
    return domains.compute_monthly_shares(STORIES.read(spark, data_dir))


def author_story_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per author, counting each story once across all snapshots."""
    return authors.compute_author_totals(STORIES.read(spark, data_dir))


def author_top_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's most-linked domain and the pair's share of author and domain stories."""
    return authors.get_top_domain_per_author(STORIES.read(spark, data_dir))


def author_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of first-time authors."""
    return authors.compute_cohort_retention(STORIES.read(spark, data_dir))
