"""Entry points that run the models on a directory of input tables.

Models with a ``split_date`` train only on earlier run dates, so results from that date onwards
measure out-of-sample performance. Output goes to scratch storage unless ``root`` is given.
"""

from pyspark.sql import DataFrame, SparkSession

from storylake.functions.dates import validate_date, build_date_filter
from storylake.models import forecast, hits, next_day, recommendations, topics
from storylake.plans.reports.queries import AS_OF
from storylake.sources.scratch import generate_scratch_path
from storylake.sources.tables import STORIES

SPLIT_DATE = "2024-01-22"


def _read_training_rows(
    spark: SparkSession, data_dir: str, split_date: str
) -> DataFrame:
    return STORIES.read(spark, data_dir).filter(
        build_date_filter(lambda day: day < validate_date(split_date))
    )


def hit_story_classifier(
    spark: SparkSession,
    data_dir: str,
    split_date: str = SPLIT_DATE,
    root: str | None = None,
    num_features: int = hits.NUM_FEATURES,
) -> DataFrame:
    """Predict each new story's probability of exceeding 200 points from submission-time data."""
    root = root or generate_scratch_path(spark, "hit_model")
    hits.train(_read_training_rows(spark, data_dir, split_date), root, num_features)
    return hits.predict(STORIES.read(spark, data_dir), root, split_date)


def next_day_score_model(
    spark: SparkSession,
    data_dir: str,
    split_date: str = SPLIT_DATE,
    root: str | None = None,
) -> DataFrame:
    """Predict each listed story's score in the next day's snapshot."""
    root = root or generate_scratch_path(spark, "score_model")
    next_day.train_score(_read_training_rows(spark, data_dir, split_date), root)
    return next_day.predict_score(STORIES.read(spark, data_dir), root, split_date)


def story_survival_model(
    spark: SparkSession,
    data_dir: str,
    split_date: str = SPLIT_DATE,
    root: str | None = None,
) -> DataFrame:
    """Predict the probability that each listed story is still listed the next day."""
    root = root or generate_scratch_path(spark, "survival_model")
    next_day.train_survival(_read_training_rows(spark, data_dir, split_date), root)
    return next_day.predict_survival(STORIES.read(spark, data_dir), root, split_date)


def title_topic_clusters(
    spark: SparkSession,
    data_dir: str,
    topic_count: int = topics.NUM_TOPICS,
    root: str | None = None,
) -> DataFrame:
    """Assign a topic to each story, and write each topic's size and top terms to ``root``."""
    assignments = topics.assign_topics(STORIES.read(spark, data_dir), topic_count)
    topics.describe_topics(assignments).write.json(
        root or generate_scratch_path(spark, "topics")
    )
    return assignments.drop("terms")


def author_domain_recommendations(
    spark: SparkSession,
    data_dir: str,
    split_date: str = SPLIT_DATE,
    suggestions: int = 5,
) -> DataFrame:
    """Recommend new source domains to each author, based on what similar authors have linked to."""
    return recommendations.suggest_domains(
        _read_training_rows(spark, data_dir, split_date), suggestions
    )


def domain_volume_forecast(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF
) -> DataFrame:
    """Forecast the number of stories per domain in next week's snapshots."""
    return forecast.forecast_domains(STORIES.read(spark, data_dir), as_of)
