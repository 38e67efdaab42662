"""Predict a listed story's next-day score and whether it will still be listed.

Both depend mostly on the story's age, so both are linear models over a piecewise linear function
of age, the story's current metrics and its last score change. Features never use future rows.
"""

import math

from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    log,
    log1p,
    when,
)

from storylake.functions.dates import HOUR_SECONDS, day_start
from storylake.functions.numbers import zero_if_null
from storylake.models.training import (
    apply_saved_model,
    make_column_transformer,
    fit_and_save,
)
from storylake.operators.calendar import with_calendar
from storylake.plans.upkeep.lateness import SCHEDULED_HOUR

# Knots of the piecewise linear age function, in hours.
AGE_KNOTS = (0, 1, 3, 6, 12, 24, 48, 96, 192)
REGULARIZATION = 1e-4


def _clipped_log1p(value: Column) -> Column:
    return log1p(greatest(value, lit(0)))


def _build_daily_features(stories: DataFrame) -> DataFrame:
    """Build ``features`` and the targets ``stays`` and ``next_score`` per id and run date."""
    daily_stats = (
        stories.filter(col("id").isNotNull())
        .groupBy("id", "run_date")
        .agg(
            # The load writes 0 when the score is missing from the source.
            F.max(when(col("score") > 0, col("score"))).alias("score"),
            F.max("descendants").alias("comments"),
            F.min("time").alias("time"),
        )
    )
    window = Window.partitionBy("id").orderBy("run_date")
    snapshot_time = day_start(col("run_date")) + SCHEDULED_HOUR * HOUR_SECONDS
    age_hours = (
        snapshot_time - F.min("time").over(window).cast("double")
    ) / HOUR_SECONDS
    score = col("score")
    features = [
        *(
            greatest(_clipped_log1p(age_hours) - math.log1p(knot), lit(0))
            for knot in AGE_KNOTS
        ),
        age_hours.isNull(),
        score.isNull(),
        _clipped_log1p(score),
        _clipped_log1p(col("comments")),
        log(count("*").over(window)),
        log1p(score) - log1p(lag(score).over(window)),
    ]
    vector = array_to_vector(
        array(*(zero_if_null(value.cast("double")) for value in features))
    )
    is_listed_next_day = datediff(lead("run_date").over(window), "run_date").eqNullSafe(
        1
    )
    return daily_stats.select(
        "id",
        "run_date",
        "score",
        is_listed_next_day.alias("stays"),
        when(is_listed_next_day, lead(score).over(window)).alias("next_score"),
        vector.alias("features"),
    )


def _build_score_examples(stories: DataFrame) -> DataFrame:
    return _build_daily_features(stories).dropna(subset=["score", "next_score"])


def _build_survival_examples(stories: DataFrame) -> DataFrame:
    """Return daily features where the next calendar date was loaded, so ``stays`` is observed."""
    daily_features = with_calendar(_build_daily_features(stories), stories)
    return daily_features.filter(datediff("next_date", "run_date") == 1)


def train_score(stories: DataFrame, path: str) -> None:
    """Train and save a regression model of daily log score growth."""
    log_growth = log1p("next_score") - log1p("score")
    examples = _build_score_examples(stories).select(
        "features", log_growth.alias("label")
    )
    # Cap the exponent at 44 to keep the result within the range of a 64-bit score.
    score_sql = "greatest(expm1(least(log1p(score) + prediction, 44)), 0D)"
    stages = [
        LinearRegression(solver="normal", regParam=REGULARIZATION),
        make_column_transformer("predicted_score", score_sql),
    ]
    fallback = make_column_transformer("predicted_score", "double(score)")
    fit_and_save(examples, Pipeline(stages=stages).fit, fallback, path)


def predict_score(stories: DataFrame, path: str, from_date: str) -> DataFrame:
    """Return predicted and actual next-day scores from ``from_date`` onwards, where both exist."""
    examples = _build_score_examples(stories).filter(col("run_date") >= from_date)
    predictions = apply_saved_model(examples, path)
    return predictions.select(
        "id", "run_date", "score", "next_score", "predicted_score"
    )


def train_survival(stories: DataFrame, path: str) -> None:
    """Train and save a logistic model of whether a story is still listed the next day."""
    label = col("stays").cast("double").alias("label")
    examples = _build_survival_examples(stories).select("features", label)
    # With so few features, Newton's method takes a few iterations; gradient methods take dozens.
    logistic = GeneralizedLinearRegression(
        family="binomial",
        regParam=REGULARIZATION,
        tol=1e-3,
        predictionCol="stay_probability",
    )
    fallback = make_column_transformer("stay_probability", "0.5D")
    fit_and_save(examples, Pipeline(stages=[logistic]).fit, fallback, path)


def predict_survival(stories: DataFrame, path: str, from_date: str) -> DataFrame:
    """Return the probability of staying listed and the actual outcome from ``from_date`` on."""
    predictions = apply_saved_model(
        _build_survival_examples(stories).filter(col("run_date") >= from_date), path
    )
    return predictions.select("id", "run_date", "stays", "stay_probability")
