"""Predict at submission time which stories will become hits.

Hits are rare, so the model is trained on every story's log peak score instead, using ridge
regression on hashed author, domain, hour, kind and title words. The hit probability is the
probability that the prediction plus its residual exceeds the threshold.
"""

import math
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from storylake.functions.dates import utc_hour
from storylake.functions.numbers import HIT_SCORE_THRESHOLD
from storylake.functions.text import null_if_empty, post_kind, terms
from storylake.models.training import (
    apply_saved_model,
    make_column_transformer,
    fit_and_save,
)

# Weight of a metadata feature relative to a title word, as a story has many words but one author.
METADATA_FEATURE_WEIGHT = 3
# Prior strength: the effect of a metadata feature seen in this many stories is shrunk by half.
PRIOR_STORIES = 5
# The number of hash buckets. It should exceed the number of recurring authors, domains and words.
NUM_FEATURES = 2**16
ITERATIONS = 15
# A logistic function with this slope approximates the standard normal CDF.
PROBIT_SLOPE = 1.702


def _build_examples(stories: DataFrame) -> DataFrame:
    """Return each scored story's ``peak`` and ``tokens`` from its earliest non-null attributes."""

    def first_non_null(name: str, value: Column) -> Column:
        observation = struct("run_date", "run_ts", value.alias("value"))
        return F.min(when(value.isNotNull(), observation))["value"].alias(name)

    submissions = (
        stories.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max("score").alias("peak"),
            first_non_null("time", col("time")),
            *(
                first_non_null(name, null_if_empty(name))
                for name in ("title", "url", "domain", "by")
            ),
        )
        .dropna(subset="peak")
    )
    metadata = {
        "by": col("by"),
        "domain": col("domain"),
        "hour": utc_hour(col("time")),
        "kind": post_kind(),
    }
    tags = array(
        *(concat_ws("=", lit(f"#{name}"), value) for name, value in metadata.items())
    )
    words = terms(coalesce("title", lit("")))
    tokens = concat(flatten(array_repeat(tags, METADATA_FEATURE_WEIGHT)), words)
    return submissions.select("id", "peak", tokens.alias("tokens"))


def _fit(examples: DataFrame, num_features: int) -> PipelineModel:
    num_examples, label_stddev = examples.agg(count("*"), stddev_pop("label")).first()
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    )
    ridge = LinearRegression(
        solver="l-bfgs",
        maxIter=ITERATIONS,
        regParam=PRIOR_STORIES * METADATA_FEATURE_WEIGHT**2 / num_examples,
        standardization=False,
    ).fit(hashing_tf.transform(examples))
    # The out-of-sample error lies between the training RMSE and that of predicting the mean.
    rmse = max((ridge.summary.rootMeanSquaredError + label_stddev) / 2, 0.1)
    logit = f"(prediction - {math.log1p(HIT_SCORE_THRESHOLD + 0.5)}) * {PROBIT_SLOPE / rmse}"
    probability_stage = make_column_transformer(
        "hit_probability", f"1 / (1 + exp(-{logit}))"
    )
    return PipelineModel([hashing_tf, ridge, probability_stage])


def train(stories: DataFrame, path: str, num_features: int = NUM_FEATURES) -> None:
    """Train on ``stories`` and save the model. A peak of 0 means unknown and is excluded."""
    labelled = _build_examples(stories).filter(col("peak") > 0)
    examples = labelled.select("tokens", log1p("peak").alias("label"))
    fit_fn = partial(_fit, num_features=num_features)
    fit_and_save(
        examples, fit_fn, make_column_transformer("hit_probability", "0.5D"), path
    )


def predict(stories: DataFrame, path: str, first_seen_from: str) -> DataFrame:
    """Return the label and predicted hit probability for stories first seen on or after a date."""
    is_recent = col("run_date") >= first_seen_from
    seen_ids = stories.filter(~is_recent).select("id").distinct()
    new_stories = _build_examples(stories.filter(is_recent)).join(
        seen_ids, "id", "left_anti"
    )
    is_hit = (col("peak") > HIT_SCORE_THRESHOLD).alias("is_hit")
    return apply_saved_model(new_stories, path).select("id", is_hit, "hit_probability")
