"""Cluster stories into topics by their title terms, using spherical k-means."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from storylake.functions.text import is_non_empty, terms
from storylake.operators.ordered import top_per_group
from storylake.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_TOPICS = 12
NUM_TOP_TERMS = 10
# Feature hashing keeps the centroids at a fixed size without dropping any terms.
NUM_FEATURES = 2**15
ITERATIONS = 10
MAX_FIT_ATTEMPTS = 5


def _tokenize_titles(stories: DataFrame) -> DataFrame:
    """Split each story's lexicographically first title into ``terms``; drop stories with none."""
    valid_stories = stories.filter(col("id").isNotNull() & is_non_empty("title"))
    titles = valid_stories.groupBy("id").agg(F.min("title").alias("title"))
    return materialize(titles.withColumn("terms", terms(col("title")))).filter(
        size("terms") > 0
    )


def _fit(vectors: DataFrame, num_topics: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster is empty or has over half the stories."""
    attempts = []
    for seed in range(MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_topics,
            seed=seed,
            maxIter=ITERATIONS,
            distanceMeasure="cosine",
            predictionCol="topic",
        )
        model = kmeans.fit(vectors)
        sizes = model.summary.clusterSizes
        if min(sizes) > 0 and max(sizes) <= sum(sizes) / 2:
            return model
        attempts.append((sizes.count(0), max(sizes), seed, model))
    log.warning("The titles do not fall into %d balanced topics", num_topics)
    return min(attempts)[-1]


def assign_topics(stories: DataFrame, num_topics: int = NUM_TOPICS) -> DataFrame:
    """Return ``id``, ``title``, ``terms`` and 0-based ``topic`` for each story with title terms."""
    titles = _tokenize_titles(stories)
    if titles.isEmpty():
        return titles.withColumn("topic", lit(0))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    vectors = hashing_tf.transform(titles)
    return _fit(vectors, num_topics).transform(vectors).drop("features")


def describe_topics(
    assignments: DataFrame, num_terms: int = NUM_TOP_TERMS
) -> DataFrame:
    """Return each topic's ``size`` and ``leading_terms``, those frequent in it but rare elsewhere."""
    term_counts = (
        assignments.withColumn("term", explode("terms"))
        .groupBy("topic", "term")
        .count()
    )
    share_in_topic = col("count") / F.sum("count").over(Window.partitionBy("term"))
    weighted = term_counts.withColumn("weight", col("count") * share_in_topic)
    top_terms = top_per_group(weighted, ["topic"], [desc("weight"), "term"], num_terms)
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    sizes = assignments.groupBy("topic").agg(count("*").alias("size"))
    return sizes.join(
        top_terms.groupBy("topic").agg(sorted_terms.alias("leading_terms")), "topic"
    )
