"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) derives the weights from two accumulators per
feature, with per-feature learning rates and an L1 penalty that keeps the model sparse. In each
epoch, several learners start from the same accumulators and stream their shard of the examples,
and the results are averaged. Scoring is a map-only sparse dot product with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, lit, make_valid_utf8, pmod, xxhash64

from storylake.llm.arrays import split_batches
from storylake.llm.documents import select_texts
from storylake.llm.quality_features import SparseRows, featurize
from storylake.llm.runtime import map_partitions, working_tables

MAX_EXAMPLES = 50_000


@dataclass(frozen=True)
class Hyperparameters:
    """Feature settings and FTRL's learning rate (``alpha``, ``beta``), penalties and schedule."""

    feature_bits: int = 18
    longest_ngram: int = 2
    alpha: float = 5.0
    beta: float = 0.3
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    learners: int = 8


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. ``weights`` holds one weight per feature, followed by the bias."""

    settings: Hyperparameters
    weights: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 based only on the full text.

        Null and blank texts are scored using only the bias. All rows are returned, including those
        with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
        """
        settings = self.settings
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def score_partition(batches: Iterator[pa.RecordBatch]):
            for batch, (rows, features, values) in _featurize_batches(
                batches, settings
            ):
                margins = np.bincount(
                    rows, weights.value[features] * values, len(batch)
                )
                yield batch["doc_id"], _sigmoid(margins + weights.value[-1])

        return map_partitions(
            _sanitize_texts(documents), score_partition, "doc_id long, score double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the settings and non-zero weights to a new Parquet directory."""
        nonzero = np.flatnonzero(self.weights)
        row = {
            "settings": [asdict(self.settings)],
            "used": [nonzero],
            "weights": [self.weights[nonzero]],
        }
        spark.createDataFrame(pa.table(row)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        row = spark.read.parquet(path).first()
        settings = Hyperparameters(**row.settings.asDict())
        weights = np.zeros(2**settings.feature_bits + 1)
        weights[row.used] = row.weights
        return cls(settings, weights)


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: Hyperparameters = Hyperparameters(),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Train a classifier on ``documents`` and their ``labels`` (``doc_id``, ``label`` of 0 or 1).

    At most ``max_examples`` labelled documents are sampled by id hash. Null ids and labels are
    ignored, multiple labels for an id are averaged, and duplicate rows count once. With no training
    examples, every score is 0.5.
    """
    spark = documents.sparkSession
    id_hash = xxhash64("doc_id")
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(select_texts(documents), "doc_id", "left_semi")
    )
    mean_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(id_hash, "doc_id")
    )
    examples = _sanitize_texts(documents).join(
        broadcast(mean_labels.limit(max_examples)), "doc_id"
    )
    state = np.zeros((2, 2**settings.feature_bits + 1))
    with working_tables(spark) as store:
        partitioned_examples = (
            store(examples.withColumn("learner", pmod(id_hash, lit(settings.learners))))
            .repartitionByRange(settings.learners, "learner")
            .distinct()
            .sortWithinPartitions("learner", id_hash, "text")
        )
        for _ in range(settings.epochs):
            broadcast_state = spark.sparkContext.broadcast(state)
            train_fn = partial(
                _train_partition, start=broadcast_state, settings=settings
            )
            results = map_partitions(
                partitioned_examples, train_fn, "learner long, sums binary"
            ).toArrow()
            broadcast_state.destroy()
            if learner_states := results.sort_by("learner")["sums"].to_pylist():
                total = sum(
                    np.frombuffer(buffer, np.float32).astype(float)
                    for buffer in learner_states
                )
                state = total.reshape(state.shape) / len(learner_states)
    return QualityModel(settings, _compute_weights(*state, settings))


def apply_ftrl_update(
    state: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    label: float,
    settings: Hyperparameters,
) -> None:
    """Apply one FTRL step in place to ``state``, the sums of adjusted and squared gradients."""
    grad_sums = state[0][features]
    squared_sums = state[1][features]
    weights = _compute_weights(grad_sums, squared_sums, settings)
    gradient = (_sigmoid((weights * values).sum()) - label) * values
    state[1][features] = new_squared_sums = squared_sums + gradient**2
    sigma = (np.sqrt(new_squared_sums) - np.sqrt(squared_sums)) / settings.alpha
    state[0][features] = grad_sums + gradient - sigma * weights


def _compute_weights(
    grad_sums: np.ndarray, squared_sums: np.ndarray, settings: Hyperparameters
) -> np.ndarray:
    """Compute the weights that minimise the cumulative regularised, linearised loss."""
    soft_thresholded = grad_sums - np.clip(grad_sums, -settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(squared_sums)) / settings.alpha + settings.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _sanitize_texts(documents: DataFrame) -> DataFrame:
    return select_texts(documents).withColumn("text", make_valid_utf8("text"))


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], settings: Hyperparameters
) -> Iterator[tuple[pa.RecordBatch, SparseRows]]:
    for batch in split_batches(batches, "text"):
        yield batch, featurize(
            batch["text"], settings.feature_bits, settings.longest_ngram
        )


def _iter_examples(batches: Iterator[pa.RecordBatch], settings: Hyperparameters):
    bias_index = 2**settings.feature_bits
    for batch, (rows, features, values) in _featurize_batches(batches, settings):
        spans = pairwise(np.searchsorted(rows, np.arange(len(batch) + 1)))
        learners = batch["learner"].to_pylist()
        labels = batch["label"].to_pylist()
        for learner, label, (start, end) in zip(learners, labels, spans, strict=True):
            yield learner, np.append(features[start:end], bias_index), np.append(
                values[start:end], 1
            ), label


def _train_partition(
    batches: Iterator[pa.RecordBatch], start: Broadcast, settings: Hyperparameters
):
    for learner, examples in groupby(_iter_examples(batches, settings), itemgetter(0)):
        state = start.value.copy()
        for _, features, values, label in examples:
            apply_ftrl_update(state, features, values, label, settings)
        yield [learner], [state.astype(np.float32).tobytes()]
