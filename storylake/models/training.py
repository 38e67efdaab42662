"""Helpers for fitting, saving and loading Spark ML pipelines."""

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame

from storylake.sources.scratch import materialize

log = logging.getLogger(__name__)


def make_column_transformer(name: str, expression: str) -> SQLTransformer:
    """Build a pipeline stage that adds one column, so a saved model produces its final output."""
    return SQLTransformer(statement=f"SELECT *, {expression} AS {name} FROM __THIS__")


def fit_and_save(
    examples: DataFrame,
    fit_fn: Callable[[DataFrame], PipelineModel],
    fallback: SQLTransformer,
    path: str,
) -> None:
    """Fit a model and save it to a new ``path``. Save ``fallback`` if ``examples`` is empty."""
    examples = materialize(examples)
    if examples.isEmpty():
        log.warning("Nothing to learn from; %s holds a fixed rule", path)
        PipelineModel([fallback]).save(path)
    else:
        fit_fn(examples).save(path)


def apply_saved_model(df: DataFrame, path: str) -> DataFrame:
    """Load the model saved at ``path`` and apply it to ``df``."""
    return PipelineModel.load(path).transform(df)
