"""Join helpers for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

NUM_SALT_BUCKETS = 1024


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    *join_keys: str,
    spread_by: str,
    how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with few rows per key; ``how`` must be inner or left.

    Spark's skew join handling does not apply when one side comes directly from an aggregate on the
    join key, as most dimensions do. Each key's facts are therefore salted into up to
    ``NUM_SALT_BUCKETS`` buckets by a hash of ``spread_by``, which is deterministic across task
    retries. A dimension row is replicated only for the salts its facts use, so rare keys do not
    fan out.
    """
    salted = facts.withColumn("_salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(dimension, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def in_range_of(probe: DataFrame, column: str) -> Column:
    """Build a predicate that ``column`` is between its minimum and maximum in ``probe``.

    Applying it before a join on that column drops no matches. For values that increase over time,
    such as ids, Parquet min/max statistics let the scan skip older data.
    """
    min_value, max_value = probe.agg(F.min(column), F.max(column)).first()
    return col(column).between(lit(min_value), lit(max_value))
