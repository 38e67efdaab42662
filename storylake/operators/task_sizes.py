"""Partition size limits that bound task memory for jobs whose rows consist mostly of IDs.

Spark sizes tasks by compressed bytes. A row of IDs compresses to a few bytes, so a default-sized
task holds millions of them, and each takes ten to twenty times as much in a sort or a hash table.
"""

import re
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

# Limits in bytes for input partitions, coalesced shuffle partitions and the skew split threshold.
PARTITION_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 * 2**20,
}


def in_small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Apply ``PARTITION_SIZE_LIMITS`` to the session of ``job``'s input DataFrames while it runs.

    Settings that are already lower are unchanged. A result that ``job`` does not materialize is
    evaluated lazily, with the session's original settings.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        all_args = (*args, *kwargs.values())
        conf = next(
            arg for arg in all_args if isinstance(arg, DataFrame)
        ).sparkSession.conf
        original_sizes = {key: conf.get(key) for key in PARTITION_SIZE_LIMITS}
        oversized_settings = {
            key: size
            for key, size in original_sizes.items()
            if _parse_byte_size(size) > PARTITION_SIZE_LIMITS[key]
        }
        for key in oversized_settings:
            conf.set(key, str(PARTITION_SIZE_LIMITS[key]))
        try:
            return job(*args, **kwargs)
        finally:
            for key, size in oversized_settings.items():
                conf.set(key, size)

    return wrapper


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``512``, ``16k`` or ``256MB``, to bytes."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
