"""Arithmetic on scores and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, lit, try_divide

# Stories scoring above this threshold count as hits.
HIT_SCORE_THRESHOLD = 200


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def rounded_quotient(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the divisor is 0.

    Decimal division avoids the floating-point error that would round a tie like 201 / 200 down.
    """
    quotient = try_divide(dividend.cast("decimal(19,0)"), divisor.cast("decimal(19,0)"))
    return F.round(quotient, decimals).cast("double")


def descending_sort_key(column_name: str) -> Column:
    """Return an integer key that reverses the sort order. Unlike negation, it cannot overflow."""
    return bitwise_not(column_name)
