"""Forecast the number of distinct stories each domain will have listed next week.

The forecast is an exponentially weighted mean of the domain's weekly counts. The decay factor is
chosen by a backtest pooled over all domains, as most have too few stories to tune it individually.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    sqrt,
    when,
)

from storylake.functions.dates import add_days, build_date_filter
from storylake.functions.text import is_non_empty
from storylake.operators.calendar import run_dates
from storylake.sources.scratch import materialize

BACKTEST_WEEKS = 3
# Candidate weekly decay factors, from an unweighted mean to almost only the latest week.
DECAYS = (1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.3, 0.1)
# The z-score for a 90% interval, and the shift that stabilises the variance of small counts.
Z_90 = 1.645
ANSCOMBE_SHIFT = 3 / 8
# The variance of a Poisson count after the shifted square-root transform.
POISSON_VARIANCE = 1 / 4


def _count_weekly_stories(
    history: DataFrame, as_of: str, loaded_weeks: Sequence[int]
) -> DataFrame:
    """Count distinct stories per domain for the recent ``weeks``, with an ``older`` sum per decay.

    Older weeks are weighted relative to the latest loaded week among them.
    """
    weeks_ago = floor(datediff(lit(as_of), "run_date") / 7).alias("weeks_ago")
    valid_stories = history.filter(col("id").isNotNull() & is_non_empty("domain"))
    recent_counts = (
        count_if(col("weeks_ago") == week) for week in range(BACKTEST_WEEKS)
    )
    age = col("weeks_ago") - _latest_training_week(loaded_weeks)
    older_sums = (
        F.sum(when(age >= 0, F.pow(lit(decay), age)).otherwise(0)) for decay in DECAYS
    )
    by_domain = (
        valid_stories.select("domain", "id", weeks_ago).distinct().groupBy("domain")
    )
    return by_domain.agg(
        array(*recent_counts).alias("weeks"), array(*older_sums).alias("older")
    )


def _latest_training_week(loaded_weeks: Sequence[int]) -> int:
    return min(
        (week for week in loaded_weeks if week >= BACKTEST_WEEKS),
        default=BACKTEST_WEEKS,
    )


def _weekly_rate_sql(
    decay: float, coverage: Mapping[int, float], from_week: int
) -> str:
    """Build SQL estimating stories per fully loaded week, using ``from_week`` and older weeks."""
    loaded_weeks = [week for week in coverage if week >= from_week]
    weights = {week: decay ** (week - min(loaded_weeks)) for week in loaded_weeks}
    exposure = sum(weight * coverage[week] for week, weight in weights.items()) or 1.0
    counts = {week: f"weeks[{week}]" for week in range(from_week, BACKTEST_WEEKS)}
    counts[_latest_training_week(loaded_weeks)] = f"older[{DECAYS.index(decay)}]"
    return " + ".join(
        f"{n} * {weights.get(week, 0) / exposure}D" for week, n in counts.items()
    )


def _anscombe_transform(count: Column) -> Column:
    """Transform a count so that its variance is about the same for small and large domains."""
    return sqrt(count + ANSCOMBE_SHIFT)


def _backtest(counts: DataFrame, coverage: Mapping[int, float]) -> tuple[float, float]:
    """Return the lowest mean squared error on the Anscombe scale and the decay that achieves it."""
    test_weeks = [
        w for w in range(BACKTEST_WEEKS) if w in coverage and w < max(coverage)
    ]
    poisson_fallback = (POISSON_VARIANCE, DECAYS[0])
    if not test_weeks:
        return poisson_fallback

    def squared_error(decay: float, week: int) -> Column:
        expected = expr(_weekly_rate_sql(decay, coverage, week + 1)) * coverage[week]
        return (
            _anscombe_transform(col("weeks")[week]) - _anscombe_transform(expected)
        ) ** 2

    mse_exprs = (
        avg(sum(squared_error(d, week) for week in test_weeks) / len(test_weeks))
        for d in DECAYS
    )
    errors = counts.agg(*mse_exprs).first()
    return (
        poisson_fallback if errors[0] is None else min(zip(errors, DECAYS, strict=True))
    )


def forecast_domains(stories: DataFrame, as_of: str) -> DataFrame:
    """Forecast each domain's story count for the seven days after ``as_of``, with a 90% interval.

    Rows after ``as_of`` are ignored. Days without a load are treated as missing, not as zero.
    """
    history = stories.filter(build_date_filter(lambda day: day <= as_of))
    as_of_date = date.fromisoformat(as_of)
    loaded_days = Counter(
        (as_of_date - date.fromisoformat(day)).days // 7 for day in run_dates(history)
    )
    coverage = {week: days / 7 for week, days in loaded_days.items()}

    counts = materialize(_count_weekly_stories(history, as_of, list(coverage)))
    mse, decay = _backtest(counts, coverage)
    expected = expr(_weekly_rate_sql(decay, coverage, 0))
    margin = Z_90 * max(mse, POISSON_VARIANCE) ** 0.5

    def invert_anscombe(value: Column) -> Column:
        return greatest(greatest(value, lit(0)) ** 2 - ANSCOMBE_SHIFT, lit(0))

    return counts.select(
        "domain",
        lit(add_days(as_of, 1)).alias("week_start"),
        lit(add_days(as_of, 7)).alias("week_end"),
        col("weeks")[0].alias("stories_last_week"),
        expected.alias("forecast_stories"),
        invert_anscombe(_anscombe_transform(expected) - margin).alias("forecast_low"),
        invert_anscombe(_anscombe_transform(expected) + margin).alias("forecast_high"),
    )
