"""Helpers for ``YYYY-MM-DD`` strings and UTC arithmetic independent of the session time zone."""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_date,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

# Start of "this week" and "last week", in days before the as-of date. Both bounds are inclusive,
# so this week spans eight dates and last week spans seven.
THIS_WEEK_LOOKBACK_DAYS = 7
LAST_WEEK_LOOKBACK_DAYS = 14


def is_date(text: str) -> bool:
    """Check whether ``text`` is a valid ``YYYY-MM-DD`` date."""
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def validate_date(date_str: str) -> str:
    """Return ``date_str`` unchanged, or raise ``ValueError`` if it is not a valid date."""
    if not is_date(date_str):
        raise ValueError(f"Not a YYYY-MM-DD date: {date_str!r}")
    return date_str


def get_date_parts(date_str: str) -> dict[str, str]:
    """Split a date into zero-padded ``year``, ``month`` and ``day`` strings."""
    return dict(
        zip(("year", "month", "day"), validate_date(date_str).split("-"), strict=True)
    )


def date_of_folder(folder: str) -> str:
    """Extract the date from a partition path ending in ``year=YYYY/month=MM/day=DD``."""
    return "-".join(segment.partition("=")[2] for segment in folder.split("/")[-3:])


def add_days(date_str: str, days: int) -> str:
    """Add ``days``, which may be negative, to a date."""
    return (date.fromisoformat(date_str) + timedelta(days=days)).isoformat()


def utc_now() -> str:
    """Return the current UTC timestamp in ``run_ts`` format."""
    return datetime.now(UTC).isoformat(timespec="microseconds")


def utc_today() -> str:
    """Return the current UTC date."""
    return datetime.now(UTC).date().isoformat()


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def date_partition_columns(day: Column) -> dict[str, Column]:
    """Derive the ``year``, ``month`` and ``day`` partition columns from a date."""
    return {
        "year": day.substr(1, 4),
        "month": day.substr(6, 2),
        "day": day.substr(9, 2),
    }


def folder_date() -> Column:
    """Build a date from ``year``, ``month`` and ``day``. Filtering on it prunes partitions."""
    return concat_ws("-", "year", "month", "day")


def in_date_partition(date_str: str) -> Column:
    """Match a date's partition using equality predicates that any source can push down."""
    year_eq, month_eq, day_eq = (
        col(name) == value for name, value in get_date_parts(date_str).items()
    )
    return year_eq & month_eq & day_eq


def day_start(day: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(day.cast("date")).cast("bigint") * DAY_SECONDS


def epoch_seconds(timestamp: Column) -> Column:
    """Convert an ISO timestamp with an offset, such as ``run_ts``, to truncated epoch seconds."""
    return unix_seconds(timestamp.cast("timestamp"))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date string."""
    return date_from_unix_date(floor(seconds / DAY_SECONDS).cast("int")).cast("string")


def utc_weekday(seconds: Column) -> Column:
    """Extract the UTC weekday (Monday = 1) from epoch seconds. The epoch fell on a Thursday."""
    days_since_thursday = floor(pmod(seconds, lit(WEEK_SECONDS)) / DAY_SECONDS)
    return ((days_since_thursday + 3) % 7 + 1).cast("int")


def utc_hour(seconds: Column) -> Column:
    """Extract the UTC hour from epoch seconds."""
    return floor(pmod(seconds, lit(DAY_SECONDS)) / HOUR_SECONDS).cast("int")


def build_date_filter(predicate: Callable[[Column], Column]) -> Column:
    """Apply ``predicate`` to the run date and partition date to prune row groups and partitions."""
    return predicate(col("run_date")) & predicate(folder_date())


def in_this_week(as_of: str) -> Column:
    """Match stories dated no earlier than seven days before ``as_of``, with no upper bound."""
    return build_date_filter(
        lambda day: day >= add_days(as_of, -THIS_WEEK_LOOKBACK_DAYS)
    )


def in_this_or_last_week(as_of: str) -> Column:
    """Match stories dated in this week or the seven days before it."""
    return build_date_filter(
        lambda day: day >= add_days(as_of, -LAST_WEEK_LOOKBACK_DAYS)
    )
