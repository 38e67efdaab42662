"""Extract the URL components used as grouping keys for stories.

Spark's ``parse_url`` is unsuitable: it drops ports and rejects hosts with underscores or
non-ASCII letters, all of which occur in submitted links.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from storylake.functions.quoting import quoted

AUTHORITY_PATTERN = r"\A[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"


def authority(url: Column) -> Column:
    """Extract the user, host and port verbatim; ``''`` if missing or a bracket is unmatched."""
    cleaned_url = regexp_replace(coalesce(url, lit("")), r"[\t\r\n]", "")
    netloc = regexp_extract(cleaned_url, AUTHORITY_PATTERN, 1)
    return when(netloc.contains("[") == netloc.contains("]"), netloc).otherwise("")


def domain_or_host(url: Column) -> Column:
    """Return the last two dot-separated labels of the authority, or all of it if it has no dot."""
    return substring_index(authority(url), ".", -2)


def domain(url: Column) -> Column:
    """Return the last two dot-separated labels of the authority, or ``''`` if it has no dot."""
    labels = domain_or_host(url)
    return when(labels.contains("."), labels).otherwise("")


def link(url_column: str) -> Column:
    """Normalize a URL by removing its fragment and trailing slashes."""
    return expr(
        f"TRIM(TRAILING '/' FROM substring_index({quoted(url_column)}, '#', 1))"
    )
