"""Text cleaning and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    split,
    when,
)

# Unicode whitespace and the separators U+001C to U+001F. Zero-width characters are not included.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a sequence of letters, combining marks and decimal digits.
TERM_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def stripped(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning ``''`` for null."""
    return btrim(coalesce(text, lit("")), lit(WHITE_SPACE))


def is_non_empty(column_name: str) -> Column:
    """Check whether the column is neither null nor ``''``. The result is never null."""
    return col(column_name).isNotNull() & (col(column_name) != "")


def null_if_empty(column_name: str) -> Column:
    """Replace ``''`` with null so that aggregates skip it."""
    return when(col(column_name) != "", col(column_name))


def terms(text: Column) -> Column:
    """Extract the distinct lowercase terms from ``text``.

    Tokenizes before lowercasing so that context-sensitive case mappings, such as the Greek final
    sigma, do not depend on neighbouring terms.
    """
    joined_terms = array_join(regexp_extract_all(text, lit(TERM_PATTERN), 0), " ")
    return array_distinct(array_remove(split(lower(joined_terms), " "), ""))


def post_kind() -> Column:
    """Classify a story as ``ask``, ``show``, ``text`` or ``link`` by its ``title`` and ``url``."""
    return (
        when(col("title").rlike(r"(?i)\Aask:"), "ask")
        .when(col("title").rlike(r"(?i)\Ashow:"), "show")
        .when(~is_non_empty("url"), "text")
        .otherwise("link")
    )
