"""Strict parsing of text that must contain exactly one JSON object, of any size or depth.

``from_json`` alone is insufficient: it ignores content after the first value, cannot distinguish a
missing key from an explicit null, and has a non-configurable key length limit. The text is
therefore wrapped in two checksum sentinels, which parse at the expected positions only if it is one
complete value. Null-valued and very long keys are first replaced with a short presence marker.
"""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from storylake.schemas import STRING, build_schema

JSON_WHITE_SPACE = " \t\r\n"
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)
STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}

# Patterns for a string literal and for a single character of a valid literal.
QUOTED_STRING_PATTERN = r'"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"'
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_NAME = _CHARACTER + "{0,256}+"
_UNMARKED_STRING = rf'(?:"[^"\\]{{0,256}}+"|{QUOTED_STRING_PATTERN}(?!\s*+:)|"{_NAME}")(?!\s*+:\s*+null)'
# Captures everything from the previous match through the prefix of the next long or null-valued key.
_UP_TO_MARKED_KEY = rf'\G([^"]*+(?:{_UNMARKED_STRING}[^"]*+)*+"{_NAME}){_CHARACTER}*+"'
# Matches any separators followed by a scalar, a flat array or object, or a single bracket.
_TOKEN = rf'[\s,:]*+({QUOTED_STRING_PATTERN}|[-+.\w]++|[\[{{](?:(?:[^\[\]{{}}"]++|{QUOTED_STRING_PATTERN})*+[\]}}])?|[\]}}])'
_MARK, _MARK_AS_JSON = "\x7f", r"\\u007f"
_CHECKSUM = f"{_MARK}checksum"


def with_json_object(
    df: DataFrame, text_column: str, output_column: str, keys: Iterable[str] = ()
) -> DataFrame:
    """Parse the text into ``output_column``, which is null unless it is one complete JSON object.

    Use this module's accessors to read the top-level ``keys`` from that column.
    """
    text = col(text_column)
    checksum = xxhash64(text).cast("string")
    sentinel = concat(lit(f'{{"{_CHECKSUM}":'), checksum, lit("}"))
    marked = regexp_replace(text, _UP_TO_MARKED_KEY, f'$1{_MARK_AS_JSON}":"",""')
    wrapped = concat(
        lit('{"parts":['), concat_ws(",", sentinel, marked, sentinel), lit("]}")
    )
    field_names = [_CHECKSUM, *(key + suffix for key in keys for suffix in ("", _MARK))]
    schema = build_schema(
        parts=ArrayType(build_schema(**dict.fromkeys(field_names, STRING))),
        damaged=STRING,
    )
    starts_with_brace = text.rlike(r"\A\s*+\{")
    envelope = when(
        starts_with_brace,
        from_json(wrapped, schema, UNLIMITED_PARSER_OPTIONS | STRICT_PARSER_OPTIONS),
    )

    parts = col(output_column)["parts"]
    is_valid = col(output_column)["damaged"].isNull() & (size(parts) == 3)
    for index in (0, 2):
        is_valid &= get(parts, index)[_CHECKSUM] == checksum
    # A generator blocks predicate pushdown, so the text is parsed once instead of once per filter.
    parsed_df = df.withColumn(output_column, explode(array(envelope)))
    return parsed_df.withColumn(output_column, when(is_valid, get(parts, 1)))


def field(parsed_column: str, key: str, data_type: DataType = STRING) -> Column:
    """Extract a top-level scalar or numeric array; null if it is null, missing or fails to cast."""
    value = col(parsed_column)[key]
    if isinstance(data_type, ArrayType):
        value = when(
            value.startswith("["), regexp_extract_all(value, lit(r"[^\[\],]+"), 0)
        )
    return value.try_cast(data_type)


def as_struct(parsed_column: str, schema: StructType) -> Column:
    """Extract the fields of ``schema`` as a struct, or null if there is no parsed object."""
    fields = (
        field(parsed_column, column.name, column.dataType).alias(column.name)
        for column in schema
    )
    return when(col(parsed_column).isNotNull(), struct(*fields))


def has_key(parsed_column: str, key: str) -> Column:
    """Check whether the object has the top-level key, even if its value is null."""
    return coalesce(
        col(parsed_column)[key], col(parsed_column)[key + _MARK]
    ).isNotNull()


def has_any_key(text_column: str) -> Column:
    """Check whether a serialized JSON object has at least one key."""
    return col(text_column).contains('"')


def truncate_long_keys(text: Column) -> Column:
    """Truncate keys in valid JSON to 4,096 characters, well within the JSON reader's limit."""
    key_pattern = _CHARACTER + "{0,4096}+"
    return regexp_replace(
        text,
        rf'\G((?:[^"]++|{QUOTED_STRING_PATTERN}(?!\s*+:)|"{key_pattern}")*+"{key_pattern}){_CHARACTER}*+"',
        '$1"',
    )


def extract_raw_members(text: Column) -> Column:
    """Extract each top-level ``key`` and its verbatim ``value`` from a valid JSON object.

    Tokenizes the text directly because Spark's parsers reformat numbers and reject deep nesting here.
    """
    body = regexp_extract(text, r"(?s)\{(.*)\}", 1)
    tokens, spaced = (regexp_extract_all(body, lit(_TOKEN), group) for group in (1, 0))

    def get_top_level_tokens(bare: Column) -> Column:
        is_nested = arrays_overlap(bare, lit(["[", "{"]))
        return when(
            is_nested, _evaluate_once(spaced, partial(_merge_nested_tokens, bare))
        ).otherwise(bare)

    def build_key_value_pairs(parts: Column) -> Column:
        def build_pair(key: Column, index: Column) -> Column:
            value = get(parts, 2 * index + 1)
            return struct(_unquote(key).alias("key"), value.alias("value"))

        return transform(F.filter(parts, lambda _, index: index % 2 == 0), build_pair)

    return _evaluate_once(
        _evaluate_once(tokens, get_top_level_tokens), build_key_value_pairs
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def _merge_nested_tokens(bare: Column, spaced: Column) -> Column:
    """Merge the tokens from each opening bracket to its matching closing bracket into one token."""

    def scan_token(state: Column, token: Column) -> Column:
        depth_delta = token.isin("[", "{").cast("int") - token.isin("]", "}").cast(
            "int"
        )
        depth = state["depth"] + depth_delta
        position = state["passed"] + 1
        end_offsets = when(depth == 0, concat(state["ends"], array(position)))
        return _scan_state(depth, position, end_offsets.otherwise(state["ends"]))

    def merge_spans(state: Column) -> Column:
        def concat_span(end: Column, index: Column) -> Column:
            start = state["ends"][index]
            return concat_ws(
                "", bare[start], F.slice(spaced, start + 2, end - start - 1)
            )

        return transform(F.slice(state["ends"], 2, size(bare)), concat_span)

    return aggregate(
        bare, _scan_state(lit(0), lit(0), lit([0])), scan_token, merge_spans
    )


def _scan_state(depth: Column, position: Column, end_offsets: Column) -> Column:
    return struct(
        depth.alias("depth"), position.alias("passed"), end_offsets.alias("ends")
    )


def _unquote(literal: Column) -> Column:
    decoded = from_json(
        concat(lit("["), literal, lit("]")), ArrayType(STRING), UNLIMITED_PARSER_OPTIONS
    )
    unquoted = substr(literal, lit(2), length(literal) - 2)
    return when(literal.contains("\\"), decoded[0]).otherwise(unquoted)
