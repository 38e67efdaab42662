"""Spark SQL translations of the Trino (Presto) functions supported in ad-hoc queries."""

from functools import reduce

# Maps DATE_FORMAT and DATE_PARSE specifiers to Spark datetime patterns.
DATE_PATTERNS = {
    "%Y": "yyyy",
    "%y": "yy",
    "%M": "MMMM",
    "%b": "MMM",
    "%m": "MM",
    "%c": "M",
    "%d": "dd",
    "%e": "d",
    "%j": "DDD",
    "%W": "EEEE",
    "%a": "EEE",
    "%H": "HH",
    "%h": "hh",
    "%i": "mm",
    "%S": "ss",
    "%s": "ss",
    "%p": "a",
    "%T": "HH:mm:ss",
}

# SQL that formats ``moment`` for each specifier. Spark has no ISO week or week-year patterns.
_DATE_PARTS = {
    **{
        name: f"date_format(moment, '{pattern}')"
        for name, pattern in DATE_PATTERNS.items()
    },
    "%x": "string(extract(YEAROFWEEK FROM moment))",
    "%v": "lpad(weekofyear(moment), 2, '0')",
}


def _replace_specifier(text: str, specifier: str) -> str:
    # The condition is constant-folded for a literal format, so unused specifiers are not evaluated.
    replacement = f"if(contains(layout, '{specifier}'), {_DATE_PARTS[specifier]}, '')"
    return f"replace({text}, '{specifier}', {replacement})"


_ESCAPED_FORMAT_EXPR = "replace(layout, '%%', chr(0))"
_SUPPORTED_SPECIFIER_LETTERS = "".join(specifier[1] for specifier in _DATE_PARTS)

# Defined as a SQL UDF, which Spark inlines.
DATE_FORMAT_DEFINITION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION trino_date_format(moment TIMESTAMP, layout STRING)
RETURNS STRING RETURN if(
    regexp_like({_ESCAPED_FORMAT_EXPR}, '%[^{_SUPPORTED_SPECIFIER_LETTERS}]'),
    raise_error('DATE_FORMAT has an unsupported specifier in ' || layout),
    replace({reduce(_replace_specifier, _DATE_PARTS, _ESCAPED_FORMAT_EXPR)}, chr(0), '%'))
"""

# DATE_ADD units in make_interval argument order. Adding an interval preserves the DATE type,
# unlike Spark's own date_add with a unit.
_UNITS = ("year", "month", "week", "day", "hour", "minute", "second")
_INTERVAL_ARGS = ", ".join(f"if(lower({{0}}) = '{unit}', {{1}}, 0)" for unit in _UNITS)
_UNIT_CHECK_EXPR = f"if(lower({{0}}) IN {_UNITS}, {{2}}, raise_error('DATE_ADD has no unit ' || {{0}}))"
_TRUNC_TIME_OFFSETS = ", ".join(
    f"extract({unit} FROM date_trunc({{0}}, {{1}})) - extract({unit} FROM timestamp({{1}}))"
    for unit in _UNITS[4:]
)
_TRUNC_DAY_OFFSET = "datediff(date_trunc({0}, {1}), {1})"

# Rewrite templates, keyed by (name, arity), for functions that are missing or differ in Spark.
FUNCTION_REWRITES = {
    ("approx_distinct", 1): "approx_count_distinct({0})",
    ("arbitrary", 1): "any_value({0}, true)",
    ("contains", 2): "array_contains({0}, {1})",
    ("date_add", 3): f"({_UNIT_CHECK_EXPR} + make_interval({_INTERVAL_ARGS}))",
    ("date_format", 2): "trino_date_format({0}, {1})",
    (
        "date_trunc",
        2,
    ): f"(({{1}}) + make_interval(0, 0, 0, {_TRUNC_DAY_OFFSET}, {_TRUNC_TIME_OFFSETS}))",
    ("day_of_month", 1): "day({0})",
    ("day_of_week", 1): "(weekday({0}) + 1)",
    ("day_of_year", 1): "dayofyear({0})",
    ("from_unixtime", 1): "timestamp_seconds({0})",
    ("greatest", 2): "if(isnull({0}) OR isnull({1}), NULL, greatest({0}, {1}))",
    ("least", 2): "if(isnull({0}) OR isnull({1}), NULL, least({0}, {1}))",
    (
        "regexp_extract",
        2,
    ): "if(regexp_like({0}, {1}), regexp_extract({0}, {1}, 0), NULL)",
    (
        "regexp_extract",
        3,
    ): "if(regexp_like({0}, {1}), regexp_extract({0}, {1}, {2}), NULL)",
    ("split", 2): r"split({0}, regexp_replace({1}, r'\W', r'\\$0'))",
    ("strpos", 2): "instr({0}, {1})",
    ("to_unixtime", 1): "(unix_micros(timestamp({0})) * 1e-6)",
    ("unnest", 1): "LATERAL explode({0})",
    ("week", 1): "weekofyear({0})",
}

# Functions with the same semantics in both dialects, plus keywords that Spark lists as functions.
PASSTHROUGH_FUNCTIONS = frozenset(
    """abs approx_percentile array_distinct array_join array_position avg bool_and bool_or
    cardinality ceil ceiling coalesce concat concat_ws corr count count_if cume_dist date day
    dense_rank exp filter first_value flatten floor hour if lag last_value lead length ln log10 log2
    lower lpad max max_by min min_by minute mod month now ntile nullif percent_rank pow power
    quarter rank regexp_like regexp_replace replace reverse round row_number rpad second sign slice
    sqrt stddev stddev_pop stddev_samp substr substring sum transform trim upper var_pop var_samp
    variance year
    stddev_pop stddev_samp substr substring sum transform trim upper var_pop var_samp variance year
    and between case current_date exists in like not or when""".split()
)
