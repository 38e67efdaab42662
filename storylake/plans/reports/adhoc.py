"""Run ad-hoc Trino (Presto) SQL queries against the story table.

Spark parses and plans the query. Syntax it would reject or interpret differently is translated
first: quoted identifiers and strings, 1-based subscripts, nulls-last ordering, casts, and the
functions in ``trino_functions``. Untranslatable syntax raises ``DialectError``: any other Spark
function, since the same name may have different semantics, and ``/`` on integers or decimals,
which Trino truncates or rounds.
"""

import re
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from storylake.functions.dates import validate_date
from storylake.functions.quoting import quoted, string_literal
from storylake.plans.reports import trino_functions
from storylake.sources import catalog
from storylake.sources.day_table import with_run_date_from_partition

_QUOTED_OR_COMMENT_PATTERN = re.compile(
    r"""--[^\n]*|/\*.*?\*/|'(?:[^']|'')*'|"(?:[^"]|"")*\"""", re.DOTALL
)
_FUNCTION_CALL_PATTERN = re.compile(r"\b(\w+)\s*\(")
_ORDER_BY_TERMINATORS = "limit|offset|fetch|rows|range"
_INTEGER_TYPES = "tinyint|smallint|int|integer|bigint"


class DialectError(ValueError):
    """Raised when a query uses a construct whose semantics may differ between Trino and Spark."""


def run_query(
    spark: SparkSession, table: str, query: str, as_of: str | None = None
) -> DataFrame:
    """Plan a single SELECT, in which ``stories`` is an alias for the registered ``table``.

    With either name, a filter on ``run_date`` alone enables partition pruning. ``as_of``, if
    given, replaces ``CURRENT_DATE``. Statements that modify state fail with a syntax error.
    """
    sql, quoted_tokens = _mask_quoted_tokens(query, table)
    sql = _rewrite_function_calls(spark, _add_nulls_last(sql), quoted_tokens).replace(
        "[", "[-1 + "
    )
    if as_of:
        date_literal = f"DATE '{validate_date(as_of)}'"
        sql = re.sub(r"(?i)\bcurrent_date\b(\s*\(\s*\))?", date_literal, sql)
    spark.sql(trino_functions.DATE_FORMAT_DEFINITION)
    lake_df = with_run_date_from_partition(catalog.read_table(spark, table))

    def plan_query(sql: str) -> DataFrame:
        unmasked_sql = re.sub(
            r"\0(\d+)\0", lambda m: _requote_for_spark(quoted_tokens[int(m[1])]), sql
        )
        template = unmasked_sql.replace("{", "{{").replace("}", "}}")
        # The parentheses make any statement other than a query a syntax error.
        return spark.sql(
            "WITH stories AS (SELECT * FROM {lake})\n(" + template + "\n)", lake=lake_df
        )

    result_df = plan_query(sql)
    # Spark's DIV accepts exactly the operand types for which "/" differs between the dialects.
    for slash in re.finditer("/", sql):
        try:
            plan_query(f"{sql[: slash.start()]} DIV {sql[slash.end() :]}")
        except AnalysisException:
            continue
        raise DialectError(
            "To divide integers or decimals, cast one to DOUBLE or write DIV"
        )
    return result_df


def _mask_quoted_tokens(query: str, table: str) -> tuple[str, list[str]]:
    """Replace string literals and quoted identifiers with numbered placeholders.

    Also strip comments and rewrite references to ``table`` as ``stories``. Return the masked SQL
    and the original quoted tokens.
    """
    quoted_tokens = []

    def mask_token(match: re.Match) -> str:
        if match["table"]:
            return "stories"
        if match[0][0] in "-/":
            return " "
        quoted_tokens.append(match[0])
        return f"\0{len(quoted_tokens) - 1}\0"

    parts = map(re.escape, table.split("."))
    table_pattern = r"\s*\.\s*".join(rf'(?:"{part}"|\b{part}\b)' for part in parts)
    sql = re.sub(
        rf"(?is)(?P<table>(?<!\.){table_pattern})|{_QUOTED_OR_COMMENT_PATTERN.pattern}",
        mask_token,
        query,
    )
    return sql.strip().removesuffix(";"), quoted_tokens


def _unquote(token: str) -> str:
    return token[1:-1].replace(2 * token[0], token[0])


def _requote_for_spark(token: str) -> str:
    return (string_literal if token[0] == "'" else quoted)(_unquote(token))


def _find_list_item_ends(
    sql: str, start: int, terminators: str = "(?!)"
) -> Iterator[int]:
    """Yield each list item's end offset, up to a closing bracket or one of ``terminators``."""
    depth = 0
    for match in re.compile(rf"(?i)[\[\](),]|\b(?:{terminators})\b|\Z").finditer(
        sql, start
    ):
        if match[0] in ("(", "["):
            depth += 1
        elif depth:
            depth -= match[0] in (")", "]")
        else:
            yield match.start()
            if match[0] != ",":
                return


def _add_nulls_last(sql: str) -> str:
    clauses = re.finditer(r"(?i)\border\s+by\b", sql)
    ends = [
        end
        for clause in clauses
        for end in _find_list_item_ends(sql, clause.end(), _ORDER_BY_TERMINATORS)
    ]
    for end in sorted(ends, reverse=True):
        if not re.search(r"(?i)\bnulls\s+(first|last)\s*\Z", sql[:end]):
            sql = f"{sql[:end]} NULLS LAST {sql[end:]}"
    return sql


def _rewrite_function_calls(
    spark: SparkSession, sql: str, quoted_tokens: list[str]
) -> str:
    """Rewrite function calls right to left, so inner calls are translated before outer ones."""
    for call in reversed(list(_FUNCTION_CALL_PATTERN.finditer(sql))):
        name, ends = call[1].lower(), list(_find_list_item_ends(sql, call.end()))
        arguments = [
            sql[a + 1 : b].strip() for a, b in zip([call.end() - 1, *ends], ends)
        ]
        if translated_call := _translate_function_call(name, arguments, quoted_tokens):
            sql = sql[: call.start()] + translated_call + sql[ends[-1] + 1 :]
        elif (
            name not in trino_functions.PASSTHROUGH_FUNCTIONS
            and spark.catalog.functionExists(quoted(name))
        ):
            raise DialectError(
                f"{name} with {len(arguments)} arguments is not supported"
            )
    return sql


def _translate_function_call(
    name: str, arguments: list[str], quoted_tokens: list[str]
) -> str | None:
    def resolve_literal(argument: str) -> str:
        if not re.fullmatch(r"\0\d+\0", argument):
            raise DialectError(
                f"The unit or layout of {name} must be a string constant"
            )
        return _unquote(quoted_tokens[int(argument[1:-1])])

    match name, arguments:
        case "cast" | "try_cast", [argument]:
            integer_cast_pattern = rf"(?is)\A(.*)(\bas\s+(?:{_INTEGER_TYPES}))\Z"
            rounded = re.sub(integer_cast_pattern, r"round(\1) \2", argument)
            return f"{name}({re.sub(r'(?i)varchar$', 'STRING', rounded)})"
        case "date_diff", [unit, start, end] if resolve_literal(unit).isalpha():
            return f"date_diff({resolve_literal(unit)}, {start}, {end})"
        case "date_parse", [text, date_format]:
            quoted_tokens.append(
                "'"
                + _translate_date_format(resolve_literal(date_format)).replace(
                    "'", "''"
                )
                + "'"
            )
            return f"to_timestamp({text}, \0{len(quoted_tokens) - 1}\0)"
        case "extract", [argument]:
            return (
                f"extract({re.sub(r'(?i)^(dow|day_of_week) ', 'DOW_ISO ', argument)})"
            )
    template = trino_functions.FUNCTION_REWRITES.get((name, len(arguments)))
    return template and template.format(*arguments)


def _translate_date_format(date_format: str) -> str:
    def translate_token(match: re.Match) -> str:
        if not match[0].startswith("%"):
            return "'" + match[0].replace("'", "''") + "'"
        if match[0] not in trino_functions.DATE_PATTERNS:
            raise DialectError(f"DATE_PARSE does not support {match[0]}")
        return trino_functions.DATE_PATTERNS[match[0]]

    return re.sub(r"%.?|[^%]+", translate_token, date_format)
