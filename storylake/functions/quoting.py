"""Safe quoting of identifiers and literals for Spark SQL."""

import re


def quoted(name: str) -> str:
    """Quote a single identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_table_name(name: str) -> str:
    """Quote each part of a table name such as ``database.table``."""
    return ".".join(quoted(part) for part in name.split("."))


def string_literal(value: str) -> str:
    """Build a string literal. Also escape braces to prevent ``${...}`` variable substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"
