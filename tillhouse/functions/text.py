"""Strict parsing of strings into typed values, and template substitution."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"

# Required string format for each type. Spark's casts alone are too lenient: they accept "2024" as
# a date, "NaN" as a number, "y" as true and a timestamp without a time zone.
TYPE_PATTERNS = {
    "double": r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d\d?)?",
    "boolean": r"true|false",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)",
}


def full_match_sql(column: str, pattern: str) -> str:
    """Return SQL that matches ``pattern`` against the whole value, including a trailing newline."""
    return rf"{column} RLIKE r'^(?:{pattern})\z'"


def strict_cast_sql(column: str, data_type: str) -> str:
    """Return SQL that casts a string column to ``data_type``; invalid values become null."""
    cast_sql = f"try_cast({column} AS {data_type})"
    if data_type not in TYPE_PATTERNS:
        return cast_sql
    return f"CASE WHEN {full_match_sql(column, TYPE_PATTERNS[data_type])} THEN {cast_sql} END"


def fill_template(template: Column, values: Mapping[str, Column]) -> Column:
    """Substitute each ``{name}`` placeholder literally, in order; null if any value is null."""
    for name, value in values.items():
        template = F.replace(template, F.lit(f"{{{name}}}"), value)
    return template
