"""Strict CSV record parsing and field type casting.

Spark's built-in casts are lenient: they trim whitespace, accept 2025-1-5 as a date and drop extra
decimal places. To avoid silent coercion, a field must match its type's pattern before it is cast.
"""

import re
from collections.abc import Mapping

from amberline.functions.sql import literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long free-text fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_NEXT_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"
_RECORD_PATTERN = f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}(?::[0-9]{2})?)"

# Patterns for formats that can represent any value of the type losslessly.
FULL_TYPE_PATTERNS = {
    "boolean": r"true|false",
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|(?i:nan|-?inf(?:inity)?)",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN
    + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    + _TIMEZONE_PATTERN
    + "?",
}
# Patterns for external feeds, where an exponent or NaN indicates an upstream error.
PLAIN_TYPE_PATTERNS = FULL_TYPE_PATTERNS | {"double": r"-?[0-9]+(?:\.[0-9]+)?"}


def matches(text: str, pattern: str) -> str:
    """Check that `text` fully matches the regex pattern."""
    return f"{text} RLIKE " + literal(rf"\A(?:{pattern})\z")


def split_fields(line: str) -> dict[str, str]:
    """Split a CSV line into the columns that `field_at` reads. `fields` is null for malformed quoting.

    Most lines contain no quotes and use a simple split, which is several times faster.
    """
    has_no_quotes = f"""NOT contains({line}, '"')"""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(_NEXT_FIELD_PATTERN)}, 1)"
    )
    unquoted = """CASE
        WHEN startswith(field, '"') THEN replace(substring(field, 2, length(field) - 2), '""', '"')
        WHEN field != '' THEN field
    END"""
    fields = f"""CASE
        WHEN {has_no_quotes} THEN split({line}, ',', -1)
        WHEN {matches(line, _RECORD_PATTERN)} THEN transform({raw_fields}, field -> {unquoted})
    END"""
    return {"fields": fields, "null_text": f"if({has_no_quotes}, '', NULL)"}


def field_at(index: int) -> str:
    """Return the field at a zero-based index, or null if it is missing or an unquoted empty string."""
    return f"nullif(get(fields, {index}), null_text)"


def cast_field(field: str, sql_type: str, type_patterns: Mapping[str, str]) -> str:
    """Cast a field to `sql_type`, yielding null if it is invalid. Timestamps default to UTC."""
    if sql_type == "string":
        return field
    text = field
    if sql_type == "timestamp":
        text = f"if({matches(field, '.*' + _TIMEZONE_PATTERN)}, {field}, concat({field}, 'Z'))"
    return f"if({matches(field, _get_type_pattern(sql_type, type_patterns))}, try_cast({text} AS {sql_type}), NULL)"


def _get_type_pattern(sql_type: str, type_patterns: Mapping[str, str]) -> str:
    if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", sql_type):
        precision, scale = map(int, decimal_match.groups())
        fraction = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
        return rf"-?[0-9]{{1,{max(precision - scale, 1)}}}{fraction}"
    return type_patterns[sql_type]
