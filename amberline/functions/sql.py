"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Escape the dollar sign because Spark substitutes ${...} variables even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def alias_exprs(**expressions: str) -> list[Column]:
    """Alias each SQL expression to its keyword name, for use in `select` and `agg`."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def sums(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its original name, for use in `agg`."""
    return alias_exprs(**{column: f"sum({column})" for column in columns})


def literal(value: date | float | str) -> str:
    """Format a date, string or full-precision double as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return f"double('{float(value)!r}')"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def all_not_null(columns: Iterable[str]) -> str:
    return all_of(f"{column} IS NOT NULL" for column in columns)


def sum_of(terms: Iterable[str]) -> str:
    """Return the row-wise sum of the terms, or 0 if there are none."""
    return "(" + " + ".join(["0L", *terms]) + ")"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for a row. Conditions must not evaluate to null."""
    return sum_of(f"bigint({condition})" for condition in conditions)


def record(columns: Iterable[str]) -> str:
    """Combine the columns into a struct. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(columns)})"


def explode_entries(entries: Iterable[Mapping[str, str]]) -> Column:
    """Build a generator that explodes a row into one row per entry, with the entry keys as columns."""
    structs = (
        record(f"{sql} AS {name}" for name, sql in entry.items()) for entry in entries
    )
    return F.expr(f"inline(array({', '.join(structs)}))")


def pushdown_barrier(*kept: str, **expressions: str) -> Column:
    """Wrap the `kept` columns and the expressions in a one-row generator to block predicate pushdown.

    Pushing a filter through a regular projection inlines its aliases, so an expensive expression
    would be evaluated once per reference in the filter and again for the output.
    """
    return explode_entries([{name: name for name in kept} | expressions])


def over(partition_by: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build the OVER clause of a window function."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {order_clause} {frame})"
