"""Plain SQL definitions of the reports, in DuckDB's dialect.

They favour clarity over performance, and serve as documentation and as a reference implementation.
A placeholder such as {kri_monthly} expands to the named definition as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def get_definition_sql(name: str) -> str:
    """Return the named definition as a single SQL statement over the input tables."""
    return inline_definitions(definition_files()[name].read_text(encoding="utf-8"))


def inline_definitions(sql: str) -> str:
    """Recursively replace each placeholder in `sql` with its definition as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{get_definition_sql(match[1])})", sql
    )
