"""Line-by-line parsing of external CSV files, so that each malformed line can be identified and quarantined.

Each line is one record. A field either contains no quotes or is fully quoted with inner quotes doubled.
Parsing is a projection, so a large file is parsed with the same parallelism as its input lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amberline.functions.fields import (
    PLAIN_TYPE_PATTERNS,
    field_at,
    split_fields,
    cast_field,
)
from amberline.functions.sql import pushdown_barrier, literal, alias_exprs
from amberline.schemas import EVENTS, INBOX_LINES, LONG_KRIS, VOLUME, TableSpec
from amberline.session import materialize
from amberline.sources.tables import TableReader
from amberline.sources.text_lines import read_numbered_lines

LAYOUTS = {"events": EVENTS, "volume": VOLUME, "kri_long": LONG_KRIS}


@dataclass(frozen=True)
class ParsedLines:
    """The lines of one layout with their typed fields. `fault` holds the parse error of a malformed line."""

    lines: DataFrame
    spec: TableSpec

    def stored(self) -> "ParsedLines":
        """Materialize the lines, so that jobs using both valid and rejected records parse them only once."""
        lines_df = self.lines.withColumn(
            "line_text", F.expr("if(fault IS NULL, NULL, line_text)")
        )
        return ParsedLines(materialize(lines_df), self.spec)

    @property
    def records(self) -> DataFrame:
        return self.lines.where("fault IS NULL").select("line_id", *self.spec.columns)

    @property
    def rejected(self) -> DataFrame:
        return self.lines.where("fault IS NOT NULL").select(
            *INBOX_LINES.columns, "fault"
        )


def parse_lines(lines_df: DataFrame, layout: str) -> ParsedLines:
    """Parse the lines of a layout, skipping each file's header. Fields map to columns by position."""
    spec = LAYOUTS[layout]
    cast_exprs = {
        name: cast_field(field_at(position), sql_type, PLAIN_TYPE_PATTERNS)
        for position, (name, sql_type) in enumerate(spec.columns.items())
    }
    parsed_df = (
        lines_df.where(f"layout = {literal(layout)} AND line_no != 1")
        .select("*", *alias_exprs(**split_fields("line_text")))
        .select("*", *alias_exprs(**cast_exprs))
        .select(
            pushdown_barrier(
                *INBOX_LINES.columns, *spec.columns, fault=_first_error_expr(spec)
            )
        )
    )
    return ParsedLines(parsed_df, spec)


def inbox_lines(spark: SparkSession, data_dir: str, csv_dir: str | None) -> DataFrame:
    """Read lines from the files in `csv_dir` if given, and otherwise from the `inbox_lines` table."""
    return (
        read_lines(spark, csv_dir)
        if csv_dir
        else TableReader(spark, data_dir).read(INBOX_LINES)
    )


def read_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the lines of the CSV files in a directory, with the schema of the `inbox_lines` table.

    A file's name starts with its layout, as in events_0001.csv.
    """
    layout_expr = f"regexp_extract(file_name, '/({'|'.join(LAYOUTS)})[^/]*$')"
    return read_numbered_lines(spark, csv_dir, pathGlobFilter="*.csv").select(
        "line_id",
        "file_name",
        *alias_exprs(layout=layout_expr, line_no="int(line_no)"),
        "line_text",
    )


def _first_error_expr(spec: TableSpec) -> str:
    error_conditions = {
        "misplaced quote": "fields IS NULL",
        "wrong number of fields": f"size(fields) != {len(spec.columns)}",
    }
    if spec.key:
        error_conditions[f"missing {spec.key}"] = f"{spec.key} IS NULL"
    for position, (name, sql_type) in enumerate(spec.columns.items()):
        if sql_type != "string":
            error_conditions[f"invalid {name}"] = (
                f"{name} IS NULL AND {field_at(position)} IS NOT NULL"
            )
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(message)}"
        for message, condition in error_conditions.items()
    )
    return f"CASE {when_clauses} END"
