"""Lossless reading and writing of tables as CSV files.

Files are UTF-8 with one header line, and fields map to columns by position. An unquoted empty field is null
and a quoted one is an empty string. Quotes are escaped by doubling, backslashes are literal, and whitespace
is preserved. Quoted fields may span lines. A blank line is a record with one null field.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from amberline.functions.fields import (
    FULL_TYPE_PATTERNS,
    field_at,
    split_fields,
    cast_field,
)
from amberline.functions.sql import any_of, pushdown_barrier, alias_exprs
from amberline.session import materialize, settings
from amberline.sources.csv_records import read_csv_records, pin_file_splits
from amberline.sources.tables import InvalidInput

ROWS_PER_FILE = 250_000

# The source location and raw text of a malformed record.
QUARANTINE_COLUMNS = ("source_file", "source_line", "malformed")

_MALFORMED_RECORD_MESSAGE = "malformed CSV record"


def write_csv(
    df: DataFrame,
    path: str,
    rows_per_file: int = ROWS_PER_FILE,
    compression: str = "none",
) -> None:
    """Write `df` to a new directory, with a header in every file. Readers infer compression from the file extension."""
    df.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timeZone="UTC",
        maxRecordsPerFile=rows_per_file,
        compression=compression,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    into: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Read a file or directory as typed rows, raising `InvalidInput` if any record is malformed.

    The rows are passed lazily to the sink `into`, which writes all the data needed from them and whose result
    is returned. A malformed record fails that write; only then are the files rescanned to find the first one.
    """
    with parsing(spark):
        parsed_df = parse_csv(spark, path, columns)
        try:
            return into(
                parsed_df.where(
                    f"assert_true(malformed IS NULL, '{_MALFORMED_RECORD_MESSAGE}') IS NULL"
                ).select(*columns)
            )
        except Exception as exc:
            if _MALFORMED_RECORD_MESSAGE not in str(exc):
                raise
        first_malformed = (
            parsed_df.where("malformed IS NOT NULL")
            .select(*QUARANTINE_COLUMNS)
            .sort(*QUARANTINE_COLUMNS)
            .first()
        )
    raise InvalidInput(
        "malformed record in {}, line {}: {:.200}".format(*first_malformed)
    )


@contextmanager
def parsing(spark: SparkSession) -> Iterator[None]:
    """Apply the session settings needed to call `parse_csv` and evaluate its result."""
    # Whole-stage codegen fuses the casts of a wide record into one method that is too large to JIT-compile.
    with pin_file_splits(spark), settings(
        spark, {"spark.sql.codegen.hugeMethodLimit": "8000"}
    ):
        yield


def parse_csv(
    spark: SparkSession, paths: str | Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Parse every record in the files or directories into a typed row, adding `QUARANTINE_COLUMNS`.

    `malformed` holds the raw text of a record that doesn't match the schema and is null otherwise, so that
    a bad record can be quarantined without losing those around it.
    """
    cast_exprs = {
        name: cast_field(field_at(n), sql_type, FULL_TYPE_PATTERNS)
        for n, (name, sql_type) in enumerate(columns.items())
    }
    has_cast_error = any_of(
        f"{field_at(n)} IS NOT NULL AND {name} IS NULL"
        for n, (name, sql_type) in enumerate(columns.items())
        if sql_type != "string"
    )
    malformed_expr = f"if(array_size(fields) = {len(columns)} AND NOT {has_cast_error}, NULL, record_text)"
    return (
        read_csv_records(spark, paths, len(columns))
        .toDF("source_file", "source_line", "record_text")
        .select("*", *alias_exprs(**split_fields("record_text")))
        .select("*", *alias_exprs(**cast_exprs))
        .select(
            pushdown_barrier(
                *columns, "source_file", "source_line", malformed=malformed_expr
            )
        )
    )
