"""Validate CSV files before appending to the fact tables. Each file is accepted or rejected as a whole."""

from pyspark.sql import DataFrame

from amberline.functions.sql import alias_exprs

FILE_KEYS = ["file_name", "layout"]


def validate_files(
    files: DataFrame,
    event_lines: DataFrame,
    volume_lines: DataFrame,
    stored_events: DataFrame,
) -> DataFrame:
    """Count the malformed and duplicate records of each file in `files`, given its parsed lines.

    An event record is a duplicate if its id is already stored or appears on an earlier well-formed line
    of any file. Ids are deduplicated to their first line before any join, then joined back on `line_id`,
    so a heavily repeated id does not become a hot key.
    """
    first_occurrences = (
        event_lines.where("fault IS NULL")
        .groupBy("event_id")
        .agg(*alias_exprs(line_id="min(line_id)"))
        .join(stored_events.hint("merge"), "event_id", "anti")
        .select("line_id", *alias_exprs(first_use="true"))
    )
    validation_columns = [
        *FILE_KEYS,
        "line_no",
        *alias_exprs(malformed="fault IS NOT NULL"),
    ]
    flagged_events = event_lines.join(
        first_occurrences.hint("merge"), "line_id", "left"
    ).select(
        *validation_columns, *alias_exprs(clashes="fault IS NULL AND first_use IS NULL")
    )
    return (
        # Union with the file list so that header-only files appear in the result.
        files.unionByName(flagged_events, allowMissingColumns=True)
        .unionByName(volume_lines.select(*validation_columns), allowMissingColumns=True)
        .groupBy(*FILE_KEYS)
        .agg(
            *alias_exprs(
                record_count="count(line_no)",
                malformed_count="count_if(malformed)",
                clash_count="count_if(clashes)",
                first_bad_line="min(line_no) FILTER (WHERE malformed OR clashes)",
            )
        )
        .select("*", *alias_exprs(loaded="first_bad_line IS NULL"))
    )
