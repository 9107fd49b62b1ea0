"""Read text files of any size as numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from amberline.functions.sql import ROWS_THROUGH_CURRENT, alias_exprs, over
from amberline.session import materialize
from amberline.skew.joins import with_join_hint
from amberline.skew.ordering import with_running_totals


def read_numbered_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Return one row per line with `line_text`, `file_name`, a per-file `line_no` and a global `line_id`.

    IDs are assigned in arrival order: file modification time, then path. Tasks read file blocks
    independently, and only the per-block line counts are shuffled.
    """
    block_keys = ["arrived", "file_name", "block_start"]
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True, **options).select(
            *alias_exprs(
                arrived="_metadata.file_modification_time",
                file_name="_metadata.file_path",
                block_start="_metadata.file_block_start",
                read_order="monotonically_increasing_id()",
                line_text="value",
            )
        )
    )
    file_window = over(["file_name"], "block_start", ROWS_THROUGH_CURRENT)
    blocks = lines.groupBy(*block_keys).agg(
        *alias_exprs(line_count="count(*)", last_read="max(read_order)")
    )
    blocks = with_running_totals(
        blocks, [], block_keys, last_line_id="line_count"
    ).select("*", *alias_exprs(last_line_no=f"sum(line_count) {file_window}"))
    return lines.join(with_join_hint(materialize(blocks)), block_keys).select(
        *alias_exprs(line_id="last_line_id - (last_read - read_order)"),
        "file_name",
        *alias_exprs(line_no="last_line_no - (last_read - read_order)"),
        "line_text",
    )
