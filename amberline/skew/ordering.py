"""Ordered computations over groups that are too large for one task.

A plain window sends a whole group to one task. Here the rows are range-partitioned into ranges of similar
size, each range is processed independently, and only per-range aggregates are exchanged between them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    alias_exprs,
    over,
    record,
)
from amberline.session import materialize


def partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition `df` and add a `range_id` that is non-decreasing in ascending `order`.

    Every action resamples the range boundaries, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("range_id", F.spark_partition_id())
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **amount_exprs: str
) -> DataFrame:
    """Add running totals in ascending `order`, which must have no ties within a group of `keys`.

    Each keyword argument adds two columns: <name>, the sum up to and including the current row, and
    <name>_overall, the total for the row's group.
    """
    ranged_df = partition_by_range(df, [*keys, *order]).select(
        "*", *alias_exprs(_group=record(keys) if keys else "0")
    )
    cross_range_exprs, local_sum_exprs = {}, {}
    for name, expr in amount_exprs.items():
        preceding_ranges_window = over(["_group"], "range_id", ROWS_BEFORE_CURRENT)
        local_window = over(
            ["_group", "range_id"], ", ".join(order), ROWS_THROUGH_CURRENT
        )
        cross_range_exprs[f"{name}_before"] = (
            f"coalesce(sum({name}) {preceding_ranges_window}, 0)"
        )
        cross_range_exprs[f"{name}_overall"] = f"sum({name}) {over(['_group'])}"
        local_sum_exprs[name] = f"sum({expr}) {local_window}"
    range_totals_df = (
        ranged_df.groupBy("_group", "range_id")
        .agg(
            *alias_exprs(
                **{name: f"sum({expr})" for name, expr in amount_exprs.items()}
            )
        )
        .select("_group", "range_id", *alias_exprs(**cross_range_exprs))
    )
    return (
        ranged_df.select("*", *alias_exprs(**local_sum_exprs))
        .join(range_totals_df, ["_group", "range_id"])
        .select(
            *df.columns,
            *alias_exprs(**{name: f"{name}_before + {name}" for name in amount_exprs}),
            *(f"{name}_overall" for name in amount_exprs),
        )
    )
