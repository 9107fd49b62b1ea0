"""Column-level profiling for monitoring source systems and reconciling loads and exports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from amberline.functions.sql import literal, alias_exprs, explode_entries

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def profile_by(df: DataFrame, group_key: str) -> DataFrame:
    """Compute null, empty-string and approximate distinct counts per `group_key` value for every other column."""
    agg_exprs, entries = {}, []
    for name, dtype in df.drop(group_key).dtypes:
        # Hash the values first because the HLL sketch supports few types and ignores empty strings.
        sketch = (
            f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {SKETCH_BITS})"
        )
        agg_exprs[f"{name}_filled"] = f"count({name})"
        agg_exprs[f"{name}_empty"] = (
            f"count_if({name} = '')" if dtype == "string" else "0L"
        )
        agg_exprs[f"{name}_distinct"] = f"hll_sketch_estimate({sketch})"
        entries.append(
            {
                "column_name": literal(name),
                "row_count": "total",
                "null_count": f"total - {name}_filled",
                "empty_count": f"{name}_empty",
                "approx_distinct": f"{name}_distinct",
            }
        )
    totals = df.groupBy(group_key).agg(*alias_exprs(total="count(*)", **agg_exprs))
    return totals.select(group_key, explode_entries(entries))


def compute_column_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and total string length per table and column, scanning each table once."""

    def compute_table_totals(table: str, df: DataFrame) -> DataFrame:
        agg_exprs, entries = {}, []
        for name, dtype in df.dtypes:
            length_expr = (
                f"coalesce(sum(length({name})), 0)"
                if dtype == "string"
                else "bigint(NULL)"
            )
            agg_exprs |= {
                f"{name}_filled": f"count({name})",
                f"{name}_length": length_expr,
            }
            entries.append(
                {
                    "table_name": literal(table),
                    "column_name": literal(name),
                    "row_count": "total",
                    "null_count": f"total - {name}_filled",
                    "text_length": f"{name}_length",
                }
            )
        return df.agg(*alias_exprs(total="count(*)", **agg_exprs)).select(
            explode_entries(entries)
        )

    return reduce(
        DataFrame.union,
        (compute_table_totals(table, df) for table, df in tables.items()),
    )


def compute_exact_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the `compute_column_totals` metrics plus each column's exact count of distinct non-null values.

    All tables are unpivoted into a single count by column and value, from which every metric is derived.
    """
    column_metadata: list[dict[str, str]] = []
    unpivoted_dfs = []
    for table, df in tables.items():
        entries = []
        for name, dtype in df.dtypes:
            column_index = str(len(column_metadata))
            entries.append({"column_no": column_index, **_encode_cell(name, dtype)})
            column_metadata.append(
                {
                    "column_no": column_index,
                    "table_name": literal(table),
                    "column_name": literal(name),
                    "is_text": str(dtype == "string"),
                }
            )
        unpivoted_dfs.append(df.select(explode_entries(entries)))
    column_stats = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("column_no", "text", "whole")
        .agg(*alias_exprs(copies="count(*)"))
        .groupBy("column_no")
        .agg(
            *alias_exprs(
                row_count="sum(copies)",
                null_count="sum(if(text IS NULL AND whole IS NULL, copies, 0))",
                distinct_count="count(text) + count(whole)",
                letters="sum(copies * length(text))",
            )
        )
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    # Left join from the column metadata so that columns of empty tables are still reported.
    return (
        column_stats.sparkSession.range(1, numPartitions=1)
        .select(explode_entries(column_metadata))
        .join(column_stats, "column_no", "left")
        .fillna(0)
        .select(
            "table_name",
            "column_name",
            *count_columns,
            *alias_exprs(text_length="if(is_text, letters, NULL)"),
        )
    )


def compute_control_totals(
    tables: Mapping[str, tuple[DataFrame, str]], by: tuple[str, ...] = ()
) -> DataFrame:
    """Compute each table's row count and the sum of its control column, for reconciliation."""
    totals = (
        df.groupBy(*by)
        .agg(
            *alias_exprs(
                row_count="count(*)",
                control_total=f"coalesce(double(sum({column})), 0D)",
            )
        )
        .select(*alias_exprs(table_name=literal(table)), "*")
        for table, (df, column) in tables.items()
    )
    return reduce(DataFrame.union, totals)


def _encode_cell(column: str, dtype: str) -> dict[str, str]:
    """Return SQL expressions that encode any column as a string (`text`) or, where cheaper, a bigint (`whole`)."""
    if dtype in ("int", "bigint", "date"):
        integer_expr = f"unix_date({column})" if dtype == "date" else column
        return {"text": "string(NULL)", "whole": f"bigint({integer_expr})"}
    # Adding zero normalizes -0.0 to 0.0 so that both cast to the same string.
    value_expr = f"{column} + 0D" if dtype == "double" else column
    return {"text": f"string({value_expr})", "whole": "bigint(NULL)"}
