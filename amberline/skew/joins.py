"""Joins on nullable or skewed keys, against tables of unknown size.

Spark estimates table size from compressed files, which can understate it by a factor of 30. These joins
broadcast a table only after measuring it, and otherwise fall back to a sort-merge join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from amberline.functions.sql import sum_of, all_of, alias_exprs
from amberline.skew.bloom import BloomFilter

BROADCAST_SETTING = "spark.amberline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
HOT_KEY_FRACTION = 0.001
LISTED_VALUES = 100


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Join keys appear once in the result."""
    right = right.withColumnsRenamed({key: f"_other_{key}" for key in keys})
    join_condition = F.expr(all_of(f"{key} <=> _other_{key}" for key in keys))
    return left.join(right, join_condition, how).drop(
        *(f"_other_{key}" for key in keys)
    )


def with_join_hint(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast or sort-merge hint to a materialized table, based on its size. Assumes no key skew."""
    return F.broadcast(df) if _is_broadcastable(df, size_bytes) else df.hint("merge")


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to a materialized `lookup_df` with one row per key.

    A small lookup table is broadcast. Otherwise hot keys are salted across all partitions by a hash of the
    `spread_by` columns, and only their lookup rows are replicated. The join is null-safe. If `lookup_df` has a
    column of approximate row counts per key, pass its name as `weight` to save a pass for detecting hot keys.
    """
    if _is_broadcastable(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = f"xxhash64({', '.join(keys)})"
    # Either way there are at most 1 / HOT_KEY_FRACTION hot keys.
    if weight:
        total_weight = lookup_df.agg(F.sum(weight)).first()[0] or 0
        hot_hashes = [
            value
            for (value,) in lookup_df.where(
                f"{weight} > {total_weight * HOT_KEY_FRACTION}"
            )
            .selectExpr(key_hash)
            .collect()
        ]
    else:
        hot_hashes = (
            df.select(*alias_exprs(key_hash=key_hash))
            .freqItems(["key_hash"], HOT_KEY_FRACTION)
            .first()[0]
        )
    is_hot = (
        f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
        if hot_hashes
        else "false"
    )
    salt_count_expr = f"if({is_hot}, {num_partitions}, 1)"
    df = df.select(
        "*",
        *alias_exprs(_salt=f"pmod(hash({', '.join(spread_by)}), {salt_count_expr})"),
    )
    lookup_df = lookup_df.select(
        "*", *alias_exprs(_salt=f"explode(sequence(0, {salt_count_expr} - 1))")
    )
    return join_null_safe(df, lookup_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


@dataclass(frozen=True)
class KeySet:
    """The keys of a materialized change set, for null-safe filtering of a much larger table.

    `nearby` is a predicate on the first key column: an IN list, or a range if there are many values. It is pushed
    down to the scan, which then skips most of a table sorted by that column. Key sets too large to broadcast
    prefilter with a Bloom filter, so shuffle size scales with the change set rather than the table.
    """

    keys: DataFrame
    count: int
    size: int
    nearby: Column

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeySet":
        first_key = F.col(keys_df.columns[0])
        key_aggs = (
            F.min(first_key),
            F.max(first_key),
            F.bool_or(first_key.isNull()),
            F.approx_count_distinct(first_key),
        )
        size_aggs = (F.count("*"), _total_size_expr(keys_df))
        count, size_bytes, min_key, max_key, has_null, distinct_count = keys_df.agg(
            *size_aggs, *key_aggs
        ).first()
        predicate = first_key.between(min_key, max_key)
        if 1 < distinct_count <= LISTED_VALUES:
            predicate = first_key.isin(keys_df.agg(F.collect_set(first_key)).first()[0])
        return cls(
            keys_df,
            count,
            size_bytes,
            predicate | first_key.isNull() if has_null else predicate,
        )

    def __bool__(self) -> bool:
        return self.size > 0

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return rows with a matching key, and possibly a few false positives, without a shuffle."""
        return (
            self.among(df)
            if self._filter is None
            else self._filter.passed(df.where(self.nearby))
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Return rows with a matching key (semi join)."""
        return self._join(
            df.where(self.nearby) if self._filter is None else self.candidates(df),
            "semi",
        )

    def absent_from(self, df: DataFrame) -> DataFrame:
        """Return rows with no matching key (anti join)."""
        unshuffled_df, shuffled_df = self.absent_in_two(df)
        return unshuffled_df.union(shuffled_df)

    def absent_in_two(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `absent_from` into the many rows that keep their partition and order, and the few that are shuffled."""
        if self._filter is None:
            return self._join(df, "anti"), df.limit(0)
        return self._filter.ruled_out(df), self._join(self._filter.passed(df), "anti")

    @cached_property
    def _filter(self) -> BloomFilter | None:
        return (
            None
            if _is_broadcastable(self.keys, self.size)
            else BloomFilter.of(self.keys, self.count)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(
            df, with_join_hint(self.keys, self.size), self.keys.columns, how
        )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed in-memory size of `df` in bytes."""
    return df.agg(_total_size_expr(df)).first()[0]


def _total_size_expr(df: DataFrame) -> Column:
    row_size = sum_of(
        ["8", *(_value_size_expr(field.name, field.dataType) for field in df.schema)]
    )
    return F.expr(f"coalesce(sum({row_size}), 0)")


def _value_size_expr(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return sum_of(
            [
                "16",
                *(
                    _value_size_expr(f"{expr}.{field.name}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        elements_size = f"aggregate({expr}, 0L, (size, item) -> size + {_value_size_expr('item', data_type.elementType)})"
        return f"16 + coalesce({elements_size}, 0)"
    return "8"


def _is_broadcastable(df: DataFrame, size_bytes: int | None = None) -> bool:
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (estimate_size_bytes(df) if size_bytes is None else size_bytes) <= threshold
