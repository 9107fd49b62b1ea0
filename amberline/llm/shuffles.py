"""Join, checkpoint and sampling helpers that limit how much text is shuffled or collected to the driver."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.sql import ROWS_THROUGH_CURRENT, alias_exprs
from amberline.session import materialize, settings
from amberline.skew.joins import join_null_safe, with_join_hint


def settle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files that are no longer needed."""
    with settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def join_skewed(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may have hot keys to a lookup table with one row per key, often its own aggregate.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. Null-safe
    join keys guarantee this by preventing the join from reusing the aggregate's partitioning.
    """
    return join_null_safe(skewed_df, lookup_df, keys, how)


def join_to_texts(
    texts: DataFrame, results: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow results to wide text rows, without shuffling the texts if the results can be broadcast."""
    return join_null_safe(texts, with_join_hint(settle(results)), [key], how)


def top_n_condition(df: DataFrame, count_col: str, limit: int) -> str:
    """Return a predicate for at most `limit` top rows by `count_col`, which must be positive. Ties aren't split."""
    # Safe to collect: the number of distinct counts grows at most as the square root of their sum.
    histogram = (
        df.groupBy(count_col)
        .agg(*alias_exprs(_rows="count(*)"))
        .toArrow()
        .sort_by([(count_col, "descending")])
    )
    exceeds_limit = np.cumsum(histogram["_rows"].to_numpy()) > limit
    return (
        f"{count_col} > {histogram[count_col].to_numpy()[exceeds_limit].max(initial=0)}"
    )


def bounded_sample(docs: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect a deterministic random sample of whole rows, capped at `max_rows` and `max_bytes` of total text."""
    hashed_docs = docs.select("*", *alias_exprs(_draw="xxhash64(doc_id)"))
    hash_cutoff = (
        hashed_docs.select("_draw")
        .orderBy("_draw")
        .limit(max_rows)
        .agg(F.max("_draw"))
        .first()[0]
    )
    text_size = "coalesce(octet_length(text), 0)"
    return (
        hashed_docs.where(F.col("_draw") <= F.lit(hash_cutoff))
        .where(f"{text_size} <= {max_bytes}")
        .orderBy("_draw", "text")
        .limit(max_rows)
        .select(
            "*",
            *alias_exprs(
                _bytes=f"sum({text_size}) OVER (ORDER BY _draw, text {ROWS_THROUGH_CURRENT})"
            ),
        )
        .where(f"_bytes <= {max_bytes}")
        .drop("_draw", "_bytes")
        .toArrow()
    )
