"""Exact percentiles that, unlike Spark's `percentile`, never buffer all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.sql import (
    ROWS_THROUGH_CURRENT,
    any_of,
    alias_exprs,
    over,
    sums,
)
from amberline.skew.ordering import with_running_totals

VALUES_PER_TASK = 2_000_000

_PERIOD_KEYS = ["kri_id", "period"]
_BAND_KEYS = [*_PERIOD_KEYS, "band"]
# Bands are log-scale histogram bins, about 6% wide and monotonic in the value, with a separate band for
# zero. Fewer than 25,000 bands cover all finite doubles.
_BAND_EXPR = "int(signum(value) * ceil(16 * log1p(least(abs(value), 1e300) * 1e6)))"


def build_day_histogram(
    df: DataFrame, keys: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Build a cumulative histogram of `items` per group and integer `days` value, for use with `day_percentile`.

    Like a sketch, the counts are partially aggregated before the shuffle, but they are exact. The
    histogram's size is bounded by the date range.
    """
    return (
        df.groupBy(*keys, "days")
        .agg(*alias_exprs(items="count(*)", **agg_exprs))
        .select(
            "*",
            *alias_exprs(
                items_so_far=f"sum(items) {over(keys, 'days', ROWS_THROUGH_CURRENT)}",
                items_overall=f"sum(items) {over(keys)}",
            ),
        )
    )


def day_percentile(percent: int) -> str:
    """Return a SQL aggregate for the nearest-rank percentile of `days` over `build_day_histogram` output."""
    return f"min(days) FILTER (WHERE 100 * items_so_far >= {percent} * items_overall)"


def compute_kri_percentiles(
    long_df: DataFrame,
    periods_expr: str,
    percentiles: Sequence[int],
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute exact percentiles of long-format KRI values per `kri_id` and `period`. Scans `long_df` twice.

    `periods_expr` is an array expression over `year_month` that lists the periods each month belongs to.
    With the `value_count` values sorted and indexed from 0, percentile p is at position
    (value_count - 1) * p / 100. Column p<p> is interpolated at that position, and p<p>_floor is the
    value at or just before it.

    The first pass counts values per band to find the bands containing those positions. The second pass
    sorts only those bands' distinct values, using range partitioning if a band exceeds `values_per_task`.
    """
    lower_positions = {p: f"((value_count - 1) * {p} div 100)" for p in percentiles}
    upper_positions = {
        p: f"(((value_count - 1) * {p} + 99) div 100)" for p in percentiles
    }
    values = long_df.select(
        "kri_id", "year_month", "value", *alias_exprs(band=_BAND_EXPR)
    )

    # Safe to collect: at most one band per position, KRI and period, regardless of input size.
    band_table = _find_percentile_bands(
        values, periods_expr, [*lower_positions.values(), *upper_positions.values()]
    ).toArrow()
    bands = F.broadcast(
        long_df.sparkSession.createDataFrame(band_table.drop_columns("items"))
    )
    candidates = _count_by_period(
        values.join(bands, ["kri_id", "band"], "semi"), periods_expr, "band", "value"
    )
    candidates = candidates.join(bands, _BAND_KEYS)
    if any(
        row["band"] != 0 and row["items"] > values_per_task
        for row in band_table.to_pylist()
    ):
        ranked = with_running_totals(
            candidates, _BAND_KEYS, ["value", "year_month"], seen="items"
        )
    else:
        ranked = candidates.select(
            "*", *alias_exprs(seen=f"sum(items) {over(_BAND_KEYS, 'value')}")
        )

    def value_at(position: str) -> str:
        return f"min(value) FILTER (WHERE below + seen > {position})"

    agg_exprs = {}
    for p in percentiles:
        low = value_at(lower_positions[p])
        high = value_at(upper_positions[p])
        agg_exprs[f"p{p}_floor"] = low
        agg_exprs[f"p{p}"] = (
            f"{low} + ({high} - {low}) * ((value_count - 1) * {p} % 100 / 100)"
        )
    return ranked.groupBy(*_PERIOD_KEYS, "value_count").agg(*alias_exprs(**agg_exprs))


def _count_by_period(
    values: DataFrame, periods_expr: str, *extra_keys: str
) -> DataFrame:
    """Pre-aggregate `items` per month, then explode the counts to the periods each month belongs to."""
    counts = values.groupBy("kri_id", "year_month", *extra_keys).agg(
        *alias_exprs(items="count(*)")
    )
    return counts.select("*", *alias_exprs(period=f"explode({periods_expr})"))


def _find_percentile_bands(
    values: DataFrame, periods_expr: str, positions: list[str]
) -> DataFrame:
    """Find the bands that contain `positions`, with the number of values in lower bands as `below`."""
    return (
        _count_by_period(values, periods_expr, "band")
        .groupBy(*_BAND_KEYS)
        .agg(*sums(["items"]))
        .select(
            "*",
            *alias_exprs(
                below=f"sum(items) {over(_PERIOD_KEYS, 'band', ROWS_THROUGH_CURRENT)} - items",
                value_count=f"sum(items) {over(_PERIOD_KEYS)}",
            ),
        )
        .where(
            any_of(
                f"below <= {position} AND {position} < below + items"
                for position in positions
            )
        )
    )
