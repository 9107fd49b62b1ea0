"""Tests that the skew-handling helpers return correct results and distribute hot keys across partitions."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from amberline.operators.percentiles import compute_kri_percentiles
from amberline.operators.versions import build_version_history
from amberline.schemas import EVENT_FEED, EVENTS, LONG_KRIS
from amberline.skew.joins import skew_aware_join
from amberline.skew.ordering import partition_by_range, with_running_totals
from tests.building import make_delivery, event, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def max_partition_fraction(df, partition_col) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def hot_rows(spark):
    return spark.range(6_000).selectExpr("id", "if(id % 3 = 0, id % 50, NULL) AS key")


@pytest.mark.parametrize(
    ("how", "size"),
    [("inner", 4_400), ("left", 6_000), ("semi", 4_400), ("anti", 1_600)],
)
def test_salted_join_does_not_drop_or_duplicate_rows(spark, hot_rows, how, size):
    lookup_df = spark.range(11).selectExpr("nullif(id, 10) AS key", "id AS found")
    ids = [
        row.id
        for row in skew_aware_join(hot_rows, lookup_df, ["key"], ["id"], how).collect()
    ]
    assert len(ids) == len(set(ids)) == size


def test_salted_join_distributes_hot_key_across_partitions(spark, hot_rows):
    joined_df = skew_aware_join(
        hot_rows, spark.range(50).toDF("key"), ["key"], ["id"], "left"
    )
    assert max_partition_fraction(joined_df, F.spark_partition_id()) < 0.25


def test_range_partitioning_splits_hot_key(hot_rows):
    assert (
        max_partition_fraction(
            partition_by_range(hot_rows, ["key", "id"]), F.col("range_id")
        )
        < 0.25
    )


def test_running_totals_accumulate_across_range_partitions(hot_rows):
    rows = with_running_totals(
        hot_rows, ["key"], ["id"], total="id", place="1"
    ).collect()
    for key in (None, 7):
        group = sorted(row for row in rows if row.key == key)
        assert [row.total for row in group] == list(accumulate(row.id for row in group))
        assert [row.place for row in group] == list(range(1, len(group) + 1))
        assert {row.place_overall for row in group} == {len(group)}


@pytest.mark.parametrize("values_per_task", [0, 1_000])
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.floats(-1e9, 1e9) | st.just(0.0), min_size=1),
        min_size=5,
        max_size=20,
    )
)
@example(
    [
        [5.0],
        [0.0] * 9 + [1.0],
        [1 + n * 1e-12 for n in range(500)],
        [-3.0, -2.0, 1e-320, 1e308],
    ]
)
def test_percentiles_are_exact_for_any_distribution(spark, values_per_task, samples):
    rows = [
        {"kri_id": str(n), "value": value}
        for n, sample in enumerate(samples)
        for value in sample
    ]
    long_df = make_df(spark, LONG_KRIS, rows)
    results = compute_kri_percentiles(
        long_df, "array(0)", [0, 50, 85, 100], values_per_task
    ).collect()
    assert len(results) == len(samples)
    for row in results:
        sorted_values = sorted(samples[int(row.kri_id)])
        for p in (0, 50, 85, 100):
            assert (
                row[f"p{p}_floor"] == sorted_values[(len(sorted_values) - 1) * p // 100]
            )
            assert row[f"p{p}"] == pytest.approx(
                np.percentile(sorted_values, p), rel=1e-9, abs=1e-5
            )


@pytest.mark.parametrize("change_rate", [0, 0.004, 0.5])
def test_hot_key_version_history_is_contiguous_across_range_partitions(
    spark, change_rate
):
    rng = random.Random(3)
    states = list(accumulate(rng.random() < change_rate for _ in range(1_000)))
    feed = [
        make_delivery(n, event("E", is_repeat=state % 2))
        for n, state in enumerate(states)
    ]
    history_df = build_version_history(
        make_df(spark, EVENTS, [event("E", is_repeat=0)]),
        make_df(spark, EVENT_FEED, feed * 2),
    )
    version_starts = [
        None,
        *(n for n, state in enumerate(states) if state != (states[n - 1] if n else 0)),
    ]
    assert sorted(
        history_df.select("version_no", "from_delivery_id", "to_delivery_id").collect()
    ) == list(
        zip(
            range(1, len(version_starts) + 1),
            version_starts,
            [*version_starts[1:], None],
        )
    )
