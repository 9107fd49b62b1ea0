"""Tests for filtering rows by a key set that is too large to broadcast."""

import pytest

from amberline.skew.bloom import BloomFilter
from amberline.skew.joins import KeySet

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 20_000, 10).selectExpr("int(nullif(id, 0)) AS key")
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    bloom = BloomFilter.of(keys_df, 2_000)
    candidate_ids, excluded_ids = (
        [row.id for row in filter_fn(df).collect()]
        for filter_fn in (bloom.passed, bloom.ruled_out)
    )
    assert (
        set(candidate_ids) >= set(range(0, 20_000, 10)) and len(candidate_ids) < 2_300
    )
    assert sorted(candidate_ids + excluded_ids) == list(range(20_000))


def test_key_set_does_not_match_false_positives(spark):
    key_set = KeySet.of(spark.range(0, 20_000, 10).selectExpr("nullif(id, 0) AS key"))
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    assert key_set.candidates(df).count() > 2_000
    assert sorted(row.id for row in key_set.among(df).collect()) == list(
        range(0, 20_000, 10)
    )
    assert sorted(row.id for row in key_set.absent_from(df).collect()) == [
        n for n in range(20_000) if n % 10
    ]
