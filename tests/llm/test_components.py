import random
from itertools import pairwise

from amberline.llm.components import union_find
from amberline.llm.shuffles import bounded_sample, join_skewed
from amberline.session import settings
from tests.llm.corpus import make_documents_df, find_component_roots


def test_union_find_matches_brute_force_on_chains_stars_and_loops(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((99, n) for n in range(40, 70)),
        (70, 70),
        (99, 41),
    ]
    edges += [(rng.randrange(70, 99), rng.randrange(70, 99)) for _ in range(15)]
    actual = union_find(
        spark.createDataFrame([*edges, (None, 3)], "node long, other long")
    ).collect()
    assert sorted(actual) == [
        pair
        for pair in enumerate(find_component_roots(100, edges))
        if pair[0] != pair[1]
    ]


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark, as_if_large):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined = join_skewed(df, df.groupBy("key").count(), ["key"])
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    skew_conf = {f"spark.sql.adaptive.{name}": "1k" for name in size_settings}
    with settings(
        spark, skew_conf | {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    ):
        assert len(joined.collect()) == 30_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_bounded_sample_respects_limits_regardless_of_partitioning(spark):
    docs = make_documents_df(spark, ["x" * 10] * 100 + ["y" * 1000])
    assert 19 <= len(bounded_sample(docs, 20, 500)) <= 20
    assert bounded_sample(docs, 20, 55) == bounded_sample(docs.repartition(5), 20, 55)
    assert len(bounded_sample(docs, 20, 55)) == 5
