"""Peer groups of slices with similar risk profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amberline.functions.grading import RED, Scorecard
from amberline.functions.indicators import INDICATORS
from amberline.functions.sql import all_not_null, alias_exprs
from amberline.operators.scoring import with_levels
from amberline.schemas import GRAIN_KEYS, SLICE_KEYS
from amberline.session import materialize

NUM_PARTITIONS = 16
MAX_INIT_ATTEMPTS = 10


def cluster_peer_groups(
    kris: DataFrame, scorecard: Scorecard, num_clusters: int = 5, min_months: int = 6
) -> DataFrame:
    """Cluster slices with at least `min_months` of data by their mean points per KRI, using k-means."""
    mean_points = ", ".join(
        f"coalesce(avg({kri.level_column}) / {RED}, 0D)" for kri in INDICATORS
    )
    slices = materialize(
        with_levels(
            kris.where(all_not_null(GRAIN_KEYS) if scorecard.graded else "false"),
            scorecard,
        )
        .groupBy(*SLICE_KEYS)
        .agg(*alias_exprs(month_count="count(*)", profile=f"array({mean_points})"))
        .where(f"month_count >= {min_months}")
    )
    if not slices.isEmpty():
        model = _fit_kmeans(slices, num_clusters)
        slices = model.transform(
            slices.withColumn("features", array_to_vector(F.col("profile")))
        )
    else:
        slices = slices.withColumn("cluster_id", F.lit(0))
    return slices.select(*SLICE_KEYS, "month_count", "cluster_id")


def _fit_kmeans(slices: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed if a cluster is empty.

    Initial centroids are sampled by row position, so profiles are partitioned and sorted by value. This
    makes the clusters deterministic regardless of the input's partitioning or order.
    """
    profiles = (
        slices.groupBy("profile")
        .agg(*alias_exprs(weight="double(count(*))"))
        .repartition(NUM_PARTITIONS, "profile")
        .sortWithinPartitions("profile")
        .withColumn("features", array_to_vector(F.col("profile")))
        .persist()
    )
    try:
        expected_clusters = min(num_clusters, profiles.count())
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=200,
            tol=1e-6,
            # The block solver fails when there are fewer distinct profiles than clusters.
            solver="row",
            weightCol="weight",
            predictionCol="cluster_id",
        )
        for seed in range(MAX_INIT_ATTEMPTS):
            model = kmeans.setSeed(seed).fit(profiles)
            if (
                sum(size > 0 for size in model.summary.clusterSizes)
                == expected_clusters
            ):
                break
        return model
    finally:
        profiles.unpersist()
