"""Cluster facilities into peer groups with similar ratios across conditions."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careratio.config import DEFAULT_POLICY, RiskPolicy
from careratio.schemas import RATIO
from careratio.sources.scratch import checkpoint

MIN_MEASURES = 3


def cluster_peer_groups(
    clean: DataFrame,
    measures: Sequence[str],
    num_clusters: int = 5,
    policy: RiskPolicy = DEFAULT_POLICY,
    seed: int = 1,
    max_passes: int = 1000,
) -> DataFrame:
    """Cluster facilities with k-means and compute each one's distance to its cluster centroid.

    A profile holds a facility's mean in-range ratio per measure, with missing values imputed as the
    benchmark. Facilities with fewer than `MIN_MEASURES` measures are too sparse and are excluded.
    Raises `RuntimeError` unless k-means converges in fewer than `max_passes` iterations.
    """
    profiles_df = checkpoint(_build_profiles(clean, sorted(measures), policy))
    if profiles_df.isEmpty():
        clustered_df = profiles_df.withColumn("prediction", F.lit(0))
    else:
        kmeans = KMeans(
            featuresCol="profile",
            k=num_clusters,
            maxIter=max_passes,
            tol=1e-3,
            seed=seed,
        )
        model = kmeans.fit(profiles_df)
        if model.summary.numIter >= max_passes:
            raise RuntimeError(
                f"The peer groups have not settled after {max_passes} passes"
            )
        clustered_df = model.transform(profiles_df)

    dims = range(len(measures))
    centroids_df = clustered_df.groupBy("prediction").agg(
        F.array(*(F.avg(F.col("profile")[dim]) for dim in dims)).alias("centre")
    )
    squared_diffs = (
        (F.col("profile")[dim] - F.col("centre")[dim]) ** 2 for dim in dims
    )
    return clustered_df.join(F.broadcast(centroids_df), "prediction").select(
        "facility_id",
        "measure_count",
        (F.col("prediction") + 1).cast("bigint").alias("peer_group"),
        F.sqrt(sum(squared_diffs, F.lit(0.0))).alias("distance"),
    )


def _build_profiles(
    clean: DataFrame, measures: Sequence[str], policy: RiskPolicy
) -> DataFrame:
    in_range = F.col(RATIO).between(policy.score_floor, policy.score_ceiling)
    means = [
        F.avg(F.when(F.col("measure_name") == name, F.col(RATIO))) for name in measures
    ]
    profile = F.array(*(F.coalesce(mean, F.lit(policy.benchmark)) for mean in means))
    measure_count = F.size(F.array_compact(F.array(*means))).cast("bigint")
    return (
        clean.filter(in_range & F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(measure_count.alias("measure_count"), profile.alias("profile"))
        .filter(F.col("measure_count") >= MIN_MEASURES)
    )
