"""Clustering of entities by monthly mention profile, normalised for total volume."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    count_if,
    element_at,
    lit,
    sqrt,
    transform,
    zip_with,
)

from trendloom.functions.numbers import array_sum
from trendloom.operators.lineage import materialise
from trendloom.recognition.mentions import ENTITY

MONTHS = range(1, 13)
SEEDS = range(1, 21)


def compute_monthly_profiles(
    mentions: DataFrame, year: int, min_mentions: int = 5
) -> DataFrame:
    """Compute each entity's ``shape``: the share of its mentions in each month of ``year``."""
    monthly_counts = array(*[count_if(F.month("date") == month) for month in MONTHS])
    return (
        mentions.filter(F.year("date") == year)
        .groupBy(*ENTITY)
        .agg(F.count("*").alias("total"), monthly_counts.alias("counts"))
        .filter(col("total") >= min_mentions)
        .select(
            *ENTITY,
            transform("counts", lambda count: count / col("total")).alias("shape"),
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 6) -> DataFrame:
    """Add a zero-based k-means ``cluster`` and the Euclidean ``distance`` to its centroid."""
    profiles = materialise(profiles)
    distinct_sample = sorted(
        row.shape for row in profiles.select("shape").distinct().take(k + 1)
    )
    if len(distinct_sample) <= k:
        cluster_id = (
            array_position(
                lit(distinct_sample).cast("array<array<double>>"), col("shape")
            )
            - 1
        )
        return profiles.withColumns(
            {"cluster": cluster_id.cast("int"), "distance": lit(0.0)}
        )

    features_df = profiles.withColumn("features", array_to_vector(col("shape")))
    assignments = _fit_kmeans(features_df, k).transform(features_df).drop("features")
    mean_profile = array(*[avg(element_at("shape", month)) for month in MONTHS])
    centroids = assignments.groupBy("cluster").agg(mean_profile.alias("centre"))
    squared_diffs = zip_with(
        "shape", "centre", lambda value, mean: F.pow(value - mean, 2)
    )
    distance = sqrt(array_sum(squared_diffs))
    # The centroids are safe to broadcast: there is only one row per cluster.
    with_centroids = assignments.join(broadcast(centroids), "cluster")
    return with_centroids.select(*assignments.columns, distance.alias("distance"))


def _fit_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a different seed if any cluster is empty."""
    kmeans = KMeans(k=k, predictionCol="cluster", maxIter=50, tol=0.005)
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(features_df)
        if len(model.clusterCenters()) == k and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"No start gave {k} clusters that all have members")
