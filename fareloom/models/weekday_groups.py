"""Cluster routes by their weekday price profiles."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareloom.operators.legs import filter_priced_legs
from fareloom.operators.markets import AIRPORT_PAIR
from fareloom.session import checkpoint

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def build_weekday_profiles(legs: DataFrame) -> DataFrame:
    """Normalize each weekday's mean price by the weekly mean, for routes flown on all seven days."""
    weekday = F.weekday("flight_date")
    weekday_means = [
        F.avg(F.when(weekday == index, F.col("price"))).alias(name)
        for index, name in enumerate(WEEKDAYS)
    ]
    weekly_mean = reduce(add, map(F.col, WEEKDAYS)) / len(WEEKDAYS)
    return (
        filter_priced_legs(legs)
        .groupBy(*AIRPORT_PAIR)
        .agg(*weekday_means)
        .dropna(subset=WEEKDAYS)
        .select(
            *AIRPORT_PAIR,
            *[(F.col(name) / weekly_mean).alias(name) for name in WEEKDAYS],
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Add ``cluster_id`` from the lowest-cost of ``num_restarts`` seeded k-means fits."""
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.array(*WEEKDAYS)))
    # The default solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters, predictionCol="cluster_id", maxIter=100, solver="row"
    )
    models = [k_means.setSeed(seed).fit(features_df) for seed in range(num_restarts)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def compute_cluster_centroids(clustered_profiles: DataFrame) -> DataFrame:
    """Compute each cluster's route count and mean profile."""
    return clustered_profiles.groupBy("cluster_id").agg(
        F.count("*").alias("route_count"),
        *[F.avg(name).alias(name) for name in WEEKDAYS],
    )
