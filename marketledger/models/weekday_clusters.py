"""Cluster seller accounts by the weekly seasonality of their orders.

Small accounts have too few orders for a reliable weekday profile, so they can use their
cluster's profile for planning.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketledger.functions.numbers import total
from marketledger.session import checkpoint, run_concurrently

WEEKDAYS = range(7)

# K-means can converge to a poor local optimum, so run it with several seeds.
_SEEDS = (1, 2, 3)


def weekday_profiles(country_sales_df: DataFrame, min_orders: int = 50) -> DataFrame:
    """Compute the share of orders by weekday, Monday first, for each seller and scope.

    Accounts with fewer than ``min_orders`` orders are excluded.
    """
    weekday = F.weekday("snapshot_date")
    orders_by_weekday = F.array(
        *[total("orders_count", weekday == day) for day in WEEKDAYS]
    )
    return (
        country_sales_df.groupBy("seller_id", "scope")
        .agg(
            F.sum("orders_count").alias("orders_total"),
            orders_by_weekday.alias("orders"),
        )
        .filter(F.col("orders_total") >= min_orders)
        .selectExpr(
            "seller_id",
            "scope",
            "orders_total",
            "(orders[5] + orders[6]) / orders_total AS weekend_share",
            "transform(orders, count -> count / orders_total) AS profile",
        )
    )


def cluster_profiles(df: DataFrame, num_clusters: int = 3) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the profiles until the assignments converge."""
    features_df = checkpoint(df).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    num_clusters = features_df.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return features_df.withColumn("cluster_no", F.lit(0)).drop("features")
    params = {
        "predictionCol": "cluster_no",
        "initSteps": 3,
        "tol": 1e-9,
        "maxIter": 300,
    }
    estimators = [KMeans(k=num_clusters, seed=seed, **params) for seed in _SEEDS]
    models = run_concurrently(
        df.sparkSession, [partial(km.fit, features_df) for km in estimators]
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return best_model.transform(features_df).drop("features")


def compute_centroids(clustered_df: DataFrame) -> DataFrame:
    """Compute the account count and mean profile of each cluster."""
    mean_profile = F.array(*[F.avg(F.col("profile")[day]) for day in WEEKDAYS])
    return clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("accounts"), mean_profile.alias("mean_profile")
    )


def with_centroid_distance(
    clustered_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Add each profile's Euclidean ``distance`` to its cluster centroid."""
    sq_diffs = [
        F.pow(F.col("profile")[day] - F.col("mean_profile")[day], 2) for day in WEEKDAYS
    ]
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of accounts.
    joined_df = clustered_df.join(F.broadcast(centroids_df), "cluster_no")
    return joined_df.select(
        *clustered_df.columns, F.sqrt(sum(sq_diffs)).alias("distance")
    )
