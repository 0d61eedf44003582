"""Clustering of bikes by riding style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.documents import parse_payload
from partlife.functions.usage import extract_measures, riding_style_ratios
from partlife.operators.keyed import with_column_once, lookup
from partlife.plans.lists import deduplicate_bikes
from partlife.plans.summary import retired_km_by_bike, summarize_snapshot
from partlife.session import run_concurrently
from partlife.sources.tables import read_snapshot, read_table
from partlife.storage.scratch import materialize


def cluster_bikes(bike_list: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each ridden bike with its ride length, speed and climbing, and its `cluster_no`.

    k-means runs on standardized log features, so each has equal weight regardless of its unit.
    """
    totals = extract_measures("payload")
    features = riding_style_ratios({name: F.col(name) for name in totals})
    ridden_bikes = materialize(
        with_column_once(
            deduplicate_bikes(bike_list), "payload", parse_payload("usage")
        )
        .withColumns(totals)
        .filter(
            "rides > 0 AND distance > 0 AND moving_time > 0 AND elevation_gain >= 0"
        )
        .withColumns(features)
        .selectExpr("id AS bike_id", *features)
    )
    log_features = [F.log1p(name) for name in features]
    stats = ridden_bikes.agg(
        *(F.struct(F.avg(c), F.stddev_pop(c)) for c in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        # The input is empty or all bikes are identical, and k-means needs two distinct points.
        return ridden_bikes.withColumn("cluster_no", F.lit(0))

    standardized = (
        (c - mean) / (stddev or 1) for c, (mean, stddev) in zip(log_features, stats)
    )
    points = ridden_bikes.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    k_means = KMeans(
        k=num_clusters, predictionCol="cluster_no", maxIter=100, tol=1e-3, seed=1
    )
    return k_means.fit(points).transform(points).drop("features")


def summarize_lifetimes_by_cluster(summary: DataFrame, bikes: DataFrame) -> DataFrame:
    """Return mean km at retirement per type and bike cluster, with the cluster's feature means."""
    feature_cols = bikes.drop("bike_id", "cluster_no").columns
    cluster_means = bikes.groupBy("cluster_no").agg(
        *(F.avg(c).alias(c) for c in feature_cols)
    )
    lifetimes = (
        lookup(retired_km_by_bike(summary), bikes, ["bike_id"], "inner")
        .groupBy("type", "cluster_no")
        .agg(
            F.sum("retired").alias("retired"),
            (F.sum("km") / F.sum("retired")).alias("mean_km"),
        )
    )
    return lookup(lifetimes, cluster_means, ["cluster_no"])


def bike_riding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bikes into five riding styles, such as commuting and mountain biking."""
    return cluster_bikes(read_table(spark, data_dir, "bike_list"))


def lifetimes_by_riding_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's mean lifetime per bike cluster, to control for riding style."""
    snapshot = read_snapshot(spark, data_dir)
    summary, bikes = run_concurrently(
        spark,
        lambda: summarize_snapshot(snapshot),
        lambda: cluster_bikes(snapshot.bike_list),
    )
    return summarize_lifetimes_by_cluster(summary, bikes)
