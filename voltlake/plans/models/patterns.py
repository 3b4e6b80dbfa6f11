"""Cluster devices by their daily load profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.clock import quarter_of_day
from voltlake.session import materialize
from voltlake.sources.feeds import valid_readings

# Feature columns, one per quarter of the day, starting at midnight.
SHARES = ("night_share", "morning_share", "afternoon_share", "evening_share")
# K-means converges when no centroid moves farther than this.
TOLERANCE = 1e-5
MAX_ITERATIONS = 300
MAX_STARTS = 10


def consumption_pattern_clusters(
    spark: SparkSession, data_dir: str, patterns: int = 4
) -> DataFrame:
    """Cluster devices by the distribution of their mean power across the quarters of the day.

    Normalizing makes large and small consumers comparable. Devices need readings in every quarter.
    """
    profiles = materialize(
        compute_daily_shares(valid_readings(spark, data_dir, "device_id", "event_time"))
    )
    num_clusters = profiles.select(*SHARES).distinct().limit(patterns).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.array(*SHARES)))
    return _fit_kmeans(features, num_clusters).transform(features).drop("features")


def compute_daily_shares(readings: DataFrame) -> DataFrame:
    """Compute each device's mean power per quarter of the day, normalized to sum to one."""
    with_quarter = readings.withColumn("quarter", quarter_of_day("event_time"))
    means = with_quarter.groupBy("device_id").agg(
        *(
            F.avg(F.when(F.col("quarter") == quarter, F.col("power_kw"))).alias(name)
            for quarter, name in enumerate(SHARES)
        )
    )
    total = sum(map(F.col, SHARES))
    shares = ((F.col(name) / total).alias(name) for name in SHARES)
    return means.where(total > 0).select("device_id", *shares)


def _fit_kmeans(features: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster", tol=TOLERANCE, maxIter=MAX_ITERATIONS
    )
    for attempt in range(MAX_STARTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(features)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"K-means did not find {num_clusters} clusters in {MAX_STARTS} starts."
    )
