"""K-means customer clustering, for comparison with the rule-based RFM segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.rfm import MEASURES


def assign_rfm_clusters(
    metrics: DataFrame, num_clusters: int = 7, seed: int = 42
) -> DataFrame:
    """Add a k-means ``cluster_id`` from the standardised logarithms of ``r``, ``f`` and ``m``.

    The log transform prevents a few high-spend outliers from forming their own clusters.
    """
    log_cols = [F.log1p(measure) for measure in MEASURES]
    num_customers, means, stddevs = metrics.select(
        F.count("*"),
        F.array(*map(F.avg, log_cols)),
        F.array(*map(F.stddev_pop, log_cols)),
    ).first()
    if num_customers == 0:
        return metrics.withColumn("cluster_id", F.lit(0))
    z_scores = [
        (value - mean) / stddev if stddev > 0 else F.lit(0.0)
        for value, mean, stddev in zip(log_cols, means, stddevs)
    ]
    features_df = metrics.withColumn("features", array_to_vector(F.array(*z_scores)))
    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id")
    return kmeans.fit(features_df).transform(features_df).drop("features")
