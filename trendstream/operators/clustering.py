"""K-means clustering on a DataFrame."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.operators.reuse import repartition_and_sort


def with_clusters(
    df: DataFrame,
    key_col: str,
    features: Column,
    n_clusters: int,
    max_iterations: int = 100,
) -> DataFrame:
    """Run k-means on the `features` array and add a `cluster` label in [0, `n_clusters`).

    `df` should be materialized and `key_col` must be unique. The training data is sorted by that
    key so that the random initial centroids are the same on every run.
    """
    if df.isEmpty():
        return df.withColumn("cluster", F.lit(0))
    features_df = df.withColumn("features", array_to_vector(features))
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=n_clusters,
        maxIter=max_iterations,
        predictionCol="cluster",
        solver="row",
        seed=0,
    )
    # Persist the input: fitting runs several queries, each of which would repeat the shuffle.
    training_df = (
        repartition_and_sort(features_df, key_col).select("features").persist()
    )
    try:
        return k_means.fit(training_df).transform(features_df).drop("features")
    finally:
        training_df.unpersist()
