"""Derive sectors by clustering stocks with correlated returns."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from panelhouse.runtime import materialize, run_concurrently


def cluster_series(
    series: DataFrame, n_clusters: int = 12, n_starts: int = 3
) -> DataFrame:
    """Return each symbol's k-means ``cluster_no`` and squared distance to the cluster centroid.

    A single run can converge to a poor local optimum, so the lowest-cost model of ``n_starts``
    runs is used. Identical series always share a cluster, so input with few distinct series
    produces fewer than ``n_clusters`` clusters.
    """
    series = materialize(series)
    # Spark's k-means fails with fewer than two distinct points.
    if series.selectExpr("min(xxhash64(series)) <=> max(xxhash64(series))").first()[0]:
        return series.selectExpr("sym_cd", "0 AS cluster_no", "0D AS sq_distance")
    points = series.withColumn("features", array_to_vector("series"))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters, seed=seed, maxIter=100, tol=1e-2, predictionCol="cluster_no"
        )
        return kmeans.fit(points)

    models = run_concurrently(
        series.sparkSession, [partial(fit_kmeans, seed) for seed in range(n_starts)]
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )
    # Recompute the centroids because the model's lag its assignments by one iteration.
    # There is one row per cluster, so the result is safe to broadcast.
    centroids = assignments.groupBy("cluster_no").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    )
    sq_diffs = "zip_with(series, mean, (x, m) -> (x - m) * (x - m))"
    return assignments.join(broadcast(centroids), "cluster_no").selectExpr(
        "sym_cd",
        "cluster_no",
        f"aggregate({sq_diffs}, 0D, (total, d) -> total + d) AS sq_distance",
    )
