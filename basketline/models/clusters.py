"""K-means clustering of series by seasonal profile."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.models.vectors import CHANGE_CLIP
from basketline.operators.calendar import monthly_changes
from basketline.schemas import SERIES_KEY
from basketline.session import checkpoint_with_metrics, run_concurrently

logger = logging.getLogger(__name__)

NUM_CLUSTERS = 8
NUM_STARTS = 3
MAX_ITERATIONS = 500
# K-means has converged once the centroids move less than this many percentage points.
TOLERANCE = 1e-3


def compute_seasonal_profiles(levels: DataFrame) -> DataFrame:
    """Compute each series' mean change per calendar month, dropping series that lack a month."""
    monthly_means = (
        f"avg(change) FILTER (WHERE month_no % 12 = {month})" for month in range(12)
    )
    return (
        monthly_changes(levels, CHANGE_CLIP)
        .groupBy(*SERIES_KEY)
        .agg(F.expr(f"array({', '.join(monthly_means)}) AS profile"))
        .filter(F.forall("profile", F.isnotnull))
    )


def cluster_series(
    levels: DataFrame, n_clusters: int = NUM_CLUSTERS, n_starts: int = NUM_STARTS
) -> DataFrame:
    """Return each series' ``cluster`` and centroid ``distance`` from the lowest-cost k-means run."""
    profiles, metrics = checkpoint_with_metrics(
        compute_seasonal_profiles(levels).withColumn(
            "features", array_to_vector(F.col("profile"))
        )
    )
    if not metrics["rows"]:
        return profiles.selectExpr(*SERIES_KEY, "0 AS cluster", "0D AS distance")
    # The block solver fails when there are fewer distinct profiles than clusters.
    make_kmeans = partial(
        KMeans, k=n_clusters, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    )
    fit_jobs = (
        partial(make_kmeans(seed=seed).fit, profiles) for seed in range(n_starts)
    )
    best_model = min(
        run_concurrently(levels.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter >= MAX_ITERATIONS:
        logger.warning("The clusters have not settled in %d iterations", MAX_ITERATIONS)

    assignments = best_model.setPredictionCol("cluster").transform(profiles)
    centroid = F.array(*(F.expr(f"avg(profile[{month}])") for month in range(12)))
    centroids = assignments.groupBy("cluster").agg(centroid.alias("centre"))
    squared_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    # The centroids are safe to broadcast: there is only one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster").selectExpr(
        *SERIES_KEY,
        "cluster",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, x) -> total + x)) AS distance",
    )
