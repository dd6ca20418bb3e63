"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

import json
import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.money import sum_measure
from tiffin.session import run_concurrently
from tiffin.storage.scratch import Scratch
from tiffin.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SEGMENT_MODEL = "customer_segments"
RFM_FEATURES = ("recency_days", "orders", "spend")
# k-means converges to a local optimum, so try several initialisations and keep the best.
KMEANS_INITS = (("k-means||", 1), ("k-means||", 2), ("random", 3))


def segment_customers(
    warehouse: Warehouse, order_totals: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster the users in ``order_totals``, number the segments by ascending mean spend, and publish the model.

    Features are log-transformed and standardised so that a few very large accounts do not dominate.
    """
    users = _compute_rfm_features(order_totals)
    if users.isEmpty():
        return users.withColumn("segment", F.lit(1))
    stats = _compute_scaling_stats(users)
    features = (
        (_log_transform(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in stats.items()
    )
    points = users.withColumn("point", F.array(*features))

    model = _fit_kmeans(points, num_segments)
    clustered = model.transform(points.withColumn("features", array_to_vector("point")))
    cluster_spend = (
        clustered.groupBy("prediction")
        .agg(F.avg("spend").alias("mean"))
        .orderBy("mean", "prediction")
    )
    clusters = [row.prediction for row in cluster_spend.take(num_segments)]

    centroids = model.clusterCenters()
    with warehouse.publishing(SEGMENT_MODEL) as version_dir:
        model_data = {
            "mean_and_deviation": stats,
            "centres": [centroids[cluster].tolist() for cluster in clusters],
        }
        (version_dir / "model.json").create_text(json.dumps(model_data, indent=1))
    segment = F.array_position(F.lit(clusters), F.col("prediction")).cast("int")
    return clustered.select(*users.columns, segment.alias("segment"))


def _compute_rfm_features(order_totals: DataFrame) -> DataFrame:
    """Compute each user's order count, spend and recency in days, relative to the latest order in the dataset."""
    per_user = order_totals.groupBy("user_id").agg(
        F.expr("max(unix_date(to_date(order_ts))) AS last_day"),
        F.expr("count(*) AS orders"),
        sum_measure("total_sum").alias("spend"),
    )
    users, latest = Scratch(order_totals.sparkSession).keep_and_measure(
        per_user, F.expr("coalesce(max(last_day), 0) AS day")
    )
    return users.select(
        "user_id",
        (latest["day"] - F.col("last_day")).alias("recency_days"),
        "orders",
        "spend",
    )


def _log_transform(column: str) -> Column:
    return F.expr(f"log1p(greatest(double({column}), 0))")


def _compute_scaling_stats(users: DataFrame) -> dict[str, list[float]]:
    """Return the mean and standard deviation (exactly 0 if constant) of each log-transformed feature."""

    def mean_and_stddev(values: Column) -> Column:
        return F.array(
            F.avg(values),
            F.when(F.min(values) < F.max(values), F.stddev_pop(values)).otherwise(0.0),
        )

    return (
        users.select(
            *(
                mean_and_stddev(_log_transform(name)).alias(name)
                for name in RFM_FEATURES
            )
        )
        .first()
        .asDict()
    )


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means on distinct points weighted by user count, preferring fewer empty clusters, then lower cost."""
    with Scratch(points.sparkSession) as scratch:
        weighted_points = scratch.keep(points.groupBy("point").count()).withColumn(
            "features", array_to_vector("point")
        )

        def fit(init_mode: str, seed: int) -> tuple[tuple[int, float], KMeansModel]:
            # The default solver fails if it finds fewer than k centroids.
            kmeans = KMeans(
                k=num_segments,
                weightCol="count",
                initMode=init_mode,
                seed=seed,
                maxIter=60,
                tol=1e-2,
                solver="row",
            )
            model = kmeans.fit(weighted_points)
            if model.summary.numIter >= kmeans.getMaxIter():
                log.warning(
                    "k-means from seed %d had not converged after %d iterations",
                    seed,
                    kmeans.getMaxIter(),
                )
            return (
                model.summary.clusterSizes.count(0),
                model.summary.trainingCost,
            ), model

        results = run_concurrently(
            points.sparkSession, *(partial(fit, *init) for init in KMEANS_INITS)
        )
    return min(results, key=lambda result: result[0])[1]
