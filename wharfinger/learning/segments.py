"""Segment buyers by payment delay, frequency and amount using k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharfinger.feeds.receivables import BUYER_KEY_COL

# SQL expressions for the buyer features. Counts and amounts span orders of magnitude, so they are log-transformed.
FEATURES = {
    "delay": "mean_delay",
    "log_items": "ln(cleared_items)",
    "log_amount": "ln(mean_amount)",
}

# A run that leaves more than this fraction of the variance unexplained probably placed a centroid on an outlier.
_EARLY_STOP_THRESHOLD = 0.55
_MAX_INITIALIZATIONS = 5


def build_buyer_profiles(items: DataFrame) -> DataFrame:
    """Aggregate each buyer's cleared invoices into a count, mean days past due and mean amount."""
    return (
        items.filter("initial_amount > 0")
        .dropna(subset=[BUYER_KEY_COL, "due_on", "cleared_on"])
        .groupBy(BUYER_KEY_COL)
        .agg(
            F.count("*").alias("cleared_items"),
            F.avg(F.datediff("cleared_on", "due_on")).alias("mean_delay"),
            (F.sum("initial_amount").cast("double") / F.count("*")).alias(
                "mean_amount"
            ),
        )
    )


def fit_scaling(profiles: DataFrame) -> DataFrame:
    """Return one row per ``feature`` with its ``mean`` and standard ``deviation`` (0 if constant) across buyers."""
    stats_sql = ", ".join(
        f"""named_struct('feature', '{name}', 'mean', avg({expr}),
            'deviation', if(min({expr}) < max({expr}), stddev_pop({expr}), 0))"""
        for name, expr in FEATURES.items()
    )
    return profiles.selectExpr(f"inline(array({stats_sql}))")


def with_scaled_features(profiles: DataFrame, scaling: DataFrame) -> DataFrame:
    """Add the standardized feature array to each profile as ``point``."""
    scaled_features = {
        name: (F.expr(FEATURES[name]) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in scaling.collect()
    }
    return profiles.withColumn(
        "point", F.array(*(scaled_features[name] for name in FEATURES))
    )


def fit_centroids(points: DataFrame, num_segments: int = 4) -> list[list[float]]:
    """Fit k-means and return the centroids by ascending payment delay; fewer if there are too few points."""
    total_sum_squares = points.agg(
        F.sum(_squared_distance([0.0] * len(FEATURES)))
    ).first()[0]
    if not total_sum_squares:
        return [[0.0] * len(FEATURES)]
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    fits = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(vectors)
        fits.append(
            (
                model.summary.trainingCost,
                sorted(centroid.tolist() for centroid in model.clusterCenters()),
            )
        )
        if model.summary.trainingCost <= _EARLY_STOP_THRESHOLD * total_sum_squares:
            break
    return min(fits)[1]


def with_segments(points: DataFrame, centroids: Sequence[Sequence[float]]) -> DataFrame:
    """Add the index of each point's nearest centroid as ``segment``."""
    distances = F.array(*map(_squared_distance, centroids))
    return points.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def compute_segment_means(segmented: DataFrame) -> DataFrame:
    """Compute the buyer count and mean standardized features of each segment."""
    means = [F.avg(F.col("point")[i]).alias(name) for i, name in enumerate(FEATURES)]
    return segmented.groupBy("segment").agg(F.count("*").alias("buyers"), *means)


def _squared_distance(centre: Sequence[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow(point[{i}] - double('{value}'), 2)" for i, value in enumerate(centre)
        )
    )
