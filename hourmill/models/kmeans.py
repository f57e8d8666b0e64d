"""K-means with deterministic initialisation and no empty clusters.

MLlib's k-means seeds each partition separately, so its result depends on the partitioning, and it
may leave a cluster empty. Here every iteration is one aggregation that returns at most k rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    expr,
    lit,
    log,
    min_by,
    try_divide,
)

from hourmill.functions.numeric import deterministic_uniform
from hourmill.operators.reshape import aggregate_per_field
from hourmill.operators.summaries import moments

Point = tuple[float, ...]

# The fit has converged when every centroid is within this distance of its cluster mean.
TOLERANCE = 0.04

# Means are rounded because their trailing digits depend on task completion order.
_DECIMALS = 10


def standardise(df: DataFrame, columns: Mapping[str, Column]) -> dict[str, Column]:
    """Scale the columns to mean 0 and sample standard deviation 1. Constant columns become 0."""
    scaled = {}
    for row in aggregate_per_field(
        df, columns, lambda name: moments(columns[name].cast("double"))
    ).collect():
        name = row.field_name
        if row.min_value == row.max_value:
            scaled[name] = lit(0.0)
        else:
            scaled[name] = (columns[name] - row.mean_value) / row.std_value
    return scaled


def fit_centroids(
    points: DataFrame, feature_cols: Sequence[str], k: int, sampling_key: Column
) -> list[Point]:
    """Fit centroids using Lloyd's algorithm with k-means++ initialisation.

    Returns fewer than ``k`` centroids only if there are fewer distinct points. ``sampling_key`` is
    a hash of the point and determines all random sampling.
    """
    centroids: list[Point] = []
    while True:
        while len(centroids) < k and (
            sampled := _sample_centroid(points, feature_cols, centroids, sampling_key)
        ):
            centroids.append(sampled)
        clusters = (
            points.groupBy(nearest_centroid(feature_cols, centroids))
            .agg(*map(avg, feature_cols))
            .collect()
        )
        means = [
            tuple(round(value, _DECIMALS) for value in mean)
            for _, *mean in sorted(clusters)
        ]
        converged = all(
            math.dist(mean, centroid) <= TOLERANCE
            for mean, centroid in zip(means, centroids)
        )
        if converged and len(means) == len(centroids):
            return centroids
        centroids = means


def nearest_centroid(feature_cols: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances(feature_cols, centroids)
    return array_position(distances, array_min(distances)).cast("int")


def _squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[Point]
) -> Column:
    # Use SQL: this is rebuilt every iteration, and the Column API would need a thousand JVM calls.
    def squared_distance_sql(centroid: Point) -> str:
        diffs = [
            f"(`{name}` - ({coord!r}D))"
            for name, coord in zip(feature_cols, centroid, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(squared_distance_sql, centroids))})").cast(
        "array<double>"
    )


def _sample_centroid(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: Sequence[Point],
    sampling_key: Column,
) -> Point | None:
    """Sample one distinct point, weighted by its squared distance to the nearest centroid."""
    weight = (
        array_min(_squared_distances(feature_cols, centroids))
        if centroids
        else lit(1.0)
    )
    # Weighted sampling: each exponential variate is smallest with probability proportional to its rate.
    variate = try_divide(
        -log(deterministic_uniform(sampling_key, len(centroids))), weight
    )
    sampled = points.agg(min_by(array(*feature_cols), variate)).first()[0]
    return None if sampled is None else tuple(sampled)
