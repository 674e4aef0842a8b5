"""Cluster tables by weekly seasonality, such as weekday-heavy, weekend-heavy or uniform volume."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidemark.functions.names import TABLE_KEY
from tidemark.functions.numbers import array_sum
from tidemark.operators.series import daily_series
from tidemark.sources.workspace import materialize

Centre = list[float]

_WEEKDAYS = range(7)
_SATURDAY, _SUNDAY = 5, 6

# The fit has converged when no centroid moves further than this.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 300

# Round profiles to this many decimal places so equal ones match despite floating-point noise.
_PLACES = 10


def build_weekly_profiles(history: DataFrame) -> DataFrame:
    """Return a ``profile`` per table: each weekday's share of mean weekly volume, Monday first.

    Tables with a missing weekday or only zero counts are excluded.
    """
    weekday = F.weekday("count_date")
    means = F.array(
        *(F.avg(F.when(weekday == day, F.col("record_count"))) for day in _WEEKDAYS)
    )
    weekly_total = array_sum(F.col("means"))
    return (
        daily_series(history)
        .groupBy(TABLE_KEY)
        .agg(means.alias("means"))
        .filter(weekly_total > 0)
        .select(
            *TABLE_KEY,
            F.transform("means", lambda mean: mean / weekly_total).alias("profile"),
        )
    )


def cluster_weekly_patterns(history: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Assign each table to a k-means cluster based on its weekly profile."""
    profile = F.col("profile")
    profiles = materialize(
        build_weekly_profiles(history).select(
            *TABLE_KEY,
            (profile[_SATURDAY] + profile[_SUNDAY]).alias("weekend_share"),
            F.transform(profile, lambda share: F.round(share, _PLACES)).alias(
                "profile"
            ),
        )
    )
    return profiles.withColumn(
        "nearest", _nearest(_fit_centres(profiles, k, seed))
    ).select(
        *TABLE_KEY,
        "weekend_share",
        "nearest.cluster_id",
        F.col("nearest.distance").alias("centre_distance"),
    )


def _fit_centres(profiles: DataFrame, k: int, seed: int) -> list[Centre]:
    """Fit ``k`` centroids, or fewer if there are not enough distinct profiles.

    MLlib's k-means provides the initial fit, but can leave a cluster empty when most profiles are
    identical. The profile furthest from its centroid then seeds a new cluster and fitting continues.
    """
    if profiles.isEmpty():
        return [[0.0] * len(_WEEKDAYS)]
    kmeans = KMeans(k=k, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS)
    model = kmeans.fit(profiles.select(array_to_vector("profile").alias("features")))
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    for _ in range(_MAX_ITERATIONS):
        cluster_stats = _describe_clusters(profiles, centroids)
        means = [cluster.mean for cluster in cluster_stats]
        outliers = [cluster.furthest for cluster in cluster_stats if cluster.is_mixed]
        if len(means) < k and outliers:
            means.append(max(outliers).profile)
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= _TOLERANCE
        ):
            break
        centroids = means
    return centroids


def _describe_clusters(profiles: DataFrame, centroids: list[Centre]) -> list[Row]:
    """Collect summary statistics for each non-empty cluster.

    Each row has the ``mean`` profile, whether the members' profiles differ (``is_mixed``), and the
    member ``furthest`` from the centroid.
    """
    profile = F.col("profile")
    return sorted(
        profiles.withColumn("nearest", _nearest(centroids))
        .groupBy("nearest.cluster_id")
        .agg(
            F.array(*(F.avg(profile[day]) for day in _WEEKDAYS)).alias("mean"),
            (F.min(profile) != F.max(profile)).alias("is_mixed"),
            F.max(F.struct("nearest.distance", profile)).alias("furthest"),
        )
        .collect()
    )


def _nearest(centroids: list[Centre]) -> Column:
    """Return a struct with the ``distance`` and ``cluster_id`` of a profile's nearest centroid."""

    def euclidean_distance(centroid: Column) -> Column:
        return F.sqrt(
            array_sum(F.zip_with("profile", centroid, lambda a, b: (a - b) ** 2))
        )

    return F.array_min(
        F.transform(
            F.lit(centroids),
            lambda c, i: F.struct(
                euclidean_distance(c).alias("distance"), i.alias("cluster_id")
            ),
        )
    )
