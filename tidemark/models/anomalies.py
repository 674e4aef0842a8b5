"""Unsupervised anomaly scores per table and day, based on the count and profile histories.

Each day has up to three signals: its row count, the overnight growth in the table's total rows, and
the rule pass rate measured the next morning. Expected values and standard deviations are estimated
per table. Correlations between signals are estimated across all tables, so a volume spike detected
by both monitors scores lower than one detected by only one of them.
"""

import math
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import DAY_KEY, TABLE_KEY
from tidemark.functions.numbers import array_median
from tidemark.operators.frames import with_row_number
from tidemark.operators.series import BASELINE_DAYS, table_date_window, max_per_day
from tidemark.sources.workspace import materialize

# Maps each z-score column to its source column and minimum standard deviation, as a fraction of the
# signal's level. The minimum allows a constant series to be scored.
_SIGNAL_SPECS = {
    "count_z": ("record_count", 0.05),
    "growth_z": ("growth", 0.05),
    "ratio_z": ("condition_ratio", 0.02),
}

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826

# Days with an absolute z-score at or above this are excluded when estimating correlations.
_MAX_INLIER_Z_SCORE = 4.0

# Keeps the correlation matrix invertible even if two signals are perfectly correlated.
_SHRINKAGE = 0.1


def compute_anomaly_scores(
    count_history: DataFrame, profile_history: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Score each table and day, ranking scores at or above ``threshold`` in ``position``.

    ``count_z``, ``growth_z`` and ``ratio_z`` are the per-table robust z-scores of the signals, and
    are null where the signal is unavailable. ``anomaly_score`` is their Mahalanobis distance, and
    ``main_signal`` names the column with the largest absolute z-score.
    """
    metrics = materialize(
        _with_z_scores(_build_daily_metrics(count_history, profile_history))
    )
    top_signal = F.greatest(
        *(
            F.struct(F.abs(z).alias("z"), F.lit(column).alias("name"))
            for z, (column, _) in _SIGNAL_SPECS.items()
        )
    )
    scored = metrics.withColumns(
        {
            "anomaly_score": _mahalanobis(_estimate_correlations(metrics)),
            "main_signal": F.when(top_signal["z"] > 0, top_signal["name"]),
        }
    )
    is_anomaly = F.col("anomaly_score") >= threshold
    ranked = with_row_number(
        scored.filter(is_anomaly), F.desc("anomaly_score"), *DAY_KEY
    )
    return ranked.unionByName(scored.filter(~is_anomaly), allowMissingColumns=True)


def _build_daily_metrics(
    count_history: DataFrame, profile_history: DataFrame
) -> DataFrame:
    """Return the row count per table and day, with the next morning's growth and pass rate."""
    ratio = F.col("condition_ratio")
    profiles = profile_history.select(
        *TABLE_KEY,
        F.date_sub("count_date", 1).alias("count_date"),
        F.col("record_count").cast("double").alias("total"),
        F.when(F.abs(ratio) < math.inf, ratio).alias("condition_ratio"),
    )
    combined = count_history.unionByName(profiles, allowMissingColumns=True)
    is_consecutive = (
        F.datediff("count_date", F.lag("count_date").over(table_date_window())) == 1
    )
    growth = F.when(
        is_consecutive, F.col("total") - F.lag("total").over(table_date_window())
    )
    return max_per_day(combined, "record_count", "total", "condition_ratio").select(
        *DAY_KEY, "record_count", growth.alias("growth"), "condition_ratio"
    )


def _with_z_scores(metrics: DataFrame) -> DataFrame:
    """Add a per-table robust z-score for each signal's deviation from its expected value.

    Each step takes the signal's value and the previous step's result, held in the z-score column.
    """
    metrics = metrics.withColumn("weekday", F.weekday("count_date")).withColumns(
        {
            z: _ratio_to_weekly_mean(F.col(column))
            for z, (column, _) in _SIGNAL_SPECS.items()
        }
    )
    for step in (_weekday_factor, _expected_value, _relative_residual):
        metrics = metrics.withColumns(
            {
                z: step(F.col(column), F.col(z))
                for z, (column, _) in _SIGNAL_SPECS.items()
            }
        )
    z_scores = {
        z: F.col(z) / _robust_stddev(F.col(z), min_stddev)
        for z, (_, min_stddev) in _SIGNAL_SPECS.items()
    }
    return metrics.withColumns(z_scores).drop("weekday")


def _ratio_to_weekly_mean(value: Column) -> Column:
    return value / F.avg(F.when(value > 0, value)).over(
        table_date_window().rowsBetween(-3, 3)
    )


def _weekday_factor(value: Column, weekly_ratio: Column) -> Column:
    """Return the weekday's seasonal factor: its median ratio to the weekly mean.

    Defaults to 1.0 when there are too few samples for the median to be robust to an outlier.
    """
    weekday_window = Window.partitionBy(*TABLE_KEY, "weekday")
    has_enough_samples = F.count(value).over(weekday_window) >= 3
    return F.when(
        has_enough_samples, F.median(weekly_ratio).over(weekday_window)
    ).otherwise(1.0)


def _expected_value(value: Column, factor: Column) -> Column:
    """Return the trailing week's level times the weekday factor, or null in a table's first week.

    The level excludes empty days and purges, so that the recovery is not flagged as a second anomaly.
    """
    days_seen = F.count(value).over(
        table_date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    deseasonalized = F.when(value > 0, F.try_divide(value, factor))
    level = array_median(
        F.collect_list(deseasonalized).over(
            table_date_window().rowsBetween(-BASELINE_DAYS, -1)
        )
    )
    return F.when(days_seen >= BASELINE_DAYS, level * factor)


def _relative_residual(value: Column, expected: Column) -> Column:
    """Return the symmetric relative difference, which lies in [-2, 2] regardless of table size."""
    return 2 * F.try_divide(value - expected, F.abs(value) + F.abs(expected))


def _robust_stddev(residual: Column, min_stddev: float) -> Column:
    mad = F.median(F.abs(residual)).over(Window.partitionBy(*TABLE_KEY))
    return F.greatest(mad * _MAD_TO_STDDEV, F.lit(min_stddev))


def _estimate_correlations(metrics: DataFrame) -> np.ndarray:
    """Estimate the signal correlation matrix from inlier days that have all three signals."""
    z = [F.col(name) for name in _SIGNAL_SPECS]
    for z_score in z:
        metrics = metrics.filter(F.abs(z_score) < _MAX_INLIER_Z_SCORE)
    products = metrics.agg(
        *(F.coalesce(F.sum(a * b), F.lit(0.0)) for a in z for b in z)
    ).first()
    # Add one pseudo-observation of independent signals so the result is defined even with no data.
    moments = np.reshape(products, (len(z), len(z))) + np.eye(len(z))
    scales = np.sqrt(np.diag(moments))
    return (1 - _SHRINKAGE) * moments / np.outer(scales, scales) + _SHRINKAGE * np.eye(
        len(z)
    )


def _mahalanobis(correlations: np.ndarray) -> Column:
    """Return the Mahalanobis distance over a row's non-null z-scores, or 0 if all are null."""
    z_columns = list(_SIGNAL_SPECS)
    squared_distances = []
    for size in range(len(z_columns), 0, -1):
        for subset in combinations(range(len(z_columns)), size):
            precision_matrix = np.linalg.inv(correlations[np.ix_(subset, subset)])
            terms = (
                f"{precision_matrix[row, column]:.17e} * {z_columns[a]} * {z_columns[b]}"
                for row, a in enumerate(subset)
                for column, b in enumerate(subset)
            )
            squared_distances.append(F.expr(" + ".join(terms)))
    return F.sqrt(F.coalesce(*squared_distances, F.lit(0.0)))
