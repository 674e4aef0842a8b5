"""Baselines that are robust to outages, duplicate loads and level shifts.

Each algorithm iterates or recurses over a table's counts in date order. A table has at most one
value per calendar day, so its series is collected into one row and the algorithm completes in a
single pass over the data, rather than in one Spark job per iteration.
"""

from collections.abc import Callable
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import TABLE_KEY
from tidemark.operators.kernels import (
    clip_outliers,
    segment_by_level,
    iter_smoothed_levels,
)
from tidemark.operators.series import daily_series


def compute_smoothed_baseline(
    history: DataFrame, weight: float = 0.25, limit: float = 2.0
) -> DataFrame:
    """Compute each recorded day's baseline by exponential smoothing of the preceding days.

    Each count is clamped to within a factor of ``limit`` of the current level, then smoothed with
    the given ``weight``, so the baseline resists one-day outliers but follows sustained changes.
    """
    levels = _apply_to_counts(
        lambda counts: list(iter_smoothed_levels(counts, weight, limit)), "double"
    )
    return (
        _collect_series(daily_series(history))
        .withColumn("baseline", levels)
        .select(
            *TABLE_KEY, F.inline(F.arrays_zip("count_date", "record_count", "baseline"))
        )
    )


def clipped_baseline(history: DataFrame, day: date, max_stddevs: int = 3) -> DataFrame:
    """Return each table's mean and standard deviation after sigma clipping at ``max_stddevs``."""
    if max_stddevs < 1:
        raise ValueError("Clipping at less than one deviation could drop every day")
    clipped_stats = _apply_to_counts(
        lambda counts: [(len(counts), *clip_outliers(counts, max_stddevs))],
        "struct<days_recorded: bigint, days_kept: bigint, rounds: bigint, "
        "baseline: double, spread: double>",
    )
    return _collect_series(daily_series(history, until=day)).select(
        *TABLE_KEY, F.inline(clipped_stats)
    )


def level_shifts(history: DataFrame, day: date, min_segment_days: int = 7) -> DataFrame:
    """Split each table's history into constant-level segments using binary segmentation.

    A segment is split at the point that minimises squared error, provided the split more than
    halves the error and both sides have at least ``min_segment_days`` recorded days.
    """
    segments = _apply_to_counts(
        lambda counts: list(segment_by_level(counts, min_segment_days)),
        "struct<start: int, length: int, mean_count: double>",
    )
    start, length = F.col("start"), F.col("length")
    return (
        _collect_series(daily_series(history, until=day))
        .select(*TABLE_KEY, "count_date", F.inline(segments))
        .select(
            *TABLE_KEY,
            F.get("count_date", start).alias("first_date"),
            F.get("count_date", start + length - 1).alias("last_date"),
            length.cast("long").alias("day_count"),
            "mean_count",
        )
    )


def _collect_series(series: DataFrame) -> DataFrame:
    """Collect each table's ``count_date`` and ``record_count`` into arrays sorted by date."""
    days = F.sort_array(F.collect_list(F.struct("count_date", "record_count")))
    return (
        series.groupBy(TABLE_KEY)
        .agg(days.alias("days"))
        .select(*TABLE_KEY, "days.count_date", "days.record_count")
    )


def _apply_to_counts(func: Callable[[list[int]], list], element_type: str) -> Column:
    """Apply ``func`` to each ``record_count`` array, processing many tables per Arrow batch."""

    @F.pandas_udf(f"array<{element_type}>")
    def apply_to_batch(batch: pd.Series) -> pd.Series:
        return batch.map(lambda counts: func(counts.tolist()))

    return apply_to_batch("record_count")
