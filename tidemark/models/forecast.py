"""Forecast daily volume as each table's current level times a weekday seasonal factor."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import DayRange
from tidemark.functions.names import DAY_KEY, TABLE_KEY
from tidemark.functions.numbers import array_mean, array_median
from tidemark.operators.series import BASELINE_DAYS, table_date_window, daily_series


def fit_volume_model(
    history: DataFrame, cutoff_date: date, min_days: int = 14
) -> DataFrame:
    """Fit a ``level`` and weekday ``factors`` per table on the history up to ``cutoff_date``.

    A weekday's factor is the median ratio of its counts to the centred seven-day moving average.
    The level is the median of the last seven deseasonalized counts. Medians make both robust to an
    outage or a duplicate load, and the short window lets the level adapt to a lasting shift.
    Tables with fewer than ``min_days`` days of history are excluded.
    """
    count = F.col("record_count")
    moving_avg = F.avg(count).over(table_date_window().rowsBetween(-3, 3))
    is_recent = F.lead("count_date", BASELINE_DAYS).over(table_date_window()).isNull()
    deseasonalized = F.transform("recent_counts", lambda x: F.try_divide(x, "factor"))
    level = array_median(F.array_compact(F.flatten(F.collect_list(deseasonalized))))
    return (
        daily_series(history, until=cutoff_date)
        .withColumn("ratio", F.try_divide(count, moving_avg))
        .withColumn("recent", F.when(is_recent, count))
        .groupBy(*TABLE_KEY, F.weekday("count_date").alias("weekday"))
        .agg(
            F.count("*").alias("days"),
            array_median(F.collect_list("ratio")).alias("factor"),
            F.collect_list("recent").alias("recent_counts"),
        )
        .groupBy(TABLE_KEY)
        .agg(
            F.sum("days").alias("days_used"),
            array_mean(F.flatten(F.collect_list("recent_counts"))).alias("naive_count"),
            F.coalesce(level, F.lit(0.0)).alias("level"),
            F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))).alias(
                "factors"
            ),
        )
        .filter(F.col("days_used") >= min_days)
    )


def forecast_volumes(
    history: DataFrame, cutoff_date: date, horizon: int = 7
) -> DataFrame:
    """Forecast the ``horizon`` days after ``cutoff_date`` from the history up to that date.

    Returns ``predicted_count``, a trailing-average baseline as ``naive_count`` and, for days in the
    history, ``actual_count``, so that a past cutoff date can be used for backtesting.
    """
    forecast_range = DayRange.ending(cutoff_date + timedelta(days=horizon), horizon)
    holdout = history.filter(forecast_range.contains(F.col("count_date")))
    actuals = holdout.groupBy(DAY_KEY).agg(F.max("record_count").alias("actual_count"))
    factor = F.coalesce(F.col("factors")[F.weekday("count_date")], F.lit(1.0))
    return (
        fit_volume_model(history, cutoff_date)
        .withColumn("count_date", forecast_range.each_day())
        .join(actuals, DAY_KEY, "left")
        .select(
            *DAY_KEY,
            "actual_count",
            "naive_count",
            F.greatest(F.col("level") * factor, F.lit(0.0)).alias("predicted_count"),
        )
    )
