"""Data quality checks on the history tables: missing, duplicate, invalid or inconsistent rows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import days_between, month_key
from tidemark.functions.names import DAY_KEY, TABLE_KEY
from tidemark.functions.numbers import deterministic_max_by
from tidemark.operators.series import (
    table_date_window,
    daily_series,
    max_per_day,
    filter_as_of,
)


def pending_tables(registry: DataFrame, history: DataFrame, day: date) -> DataFrame:
    """Return registered or previously counted tables that have no count for ``day``."""
    registered = registry.select(*TABLE_KEY, F.lit(True).alias("is_registered"))
    counted = filter_as_of(history, day).select(
        *DAY_KEY, F.lit(False).alias("is_registered")
    )
    return (
        counted.unionByName(registered, allowMissingColumns=True)
        .groupBy(TABLE_KEY)
        .agg(
            F.bool_or("is_registered").alias("is_registered"),
            F.max("count_date").alias("last_count_date"),
        )
        .filter(~F.col("last_count_date").eqNullSafe(day))
        .withColumn("days_stale", days_between("last_count_date", F.lit(day)))
    )


def gaps(history: DataFrame, day: date) -> DataFrame:
    """Return each range of missing dates between a table's first count and ``day``."""
    day_before_next = F.date_sub(F.lead("count_date").over(table_date_window()), 1)
    gap_end = F.col("gap_end")
    return (
        daily_series(history, until=day)
        .withColumn("gap_end", F.coalesce(day_before_next, F.lit(day)))
        .filter(gap_end > F.col("count_date"))
        .select(
            *TABLE_KEY,
            F.date_add("count_date", 1).alias("gap_start"),
            gap_end,
            days_between("count_date", gap_end).alias("missing_days"),
            (gap_end == day).alias("is_open"),
        )
    )


def problems(history: DataFrame, last_day: date) -> DataFrame:
    """Validate a count or profile history, returning one row per table, day and problem.

    A day is ``repeated`` if it has exact duplicate rows, ``conflicting`` if its rows differ,
    ``future`` if it is after ``last_day``, and has a ``bad_value`` if a count is negative, a
    ratio is outside 0 to 1 or a row's ``month`` does not match its date.
    """
    is_valid = (F.col("record_count") >= 0) & (
        F.col("month") == month_key("count_date")
    )
    if "condition_ratio" in history.columns:
        is_valid &= F.col("condition_ratio").between(0, 1)
    # Compare strings by hash: aggregating a string column would force a sort-based aggregation.
    values = [
        F.xxhash64(name) if data_type == "string" else F.col(name)
        for name, data_type in history.drop(*DAY_KEY).dtypes
    ]
    daily_stats = history.groupBy(DAY_KEY).agg(
        F.count("*").alias("row_count"),
        F.min("record_count").alias("lowest_count"),
        F.max("record_count").alias("highest_count"),
        (F.struct(*map(F.min, values)) != F.struct(*map(F.max, values))).alias(
            "rows_differ"
        ),
        F.count_if(is_valid).alias("sound_rows"),
    )
    problem_labels = F.array(
        F.when(F.col("rows_differ"), "conflicting").when(
            F.col("row_count") > 1, "repeated"
        ),
        F.when(F.col("count_date") > last_day, "future"),
        F.when(F.col("sound_rows") < F.col("row_count"), "bad_value"),
    )
    return daily_stats.select(
        *DAY_KEY,
        F.explode(problem_labels).alias("problem"),
        "row_count",
        "lowest_count",
        "highest_count",
    ).filter(F.col("problem").isNotNull())


def reconcile_histories(
    count_history: DataFrame, profile_history: DataFrame
) -> DataFrame:
    """Compare each table's day-over-day growth in total rows with its daily counts.

    The histories are unioned and aggregated together, which aligns them without a join.
    """
    counts = count_history.select(*DAY_KEY, F.col("record_count").alias("counted"))
    totals = profile_history.select(*DAY_KEY, F.col("record_count").alias("total"))
    has_next_day = (
        F.datediff(F.lead("count_date").over(table_date_window()), "count_date") == 1
    )
    growth = F.when(
        has_next_day, F.lead("total").over(table_date_window()) - F.col("total")
    )
    difference = F.col("growth") - F.col("counted")
    discrepancy = F.struct(
        F.col("count_date").alias("worst_date"), difference.alias("worst_difference")
    )
    return (
        max_per_day(
            counts.unionByName(totals, allowMissingColumns=True), "counted", "total"
        )
        .withColumn("growth", growth)
        .filter(difference.isNotNull())
        .groupBy(TABLE_KEY)
        .agg(
            F.count("*").alias("days_compared"),
            F.count_if(difference != 0).alias("days_different"),
            F.sum("counted").alias("counted_rows"),
            F.sum("growth").alias("grown_rows"),
            deterministic_max_by(discrepancy, F.abs(difference)).alias("worst"),
        )
        .select("*", "worst.*")
        .drop("worst")
    )
