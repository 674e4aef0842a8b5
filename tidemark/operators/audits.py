"""Audits for late-arriving and duplicate rows, both of which can distort row counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import days_between, month_key, seconds_between
from tidemark.functions.names import column_named
from tidemark.functions.numbers import safe_ratio

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5_000


def count_late_arrivals(
    df: DataFrame,
    event_time: str,
    arrival_time: str,
    grace_period: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Count rows arriving over ``grace_period`` after each day ends, with the maximum delay."""
    cutoff = F.col("count_date").cast("timestamp_ntz") + F.lit(
        timedelta(days=1) + grace_period
    )
    late_count = F.count_if(F.col(arrival_time) > cutoff)
    return (
        df.filter(F.col(event_time).isNotNull())
        .withColumn("count_date", F.col(event_time).cast("date"))
        .groupBy("count_date")
        .agg(
            F.count("*").alias("record_count"),
            late_count.alias("missed_count"),
            safe_ratio(late_count, F.count("*")).alias("missed_ratio"),
            days_between("count_date", F.max(arrival_time)).alias("max_days_late"),
        )
    )


def estimate_delay_percentiles(
    df: DataFrame,
    event_time: str,
    arrival_time: str,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Return monthly approximate percentiles and the exact maximum of arrival delay in seconds."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("delay", fractions, _PERCENTILE_ACCURACY)
    return (
        df.filter(F.col(event_time).isNotNull())
        .withColumn("delay", seconds_between(F.col(event_time), F.col(arrival_time)))
        .groupBy(F.trunc(F.col(event_time).cast("date"), "month").alias("month"))
        .agg(
            F.count("*").alias("record_count"),
            *(
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
            F.max("delay").alias("max_seconds"),
        )
        .withColumn("month", month_key("month"))
    )


def audit_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Return a one-row summary of exact duplicates and conflicts (same id, different values).

    Rows are grouped by all columns before they are grouped by id, so an id with many versions is
    distributed across the cluster and exact duplicates are aggregated before the shuffle.
    """
    row_count = F.col("copies")
    version_count = F.col("versions")
    return (
        df.groupBy(*map(column_named, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(column_named(id_column).alias("id"))
        .agg(F.sum("_copies").alias("copies"), F.count("*").alias("versions"))
        .agg(
            F.sum(row_count).alias("record_count"),
            F.sum(version_count).alias("distinct_rows"),
            F.count("*").alias("distinct_ids"),
            F.count_if(row_count > 1).alias("repeated_ids"),
            F.count_if(version_count > 1).alias("conflicting_ids"),
            F.max(row_count).alias("most_copies"),
        )
        .fillna(0)
    )
