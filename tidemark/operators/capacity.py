"""Roll-ups and projections for capacity planning."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import days_between, month_key
from tidemark.functions.names import TABLE_KEY
from tidemark.functions.numbers import deterministic_max_by, percent_of
from tidemark.operators.series import daily_series


def compute_monthly_volume(count_history: DataFrame) -> DataFrame:
    """Sum row counts per schema and month, with the largest table and month-over-month change."""
    month_window = Window.partitionBy("schema_name").orderBy("first_day")
    has_previous_month = F.lag("first_day").over(month_window) == F.add_months(
        "first_day", -1
    )
    previous_total = F.when(
        has_previous_month, F.lag("total_records").over(month_window)
    )
    return (
        daily_series(count_history)
        .groupBy(*TABLE_KEY, F.trunc("count_date", "month").alias("first_day"))
        .agg(F.sum("record_count").alias("table_records"))
        .groupBy("schema_name", "first_day")
        .agg(
            F.count("*").alias("table_count"),
            F.sum("table_records").alias("total_records"),
            deterministic_max_by(F.col("table_name"), F.col("table_records")).alias(
                "largest_table"
            ),
        )
        .select(
            "schema_name",
            month_key("first_day").alias("month"),
            "table_count",
            "total_records",
            "largest_table",
            percent_of("total_records", previous_total).alias("percent_of_previous"),
        )
    )


def growth_forecast(
    profile_history: DataFrame, day: date, days_ahead: int = 30
) -> DataFrame:
    """Forecast each table's size ``days_ahead`` days out from a least-squares fit up to ``day``.

    The sums use exact decimals. A table with trillions of rows may grow by only a few per day, and
    that slope would be lost to floating-point rounding error.
    """
    x = days_between(F.lit(day + timedelta(days=days_ahead)), "count_date").cast(
        "decimal(10,0)"
    )
    y = F.col("record_count").cast("decimal(19,0)")
    n = F.count("*")
    slope = F.try_divide(
        (n * F.sum(x * y) - F.sum(x) * F.sum(y)).cast("double"),
        (n * F.sum(x * x) - F.sum(x) * F.sum(x)).cast("double"),
    )
    return (
        daily_series(profile_history, until=day)
        .groupBy(TABLE_KEY)
        .agg(
            n.alias("days_used"),
            slope.alias("rows_per_day"),
            ((F.sum(y) - slope * F.sum(x)) / n).alias("forecast_count"),
        )
        .filter(F.col("days_used") >= 2)
    )
