"""Lookback window extracts and audit reports on the included and excluded rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import (
    DayRange,
    column_as_date,
    month_start,
    with_date_column,
)
from tidemark.functions.names import column_named
from tidemark.sources.literals import create_local_relation
from tidemark.sources.workspace import materialize

DATE_COLUMN = "event_date"
SALES_COLUMNS = (DATE_COLUMN, "region", "sales", "quantity")
KEYED_SALES_COLUMNS = ("sale_id", *SALES_COLUMNS)

ROW_OUTCOMES = ("missing", "unreadable", "too_old", "future", "kept")


def with_load_metadata(
    df: DataFrame, processing_time: Column, date_column: str, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and append ``processing_time`` and ``month_partition``."""
    metadata_columns = {
        "processing_time": processing_time,
        "month_partition": month_start(column_as_date(df, date_column)),
    }
    data_columns = (
        column_named(name) for name in columns if name not in metadata_columns
    )
    return df.withColumns(metadata_columns).select(*data_columns, *metadata_columns)


def extract(
    source_df: DataFrame,
    date_range: DayRange,
    processing_time: Column,
    date_column: str = DATE_COLUMN,
    columns: Sequence[str] = SALES_COLUMNS,
) -> DataFrame:
    """Filter to ``date_range``, cast the date column to a date and add load metadata.

    The date column may be a date, a timestamp or an ISO string. Rows with a null or unparseable
    date are dropped. No shuffle is required.
    """
    recent_df = with_date_column(source_df, date_column, date_column, within=date_range)
    return with_load_metadata(recent_df, processing_time, date_column, columns)


def filter_recent_rows(
    source_df: DataFrame,
    date_range: DayRange,
    processing_time: Column,
    date_column: str = DATE_COLUMN,
) -> DataFrame:
    """Filter and add load metadata like ``extract``, but keep all source columns unchanged."""
    recent_df = with_date_column(source_df, date_column, "_day", within=date_range)
    return with_load_metadata(recent_df, processing_time, "_day", source_df.columns)


def date_range_stats(df: DataFrame, date_column: str = DATE_COLUMN) -> DataFrame:
    """Return the earliest date, latest date and row count (null, null and 0 for empty input)."""
    row_date = column_as_date(df, date_column)
    return df.agg(
        F.min(row_date).alias("earliest_date"),
        F.max(row_date).alias("latest_date"),
        F.count("*").alias("total_records"),
    )


def filter_undated_rows(sales_df: DataFrame, date_range: DayRange) -> DataFrame:
    """Return rows with a null or unparseable date unchanged, adding the reason as ``fate``."""
    return (
        _with_outcome(sales_df, date_range).filter(F.col("_day").isNull()).drop("_day")
    )


def count_by_outcome(sales_df: DataFrame, date_range: DayRange) -> DataFrame:
    """Return the row count, distinct sales and date range per outcome, including empty outcomes."""
    counts_df = (
        _with_outcome(sales_df, date_range)
        .groupBy("fate")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("sale_id").alias("sale_count"),
            F.min("_day").alias("earliest_date"),
            F.max("_day").alias("latest_date"),
        )
    )
    outcomes_df = create_local_relation(
        sales_df.sparkSession, ((outcome,) for outcome in ROW_OUTCOMES), "fate string"
    )
    return outcomes_df.join(counts_df, "fate", "left").fillna(0)


def compute_region_totals(sales_df: DataFrame, date_range: DayRange) -> DataFrame:
    """Total rows, sales and quantity by month and region, with each region's monthly row share."""
    region_totals_df = materialize(
        with_date_column(sales_df, DATE_COLUMN, DATE_COLUMN, within=date_range)
        .groupBy(month_start(DATE_COLUMN).alias("month_partition"), "region")
        .agg(
            F.count("*").alias("total_records"),
            F.sum("sales").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    # Safe to broadcast: one row per month in the range, regardless of region cardinality.
    month_totals_df = region_totals_df.groupBy("month_partition").agg(
        F.sum("total_records").alias("month_records")
    )
    return (
        region_totals_df.join(F.broadcast(month_totals_df), "month_partition")
        .withColumn("row_share", F.col("total_records") / F.col("month_records"))
        .drop("month_records")
    )


def _with_outcome(sales_df: DataFrame, date_range: DayRange) -> DataFrame:
    """Add the parsed date as ``_day``, and ``kept`` or the exclusion reason as ``fate``."""
    row_date = F.col("_day")
    return with_date_column(sales_df, DATE_COLUMN, "_day").withColumn(
        "fate",
        F.when(F.col(DATE_COLUMN).isNull(), "missing")
        .when(row_date.isNull(), "unreadable")
        .when(row_date < date_range.first, "too_old")
        .when(row_date > date_range.last, "future")
        .otherwise("kept"),
    )
