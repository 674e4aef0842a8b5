"""Detect drift in registered tables that the latest daily row count does not reveal."""

from collections.abc import Sequence
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from tidemark.functions.dates import DayRange, column_as_date
from tidemark.functions.names import DAY_KEY, TABLE_KEY, column_named, quoted
from tidemark.operators.frames import union_or_empty
from tidemark.operators.registry import (
    KEY_SCHEMA,
    RegistryEntry,
    count_days,
    get_count_date_ranges,
    filter_by_tables,
)
from tidemark.operators.series import BASELINE_DAYS, daily_series
from tidemark.sources.literals import create_local_relation
from tidemark.sources.workspace import materialize

_NULL_COUNT_SCHEMA = (
    f"{KEY_SCHEMA}, is_day boolean, rows bigint, column_name string, nulls bigint"
)
_VALUE_SCHEMA = (
    "is_recent boolean, column int, number double, digits decimal(38,0), text string"
)


def detect_count_drift(
    entries: Sequence[RegistryEntry], history: DataFrame
) -> DataFrame:
    """Return the days whose recorded count differs from the table's current row count.

    An increase suggests a backfill outside the recount window, and a decrease suggests a purge.
    Each table is scanned only from its first recorded day to its last.
    """
    entries_by_key = {entry.key: entry for entry in entries}
    recorded_counts = materialize(
        daily_series(filter_by_tables(history, entries_by_key))
    )
    row_days = (
        entries_by_key[key].row_days(span)
        for key, span in get_count_date_ranges(recorded_counts).items()
    )
    return (
        count_days(
            row_days,
            recorded_counts.withColumnRenamed("record_count", "recorded_count"),
        )
        .select(
            *DAY_KEY, "recorded_count", F.col("record_count").alias("current_count")
        )
        .withColumn("row_change", F.col("current_count") - F.col("recorded_count"))
        .filter(F.col("row_change") != 0)
    )


def compute_null_drift(
    spark: SparkSession,
    entries: Sequence[RegistryEntry],
    day: date,
    days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compare each column's null rate on ``day`` with its rate over the preceding ``days``.

    This detects broken loads that leave a column null while the row count looks normal. The rate
    is null for a period without rows, and tables with no rows in either period are excluded.
    """

    def count_nulls(entry: RegistryEntry) -> DataFrame:
        columns = entry.rows.columns
        null_counts = F.array(
            *(F.expr(f"count_if({quoted(name)} IS NULL)") for name in columns)
        )
        return entry.label(
            entry.rows_on(DayRange.lookback(day, days))
            .groupBy(
                (column_as_date(entry.rows, entry.condition_column) == day).alias(
                    "is_day"
                )
            )
            .agg(
                F.count("*").alias("rows"),
                F.map_from_arrays(F.lit(columns), null_counts).alias("nulls"),
            )
            .select("is_day", "rows", F.explode("nulls").alias("column_name", "nulls"))
        )

    is_target_day = F.col("is_day")
    null_rate = F.col("nulls") / F.col("rows")
    return (
        union_or_empty(spark, map(count_nulls, entries), _NULL_COUNT_SCHEMA)
        .groupBy(*TABLE_KEY, "column_name")
        .agg(
            F.max(F.when(is_target_day, null_rate)).alias("null_share"),
            F.max(F.when(~is_target_day, null_rate)).alias("baseline_share"),
        )
        .withColumn("share_change", F.col("null_share") - F.col("baseline_share"))
    )


def compute_value_drift(
    spark: SparkSession,
    entries: Sequence[RegistryEntry],
    recent_range: DayRange,
    baseline_start: date,
) -> DataFrame:
    """Compare each column's distribution in ``recent_range`` to a baseline from ``baseline_start``.

    Numeric columns use the Kolmogorov-Smirnov distance; string and boolean columns use total
    variation distance. Both are exact, range from 0 to 1, and are null if a period has no values.
    Columns whose names end in ``_id`` are excluded.
    """
    entry_fields = [
        (entry, fields)
        for entry in entries
        if (fields := _get_comparable_fields(entry.rows))
    ]
    columns = [
        (*entry.key, field.name) for entry, fields in entry_fields for field in fields
    ]
    scan_range = DayRange(baseline_start, recent_range.last)

    def unpivot_values(entry: RegistryEntry, fields: list[StructField]) -> DataFrame:
        values = (
            _to_value_struct(field, columns.index((*entry.key, field.name)))
            for field in fields
        )
        is_recent = recent_range.contains(column_named(entry.condition_column))
        return entry.rows_on(scan_range).select(
            is_recent.alias("is_recent"), F.inline(F.array(*values))
        )

    frequencies = (
        union_or_empty(spark, starmap(unpivot_values, entry_fields), _VALUE_SCHEMA)
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("column", "number", "digits", "text")
        .agg(
            F.expr("count_if(is_recent) AS recent"),
            F.expr("count_if(NOT is_recent) AS baseline"),
        )
    )
    indexed_columns = ((index, *column) for index, column in enumerate(columns))
    return (
        create_local_relation(
            spark, indexed_columns, f"column int, {KEY_SCHEMA}, column_name string"
        )
        .join(_distances(frequencies), "column", "left")
        .fillna(0, ["recent_count", "baseline_count", "new_values"])
        .drop("column")
    )


def _get_comparable_fields(df: DataFrame) -> list[StructField]:
    supported_types = StringType | BooleanType | NumericType
    return [
        f
        for f in df.schema
        if isinstance(f.dataType, supported_types) and not f.name.endswith("_id")
    ]


def _to_value_struct(field: StructField, column_index: int) -> Column:
    """Convert a column to a common struct type. ``digits`` keeps the precision a double loses."""
    value = column_named(field.name)
    data_type = field.dataType
    null = F.lit(None)
    is_numeric = isinstance(data_type, NumericType)
    is_exact = isinstance(data_type, IntegralType | DecimalType)
    digits = F.translate(value.cast("string"), ".", "") if is_exact else null
    return F.struct(
        F.lit(column_index).alias("column"),
        (value if is_numeric else null).cast("double").alias("number"),
        digits.cast("decimal(38,0)").alias("digits"),
        (null if is_numeric else value).cast("string").alias("text"),
    )


def _distances(frequencies: DataFrame) -> DataFrame:
    """Compute each column's totals and distribution distance from per-period value frequencies.

    A column may have as many distinct values as rows, so values are range-partitioned. Cumulative
    sums are computed within each partition, then offset by the total of the preceding partitions.
    """
    partitioned = materialize(
        frequencies.repartitionByRange("column", "number", "digits", F.xxhash64("text"))
        .drop("text")
        .withColumn("slice", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("column", "slice").sum("recent", "baseline")
    column_window = Window.partitionBy("column")
    partition_window = Window.partitionBy("column", "slice").orderBy("number", "digits")
    pmf, cdf = {}, {}
    for period in ("recent", "baseline"):
        subtotal = F.col(f"sum({period})")
        total_column = f"{period}_count"
        offset = F.sum(subtotal).over(column_window.orderBy("slice")) - subtotal
        subtotals = subtotals.withColumns(
            {
                total_column: F.sum(subtotal).over(column_window),
                f"{period}_before": offset,
            }
        )
        pmf[period] = F.try_divide(period, total_column)
        cumulative_count = F.col(f"{period}_before") + F.sum(period).over(
            partition_window
        )
        cdf[period] = F.try_divide(cumulative_count, total_column)
    is_numeric = F.col("number").isNotNull()
    difference = F.when(is_numeric, cdf["recent"] - cdf["baseline"])
    return (
        partitioned.join(F.broadcast(subtotals), ["column", "slice"])
        .withColumn("gap", F.abs(difference.otherwise(pmf["recent"] - pmf["baseline"])))
        .groupBy("column", "recent_count", "baseline_count")
        .agg(
            F.count_if(F.col("baseline") == 0).alias("new_values"),
            F.when(F.some(is_numeric), F.max("gap"))
            .otherwise(F.sum("gap") / 2)
            .alias("distance"),
        )
    )
