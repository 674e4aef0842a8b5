"""Approximate aggregations using fixed-size, mergeable sketches.

Each task sketches its own partition, so only sketches are shuffled regardless of input size.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tidemark.functions.dates import month_key
from tidemark.functions.names import column_named
from tidemark.operators.activity import with_event_date

# 2^14 registers give a standard error of 0.8% and use at most 16 KiB.
_REGISTER_BITS = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate a column of any type to a HyperLogLog sketch of its non-null values.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _REGISTER_BITS
    )


def distinct_estimate(column: Column) -> Column:
    """Aggregate a column to its estimated number of distinct non-null values."""
    return F.hll_sketch_estimate(distinct_sketch(column))


def estimate_daily_distinct(
    events_df: DataFrame, time_column: str, measures: Mapping[str, str]
) -> DataFrame:
    """Compute the exact row count and each measure's approximate distinct count per day."""
    return (
        with_event_date(events_df, time_column)
        .groupBy("date")
        .agg(
            F.count("*").alias("record_count"),
            *(
                distinct_estimate(F.col(column)).alias(name)
                for name, column in measures.items()
            ),
        )
    )


def build_daily_sketches(
    events_df: DataFrame, time_column: str, column: str
) -> DataFrame:
    """Build one ``sketch`` of ``column`` per day, to be stored for ``estimate_period_distinct``."""
    return (
        with_event_date(events_df, time_column)
        .filter(F.col(column).isNotNull())
        .groupBy("date")
        .agg(distinct_sketch(F.col(column)).alias("sketch"))
    )


def estimate_period_distinct(sketches_df: DataFrame, output_column: str) -> DataFrame:
    """Estimate weekly, monthly and overall distinct counts. Duplicate sketches have no effect."""
    period_starts = F.create_map(
        *(F.lit("week"), F.trunc("date", "week")),
        *(F.lit("month"), F.trunc("date", "month")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        sketches_df.select(
            "date", "sketch", F.explode(period_starts).alias("period_kind", "first_day")
        )
        .groupBy("period_kind", "first_day")
        .agg(
            F.coalesce("first_day", F.min("date")).alias("period_start"),
            F.count_distinct("date").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(output_column),
        )
        .drop("first_day")
    )


def find_heavy_hitters(
    events_df: DataFrame, time_column: str, column: str, min_support: float = 0.02
) -> DataFrame:
    """Find the most frequent values of ``column`` in each month.

    Includes every value whose fraction of rows is at least ``min_support``, and none whose
    fraction is below half of it.
    """
    num_candidates = math.ceil(2 / min_support)
    # Tracking twenty times as many values keeps the count error below a tenth of the threshold.
    top_values = F.call_function(
        "approx_top_k", F.col(column), F.lit(num_candidates), F.lit(20 * num_candidates)
    )
    return (
        with_event_date(events_df, time_column)
        .filter(F.col(column).isNotNull())
        .groupBy(F.trunc("date", "month").alias("first_day"))
        .agg(F.count("*").alias("month_rows"), top_values.alias("top_values"))
        .select(
            month_key("first_day").alias("month"),
            F.inline("top_values").alias(column, "estimated_rows"),
            "month_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("month_rows") * (0.75 * min_support))
    )


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Compute row, null and approximate distinct counts for each non-nested column in one scan."""
    statistics = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("record_count"),
            F.count_if(column_named(field.name).isNull()).alias("null_count"),
            distinct_estimate(column_named(field.name)).alias("distinct_estimate"),
        )
        for field in df.schema
        if not isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    return df.agg(F.array(*statistics).alias("statistics")).select(
        F.inline("statistics")
    )
