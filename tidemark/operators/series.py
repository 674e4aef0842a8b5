"""Per-table daily time series derived from a history table, the input to every report.

History tables are append-only, so reruns can leave any number of rows per table and day. These
are deduplicated with map-side partial aggregation before repartitioning by table, so that each
table contributes at most one row per calendar day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.names import DAY_KEY, TABLE_KEY, quoted

BASELINE_DAYS = 7

_DAYS_PER_BLOCK = 16


def daily_series(history: DataFrame, until: date | None = None) -> DataFrame:
    """Return the maximum ``record_count`` per table and day, ignoring days after ``until``."""
    return max_per_day(filter_as_of(history, until), "record_count")


def max_per_day(df: DataFrame, *columns: str) -> DataFrame:
    """The maximum of each column per table and day, partitioned by table.

    This is ``groupBy(DAY_KEY).max()`` for the days that have a value. Most of a history row is the
    table's name, so a table's days are aggregated side by side in blocks and unpacked only after
    both shuffles. That moves a fifth of the bytes, and leaves later sorts little to do.
    """
    offset = F.pmod(F.unix_date("count_date"), F.lit(_DAYS_PER_BLOCK))

    def build_daily_max_array(column: str) -> Column:
        max_exprs = (
            f"max(if(offset = {i}, {quoted(column)}, NULL))"
            for i in range(_DAYS_PER_BLOCK)
        )
        return F.expr(f"array({', '.join(max_exprs)})").alias(column)

    return (
        df.withColumn("offset", offset)
        .groupBy(*TABLE_KEY, F.date_sub("count_date", "offset").alias("block_start"))
        .agg(*map(build_daily_max_array, columns))
        .repartition(*TABLE_KEY)
        .sortWithinPartitions(*TABLE_KEY, "block_start")
        .select(*TABLE_KEY, "block_start", F.posexplode(F.arrays_zip(*columns)))
        .select(
            *TABLE_KEY, F.date_add("block_start", "pos").alias("count_date"), "col.*"
        )
        .dropna(how="all", subset=columns)
    )


def deduplicate_by_max_count(history: DataFrame) -> DataFrame:
    """Keep the full row with the highest count per table and day in a count or profile history.

    Ties are broken by the highest values in the remaining columns. ``month`` is dropped because it
    can be derived from the date.
    """
    other_columns = history.drop(*DAY_KEY, "record_count", "month").columns
    max_count_row = F.max(F.struct("record_count", *other_columns)).alias("fullest")
    # Group by date first: this is a sort-based aggregate and the history is already in date order.
    return (
        history.groupBy("count_date", *TABLE_KEY)
        .agg(max_count_row)
        .select(*DAY_KEY, "fullest.*")
    )


def filter_as_of(history: DataFrame, as_of_date: date | None) -> DataFrame:
    """Drop rows after ``as_of_date``, if given, so that backdated reports exclude later data."""
    return (
        history
        if as_of_date is None
        else history.filter(F.col("count_date") <= as_of_date)
    )


def table_date_window() -> WindowSpec:
    """Return a window partitioned by table and ordered by date."""
    return Window.partitionBy(*TABLE_KEY).orderBy("count_date")


def trailing_average(baseline_days: int = BASELINE_DAYS) -> Column:
    """Average a table's count over the ``baseline_days`` recorded days before each row.

    The window is row-based, so gaps extend the date range it covers.
    """
    return F.avg("record_count").over(
        table_date_window().rowsBetween(-baseline_days, -1)
    )


def value_on(day: date, column: str) -> Column:
    """Aggregate a table's series to its value on ``day``, or null if the day is not recorded."""
    return F.max(F.when(F.col("count_date") == day, F.col(column)))
