"""The stored metric histories: one row per table and day, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import DayRange, month_key
from tidemark.functions.names import DAY_KEY
from tidemark.sources.tables import PartitionedTable

# record_count is the number of rows that a table received on count_date.
COUNT_HISTORY_SCHEMA = """
    schema_name string, table_name string, record_count bigint,
    count_date date, condition_date date, month string
"""

# record_count is the table's total row count on count_date.
PROFILE_HISTORY_SCHEMA = """
    schema_name string, table_name string, record_count bigint,
    count_date date, condition_ratio double, month string
"""

_PARTITION_MISMATCH_PROPERTY = "tidemark.has_misfiled_rows"


class MetricHistory(PartitionedTable):
    """A metric history table that prunes month partitions when reading a date range."""

    def __init__(self, spark: SparkSession, name: str, schema: str) -> None:
        super().__init__(spark, name, schema, partition_by=["month"])

    def start_from(self, seed_df: DataFrame) -> None:
        """Seed the table from an earlier history. Idempotent: days already stored are skipped."""
        if self.partitions():
            seed_df = seed_df.join(
                self.read().select(DAY_KEY).distinct(), DAY_KEY, "anti"
            )
        self.load(seed_df)

    def load(self, df: DataFrame) -> None:
        """Append history rows unchanged, preserving duplicates and ``month`` values.

        If any row's ``month`` does not match its ``count_date``, partition pruning is disabled
        until the next ``replace_all`` so that reads never miss a recorded day.
        """
        month_bounds = df.groupBy("month").agg(
            month_key(F.min("count_date")), month_key(F.max("count_date"))
        )
        if not all(
            month == first == last for month, first, last in month_bounds.collect()
        ):
            self.set_property(_PARTITION_MISMATCH_PROPERTY, True)
        self.append(df, clustered=True)

    def record(self, metrics: DataFrame) -> None:
        """Append new metrics, deriving the ``month`` partition from ``count_date``."""
        self.append(with_month(metrics))

    def correct(self, metrics: DataFrame) -> None:
        """Upsert metrics by table and day."""
        key = (
            DAY_KEY
            if self.get_property(_PARTITION_MISMATCH_PROPERTY)
            else [*DAY_KEY, "month"]
        )
        self.upsert(with_month(metrics), key)

    def replace_all(self, metrics: DataFrame) -> None:
        """Overwrite the history with metrics derived from it. Safe to interrupt at any point."""
        self.rewrite(with_month(metrics), self.partitions())
        self.set_property(_PARTITION_MISMATCH_PROPERTY, False)

    def on_days(self, days: DayRange) -> DataFrame:
        """Return the rows whose ``count_date`` falls within ``days``."""
        df = self.read().filter(days.contains(F.col("count_date")))
        if self.get_property(_PARTITION_MISMATCH_PROPERTY):
            return df
        first_month = month_key(F.lit(days.first))
        last_month = month_key(F.lit(days.last))
        return df.filter(F.col("month").between(first_month, last_month))


def with_month(df: DataFrame, date_column: str = "count_date") -> DataFrame:
    """Add the ``month`` partition column."""
    return df.withColumn("month", month_key(date_column))
