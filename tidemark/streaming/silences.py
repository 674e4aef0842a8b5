"""Event gap detection for feed outages too short to show in a daily count."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.dates import month_key, seconds_between
from tidemark.sources.tables import PartitionedTable, to_schema_ddl
from tidemark.streaming.runtime import start


class EventGapDetector:
    """Detects gaps longer than ``tolerance`` between consecutive events, grouped by ``feed_column``.

    Events are grouped into tumbling windows of length ``tolerance``. A longer gap cannot fit inside
    one window, so only each window's first and last event times are stored, regardless of volume.
    A late event updates its window, which shortens, splits or removes the gap it falls in.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        feed_column: str,
        tolerance: timedelta = timedelta(hours=6),
    ) -> None:
        self.spark = spark
        self.table = table
        self.feed = feed_column
        self.tolerance = tolerance

    def track(
        self,
        event_stream: DataFrame,
        time_column: str,
        checkpoint_location: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that upserts each window's first and last event times into the table."""
        time_window = F.window(
            time_column, f"{self.tolerance.total_seconds():f} seconds"
        )
        windowed_df = (
            event_stream.dropna(subset=[self.feed, time_column])
            .groupBy(self.feed, time_window)
            .agg(
                F.min(time_column).alias("first_event"),
                F.max(time_column).alias("last_event"),
            )
            .withColumn("slot", F.col("window.start"))
            .withColumn("month", month_key(F.col("slot").cast("date")))
            .drop("window")
        )
        window_table = PartitionedTable(
            self.spark, self.table, to_schema_ddl(windowed_df), ["month"]
        ).ensure()
        key_columns = [self.feed, "slot", "month"]
        writer = windowed_df.writeStream.outputMode("update")
        writer = writer.foreachBatch(
            lambda batch_df, _: window_table.upsert(batch_df, key_columns)
        )
        return start(self.spark, writer, checkpoint_location, trigger_interval)

    def silences(self) -> DataFrame:
        """Return the gaps longer than ``tolerance`` in the events processed so far."""
        previous_event = F.lag("last_event").over(
            Window.partitionBy(self.feed).orderBy("slot")
        )
        gap_start = F.col("silent_from")
        gap_end = F.col("silent_until")
        return (
            self.spark.table(self.table)
            .select(
                self.feed,
                previous_event.alias("silent_from"),
                F.col("first_event").alias("silent_until"),
            )
            .filter(gap_end - gap_start > F.lit(self.tolerance))
            .withColumn("silent_seconds", seconds_between(gap_start, gap_end))
        )
