"""A copy of a feed, partitioned by day and free of redeliveries, so that a day is cheap to read."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import column_as_date, timestamp_literal
from tidemark.functions.names import column_named
from tidemark.sources.histories import with_month
from tidemark.sources.tables import PartitionedTable, to_schema_ddl
from tidemark.sources.workspace import materialize

logger = logging.getLogger(__name__)

_WRITE_LOG_SCHEMA = (
    "event_date date, seen_rows bigint, processing_time timestamp_ntz, month string"
)


class DailyCopy:
    """The table ``name``, partitioned by ``event_date``, and its log of loads, ``<name>_writes``.

    Of a day's rows with the same ``id_column``, the one that arrived last is kept. Rows without a
    time have a partition of their own. The feed must only ever gain rows.
    """

    def __init__(
        self,
        feed: DataFrame,
        name: str,
        id_column: str,
        time_column: str,
        arrival_column: str,
    ) -> None:
        if conflicts := {"event_date", "processing_time"} & set(
            map(str.lower, feed.columns)
        ):
            raise ValueError(
                f"The copy adds columns that the feed has already: {sorted(conflicts)}"
            )
        self._rows = feed.withColumn("event_date", column_as_date(feed, time_column))
        self._id = column_named(id_column)
        self._arrival = column_named(arrival_column)
        spark = feed.sparkSession
        schema = f"{to_schema_ddl(self._rows)}, processing_time timestamp_ntz"
        self.table = PartitionedTable(spark, name, schema, ["event_date"]).ensure()
        self.writes = PartitionedTable(
            spark, f"{name}_writes", _WRITE_LOG_SCHEMA, ["month"]
        ).ensure()

    def reload(self, run_time: datetime) -> int:
        """Overwrite partitions with new rows as of ``run_time`` and return yesterday's row count.

        A partition is logged only after it is written, so a restart retries interrupted writes.
        """
        now = timestamp_literal(run_time)
        event_date = F.col("event_date")
        source_df = self._rows.filter(self._arrival <= now).withColumn(
            "processing_time", now
        )
        logged_df = (
            self.writes.read()
            .groupBy(event_date)
            .max("seen_rows")
            .toDF("noted_day", "n")
        )
        is_current = event_date.eqNullSafe(F.col("noted_day")) & (
            F.col("seen_rows") <= F.col("n")
        )
        counts_df = source_df.groupBy(event_date, "processing_time").agg(
            F.count("*").alias("seen_rows")
        )
        changed_df = materialize(counts_df.join(logged_df, is_current, "anti"))
        if dates := [row.event_date for row in changed_df.collect()]:
            # Spark applies this rank limit before the shuffle, so heavily duplicated IDs are cheap.
            latest_first = Window.partitionBy(event_date, self._id).orderBy(
                self._arrival.desc()
            )
            self.table.replace_partitions(
                source_df.filter(
                    event_date.isin(dates) | (event_date.isNull() & (None in dates))
                )
                .withColumn("_rank", F.row_number().over(latest_first))
                .filter("_rank = 1")
                .drop("_rank")
            )
            self.writes.append(with_month(changed_df, "processing_time"))
        yesterday = run_time.date() - timedelta(days=1)
        count = self.table.read().filter(event_date == yesterday).count()
        logger.info("Wrote %d days; %s has %d rows", len(dates), yesterday, count)
        return count

    def summary(self) -> DataFrame:
        """Return each date's row count, dropped duplicates, latest timestamps and write count."""
        table_stats = self.table.read().groupBy("event_date")
        table_stats = table_stats.agg(
            F.count("*").alias("record_count"),
            F.max(self._arrival).alias("last_received"),
            F.max("processing_time").alias("processing_time"),
        )
        write_stats = self.writes.read().groupBy(
            F.col("event_date").alias("written_day")
        )
        write_stats = write_stats.agg(
            F.max("seen_rows").alias("seen"), F.count("*").alias("times_written")
        )
        return table_stats.join(
            write_stats, F.col("event_date").eqNullSafe(F.col("written_day"))
        ).select(
            "event_date",
            "record_count",
            (F.col("seen") - F.col("record_count")).alias("dropped_rows"),
            "last_received",
            "processing_time",
            "times_written",
        )
