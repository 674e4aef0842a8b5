"""Archive old metric history rows while keeping all-time baselines available."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import DAY_KEY, TABLE_KEY
from tidemark.functions.numbers import round_for_report
from tidemark.operators.frames import with_source_labels
from tidemark.operators.series import (
    BASELINE_DAYS,
    max_per_day,
    trailing_average,
    filter_as_of,
)
from tidemark.sources.histories import MetricHistory
from tidemark.sources.tables import PartitionedTable

_STATE_PROPERTY = "tidemark.retention"

_SUMMARY_SCHEMA = """
    schema_name string, table_name string, archived_rows bigint, first_date date, peak_avg double,
    last_days array<struct<count_date: date, record_count: bigint>>, run int
"""


class RetentionManager:
    """Manages a history's ``<name>_archive`` and ``<name>_summary`` (one row per archived table).

    Both tables are partitioned by run ID. A run is committed once its ID is saved in the archive's
    table properties, and only then are rows deleted from the history. A restart therefore either
    rolls back an uncommitted run or completes a committed run's pending deletion.
    """

    def __init__(self, history: MetricHistory) -> None:
        spark = history.spark
        name = history.name
        schema = f"{history.schema}, run int"
        self.history = history.ensure()
        self.archive = PartitionedTable(
            spark, f"{name}_archive", schema, ["run", "month"]
        ).ensure()
        self.summaries = PartitionedTable(
            spark, f"{name}_summary", _SUMMARY_SCHEMA, ["run"]
        )
        self.summaries.ensure()
        self._settle()

    def expire(self, cutoff: date) -> None:
        """Move rows dated before ``cutoff`` to the archive, leaving other months untouched."""
        run_id, archived_before = self._settle()
        expired_df = self.history.read().filter(F.col("count_date") < cutoff)
        if (earliest_date := expired_df.agg(F.min("count_date")).first()[0]) is None:
            return
        self.archive.append(with_source_labels(expired_df, run=run_id + 1))
        if earliest_date >= archived_before:
            summary_df = _update_summaries(self._summaries(run_id), expired_df)
        else:
            # Rows backfilled before an earlier cutoff invalidate the stored averages, so recompute.
            summary_df = _update_summaries(
                self._summaries(run_id).limit(0), self.archive.read()
            )
        self.summaries.append(
            with_source_labels(summary_df.drop("added_rows"), run=run_id + 1)
        )
        self._note(run_id + 1, max(cutoff, archived_before), removing=cutoff)
        self._settle()

    def baselines(self, day: date) -> DataFrame:
        """Return each table's row counts, first date, and peak trailing average as of ``day``.

        The results cover both archived and retained rows without scanning the archive.
        """
        run_id, archived_before = self._settle()
        if day < archived_before:
            raise ValueError(
                f"{day} is among the days before {archived_before}, now archived"
            )
        return _update_summaries(
            self._summaries(run_id), self.history.read(), day
        ).select(
            *TABLE_KEY,
            (F.col("archived_rows") - F.col("added_rows")).alias("archived_rows"),
            F.col("added_rows").alias("kept_rows"),
            "first_date",
            round_for_report("peak_avg").alias("peak_avg"),
        )

    def _settle(self) -> tuple[int, date]:
        """Complete or roll back the last run; return the committed run ID and the latest cutoff."""
        run_id, cutoff, removing = self.archive.get_property(_STATE_PROPERTY) or (
            0,
            str(date.min),
            None,
        )
        self.archive.drop_partitions(
            [p for p in self.archive.partitions() if int(p[0]) > run_id]
        )
        self.summaries.drop_partitions(
            [p for p in self.summaries.partitions() if int(p[0]) != run_id]
        )
        if removing:
            self._remove_before(date.fromisoformat(removing))
            self._note(run_id, date.fromisoformat(cutoff))
        return run_id, date.fromisoformat(cutoff)

    def _note(self, run_id: int, cutoff: date, removing: date | None = None) -> None:
        self.archive.set_property(
            _STATE_PROPERTY, (run_id, str(cutoff), removing and str(removing))
        )

    def _remove_before(self, cutoff: date) -> None:
        ranges_df = (
            self.history.read()
            .groupBy("month")
            .agg(F.min("count_date"), F.max("count_date"))
        )
        affected = {
            month: last for month, first, last in ranges_df.collect() if first < cutoff
        }
        self.history.drop_partitions(
            (month,) for month, last in affected.items() if last < cutoff
        )
        if partial_months := [
            month for month, last in affected.items() if last >= cutoff
        ]:
            is_retained = F.col("month").isin(partial_months) & (
                F.col("count_date") >= cutoff
            )
            self.history.rewrite(self.history.read().filter(is_retained))
        self.history.analyze()

    def _summaries(self, run_id: int) -> DataFrame:
        return self.summaries.read().filter(F.col("run") == run_id).drop("run")


def _update_summaries(
    summary_df: DataFrame, history_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Incrementally update the summaries with newer history rows, counted in ``added_rows``.

    A summary's ``last_days`` only serve as lookback for the trailing averages of later days.
    """
    lookback_df = summary_df.select(
        *TABLE_KEY, F.inline("last_days"), F.lit(False).alias("is_added")
    )
    added_df = filter_as_of(history_df, as_of).select(
        *DAY_KEY, "record_count", F.lit(True).alias("is_added")
    )
    newest_first = F.sort_array(
        F.collect_list(F.struct("count_date", "record_count")), asc=False
    )
    trends_df = (
        max_per_day(lookback_df.unionByName(added_df), "record_count", "is_added")
        .withColumn("peak_avg", F.when(F.col("is_added"), trailing_average()))
        .groupBy(TABLE_KEY)
        .agg(
            F.max("peak_avg").alias("peak_avg"),
            F.slice(newest_first, 1, BASELINE_DAYS).alias("last_days"),
        )
    )
    counts_df = history_df.groupBy(TABLE_KEY).agg(
        F.count("*").alias("added_rows"), F.min("count_date").alias("first_date")
    )
    return (
        summary_df.drop("last_days")
        .unionByName(trends_df, allowMissingColumns=True)
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy(TABLE_KEY)
        .agg(
            F.sum(F.coalesce("archived_rows", "added_rows")).alias("archived_rows"),
            F.coalesce(F.sum("added_rows"), F.lit(0)).alias("added_rows"),
            F.min("first_date").alias("first_date"),
            F.max("peak_avg").alias("peak_avg"),
            F.max("last_days").alias("last_days"),
        )
    )
