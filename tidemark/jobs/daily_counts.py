"""Daily row count monitoring for registered tables."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.dates import DayRange
from tidemark.functions.names import DAY_KEY
from tidemark.operators.frames import union_all
from tidemark.operators.registry import (
    REGISTRY_SCHEMA,
    RegistryEntry,
    count_days,
    get_count_date_ranges,
    get_latest_entries,
    filter_by_tables,
    build_date_spine,
    find_missing_days,
    get_usable_entries,
)
from tidemark.operators.volume import Baseline, volume_report, with_stored_columns
from tidemark.sources.histories import COUNT_HISTORY_SCHEMA, MetricHistory, with_month
from tidemark.sources.readers import Sources
from tidemark.sources.tables import PartitionedTable
from tidemark.sources.workspace import materialize

logger = logging.getLogger(__name__)


class DailyCountMonitor:
    """Maintains a table registry and its row count history, creating both if missing.

    Tables are counted in batches of ``tables_per_write`` to limit the query plan size and the work
    lost if a run is interrupted.
    """

    def __init__(
        self,
        sources: Sources,
        registry: str = "metrics.table_registry",
        history: str = "metrics.count_history",
        tables_per_write: int = 20,
    ) -> None:
        spark = sources.spark
        self.sources = sources
        self.registry = PartitionedTable(
            spark, registry, REGISTRY_SCHEMA, ["last_updated"]
        )
        self.history = MetricHistory(spark, history, COUNT_HISTORY_SCHEMA)
        self.tables_per_write = tables_per_write
        self._usable_keys: list[tuple[str, str]] | None = None
        self.registry.ensure()
        self.history.ensure()

    def run(self, entries_df: DataFrame, run_day: date) -> DataFrame:
        """Save the registry, record yesterday's counts and return yesterday's report."""
        yesterday = run_day - timedelta(days=1)
        self.register(entries_df, run_day)
        self.record(DayRange.ending(yesterday))
        return self.report(yesterday)

    def register(self, entries_df: DataFrame, run_day: date) -> None:
        """Overwrite the registry with the latest entry per table, stamped with ``run_day``."""
        self.registry.replace(
            get_latest_entries(entries_df).withColumn("last_updated", F.lit(run_day))
        )
        self._usable_keys = None

    def record(self, date_range: DayRange) -> DataFrame:
        """Record missing daily counts for usable tables in ``date_range`` and return the new rows.

        Existing counts are never updated, and tables with no missing dates are not scanned.
        """
        entries = self._open_tables()
        missing_df = materialize(
            find_missing_days(self.history.on_days(date_range), entries, date_range)
        )
        ranges_by_table = get_count_date_ranges(missing_df)
        logger.info(
            "Counting %d of %d usable tables", len(ranges_by_table), len(entries)
        )
        for keys in batched(sorted(ranges_by_table), self.tables_per_write):
            date_dfs = (entries[key].row_days(ranges_by_table[key]) for key in keys)
            self.history.record(
                count_days(date_dfs, filter_by_tables(missing_df, keys))
            )
        self.history.analyze()
        history_df = self.recorded(date_range)
        return history_df.join(missing_df, DAY_KEY, "semi").select(history_df.columns)

    def recount(self, date_range: DayRange) -> DataFrame:
        """Recount ``date_range`` to include late-arriving rows; return old and new daily counts.

        All corrections are written together, so each month partition is rewritten at most once,
        and only if it needs correcting.
        """
        spark = self.sources.spark
        entries = self._open_tables()

        def count_batch(keys: Sequence[tuple[str, str]]) -> DataFrame:
            date_dfs = (entries[key].row_days(date_range) for key in keys)
            return materialize(
                count_days(date_dfs, build_date_spine(spark, keys, date_range))
            )

        counts_df = union_all(
            map(count_batch, list(batched(entries, self.tables_per_write)) or [()])
        )
        values = F.struct("record_count", "condition_date", "month")
        existing = self.recorded(date_range).groupBy(DAY_KEY)
        existing = existing.agg(
            F.max(values).alias("stored"), F.count("*").alias("stored_rows")
        )
        joined_df = materialize(with_month(counts_df).join(existing, DAY_KEY, "left"))
        updates_df = joined_df.filter(
            ~values.eqNullSafe(F.col("stored")) | (F.col("stored_rows") > 1)
        )
        if not updates_df.isEmpty():
            self.history.correct(updates_df.select(counts_df.columns))
        self.history.analyze()
        previous = F.col("previous_count")
        current = F.col("record_count")
        change = F.when(previous.isNull(), "inserted").when(
            previous == current, "unchanged"
        )
        return (
            self.recorded(date_range)
            .join(
                joined_df.selectExpr(*DAY_KEY, "stored.record_count AS previous_count"),
                DAY_KEY,
            )
            .select(
                *DAY_KEY,
                previous,
                current,
                change.otherwise("updated").alias("change_kind")
            )
        )

    def recorded(self, date_range: DayRange) -> DataFrame:
        """Return the history rows for usable tables within ``date_range``."""
        return filter_by_tables(
            self.history.on_days(date_range), self._usable_keys or self._open_tables()
        )

    def report(
        self,
        report_date: date,
        baseline: Baseline = Baseline.PEAK,
        stored_columns: bool = False,
    ) -> DataFrame:
        """Build the volume report for every table in the history, including unregistered ones.

        ``condition_date`` is the report date, or the history's value if ``stored_columns`` is set.
        """
        report_df = volume_report(self.history.read(), report_date, baseline)
        if stored_columns:
            return with_stored_columns(report_df, self.history.read(), report_date)
        return report_df.withColumn("condition_date", F.lit(report_date))

    def _open_tables(self) -> dict[tuple[str, str], RegistryEntry]:
        """Reload the usable tables to pick up files added since the last count."""
        entries = {
            entry.key: entry
            for entry in get_usable_entries(self.registry.read(), self.sources)
        }
        self._usable_keys = list(entries)
        return entries
