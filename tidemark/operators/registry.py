"""The registry of monitored tables and their date columns.

The registry is configuration. Each entry needs its own scan, so the entries are collected to the
driver to build the query plans. Rows of the monitored tables are never collected.
"""

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.dates import DayRange, days_between
from tidemark.functions.names import DAY_KEY, TABLE_KEY, column_named, quoted
from tidemark.operators.frames import union_or_empty, with_source_labels, union_all
from tidemark.parallel import map_concurrently
from tidemark.sources.literals import create_local_relation
from tidemark.sources.readers import Sources

logger = logging.getLogger(__name__)

KEY_SCHEMA = "schema_name string, table_name string"
ENTRY_SCHEMA = f"{KEY_SCHEMA}, condition_column string"
_PARTITION_COLUMNS = ("day_partition", "month_partition")
_FULL_ENTRY_SCHEMA = f"{ENTRY_SCHEMA}, day_partition string, month_partition string"
REGISTRY_SCHEMA = f"{_FULL_ENTRY_SCHEMA}, last_updated date"

_ROW_DAYS_SCHEMA = f"{KEY_SCHEMA}, count_date date"

_DAY_COUNT_QUERY = """
    SELECT count(*) AS record_count FROM {table} WHERE CAST(IDENTIFIER(:column) AS DATE) = :day
"""


class EntryStatus(StrEnum):
    """Validation status of a registry entry."""

    OK = "ok"
    UNKNOWN_TABLE = "unknown_table"
    UNKNOWN_COLUMN = "unknown_column"
    NOT_TEMPORAL = "not_temporal"


@dataclass(frozen=True, eq=False)
class RegistryEntry:
    """A registry entry and its table's DataFrame, if the table exists.

    If the table is partitioned by the day or month of its condition column, specifying that
    partition column enables partition pruning for date range counts. It may hold an ISO string
    (``2024-02-29``, ``2024-02``), an integer (20240229, 202402) or a date (the first of the month
    for month partitions).
    """

    schema_name: str
    table_name: str
    condition_column: str
    rows: DataFrame | None
    day_partition: str | None = None
    month_partition: str | None = None

    @property
    def key(self) -> tuple[str, str]:
        """The schema and table name."""
        return self.schema_name, self.table_name

    @property
    def outcome(self) -> EntryStatus:
        """The status: OK if the table exists and has a date or timestamp column of the exact name."""
        if self.rows is None:
            return EntryStatus.UNKNOWN_TABLE
        if self.condition_column not in self.rows.columns:
            return EntryStatus.UNKNOWN_COLUMN
        column_type = self.rows.schema[self.condition_column].dataType
        if not isinstance(column_type, DateType | TimestampType | TimestampNTZType):
            return EntryStatus.NOT_TEMPORAL
        return EntryStatus.OK

    def rows_on(self, date_range: DayRange) -> DataFrame:
        """Return the table's rows within ``date_range``, pruning partitions where possible."""
        df = self.rows.filter(date_range.contains(column_named(self.condition_column)))
        for name, date_format in (
            (self.day_partition, "%Y-%m-%d"),
            (self.month_partition, "%Y-%m"),
        ):
            if name in df.columns:
                df = df.filter(
                    _partition_filter(df.schema[name], date_format, date_range)
                )
            elif name is not None:
                logger.warning(
                    "%r.%r has no column %r, so all of it is read", *self.key, name
                )
        return df

    def row_days(self, within: DayRange | None = None) -> DataFrame:
        """Return the table key and ``count_date`` of each row, optionally within a date range."""
        row_date = column_named(self.condition_column).cast("date")
        df = self.rows if within is None else self.rows_on(within)
        return self.label(df.select(row_date.alias("count_date")))

    def label(self, metrics_df: DataFrame) -> DataFrame:
        """Prepend the schema and table name columns to ``metrics_df``."""
        return with_source_labels(
            metrics_df, schema_name=self.schema_name, table_name=self.table_name
        )


def _partition_filter(
    partition_field: StructField, date_format: str, date_range: DayRange
) -> Column:
    column = column_named(partition_field.name)
    bounds = (date_range.first, date_range.last)
    lower, upper = (day.strftime(date_format) for day in bounds)
    if isinstance(partition_field.dataType, StringType):
        return column.between(lower, upper)
    if isinstance(partition_field.dataType, IntegralType):
        return column.between(
            *(int(bound.replace("-", "")) for bound in (lower, upper))
        )
    period_starts = (
        datetime.strptime(bound, date_format).date() for bound in (lower, upper)
    )
    return DayRange(*period_starts).contains(column)


def registry_from_rows(
    spark: SparkSession, entries: Iterable[Sequence[str | None]], last_updated: date
) -> DataFrame:
    """Build a registry from (schema, table, date column) rows with the given ``last_updated``.

    A row may also include ``day_partition`` and ``month_partition``; see ``RegistryEntry``.
    """
    padded_rows = ((*entry, None, None)[:5] for entry in entries)
    return create_local_relation(spark, padded_rows, _FULL_ENTRY_SCHEMA).withColumn(
        "last_updated", F.lit(last_updated)
    )


def build_table_keys(spark: SparkSession, keys: Iterable[tuple[str, str]]) -> DataFrame:
    """Build a DataFrame of configured (schema, table) pairs to join with a history table."""
    return create_local_relation(spark, keys, KEY_SCHEMA)


def filter_by_tables(history: DataFrame, keys: Iterable[tuple[str, str]]) -> DataFrame:
    """Filter ``history`` to the configured tables. The key list is small enough to broadcast."""
    return history.join(
        F.broadcast(build_table_keys(history.sparkSession, keys)), TABLE_KEY, "semi"
    )


def build_date_spine(
    spark: SparkSession, keys: Iterable[tuple[str, str]], date_range: DayRange
) -> DataFrame:
    """Build one row for each configured table and each date in ``date_range``."""
    return build_table_keys(spark, keys).withColumn("count_date", date_range.each_day())


def get_count_date_ranges(df: DataFrame) -> dict[tuple[str, str], DayRange]:
    """Collect the earliest and latest ``count_date`` of each configured table in ``df``."""
    bounds_df = df.groupBy(TABLE_KEY).agg(F.min("count_date"), F.max("count_date"))
    return {
        (schema, table): DayRange(*bounds)
        for schema, table, *bounds in bounds_df.collect()
    }


def find_missing_days(
    history: DataFrame, keys: Collection[tuple[str, str]], date_range: DayRange
) -> DataFrame:
    """Return the rows of ``build_date_spine`` that are not yet in ``history``."""
    recorded_df = filter_by_tables(history, keys).select(DAY_KEY).distinct()
    return build_date_spine(history.sparkSession, keys, date_range).join(
        recorded_df, DAY_KEY, "anti"
    )


def get_latest_entries(registry_df: DataFrame) -> DataFrame:
    """Return the latest entry for each table, breaking ties by ascending ``condition_column``."""
    latest_entry = F.min(
        F.struct(-F.unix_date("last_updated"), "condition_column", *_PARTITION_COLUMNS)
    )
    config_columns = (
        latest_entry[name].alias(name)
        for name in ("condition_column", *_PARTITION_COLUMNS)
    )
    return _with_partition_columns(registry_df).groupBy(TABLE_KEY).agg(*config_columns)


def resolve_entries(registry_df: DataFrame, sources: Sources) -> list[RegistryEntry]:
    """Look up the table of every distinct entry, including invalid entries."""
    rows = (
        _with_partition_columns(registry_df)
        .select(*TABLE_KEY, "condition_column", *_PARTITION_COLUMNS)
        .collect()
    )
    partition_columns = {row[:3]: row[3:] for row in sorted(rows, key=repr)}
    return map_concurrently(
        sources.spark,
        lambda key: RegistryEntry(
            *key, sources.find(*key[:2]), *partition_columns[key]
        ),
        sorted(partition_columns),
    )


def _with_partition_columns(registry_df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in _PARTITION_COLUMNS if name not in registry_df.columns
    ]
    return registry_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )


def get_usable_entries(registry_df: DataFrame, sources: Sources) -> list[RegistryEntry]:
    """Return the latest entry for each table, logging and skipping it if it is invalid."""
    usable_entries = []
    for entry in resolve_entries(get_latest_entries(registry_df), sources):
        if entry.outcome is EntryStatus.OK:
            usable_entries.append(entry)
        else:
            logger.warning(
                "Skipping %r.%r by %r: %s",
                *entry.key,
                entry.condition_column,
                entry.outcome,
            )
    return usable_entries


def count_day(entry: RegistryEntry, day: date) -> DataFrame:
    """Count the table's rows on ``day``. Table, column and day are bound as query parameters."""
    return entry.rows.sparkSession.sql(
        _DAY_COUNT_QUERY,
        args={"column": quoted(entry.condition_column), "day": day},
        table=entry.rows_on(DayRange.ending(day)),
    )


def count_days(row_date_dfs: Iterable[DataFrame], spine_df: DataFrame) -> DataFrame:
    """Count ``RegistryEntry.row_days`` output into one history row per table and day in the spine.

    Days with no rows get a count of zero, since those are the most important days to monitor.
    """
    row_dates_df = union_or_empty(spine_df.sparkSession, row_date_dfs, _ROW_DAYS_SCHEMA)
    counts_df = row_dates_df.groupBy(DAY_KEY).agg(F.count("*").alias("record_count"))
    return (
        spine_df.join(counts_df, DAY_KEY, "left")
        .fillna(0, "record_count")
        .withColumn("condition_date", F.col("count_date"))
    )


def validate_entries(registry_df: DataFrame, sources: Sources, day: date) -> DataFrame:
    """Return each distinct entry, even if superseded, with its ``day`` count or failure reason."""
    failures, count_dfs = [], []
    for entry in resolve_entries(registry_df, sources):
        column = entry.condition_column
        outcome = entry.outcome.value
        if entry.outcome is EntryStatus.OK:
            count_df = count_day(entry, day)
            count_dfs.append(
                entry.label(
                    with_source_labels(
                        count_df, condition_column=column, outcome=outcome
                    )
                )
            )
        else:
            failures.append((*entry.key, column, outcome, None))
    schema = f"{ENTRY_SCHEMA}, outcome string, record_count bigint"
    return union_all(
        [create_local_relation(sources.spark, failures, schema), *count_dfs]
    )


def compute_date_ranges(
    registry_df: DataFrame, sources: Sources, run_day: date
) -> DataFrame:
    """Compute each usable table's row count, date range and freshness in one single-column scan."""
    spark = sources.spark
    row_date = F.col("count_date")
    entries = get_usable_entries(registry_df, sources)
    ranges_df = (
        union_or_empty(spark, (entry.row_days() for entry in entries), _ROW_DAYS_SCHEMA)
        .groupBy(TABLE_KEY)
        .agg(
            F.min(row_date).alias("earliest_date"),
            F.max(row_date).alias("latest_date"),
            F.count("*").alias("total_records"),
            F.count_if(row_date.isNull()).alias("null_dates"),
            F.count_if(row_date > run_day).alias("future_rows"),
            days_between(
                F.max(F.when(row_date <= run_day, row_date)), F.lit(run_day)
            ).alias("days_behind"),
        )
    )
    return (
        build_table_keys(spark, (entry.key for entry in entries))
        .join(ranges_df, TABLE_KEY, "left")
        .fillna(0, ["total_records", "null_dates", "future_rows"])
    )
