"""Lookback extracts that are updated incrementally, without a full refresh."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import (
    DEFAULT_LOOKBACK_DAYS,
    DayRange,
    timestamp_literal,
    with_date_column,
)
from tidemark.functions.names import column_named
from tidemark.operators.frames import with_source_labels, union_all
from tidemark.operators.lookback import DATE_COLUMN, KEYED_SALES_COLUMNS, extract
from tidemark.sources.tables import PartitionedTable, to_schema_ddl, with_bucket
from tidemark.sources.workspace import materialize

_LAST_RUN_PROPERTY = "tidemark.last_run"

_SALE_SCHEMA = """
    sale_id bigint, event_date date, region string, sales double, quantity double,
    loaded_at timestamp_ntz, bucket int
"""

# Versions of a sale are ordered by these columns, in this order of precedence, with nulls first.
_VERSION_COLUMNS = ("loaded_at", DATE_COLUMN, "sales", "quantity", "region")


def roll_forward(
    source: DataFrame,
    target: str,
    run_time: datetime,
    days_lookback: int = DEFAULT_LOOKBACK_DAYS,
    *,
    date_column: str = DATE_COLUMN,
    arrival_column: str = "loaded_at",
    columns: Sequence[str] = KEYED_SALES_COLUMNS,
) -> DataFrame:
    """Drop expired partitions, append new rows as of ``run_time`` and return the updated target.

    The target is partitioned by date and run number, so existing rows are never rewritten. A run is
    committed once its number is saved as a table property. Partitions with a higher number come
    from an interrupted run and are dropped before their rows are appended again.

    The source must be append-only. Arrival timestamps are not used as a high-water mark because a
    file can land long after it was timestamped.
    """
    date_range = DayRange.lookback(run_time.date(), days_lookback)
    arrival_time = column_named(arrival_column)
    now = timestamp_literal(run_time)
    recent_df = with_date_column(
        source.filter(arrival_time <= now), date_column, date_column, within=date_range
    )
    extract_df = extract(recent_df, date_range, now, date_column, columns)
    schema = f"{to_schema_ddl(extract_df)}, run int"
    table = PartitionedTable(
        source.sparkSession, target, schema, [date_column, "run"]
    ).ensure()
    last_run, last_run_time = _get_last_run(table)
    if run_time < last_run_time:
        raise ValueError(f"{target} has already been advanced to {last_run_time}")

    partitions = set(table.partitions())
    start_date = date_range.first.isoformat()
    valid_partitions = {
        (day, run)
        for day, run in partitions
        if day >= start_date and int(run) <= last_run
    }
    table.drop_partitions(sorted(partitions - valid_partitions))
    new_df = (
        _find_missing_rows(extract_df, table.read(), date_column)
        if valid_partitions
        else extract_df
    )
    table.append(
        with_source_labels(new_df.withColumn("processing_time", now), run=last_run + 1)
    )
    table.set_property(
        _LAST_RUN_PROPERTY, {"number": last_run + 1, "time": run_time.isoformat()}
    )
    return table.read().select(*map(column_named, extract_df.columns))


def _find_missing_rows(
    source_df: DataFrame, target_df: DataFrame, date_column: str
) -> DataFrame:
    """Return source rows missing from the target, preserving duplicates.

    Only dates whose row count has increased are compared row by row.
    """
    date_col, source_df = column_named(date_column), source_df.drop("processing_time")
    target_df = target_df.select(*map(column_named, source_df.columns))
    source_counts, target_counts = (
        dict(df.groupBy(date_col).count().collect()) for df in (source_df, target_df)
    )
    has_new_rows = date_col.isin(
        [day for day in target_counts if source_counts.get(day, 0) > target_counts[day]]
    )
    new_dates_df = source_df.filter(
        date_col.isin(list(source_counts.keys() - target_counts.keys()))
    )
    return new_dates_df.union(
        source_df.filter(has_new_rows).exceptAll(target_df.filter(has_new_rows))
    )


def _get_last_run(table: PartitionedTable) -> tuple[int, datetime]:
    state = table.get_property(_LAST_RUN_PROPERTY)
    return (
        (state["number"], datetime.fromisoformat(state["time"]))
        if state
        else (0, datetime.min)
    )


class CurrentSales:
    """An extract containing only the latest version of each sale.

    If the latest version is outside the date range, it is kept in ``<name>_withdrawn`` as a
    tombstone so that a late-arriving older version cannot reinsert the sale. Both tables are split
    into ``num_buckets`` partitions by sale ID, so a small batch touches few partitions.
    """

    def __init__(self, spark: SparkSession, name: str, num_buckets: int = 16) -> None:
        self.target = PartitionedTable(spark, name, _SALE_SCHEMA, ["bucket"])
        self.withdrawn = PartitionedTable(
            spark, f"{name}_withdrawn", _SALE_SCHEMA, ["bucket"]
        )
        self._buckets = self.target.ensure().bucket_count(num_buckets)
        self.withdrawn.ensure()

    def read(self) -> DataFrame:
        """Return the sales currently in the extract."""
        return self.target.read().drop("bucket")

    def merge(self, batch_df: DataFrame, date_range: DayRange) -> None:
        """Insert, update and delete sales, keeping those whose latest version is in ``date_range``.

        Only changed buckets are rewritten. The result does not depend on how rows are split into
        batches, so an interrupted batch can safely be retried.
        """
        in_range = F.col(DATE_COLUMN).isNotNull() & date_range.contains(
            F.col(DATE_COLUMN)
        )
        changes_df = materialize(self._changes(batch_df, in_range))

        def filter_changes(condition: Column) -> DataFrame:
            return changes_df.filter(condition).select(self.target.read().columns)

        # Order matters: write a sale to one table before deleting it from the other.
        merge_key = ["sale_id", "bucket"]
        in_target = F.col("kept").isNotNull()
        self.withdrawn.upsert(
            filter_changes(~in_range & _differs_from("withdrawn")), merge_key
        )
        self.target.upsert(
            filter_changes(in_range & _differs_from("kept")),
            merge_key,
            filter_changes(~in_range & in_target),
        )
        self.withdrawn.delete(
            filter_changes(in_range & F.col("withdrawn").isNotNull()), merge_key
        )

    def forget(self, loaded_before: datetime, date_range: DayRange) -> None:
        """Purge tombstones older than ``loaded_before`` that are undated or precede ``date_range``.

        This limits the size of the withdrawn table. It is only safe once versions that old can no
        longer arrive.
        """
        is_old = F.col("loaded_at") < timestamp_literal(loaded_before)
        is_expired = F.col(DATE_COLUMN).isNull() | (
            F.col(DATE_COLUMN) < date_range.first
        )
        self.withdrawn.delete(
            self.withdrawn.read().filter(is_old & is_expired), ["sale_id", "bucket"]
        )

    def _changes(self, batch_df: DataFrame, in_range: Column) -> DataFrame:
        """Return each affected sale's latest version with its stored versions from both tables."""
        incoming_df = with_date_column(batch_df, DATE_COLUMN, DATE_COLUMN).to(
            self.read().schema
        )
        # As the date range advances, future-dated sales enter it and the oldest sales expire.
        eligible_df = self.withdrawn.read().filter(in_range)
        expired_df = self.target.read().filter(~in_range)
        candidates_df = materialize(
            union_all(
                [
                    with_bucket(incoming_df, ["sale_id"], self._buckets),
                    eligible_df,
                    expired_df,
                ]
            )
            .groupBy("sale_id", "bucket")
            .agg(F.max(F.struct(*_VERSION_COLUMNS)).alias("offered"))
        )
        joined_df = candidates_df
        for name, table in (("kept", self.target), ("withdrawn", self.withdrawn)):
            existing_df = table.read_beside(candidates_df).select(
                "sale_id", F.struct(*_VERSION_COLUMNS).alias(name)
            )
            joined_df = joined_df.join(existing_df, "sale_id", "left")
        latest_df = joined_df.withColumn(
            "newest", F.greatest("offered", "kept", "withdrawn")
        )
        return latest_df.select("sale_id", "bucket", "newest.*", "kept", "withdrawn")


def _differs_from(version_column: str) -> Column:
    return ~F.struct(*_VERSION_COLUMNS).eqNullSafe(F.col(version_column))
