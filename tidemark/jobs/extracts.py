"""Lookback extracts that fully refresh their target on every run."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.dates import (
    DEFAULT_LOOKBACK_DAYS,
    DayRange,
    timestamp_literal,
    with_date_column,
)
from tidemark.functions.names import storage_name
from tidemark.operators import lookback
from tidemark.operators.frames import union_or_empty
from tidemark.operators.registry import KEY_SCHEMA, RegistryEntry, get_usable_entries
from tidemark.parallel import map_concurrently
from tidemark.sources.files import iter_source_locations
from tidemark.sources.readers import Sources
from tidemark.sources.tables import replace_table
from tidemark.sources.workspace import materialize

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = "earliest_date date, latest_date date, total_records bigint"


class ExtractSummary(NamedTuple):
    """The date range and row count of a saved extract."""

    earliest_date: date | None
    latest_date: date | None
    total_records: int


def run_extract(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime,
    days_lookback: int = DEFAULT_LOOKBACK_DAYS,
    *,
    path: str | None = None,
    date_column: str = lookback.DATE_COLUMN,
    columns: Sequence[str] = lookback.SALES_COLUMNS,
) -> ExtractSummary:
    """Overwrite table ``target`` with the rows of table ``source`` in the lookback window.

    The target is an external table at ``path`` if one is given, and a managed table otherwise.
    Returns a summary of the saved data. Exceptions propagate to the caller.
    """
    source_df = spark.table(source)
    _validate_target_is_not_source(source_df, target)
    date_range = DayRange.lookback(run_time.date(), days_lookback)
    recent_df = lookback.extract(
        source_df, date_range, timestamp_literal(run_time), date_column, columns
    )
    saved_df = replace_table(recent_df, target, path)
    summary = ExtractSummary(*lookback.date_range_stats(saved_df, date_column).first())
    logger.info("%s holds days from %s to %s in %d rows", target, *summary)
    return summary


def publish_extract(
    source: DataFrame,
    date_column: str,
    target: str,
    folder: str,
    run_day: date,
    days_lookback: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Publish recent rows, unchanged, to ``folder`` as plain Parquet for external consumers.

    Returns the data read back from ``folder`` after checking that its row count matches table
    ``target``. A source failure leaves the existing data intact, and a folder containing unrelated
    files is rejected; see ``replace_table``.
    """
    _validate_target_is_not_source(source, target)
    recent_df = with_date_column(
        source, date_column, "_day", DayRange.lookback(run_day, days_lookback)
    )
    table_df = replace_table(recent_df.drop("_day"), target, folder)
    parquet_df = source.sparkSession.read.parquet(folder)
    if table_df.count() != parquet_df.count():
        raise RuntimeError(f"{target} and {folder} hold different numbers of rows")
    return parquet_df


def run_audited_extract(
    sales_df: DataFrame,
    target: str,
    quarantine: str,
    run_time: datetime,
    days_lookback: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Save the extract and quarantine rows with a missing or unparseable date.

    Returns source row counts by outcome, after reconciling them against both output tables.
    """
    date_range = DayRange.lookback(run_time.date(), days_lookback)
    outputs = {
        target: lookback.extract(sales_df, date_range, timestamp_literal(run_time)),
        quarantine: lookback.filter_undated_rows(sales_df, date_range),
    }
    for table in outputs:
        _validate_target_is_not_source(sales_df, table)
    actual_counts = map_concurrently(
        sales_df.sparkSession,
        lambda table: replace_table(outputs[table], table).count(),
        outputs,
    )
    counts_df = materialize(lookback.count_by_outcome(sales_df, date_range))
    by_outcome = dict(counts_df.select("fate", "row_count").collect())
    expected_counts = [
        by_outcome["kept"],
        by_outcome["missing"] + by_outcome["unreadable"],
    ]
    if actual_counts != expected_counts:
        raise RuntimeError(
            f"{list(outputs)} hold {actual_counts} rows, but {expected_counts} were counted"
        )
    return counts_df


def extract_registered(
    registry: DataFrame,
    sources: Sources,
    database: str,
    run_time: datetime,
    days_lookback: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite ``<database>.<schema>__<table>`` with the recent rows of each usable table.

    All source columns are preserved. Returns the date range and row count of each saved table.
    """
    date_range = DayRange.lookback(run_time.date(), days_lookback)

    def extract_table(entry: RegistryEntry) -> DataFrame:
        column = entry.condition_column
        recent_df = lookback.filter_recent_rows(
            entry.rows, date_range, timestamp_literal(run_time), column
        )
        saved_df = replace_table(recent_df, f"{database}.{storage_name(*entry.key)}")
        return entry.label(lookback.date_range_stats(saved_df, column))

    summaries = map_concurrently(
        sources.spark, extract_table, get_usable_entries(registry, sources)
    )
    return union_or_empty(sources.spark, summaries, f"{KEY_SCHEMA}, {SUMMARY_SCHEMA}")


def _validate_target_is_not_source(source: DataFrame, target: str) -> None:
    """Raise ``ValueError`` if the source is the target table, under any name, or a view of it."""
    spark = source.sparkSession
    if not spark.catalog.tableExists(target):
        return
    target_df = spark.table(target)
    source_paths = [f"{root}/" for root in iter_source_locations(source)]
    target_paths = tuple(f"{root}/" for root in iter_source_locations(target_df))
    if target_df.sameSemantics(source) or any(
        root.startswith(target_paths) for root in source_paths
    ):
        raise ValueError(f"The target {target} is the source of the extract")
