"""Maintenance for both history tables: load historical rows and deduplicate after reruns."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.series import deduplicate_by_max_count
from tidemark.sources.histories import MetricHistory

LOAD_SUMMARY_SCHEMA = """
    appended_rows bigint, catalog_rows bigint, month_count bigint, size_bytes bigint
"""


class LoadSummary(NamedTuple):
    """A batch's row count and the history table's statistics right after loading it."""

    appended_rows: int
    catalog_rows: int
    month_count: int
    size_bytes: int


def load_batch(history: MetricHistory, batch_df: DataFrame) -> LoadSummary:
    """Append rows unchanged, creating the history table if needed, and refresh its statistics."""
    history.ensure().load(batch_df)
    history.analyze()
    stats = history.statistics()
    months_df = history.read().select(F.trunc("count_date", "month")).distinct()
    return LoadSummary(
        batch_df.count(), stats.row_count, months_df.count(), stats.size_bytes
    )


def compact(history: MetricHistory) -> None:
    """Deduplicate a history, keeping the one row per table and day that reports use."""
    history.replace_all(deduplicate_by_max_count(history.read()))
    history.analyze()
