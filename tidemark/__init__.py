"""Table-volume monitoring and lookback extracts on Apache Spark.

This package exports the API for the daily jobs. See ``operators``, ``models`` and
``streaming`` for additional reports, and ``plans`` for usage examples of each.
"""

from tidemark.functions import rules
from tidemark.functions.dates import DayRange
from tidemark.jobs.daily_counts import DailyCountMonitor
from tidemark.jobs.extracts import run_extract
from tidemark.jobs.incremental import CurrentSales, roll_forward
from tidemark.jobs.rule_profiles import RuleMonitor
from tidemark.operators.registry import registry_from_rows
from tidemark.operators.volume import Baseline, comparison_series, volume_report
from tidemark.sources.readers import CatalogSources, ParquetFolder

__all__ = [
    "Baseline",
    "CatalogSources",
    "CurrentSales",
    "DailyCountMonitor",
    "DayRange",
    "ParquetFolder",
    "RuleMonitor",
    "comparison_series",
    "registry_from_rows",
    "roll_forward",
    "rules",
    "run_extract",
    "volume_report",
]
