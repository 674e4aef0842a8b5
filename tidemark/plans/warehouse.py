"""Warehouse tables, profiling rules and run dates shared by the plans."""

from collections.abc import Callable, Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions import rules
from tidemark.functions.dates import DayRange
from tidemark.operators.frames import with_source_labels, union_all
from tidemark.parallel import map_concurrently
from tidemark.sources.readers import ParquetFolder

RUN_DAY = date(2024, 3, 1)
RUN_TIME = datetime.combine(RUN_DAY, time(12))
YESTERDAY = RUN_DAY - timedelta(days=1)
LOOKBACK = DayRange.lookback(RUN_DAY)
LAST_MONTH = DayRange(YESTERDAY.replace(day=1), YESTERDAY)

SOURCE_TABLES = (
    "feature_usage",
    "regional_sales",
    "payments",
    "parties",
    "accounts",
    "support_cases",
    "identity_checks",
    "report_runs",
)

ACTIVITY_MEASURES = {
    "unique_party_count": "party_id",
    "unique_feature_count": "feature",
}


def open_warehouse(spark: SparkSession, data_dir: str) -> ParquetFolder:
    """Return a reader for ``data_dir`` that limits registries and rule lists to source tables."""
    return ParquetFolder(spark, data_dir, monitored=SOURCE_TABLES)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return open_warehouse(spark, data_dir).read(table_name)


def union_per_table(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    transform: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Union the results of ``transform(name, df)`` for each table, labelled with ``table_name``."""

    def transform_and_label(name: str) -> DataFrame:
        return with_source_labels(
            transform(name, read(spark, data_dir, name)), table_name=name
        )

    return union_all(map_concurrently(spark, transform_and_label, table_names))


def standard_rules(run_day: date = RUN_DAY) -> dict[str, rules.Rule]:
    """Return the profiling rule for each table."""
    return {
        "crm.accounts": rules.equals("status", "active"),
        "crm.support_cases": rules.is_recent("created_date", run_day, days=30),
        "finance.payments": rules.greater_than("amount", 1000),
        "ops.identity_checks": rules.is_true("is_verified"),
        "ops.feature_usage": rules.one_of("category", ["A", "B", "C"]),
        "ops.report_runs": rules.on_day("updated_date", run_day).or_null(),
        "crm.parties": rules.between("age", 18, 65),
    }
