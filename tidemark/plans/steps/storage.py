"""Plans that read, create, append to and replace tables, returning the data they read back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import TABLE_KEY
from tidemark.jobs.daily_counts import DailyCountMonitor
from tidemark.operators import registry
from tidemark.plans.sql_parts import REGISTRY_CTES
from tidemark.plans.warehouse import RUN_DAY, YESTERDAY, open_warehouse, read
from tidemark.sources.histories import (
    COUNT_HISTORY_SCHEMA,
    PROFILE_HISTORY_SCHEMA,
    MetricHistory,
)
from tidemark.sources.literals import create_local_relation
from tidemark.sources.tables import replace_table
from tidemark.sources.workspace import create_database, new_folder_path

_ARRIVAL_COLUMNS = (
    ("ops", "feature_usage", "received_ts"),
    ("finance", "regional_sales", "loaded_at"),
    ("finance", "payments", "loaded_at"),
)


def _create_profile_history(spark: SparkSession, data_dir: str) -> MetricHistory:
    history = MetricHistory(
        spark, f"{create_database(spark)}.profiles", PROFILE_HISTORY_SCHEMA
    )
    history.ensure().load(read(spark, data_dir, "profile_history"))
    return history


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payments table by name through the catalog."""
    return spark.table(
        open_warehouse(spark, data_dir).attach("payments", create_database(spark))
    )


TABLE_SCAN_SQL = "SELECT * FROM payments"


def registry_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that arrived yesterday, using a registry defined in code instead of a table."""
    entries = registry.registry_from_rows(spark, _ARRIVAL_COLUMNS, RUN_DAY)
    return registry.validate_entries(
        entries, open_warehouse(spark, data_dir), YESTERDAY
    )


REGISTRY_FROM_ROWS_SQL = " UNION ALL ".join(f"""
    SELECT '{schema}' AS schema_name, '{table}' AS table_name, '{column}' AS condition_column,
           'ok' AS outcome, count(*) AS record_count
    FROM {table} WHERE {column}::DATE = DATE '{YESTERDAY}'
    """ for schema, table, column in _ARRIVAL_COLUMNS)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a history table after a second, idempotent create that preserves its rows."""
    return _create_profile_history(spark, data_dir).ensure().read()


ENSURE_TABLE_SQL = "SELECT * FROM profile_history"


def overwrite_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the registry with today's entries and join each table's history row count."""
    warehouse = open_warehouse(spark, data_dir)
    database = create_database(spark)
    monitor = DailyCountMonitor(warehouse, f"{database}.registry", f"{database}.counts")
    entries = warehouse.read("table_registry")
    monitor.register(entries, YESTERDAY)
    monitor.register(entries, RUN_DAY)
    history_by_table = warehouse.read("count_history").groupBy(TABLE_KEY)
    stored_entries = monitor.registry.read().select(entries.columns)
    return stored_entries.join(
        history_by_table.agg(F.count("*").alias("history_rows")), TABLE_KEY, "left"
    ).fillna(0)


OVERWRITE_PARTITIONED_SQL = f"""
WITH {REGISTRY_CTES}
SELECT schema_name, table_name, condition_column, DATE '{RUN_DAY}' AS last_updated,
       count(count_date) AS history_rows
FROM newest LEFT JOIN count_history USING (schema_name, table_name) GROUP BY ALL
"""


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append counts to a new history table, partitioned by the month of ``count_date``."""
    history = MetricHistory(
        spark, f"{create_database(spark)}.counts", COUNT_HISTORY_SCHEMA
    )
    history.ensure().record(read(spark, data_dir, "count_history"))
    return history.read()


APPEND_PARTITIONED_SQL = """
SELECT * REPLACE (strftime(count_date, '%Y-%m') AS month) FROM count_history
"""


def replace_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an external table of failed report runs with all runs, then read it by path."""
    runs = read(spark, data_dir, "report_runs")
    table_name = f"{create_database(spark)}.report_runs"
    path = new_folder_path(spark, "external")
    replace_table(runs.filter("report_status = 'failed'"), table_name, path)
    replace_table(runs, table_name, path)
    return spark.read.parquet(path)


REPLACE_EXTERNAL_TABLE_SQL = "SELECT * FROM report_runs"


def analyze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyze a history table and return the row count from its catalog statistics."""
    history = _create_profile_history(spark, data_dir)
    history.analyze()
    return create_local_relation(
        spark, [(history.statistics().row_count,)], "catalog_rows bigint"
    )


ANALYZE_TABLE_SQL = "SELECT count(*) AS catalog_rows FROM profile_history"
