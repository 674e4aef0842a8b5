"""Daily count and rule monitors, and maintenance of their history tables."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import DayRange
from tidemark.jobs.daily_counts import DailyCountMonitor
from tidemark.jobs.rule_profiles import RuleMonitor
from tidemark.jobs.upkeep import LOAD_SUMMARY_SCHEMA, compact, load_batch
from tidemark.operators import drift, registry
from tidemark.parallel import map_concurrently
from tidemark.plans.sql_parts import REGISTRY_CTES, RULES, report_sql
from tidemark.plans.warehouse import (
    LAST_MONTH,
    LOOKBACK,
    RUN_DAY,
    SOURCE_TABLES,
    YESTERDAY,
    open_warehouse,
    read,
    standard_rules,
)
from tidemark.sources.histories import (
    COUNT_HISTORY_SCHEMA,
    PROFILE_HISTORY_SCHEMA,
    MetricHistory,
)
from tidemark.sources.literals import create_local_relation
from tidemark.sources.workspace import create_database

_YESTERDAY_ONLY = DayRange.ending(YESTERDAY)
_CATCH_UP_DAYS = DayRange.ending(YESTERDAY, 180)
_RECOUNT_DAYS = DayRange.ending(YESTERDAY, 7)


def _create_count_monitor(spark: SparkSession, data_dir: str) -> DailyCountMonitor:
    """Create a count monitor in a new database, seeded with the warehouse's count history."""
    warehouse = open_warehouse(spark, data_dir)
    database = create_database(spark)
    monitor = DailyCountMonitor(
        warehouse, f"{database}.registry", f"{database}.count_history"
    )
    monitor.history.start_from(warehouse.read("count_history"))
    return monitor


def _create_monitor_with_registry(
    spark: SparkSession, data_dir: str
) -> DailyCountMonitor:
    monitor = _create_count_monitor(spark, data_dir)
    monitor.register(read(spark, data_dir, "table_registry"), RUN_DAY)
    return monitor


def _create_rule_monitor(spark: SparkSession, data_dir: str) -> RuleMonitor:
    history_table = f"{create_database(spark)}.profile_history"
    return RuleMonitor(open_warehouse(spark, data_dir), standard_rules(), history_table)


def _counts_sql(days: DayRange) -> str:
    """Build CTEs ``counted`` (daily counts per usable table) and ``added`` (not yet in history)."""
    return f"""
{REGISTRY_CTES},
wanted AS (
    SELECT *, unnest(generate_series(DATE '{days.first}', DATE '{days.last}', INTERVAL 1 DAY))::DATE
                  AS day
    FROM usable
),
counted AS (
    SELECT schema_name, table_name, count(found) AS record_count, day AS count_date,
           day AS condition_date, strftime(day, '%Y-%m') AS month
    FROM wanted
    LEFT JOIN (SELECT *, 1 AS found FROM source_days) USING (table_name, condition_column, day)
    GROUP BY schema_name, table_name, day
),
added AS (SELECT * FROM counted ANTI JOIN count_history USING (schema_name, table_name, count_date))
"""


def daily_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the registry, record any missing counts for yesterday, and return that day's counts."""
    monitor = _create_monitor_with_registry(spark, data_dir)
    monitor.record(_YESTERDAY_ONLY)
    return monitor.recorded(_YESTERDAY_ONLY)


DAILY_TABLE_COUNTS_SQL = f"""
WITH {_counts_sql(_YESTERDAY_ONLY)}
SELECT * FROM added UNION ALL
SELECT * FROM count_history SEMI JOIN usable USING (schema_name, table_name)
WHERE count_date = DATE '{YESTERDAY}'
"""


def daily_count_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count monitor end to end and return the report built from its stored history."""
    return _create_count_monitor(spark, data_dir).run(
        read(spark, data_dir, "table_registry"), RUN_DAY
    )


DAILY_COUNT_MONITOR_SQL = f"""
WITH {_counts_sql(_YESTERDAY_ONLY)},
history AS (SELECT * FROM count_history UNION ALL SELECT * FROM added),
{report_sql("history", YESTERDAY)}
SELECT *, DATE '{YESTERDAY}' AS condition_date FROM report
"""


def daily_counts_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing counts for the last 180 days and return the inserted rows."""
    return _create_monitor_with_registry(spark, data_dir).record(_CATCH_UP_DAYS)


DAILY_COUNTS_CATCH_UP_SQL = f"WITH {_counts_sql(_CATCH_UP_DAYS)} SELECT * FROM added"


def late_row_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the last 7 days to include late-arriving rows, and return old and new counts."""
    return _create_monitor_with_registry(spark, data_dir).recount(_RECOUNT_DAYS)


LATE_ROW_RECOUNT_SQL = f"""
WITH {_counts_sql(_RECOUNT_DAYS)},
earlier AS (
    SELECT schema_name, table_name, count_date, max(record_count) AS previous_count
    FROM count_history GROUP BY ALL
)
SELECT schema_name, table_name, count_date, previous_count, record_count,
       CASE WHEN previous_count IS NULL THEN 'inserted'
            WHEN previous_count = record_count THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM counted LEFT JOIN earlier USING (schema_name, table_name, count_date)
"""


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the rule monitor's history and record each table's row count and pass rate."""
    monitor = _create_rule_monitor(spark, data_dir)
    monitor.record(RUN_DAY)
    return monitor.history.read()


PROFILE_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{schema}' AS schema_name, '{table}' AS table_name, count(*) AS record_count,
           DATE '{RUN_DAY}' AS count_date,
           count(*) FILTER ({condition}) / greatest(count(*), 1) AS condition_ratio,
           '{RUN_DAY:%Y-%m}' AS month
    FROM {table}
    """ for schema, table, _, _, condition in RULES)


def rule_profile_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule monitor end to end on an existing history and return the table size report."""
    monitor = _create_rule_monitor(spark, data_dir)
    monitor.history.start_from(read(spark, data_dir, "profile_history"))
    return monitor.run(RUN_DAY)


RULE_PROFILE_MONITOR_SQL = f"""
WITH profiled AS ({PROFILE_TABLES_SQL}),
history AS (
    SELECT * FROM profile_history UNION ALL
    SELECT * FROM profiled ANTI JOIN profile_history USING (schema_name, table_name, count_date)
),
{report_sql("history", RUN_DAY)}
SELECT schema_name, table_name, schema_name || '.' || table_name AS table_full_name,
       * EXCLUDE (schema_name, table_name)
FROM report
"""


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the count history, deduplicate it to one row per table and day, and read it back."""
    history = MetricHistory(
        spark, f"{create_database(spark)}.count_history", COUNT_HISTORY_SCHEMA
    )
    history.ensure().start_from(read(spark, data_dir, "count_history"))
    compact(history)
    return history.read()


HISTORY_COMPACTION_SQL = """
SELECT * REPLACE (strftime(count_date, '%Y-%m') AS month) FROM count_history
QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, count_date
                           ORDER BY record_count DESC, condition_date DESC) = 1
"""


def append_and_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each history table in two batches and return its catalog statistics after each."""
    database = create_database(spark)
    schemas = {
        "count_history": COUNT_HISTORY_SCHEMA,
        "profile_history": PROFILE_HISTORY_SCHEMA,
    }

    def load_in_batches(name: str) -> list[tuple]:
        history = MetricHistory(spark, f"{database}.{name}", schemas[name])
        df = read(spark, data_dir, name)
        is_initial_load = F.col("count_date") < LAST_MONTH.first
        batches = {1: df.filter(is_initial_load), 2: df.filter(~is_initial_load)}
        return [
            (name, number, *load_batch(history, batch))
            for number, batch in batches.items()
        ]

    summaries = chain.from_iterable(map_concurrently(spark, load_in_batches, schemas))
    schema = f"history_name string, batch_number int, {LOAD_SUMMARY_SCHEMA}"
    return create_local_relation(spark, summaries, schema)


def templated_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each registry entry, returning yesterday's row count or the failure reason."""
    warehouse = open_warehouse(spark, data_dir)
    return registry.validate_entries(
        warehouse.read("table_registry"), warehouse, YESTERDAY
    )


TEMPLATED_QUERY_SQL = f"""
WITH {REGISTRY_CTES},
entries AS (
    SELECT DISTINCT schema_name, table_name, condition_column,
           CASE WHEN table_name NOT IN {SOURCE_TABLES} THEN 'unknown_table'
                WHEN condition_column NOT IN (SELECT column_name FROM information_schema.columns c
                                              WHERE c.table_name = r.table_name)
                THEN 'unknown_column'
                WHEN condition_column NOT IN (SELECT t.condition_column FROM temporal_columns t
                                              WHERE t.table_name = r.table_name)
                THEN 'not_temporal' ELSE 'ok' END AS outcome
    FROM table_registry r
)
SELECT schema_name, table_name, condition_column, outcome,
       CASE WHEN outcome = 'ok' THEN count(*) FILTER (day = DATE '{YESTERDAY}') END AS record_count
FROM entries LEFT JOIN source_days USING (table_name, condition_column)
GROUP BY schema_name, table_name, condition_column, outcome
"""


def registry_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size, date range and freshness per registered table to spot stale or faulty feeds."""
    warehouse = open_warehouse(spark, data_dir)
    return registry.compute_date_ranges(
        warehouse.read("table_registry"), warehouse, RUN_DAY
    )


REGISTRY_DATE_RANGES_SQL = f"""
WITH {REGISTRY_CTES}
SELECT schema_name, table_name, min(day) AS earliest_date, max(day) AS latest_date,
       count(found) AS total_records, count(found) - count(day) AS null_dates,
       count(*) FILTER (day > DATE '{RUN_DAY}') AS future_rows,
       min(DATE '{RUN_DAY}' - day) FILTER (day <= DATE '{RUN_DAY}') AS days_behind
FROM usable LEFT JOIN (SELECT *, 1 AS found FROM source_days) USING (table_name, condition_column)
GROUP BY schema_name, table_name
"""


def recorded_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where a registered table's current row count differs from the recorded count."""
    warehouse = open_warehouse(spark, data_dir)
    entries = registry.get_usable_entries(warehouse.read("table_registry"), warehouse)
    return drift.detect_count_drift(entries, warehouse.read("count_history"))


RECORDED_COUNT_DRIFT_SQL = f"""
WITH {REGISTRY_CTES},
recorded AS (
    SELECT schema_name, table_name, condition_column, count_date,
           max(record_count) AS recorded_count
    FROM count_history JOIN usable USING (schema_name, table_name) GROUP BY ALL
),
held AS (
    SELECT table_name, condition_column, day AS count_date, count(*) AS n FROM source_days
    GROUP BY ALL
)
SELECT schema_name, table_name, count_date, recorded_count, coalesce(n, 0) AS current_count,
       current_count - recorded_count AS row_change
FROM recorded LEFT JOIN held USING (table_name, condition_column, count_date) WHERE row_change <> 0
"""


def column_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's null rate for yesterday with that of the preceding week."""
    warehouse = open_warehouse(spark, data_dir)
    entries = registry.get_usable_entries(warehouse.read("table_registry"), warehouse)
    return drift.compute_null_drift(spark, entries, YESTERDAY)


def column_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's distribution drift between last week and the rest of the lookback."""
    warehouse = open_warehouse(spark, data_dir)
    entries = registry.get_usable_entries(warehouse.read("table_registry"), warehouse)
    return drift.compute_value_drift(
        spark, entries, DayRange.ending(YESTERDAY, 7), LOOKBACK.first
    )
