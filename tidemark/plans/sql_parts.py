"""DuckDB SQL fragments shared across plans."""

from datetime import date

from tidemark.plans.warehouse import LOOKBACK, RUN_DAY

IN_LOOKBACK = f"BETWEEN DATE '{LOOKBACK.first}' AND DATE '{LOOKBACK.last}'"

# Standard rules as (schema, table, ID column, validated column, condition).
RULES = (
    ("crm", "accounts", "account_id", "status", "status = 'active'"),
    (
        "crm",
        "support_cases",
        "case_id",
        "created_date",
        f"created_date >= DATE '{RUN_DAY}' - 30",
    ),
    ("finance", "payments", "payment_id", "amount", "amount > 1000"),
    ("ops", "identity_checks", "check_id", "is_verified", "is_verified"),
    ("ops", "feature_usage", "usage_id", "category", "category IN ('A', 'B', 'C')"),
    (
        "ops",
        "report_runs",
        "run_id",
        "updated_date",
        f"(updated_date <> '{RUN_DAY}') IS NOT TRUE",
    ),
    ("crm", "parties", "party_id", "age", "age BETWEEN 18 AND 65"),
)

# All date and timestamp columns in the source tables.
_TEMPORAL_COLUMNS = (
    ("feature_usage", "event_ts"),
    ("feature_usage", "received_ts"),
    ("regional_sales", "loaded_at"),
    ("payments", "paid_at"),
    ("payments", "loaded_at"),
    ("parties", "signed_up_at"),
    ("accounts", "opened_date"),
    ("support_cases", "created_date"),
    ("identity_checks", "checked_at"),
    ("report_runs", "report_date"),
    ("report_runs", "updated_date"),
)

_SOURCE_DAYS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS condition_column, {column}::DATE AS day "
    f"FROM {table}"
    for table, column in _TEMPORAL_COLUMNS
)

# usable: current, valid registry entries. source_days: one date per row and temporal column.
REGISTRY_CTES = f"""
temporal_columns (table_name, condition_column) AS (
    VALUES {", ".join(map(str, _TEMPORAL_COLUMNS))}
),
source_days AS ({_SOURCE_DAYS_SQL}),
newest AS (
    SELECT schema_name, table_name, condition_column FROM table_registry
    QUALIFY row_number() OVER (
        PARTITION BY schema_name, table_name ORDER BY last_updated DESC, condition_column) = 1
),
usable AS (SELECT * FROM newest JOIN temporal_columns USING (table_name, condition_column))
"""

# dated_sales: all sales rows with their parsed event date (null if unparseable).
DATED_SALES_CTE = r"""
dated_sales AS (
    SELECT *, CASE WHEN regexp_full_match(trim(event_date, ' '), '(?s)\d{4}-\d\d-\d\d([ T].*)?')
                    AND trim(event_date, ' ') >= '0001'
                   THEN try_cast(left(trim(event_date, ' '), 10) AS DATE) END AS day
    FROM regional_sales
)
"""

# dated_usage: usage rows with an event date. activity: daily distinct party and feature counts.
ACTIVITY_CTES = """
dated_usage AS (SELECT *, event_ts::DATE AS date FROM feature_usage WHERE event_ts IS NOT NULL),
activity AS (
    SELECT date, count(DISTINCT party_id) AS unique_party_count,
           count(DISTINCT feature) AS unique_feature_count
    FROM dated_usage GROUP BY date
)
"""


def rounded_sql(expr: str) -> str:
    """Build SQL to round a double's shortest decimal form half up to two places, as Spark does."""
    decimal_expr = f"try_cast(({expr})::DOUBLE::VARCHAR AS DECIMAL(38, 18))"
    return f"coalesce(round({decimal_expr}, 2)::VARCHAR::DOUBLE, {expr})"


def percent_sql(baseline: str) -> str:
    """Build SQL for ``record_count`` as a rounded percentage of ``baseline``."""
    return rounded_sql(f"record_count / nullif({baseline}, 0) * 100")


def trend_sql(history_table: str, end_date: date = date.max) -> str:
    """Build CTEs ``series`` (one count per table and day) and ``trend`` (adds trailing averages)."""
    return f"""
series AS (
    SELECT schema_name, table_name, count_date, max(record_count) AS record_count
    FROM {history_table} WHERE count_date <= DATE '{end_date}' GROUP BY ALL
),
averaged AS (
    SELECT *, avg(record_count::DOUBLE) OVER (
        PARTITION BY schema_name, table_name ORDER BY count_date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS exact_avg
    FROM series
),
trend AS (
    SELECT *, {rounded_sql("exact_avg")} AS latest_avg,
           max({rounded_sql("exact_avg")}) OVER so_far AS peak_avg,
           count_date - min(count_date) OVER so_far AS days_since_first,
           count_date - lag(count_date) OVER so_far AS days_since_previous
    FROM averaged WINDOW so_far AS (PARTITION BY schema_name, table_name ORDER BY count_date)
)
"""


def report_sql(history_table: str, report_date: date) -> str:
    """Build CTEs ending in ``report``, which compares one day's volume to the peak baseline."""
    return f"""
{trend_sql(history_table, report_date)},
report AS (
    SELECT schema_name, table_name, record_count, peak_avg AS latest_7_day_avg,
           {percent_sql("peak_avg")} AS percent_of_average,
           days_since_first AS days_since_last_count
    FROM trend WHERE count_date = DATE '{report_date}'
)
"""
