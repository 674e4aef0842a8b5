"""Derived columns used in extracts and reports, returned alongside their source values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import dates, names
from tidemark.functions.labels import format_label, format_percent
from tidemark.functions.names import DAY_KEY, TABLE_KEY
from tidemark.functions.numbers import indicator, percent_of, round_for_report
from tidemark.operators.frames import with_source_labels
from tidemark.operators.registry import filter_by_tables
from tidemark.operators.volume import build_trend_table
from tidemark.plans.sql_parts import (
    DATED_SALES_CTE,
    percent_sql,
    rounded_sql,
    trend_sql,
)
from tidemark.plans.warehouse import RUN_DAY, RUN_TIME, read


def _load_profile_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_trend_table(read(spark, data_dir, "profile_history"), RUN_DAY).drop(
        "days_diff"
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each sale's region, amount and unit price, reading only the required columns."""
    return read(spark, data_dir, "regional_sales").select(
        "sale_id",
        "region",
        F.col("sales").alias("amount"),
        F.try_divide("sales", "quantity").alias("unit_price"),
    )


PROJECT_COLUMNS_SQL = """
SELECT sale_id, region, sales AS amount, sales / nullif(quantity, 0) AS unit_price
FROM regional_sales
"""


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source schema and table names to each identity check."""
    checks = read(spark, data_dir, "identity_checks")
    return with_source_labels(checks, schema_name="ops", table_name="identity_checks")


TAG_SOURCE_SQL = """
SELECT 'ops' AS schema_name, 'identity_checks' AS table_name, * FROM identity_checks
"""


def stamp_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run date and processing timestamp to each account."""
    return read(spark, data_dir, "accounts").withColumns(
        {
            "run_date": F.lit(RUN_DAY),
            "processing_time": dates.timestamp_literal(RUN_TIME),
        }
    )


STAMP_RUN_TIME_SQL = f"""
SELECT *, DATE '{RUN_DAY}' AS run_date, TIMESTAMP '{RUN_TIME}' AS processing_time FROM accounts
"""


def cast_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each sale's date string to a date and a timestamp, and its load time to a date."""
    sales = read(spark, data_dir, "regional_sales")
    sale_date = dates.column_as_date(sales, "event_date")
    return sales.select(
        "sale_id",
        sale_date.alias("sale_day"),
        sale_date.cast("timestamp_ntz").alias("sale_midnight"),
        dates.column_as_date(sales, "loaded_at").alias("load_day"),
    )


CAST_TEMPORAL_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT sale_id, day AS sale_day, day::TIMESTAMP AS sale_midnight, loaded_at::DATE AS load_day
FROM dated_sales
"""


def date_minus_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the previous day and the lookback start date from each run's report date."""
    return read(spark, data_dir, "report_runs").select(
        "run_id",
        F.date_sub("report_date", 1).alias("previous_day"),
        F.date_sub("report_date", dates.DEFAULT_LOOKBACK_DAYS).alias("lookback_start"),
    )


DATE_MINUS_DAYS_SQL = """
SELECT run_id, report_date - 1 AS previous_day, report_date - 180 AS lookback_start FROM report_runs
"""


def age_in_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days from each count date to the run date."""
    age = dates.days_between("count_date", F.lit(RUN_DAY))
    return read(spark, data_dir, "count_history").select(
        *DAY_KEY, age.alias("days_diff")
    )


AGE_IN_DAYS_SQL = f"""
SELECT schema_name, table_name, count_date, DATE '{RUN_DAY}' - count_date AS days_diff
FROM count_history
"""


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each payment's month and date as strings."""
    paid_date = F.col("paid_at").cast("date")
    return read(spark, data_dir, "payments").select(
        "payment_id",
        dates.month_key(paid_date).alias("month"),
        paid_date.cast("string").alias("day"),
    )


FORMAT_DATE_SQL = """
SELECT payment_id, strftime(paid_at, '%Y-%m') AS month, strftime(paid_at, '%Y-%m-%d') AS day
FROM payments
"""


def month_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each payment timestamp to the start of its month."""
    start = dates.month_start(F.col("paid_at").cast("date"))
    return read(spark, data_dir, "payments").select(
        "payment_id", start.alias("month_partition")
    )


MONTH_START_SQL = (
    "SELECT payment_id, date_trunc('month', paid_at) AS month_partition FROM payments"
)


def qualified_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report run's qualified source table name, or null if either part is null."""
    full_name = names.qualified_name().alias("table_full_name")
    return read(spark, data_dir, "report_runs").select("run_id", full_name)


QUALIFIED_NAME_SQL = """
SELECT run_id, schema_name || '.' || table_name AS table_full_name FROM report_runs
"""


def split_qualified_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each rule's schema and table name, then join the table's latest profile date."""
    rules = read(spark, data_dir, "table_rules")
    rule_tables = rules.select(
        "rule_id", F.inline(F.array(names.name_parts("table_full_name")))
    )
    table_keys = rule_tables.select(TABLE_KEY).dropna().distinct().collect()
    profiles_by_table = filter_by_tables(
        read(spark, data_dir, "profile_history"), table_keys
    ).groupBy(TABLE_KEY)
    return rule_tables.join(
        profiles_by_table.agg(F.max("count_date").alias("last_profiled")),
        TABLE_KEY,
        "left",
    )


SPLIT_QUALIFIED_NAME_SQL = r"""
WITH named AS (
    SELECT nullif(regexp_extract(table_full_name, '^([^.]+)\.([^.]+)$', 1), '') AS schema_name,
           nullif(regexp_extract(table_full_name, '^([^.]+)\.([^.]+)$', 2), '') AS table_name,
           rule_id
    FROM table_rules
)
SELECT schema_name, table_name, rule_id, max(count_date) AS last_profiled
FROM named LEFT JOIN profile_history USING (schema_name, table_name) GROUP BY ALL
"""


def format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each profile's pass rate and row count as chart labels."""
    return read(spark, data_dir, "profile_history").select(
        *DAY_KEY,
        format_percent(F.col("condition_ratio") * 100).alias("ratio_label"),
        format_label("Rows", F.col("record_count")).alias("size_caption"),
    )


FORMAT_LABELS_SQL = f"""
SELECT schema_name, table_name, count_date,
       regexp_replace(printf('%.2f', {rounded_sql("condition_ratio * 100")}), '0$', '') || '%'
           AS ratio_label,
       'Rows: ' || record_count AS size_caption
FROM profile_history
"""


def null_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's status, replacing nulls with ``unknown``."""
    status = F.coalesce("status", F.lit("unknown")).alias("status")
    return read(spark, data_dir, "accounts").select("account_id", status)


NULL_DEFAULT_SQL = (
    "SELECT account_id, coalesce(status, 'unknown') AS status FROM accounts"
)


def case_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each usage row with 1 if its event time is after its arrival time, otherwise 0."""
    clock_is_ahead = indicator(F.col("event_ts") > F.col("received_ts")).alias(
        "clock_is_ahead"
    )
    return read(spark, data_dir, "feature_usage").select("usage_id", clock_is_ahead)


CASE_INDICATOR_SQL = """
SELECT usage_id, ((event_ts > received_ts) IS TRUE)::INT AS clock_is_ahead FROM feature_usage
"""


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each profile's pass rate to two decimal places for reporting."""
    ratio = round_for_report("condition_ratio").alias("condition_ratio")
    return read(spark, data_dir, "profile_history").select(*DAY_KEY, ratio)


ROUND_HALF_UP_SQL = f"""
SELECT schema_name, table_name, count_date, {rounded_sql("condition_ratio")} AS condition_ratio
FROM profile_history
"""


def percent_of_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each table's daily row count as a percentage of its rounded trailing average."""
    percent = round_for_report(percent_of("record_count", "trailing_avg"))
    return _load_profile_trend(spark, data_dir).withColumn(
        "percent_of_average", percent
    )


PERCENT_OF_AVERAGE_SQL = f"""
WITH {trend_sql("profile_history")}
SELECT schema_name, table_name, count_date, record_count, latest_avg AS trailing_avg,
       {percent_sql("latest_avg")} AS percent_of_average
FROM trend
"""


def row_greatest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's chart bar extent as the greater of row count and trailing average."""
    extent = F.greatest(F.col("record_count").cast("double"), "trailing_avg")
    return _load_profile_trend(spark, data_dir).withColumn("bar_extent", extent)


ROW_GREATEST_SQL = f"""
WITH {trend_sql("profile_history")}
SELECT schema_name, table_name, count_date, record_count, latest_avg AS trailing_avg,
       greatest(record_count::DOUBLE, latest_avg) AS bar_extent
FROM trend
"""
