"""Date filters and row-level pass/fail results for each standard rule."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.dates import DayRange, with_date_column
from tidemark.functions.names import parse_table_name
from tidemark.functions.rules import passes
from tidemark.plans.sql_parts import DATED_SALES_CTE, IN_LOOKBACK, RULES
from tidemark.plans.warehouse import LOOKBACK, RUN_DAY, YESTERDAY, read, standard_rules

_VERDICTS_SQL = {
    table: f"SELECT {id_column}, {column}, ({condition}) IS TRUE AS passes FROM {table}"
    for _, table, id_column, column, condition in RULES
}


def _filter_date_range(rows: DataFrame, date_column: str, days: DayRange) -> DataFrame:
    return with_date_column(rows, date_column, "_day", within=days).drop("_day")


def _evaluate_rule(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = read(spark, data_dir, parse_table_name(name)[1])
    rule = standard_rules()[name]
    return rows.select(rows.columns[0], rule.column, passes(rule).alias("passes"))


def filter_snapshot_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles already recorded for the run date."""
    return _filter_date_range(
        read(spark, data_dir, "profile_history"), "count_date", DayRange.ending(RUN_DAY)
    )


FILTER_SNAPSHOT_DAY_SQL = (
    f"SELECT * FROM profile_history WHERE count_date = DATE '{RUN_DAY}'"
)


def filter_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments made the day before the run date."""
    return _filter_date_range(
        read(spark, data_dir, "payments"), "paid_at", DayRange.ending(YESTERDAY)
    )


FILTER_PREVIOUS_DAY_SQL = (
    f"SELECT * FROM payments WHERE paid_at::DATE = DATE '{YESTERDAY}'"
)


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw sales rows within the 180-day lookback window."""
    return _filter_date_range(
        read(spark, data_dir, "regional_sales"), "event_date", LOOKBACK
    )


FILTER_LOOKBACK_SQL = f"""
WITH {DATED_SALES_CTE} SELECT * EXCLUDE (day) FROM dated_sales WHERE day {IN_LOOKBACK}
"""


def rule_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each account is active."""
    return _evaluate_rule(spark, data_dir, "crm.accounts")


RULE_EQUALS_SQL = _VERDICTS_SQL["accounts"]


def rule_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each support case is at most 30 days old."""
    return _evaluate_rule(spark, data_dir, "crm.support_cases")


RULE_RECENT_SQL = _VERDICTS_SQL["support_cases"]


def rule_greater_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each payment amount exceeds 1000."""
    return _evaluate_rule(spark, data_dir, "finance.payments")


RULE_GREATER_THAN_SQL = _VERDICTS_SQL["payments"]


def rule_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each identity check succeeded, treating null as a failure."""
    return _evaluate_rule(spark, data_dir, "ops.identity_checks")


RULE_IS_TRUE_SQL = _VERDICTS_SQL["identity_checks"]


def rule_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feature usage event is in category A, B or C."""
    return _evaluate_rule(spark, data_dir, "ops.feature_usage")


RULE_IN_SET_SQL = _VERDICTS_SQL["feature_usage"]


def rule_today_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report run's ``updated_date`` is the run date or null."""
    return _evaluate_rule(spark, data_dir, "ops.report_runs")


RULE_TODAY_OR_NULL_SQL = _VERDICTS_SQL["report_runs"]


def rule_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each party's age is between 18 and 65, inclusive."""
    return _evaluate_rule(spark, data_dir, "crm.parties")


RULE_BETWEEN_SQL = _VERDICTS_SQL["parties"]
