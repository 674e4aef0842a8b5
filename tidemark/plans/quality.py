"""Source table data quality checks: rule pass rates, failed rows, late arrivals and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import parse_table_name
from tidemark.functions.rules import (
    Rule,
    between,
    equals,
    greater_than,
    is_true,
    on_day,
    one_of,
)
from tidemark.jobs.rule_profiles import quarantine_failures
from tidemark.operators import audits, profiles, sketches
from tidemark.operators.frames import with_source_labels, union_all
from tidemark.operators.rule_catalog import profile_rules
from tidemark.plans.sql_parts import RULES
from tidemark.plans.warehouse import (
    RUN_DAY,
    SOURCE_TABLES,
    open_warehouse,
    union_per_table,
    standard_rules,
)
from tidemark.sources.workspace import create_database

# Event date column for each table whose rule does not depend on the run date.
_ROW_DATES = {
    "accounts": "opened_date",
    "payments": "paid_at",
    "identity_checks": "checked_at",
    "feature_usage": "event_ts",
    "parties": "signed_up_at",
}

_ALLOWED = ("A", "B", "C", "unknown")

# Event time and arrival time columns for each feed.
_FEEDS = {
    "feature_usage": ("event_ts", "received_ts"),
    "payments": ("paid_at", "loaded_at"),
}

# ID column for each table that can receive duplicate rows.
_IDS = {
    "feature_usage": "usage_id",
    "regional_sales": "sale_id",
    "payments": "payment_id",
    "support_cases": "case_id",
    "identity_checks": "check_id",
}


def _rules_by_table() -> dict[str, Rule]:
    return {parse_table_name(name)[1]: rule for name, rule in standard_rules().items()}


def rule_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each SQL rule in the rule catalog and report why the remaining rules cannot run."""
    warehouse = open_warehouse(spark, data_dir)
    return profile_rules(warehouse.read("table_rules"), warehouse, RUN_DAY)


def rule_with_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates for rules that require a matching key in another table."""
    read_table = open_warehouse(spark, data_dir).read
    rules = standard_rules()
    parties = read_table("parties")
    active_accounts = read_table("accounts").filter(rules["crm.accounts"].condition)
    passed_checks = read_table("identity_checks").filter(
        rules["ops.identity_checks"].condition
    )
    lookups = {
        "payment_account_active": (
            read_table("payments"),
            "account_id",
            active_accounts,
        ),
        "usage_party_known": (read_table("feature_usage"), "party_id", parties),
        "party_verified": (parties, "party_id", passed_checks),
    }
    return union_all(
        with_source_labels(profiles.profile_lookup_rule(*lookup), rule_name=name)
        for name, lookup in lookups.items()
    )


RULE_WITH_SUBQUERY_SQL = """
WITH tallies (rule_name, record_count, passed_count) AS (
    SELECT 'payment_account_active', count(*),
           count(*) FILTER (account_id IN (SELECT account_id FROM accounts WHERE status = 'active'))
    FROM payments UNION ALL
    SELECT 'usage_party_known', count(*),
           count(*) FILTER (party_id IN (SELECT party_id FROM parties))
    FROM feature_usage UNION ALL
    SELECT 'party_verified', count(*),
           count(*) FILTER (party_id IN (SELECT party_id FROM identity_checks WHERE is_verified))
    FROM parties
)
SELECT *, passed_count / greatest(record_count, 1) AS condition_ratio FROM tallies
"""


def rule_failure_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail their table's rule and return their IDs and failure reasons."""
    warehouse = open_warehouse(spark, data_dir)
    quarantined = quarantine_failures(
        warehouse, standard_rules(), create_database(spark)
    )
    return union_all(
        df.select(
            F.lit(parse_table_name(name)[1]).alias("table_name"),
            df[0].alias("row_id"),
            "reason",
        )
        for name, df in quarantined.items()
    )


RULE_FAILURE_EXTRACT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {id_column} AS row_id,
           CASE WHEN {column} IS NULL THEN 'missing' ELSE 'value' END AS reason
    FROM {table} WHERE ({condition}) IS NOT TRUE
    """ for _, table, id_column, column, condition in RULES)


def rule_ratio_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative pass rates by event date to show when data quality changed."""
    rules = _rules_by_table()

    def count_passes(table: str, df: DataFrame) -> DataFrame:
        return profiles.count_daily_passes(df, _ROW_DATES[table], rules[table])

    return profiles.compute_running_pass_rates(
        union_per_table(spark, data_dir, _ROW_DATES, count_passes)
    )


RULE_RATIO_BACKFILL_SQL = " UNION ALL ".join(f"""
    SELECT DISTINCT '{table}' AS table_name, day AS count_date,
           count(*) OVER (PARTITION BY day) AS day_count,
           avg(passed) OVER (PARTITION BY day) AS day_ratio,
           count(*) OVER (ORDER BY day) AS record_count,
           avg(passed) OVER (ORDER BY day) AS condition_ratio
    FROM (SELECT {_ROW_DATES[table]}::DATE AS day, (({condition}) IS TRUE)::INT AS passed
          FROM {table})
    WHERE day IS NOT NULL
    """ for _, table, _, _, condition in RULES if table in _ROW_DATES)


def rule_default_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates for rules with null defaults and measure each default's contribution."""
    rules_by_table = {
        "accounts": {"status_unknown": equals("status", "unknown", default="unknown")},
        "payments": {"no_large_refund": greater_than("amount", -1000, default=0)},
        "identity_checks": {"verified": is_true("is_verified", default=False)},
        "feature_usage": {
            "category_allowed": one_of("category", _ALLOWED, default="unknown")
        },
        "report_runs": {
            "updated_today": on_day("updated_date", RUN_DAY, default=RUN_DAY)
        },
        "parties": {
            "age_18_to_65": between("age", 18, 65, default=0),
            "age_0_to_65": between("age", 0, 65, default=0),
        },
    }
    return union_per_table(
        spark,
        data_dir,
        rules_by_table,
        lambda table, df: profiles.measure_null_default_impact(
            df, rules_by_table[table]
        ),
    ).drop("table_name")


RULE_DEFAULT_IMPACT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name, count(*) AS record_count, count(*) - count(known) AS null_count,
           count(*) FILTER (value {predicate}) AS passed_count,
           count(*) FILTER (value {predicate} AND known IS NULL) AS passed_by_default,
           passed_count / greatest(record_count, 1) AS condition_ratio,
           avg((known {predicate})::INT) AS known_ratio
    FROM (SELECT {column} AS known, coalesce({column}, {default}) AS value FROM {table})
    """
    for name, table, column, default, predicate in [
        ("status_unknown", "accounts", "status", "'unknown'", "= 'unknown'"),
        ("no_large_refund", "payments", "amount", "0", "> -1000"),
        ("verified", "identity_checks", "is_verified", "false", "= true"),
        (
            "category_allowed",
            "feature_usage",
            "category",
            "'unknown'",
            f"IN {_ALLOWED}",
        ),
        (
            "updated_today",
            "report_runs",
            "updated_date",
            f"'{RUN_DAY}'",
            f"= '{RUN_DAY}'",
        ),
        ("age_18_to_65", "parties", "age", "0", "BETWEEN 18 AND 65"),
        ("age_0_to_65", "parties", "age", "0", "BETWEEN 0 AND 65"),
    ]
)


def sampled_rule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's pass rate and margin of error from a 10% random sample."""
    rules = _rules_by_table()
    return union_per_table(
        spark,
        data_dir,
        rules,
        lambda table, df: profiles.profile_sample(df, rules[table]),
    )


def approx_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts per scalar column to inform new rules."""
    return union_per_table(
        spark,
        data_dir,
        SOURCE_TABLES,
        lambda _, df: sketches.compute_column_statistics(df),
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows arriving after noon the next day, with the maximum delay, per feed and date."""
    return union_per_table(
        spark,
        data_dir,
        _FEEDS,
        lambda feed, df: audits.count_late_arrivals(df, *_FEEDS[feed]),
    )


LATE_ARRIVAL_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, day AS count_date, count(*) AS record_count,
           count(*) FILTER ({arrival_column} > day + 1 + TIME '12:00:00') AS missed_count,
           missed_count / record_count AS missed_ratio, max({arrival_column}::DATE - day) AS max_days_late
    FROM (SELECT *, {event_column}::DATE AS day FROM {table}) WHERE day IS NOT NULL GROUP BY day
    """ for table, (event_column, arrival_column) in _FEEDS.items())


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly arrival delay percentiles per feed to help choose a late-data cutoff."""
    return union_per_table(
        spark,
        data_dir,
        _FEEDS,
        lambda feed, df: audits.estimate_delay_percentiles(df, *_FEEDS[feed]),
    )


def repeated_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much exact duplicates and corrected rows inflate each feed's row count."""
    return union_per_table(
        spark,
        data_dir,
        _IDS,
        lambda table, df: audits.audit_duplicates(df, _IDS[table]),
    )


REPEATED_ROW_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS record_count,
           count(DISTINCT whole) AS distinct_rows, count(DISTINCT id) AS distinct_ids,
           count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
           count(DISTINCT id) FILTER (copies > equal_copies) AS conflicting_ids,
           coalesce(max(copies), 0) AS most_copies
    FROM (SELECT {id_column} AS id, t AS whole, count(*) OVER (PARTITION BY {id_column}) AS copies,
                 count(*) OVER (PARTITION BY t) AS equal_copies
          FROM {table} t)
    """ for table, id_column in _IDS.items())
