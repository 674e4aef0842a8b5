"""Daily party and feature activity metrics, using exact counts and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import activity, sketches
from tidemark.plans.sql_parts import ACTIVITY_CTES
from tidemark.plans.warehouse import (
    ACTIVITY_MEASURES,
    open_warehouse,
    read,
    standard_rules,
)
from tidemark.sources.tables import replace_table
from tidemark.sources.workspace import create_database


def _read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "feature_usage")


def daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of parties and features per day."""
    return activity.count_daily_distinct(
        _read_usage(spark, data_dir), "event_ts", ACTIVITY_MEASURES
    )


DAILY_DISTINCT_COUNTS_SQL = f"WITH {ACTIVITY_CTES} SELECT * FROM activity"


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily distinct counts for the trend chart, flagging each measure's peak day."""
    flag_columns = {
        "unique_party_count": "is_party_peak",
        "unique_feature_count": "is_feature_peak",
    }
    return activity.flag_peaks(daily_distinct_counts(spark, data_dir), flag_columns)


ACTIVITY_TREND_SQL = f"""
WITH {ACTIVITY_CTES}
SELECT *, row_number() OVER (ORDER BY unique_party_count DESC, date) = 1 AS is_party_peak,
       row_number() OVER (ORDER BY unique_feature_count DESC, date) = 1 AS is_feature_peak
FROM activity
"""


def series_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak value, earliest peak date and caption for each daily measure."""
    titles = {
        "unique_party_count": "Max Party IDs",
        "unique_feature_count": "Max Features",
    }
    return activity.find_peaks(daily_distinct_counts(spark, data_dir), titles)


SERIES_PEAK_SQL = f"""
WITH {ACTIVITY_CTES}
SELECT 'unique_party_count' AS measure, max(unique_party_count) AS peak_value,
       first(date ORDER BY unique_party_count DESC, date) AS peak_date,
       'Max Party IDs: ' || max(unique_party_count) AS caption
FROM activity UNION ALL
SELECT 'unique_feature_count', max(unique_feature_count),
       first(date ORDER BY unique_feature_count DESC, date),
       'Max Features: ' || max(unique_feature_count)
FROM activity
"""


def rolling_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of parties and features over trailing 7- and 21-day windows."""
    measures = {"parties": "party_id", "features": "feature"}
    return activity.count_rolling_distinct(
        _read_usage(spark, data_dir), "event_ts", measures
    )


ROLLING_DISTINCT_COUNTS_SQL = f"""
WITH {ACTIVITY_CTES}
SELECT a.date, count(DISTINCT party_id) FILTER (u.date > a.date - 7) AS parties_7_day,
       count(DISTINCT feature) FILTER (u.date > a.date - 7) AS features_7_day,
       count(DISTINCT party_id) AS parties_21_day, count(DISTINCT feature) AS features_21_day
FROM activity a JOIN dated_usage u ON u.date BETWEEN a.date - 20 AND a.date GROUP BY a.date
"""


def new_and_returning_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing (active in the previous 7 days) and returning parties per day."""
    return activity.count_new_and_returning(_read_usage(spark, data_dir), "event_ts")


NEW_AND_RETURNING_PARTIES_SQL = f"""
WITH {ACTIVITY_CTES},
active AS (SELECT DISTINCT party_id, date FROM dated_usage WHERE party_id IS NOT NULL)
SELECT a.date, count(*) AS unique_party_count, count(*) FILTER (b.date IS NULL) AS new_parties,
       count(*) FILTER (a.date - b.date <= 7) AS continuing_parties,
       count(*) FILTER (a.date - b.date >= 8) AS returning_parties
FROM active a ASOF LEFT JOIN active b ON a.party_id = b.party_id AND a.date > b.date
GROUP BY a.date
"""


def feature_reach_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's active date range, distinct party count and peak day."""
    return activity.summarise_usage_by_group(
        _read_usage(spark, data_dir), "event_ts", "feature"
    )


FEATURE_REACH_PEAKS_SQL = f"""
WITH {ACTIVITY_CTES},
daily AS (SELECT feature, date, count(DISTINCT party_id) AS reached FROM dated_usage GROUP BY ALL),
overall AS (SELECT feature, count(DISTINCT party_id) AS total FROM dated_usage GROUP BY ALL)
SELECT feature, min(date) AS earliest_date, max(date) AS latest_date, count(*) AS active_days,
       total AS unique_party_count, max(reached) AS peak_party_count,
       first(date ORDER BY reached DESC, date) AS peak_date
FROM daily JOIN overall USING (feature) GROUP BY feature, total
"""


def rule_passing_party_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily parties passing the age, verification and active account rules, and all three."""
    read_table = open_warehouse(spark, data_dir).read
    rules = standard_rules()
    segments = {
        "in_age_range": read_table("parties").filter(rules["crm.parties"].condition),
        "verified": read_table("identity_checks").filter(
            rules["ops.identity_checks"].condition
        ),
        "with_active_account": read_table("accounts").filter(
            rules["crm.accounts"].condition
        ),
    }
    return activity.count_parties_by_segment(
        read_table("feature_usage"), "event_ts", segments
    )


RULE_PASSING_PARTY_ACTIVITY_SQL = f"""
WITH {ACTIVITY_CTES},
tested AS (
    SELECT DISTINCT date, party_id,
           party_id IN (SELECT party_id FROM parties WHERE age BETWEEN 18 AND 65) AS of_age,
           party_id IN (SELECT party_id FROM identity_checks WHERE is_verified) AS checked,
           party_id IN (SELECT party_id FROM accounts WHERE status = 'active') AS holder
    FROM dated_usage WHERE party_id IS NOT NULL
)
SELECT date, count(*) AS unique_party_count, count(*) FILTER (of_age) AS in_age_range,
       count(*) FILTER (checked) AS verified, count(*) FILTER (holder) AS with_active_account,
       count(*) FILTER (of_age AND checked AND holder) AS passing_all,
       passing_all / unique_party_count AS condition_ratio
FROM tested GROUP BY date
"""


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct parties and features from sketches, with one small shuffle."""
    measures = {
        "unique_party_estimate": "party_id",
        "unique_feature_estimate": "feature",
    }
    return sketches.estimate_daily_distinct(
        _read_usage(spark, data_dir), "event_ts", measures
    )


def approx_period_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and merge them into weekly, monthly and all-time party estimates."""
    sketches_df = sketches.build_daily_sketches(
        _read_usage(spark, data_dir), "event_ts", "party_id"
    )
    stored_df = replace_table(sketches_df, f"{create_database(spark)}.party_sketches")
    return sketches.estimate_period_distinct(stored_df, "unique_party_estimate")


def approx_heavy_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter parties (2% or more of a month's rows), which could mask a volume drop."""
    return sketches.find_heavy_hitters(
        _read_usage(spark, data_dir), "event_ts", "party_id"
    )
