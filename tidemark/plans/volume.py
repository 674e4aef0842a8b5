"""Volume reports that compare each table's daily row count with a baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import alerts, volume
from tidemark.operators.frames import move_last
from tidemark.plans.sql_parts import percent_sql, report_sql, trend_sql
from tidemark.plans.warehouse import RUN_DAY, YESTERDAY, read

_BACK_DATED_DAY = date(2024, 2, 12)
_LAST_EVENT_DAY = date(2024, 1, 30)


def volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yesterday's row count for each table with its peak trailing average."""
    return volume.volume_report(read(spark, data_dir, "count_history"), YESTERDAY)


VOLUME_REPORT_SQL = (
    f"WITH {report_sql('count_history', YESTERDAY)} SELECT * FROM report"
)


def volume_report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a past day's row counts with each table's trailing average as of that day."""
    history = read(spark, data_dir, "count_history")
    return volume.volume_report(history, _BACK_DATED_DAY, volume.Baseline.LATEST)


VOLUME_REPORT_LATEST_SQL = f"""
WITH {trend_sql("count_history")}
SELECT schema_name, table_name, record_count, latest_avg AS latest_7_day_avg,
       {percent_sql("latest_avg")} AS percent_of_average,
       days_since_previous AS days_since_last_count
FROM trend WHERE count_date = DATE '{_BACK_DATED_DAY}'
"""


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's report as labelled bar chart data, lowest percent of baseline first."""
    return volume.comparison_series(volume_report(spark, data_dir))


COMPARISON_SERIES_SQL = f"""
WITH {report_sql("count_history", YESTERDAY)}
SELECT row_number() OVER (ORDER BY percent_of_average NULLS LAST, schema_name, table_name)
           AS position,
       schema_name || '.' || table_name AS table_full_name,
       record_count, latest_7_day_avg, percent_of_average,
       greatest(record_count::DOUBLE, latest_7_day_avg) AS bar_extent,
       regexp_replace(printf('%.2f', percent_of_average), '0$', '') || '%' AS label
FROM report
"""


def sorted_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of today's size report, ordered by schema and table name."""
    return volume.report_head(read(spark, data_dir, "profile_history"), RUN_DAY)


SORTED_HEAD_SQL = f"""
WITH {report_sql("profile_history", RUN_DAY)}
SELECT row_number() OVER (ORDER BY schema_name, table_name) AS position, *
FROM report ORDER BY position LIMIT 100
"""


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily count with its age and the average of the table's previous seven counts."""
    return volume.build_trend_table(read(spark, data_dir, "count_history"), RUN_DAY)


TRAILING_AVERAGE_SQL = f"""
WITH {trend_sql("count_history")}
SELECT schema_name, table_name, count_date, record_count, latest_avg AS trailing_avg,
       DATE '{RUN_DAY}' - count_date AS days_diff
FROM trend
"""


def volume_report_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the report for every past day with both baselines, for tuning alert thresholds."""
    return volume.replay_reports(read(spark, data_dir, "count_history"))


VOLUME_REPORT_REPLAY_SQL = f"""
WITH {trend_sql("count_history")}
SELECT schema_name, table_name, count_date, record_count,
       latest_avg, {percent_sql("latest_avg")} AS latest_percent,
       peak_avg, {percent_sql("peak_avg")} AS peak_percent
FROM trend
"""


def volume_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's status for every known table: missing, empty, new, low, high or ok."""
    return volume.status_report(read(spark, data_dir, "count_history"), YESTERDAY)


VOLUME_STATUS_REPORT_SQL = f"""
WITH {trend_sql("count_history", YESTERDAY)},
compared AS (
    SELECT schema_name, table_name,
           max(record_count) FILTER (count_date = DATE '{YESTERDAY}') AS record_count,
           list_avg((list(record_count ORDER BY count_date DESC)
                     FILTER (count_date < DATE '{YESTERDAY}'))[:7]) AS baseline_avg
    FROM series GROUP BY schema_name, table_name
)
SELECT *, CASE WHEN record_count IS NULL THEN 'missing' WHEN record_count = 0 THEN 'empty'
               WHEN baseline_avg IS NULL THEN 'new' WHEN record_count < baseline_avg / 2 THEN 'low'
               WHEN record_count > baseline_avg * 2 THEN 'high' ELSE 'ok' END AS report_status
FROM compared
"""


def schema_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yesterday's table statuses per schema and derive an overall status for a banner."""
    return alerts.summarise_schema_status(volume_status_report(spark, data_dir))


SCHEMA_STATUS_SUMMARY_SQL = f"""
SELECT schema_name, count(*) AS table_count,
       count(*) FILTER (report_status = 'missing') AS missing_tables,
       count(*) FILTER (report_status = 'empty') AS empty_tables,
       count(*) FILTER (report_status = 'low') AS low_tables,
       count(*) FILTER (report_status = 'high') AS high_tables,
       CASE WHEN missing_tables + empty_tables > 0 THEN 'critical'
            WHEN low_tables + high_tables > 0 THEN 'warning' ELSE 'ok' END AS schema_status
FROM ({VOLUME_STATUS_REPORT_SQL}) GROUP BY schema_name
"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each baseline and threshold, counting alerts raised and failures detected."""
    replay_df = volume_report_replay(spark, data_dir)
    return alerts.sweep_thresholds(replay_df, read(spark, data_dir, "report_runs"))


ALERT_THRESHOLD_SWEEP_SQL = f"""
WITH failures AS (
    SELECT schema_name, table_name, report_date AS count_date, count(*) AS failed
    FROM report_runs WHERE report_status = 'failed' GROUP BY ALL
),
days AS (
    SELECT unnest(['peak', 'latest']) AS baseline, unnest([peak_percent, latest_percent]) AS share,
           coalesce(failed, 0) AS failed
    FROM ({VOLUME_REPORT_REPLAY_SQL}) LEFT JOIN failures USING (schema_name, table_name, count_date)
),
tried AS (SELECT *, unnest({list(alerts.THRESHOLDS)}) AS threshold FROM days)
SELECT baseline, threshold, count(*) FILTER (share < threshold) AS alerts,
       count(*) FILTER (share < threshold AND failed > 0) AS confirmed_alerts,
       sum(if(share < threshold, failed, 0))::BIGINT AS caught_runs,
       caught_runs / greatest(sum(failed), 1) AS caught_share
FROM tried GROUP BY baseline, threshold
"""


def calendar_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yesterday's counts with the prior week's average and the same-weekday median."""
    return volume.calendar_report(read(spark, data_dir, "count_history"), YESTERDAY)


CALENDAR_BASELINE_REPORT_SQL = f"""
WITH {trend_sql("count_history")},
aged AS (SELECT *, DATE '{YESTERDAY}' - count_date AS age, record_count AS n FROM series),
compared AS (
    SELECT schema_name, table_name, max(n) FILTER (age = 0) AS record_count,
           count(*) FILTER (age BETWEEN 1 AND 7) AS week_days,
           avg(n) FILTER (age BETWEEN 1 AND 7) AS week_avg,
           count(*) FILTER (age IN (7, 14, 21, 28)) AS weekday_days,
           median(n) FILTER (age IN (7, 14, 21, 28)) AS weekday_median
    FROM aged GROUP BY schema_name, table_name
)
SELECT schema_name, table_name, record_count,
       week_days, week_avg, record_count / nullif(week_avg, 0) * 100 AS percent_of_week,
       weekday_days, weekday_median,
       record_count / nullif(weekday_median, 0) * 100 AS percent_of_weekday
FROM compared WHERE record_count IS NOT NULL
"""


def ratio_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare today's rule pass rates with recent ones to detect quality drops that counts miss."""
    return volume.ratio_report(read(spark, data_dir, "profile_history"), RUN_DAY)


RATIO_TREND_REPORT_SQL = f"""
WITH profiles AS (
    SELECT * FROM profile_history
    QUALIFY row_number() OVER (PARTITION BY schema_name, table_name, count_date
                               ORDER BY record_count DESC, condition_ratio DESC) = 1
)
SELECT schema_name, table_name, condition_ratio, count(*) OVER earlier AS baseline_days,
       avg(condition_ratio) OVER earlier AS baseline_ratio,
       condition_ratio / nullif(avg(condition_ratio) OVER earlier, 0) * 100 AS percent_of_average
FROM profiles
WINDOW earlier AS (PARTITION BY schema_name, table_name ORDER BY count_date
                   ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count_date = DATE '{RUN_DAY}'
"""


def event_feed_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a volume report directly from an event log, treating each event type as a feed."""
    history = volume.build_feed_history(
        read(spark, data_dir, "events"), "events", "event_type", "ts"
    )
    return volume.build_two_baseline_report(history, _LAST_EVENT_DAY)


EVENT_FEED_VOLUME_REPORT_SQL = f"""
WITH feeds AS (
    SELECT 'events' AS schema_name, event_type AS table_name, ts::DATE AS count_date,
           count(*) AS record_count
    FROM events WHERE event_type IS NOT NULL GROUP BY event_type, ts::DATE
),
{trend_sql("feeds")}
SELECT schema_name, table_name, record_count, peak_avg, {percent_sql("peak_avg")} AS peak_percent,
       latest_avg, {percent_sql("latest_avg")} AS latest_percent,
       days_since_first AS days_since_first_count
FROM trend WHERE count_date = DATE '{_LAST_EVENT_DAY}'
"""


def feature_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yesterday's change in usage log volume by feature."""
    usage_df = read(spark, data_dir, "feature_usage")
    return volume.compute_volume_breakdown(usage_df, "feature", "event_ts", YESTERDAY)


FEATURE_VOLUME_REPORT_SQL = f"""
WITH compared AS (
    SELECT feature, count(*) FILTER (event_ts::DATE = DATE '{YESTERDAY}') AS record_count,
           count(*) FILTER (event_ts::DATE < DATE '{YESTERDAY}') / 7 AS baseline_avg
    FROM feature_usage WHERE DATE '{YESTERDAY}' - event_ts::DATE BETWEEN 0 AND 7 GROUP BY feature
)
SELECT *, record_count - baseline_avg AS row_change,
       record_count / nullif(baseline_avg, 0) * 100 AS percent_of_average
FROM compared
"""


def combined_monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yesterday's row count and today's total size with their baselines, per table."""
    counts, sizes = (
        read(spark, data_dir, name) for name in ("count_history", "profile_history")
    )
    return volume.build_combined_report(
        {"day": (counts, YESTERDAY), "total": (sizes, RUN_DAY)}
    )


def _prefixed_report_sql(
    prefix: str, history: str, day: date, extra_column: str
) -> str:
    return f"""
    WITH {report_sql(history, day)}
    SELECT schema_name, table_name, record_count AS {prefix}_count,
           latest_7_day_avg AS {prefix}_avg, percent_of_average AS {prefix}_percent,
           max({extra_column}) AS {extra_column}
    FROM report JOIN {history} USING (schema_name, table_name, record_count)
    WHERE count_date = DATE '{day}' GROUP BY ALL
    """


COMBINED_MONITOR_REPORT_SQL = f"""
SELECT * FROM ({_prefixed_report_sql("day", "count_history", YESTERDAY, "condition_date")})
FULL JOIN ({_prefixed_report_sql("total", "profile_history", RUN_DAY, "condition_ratio")})
USING (schema_name, table_name)
"""


def move_column_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report runs with ``report_status`` moved to the last column."""
    return move_last(read(spark, data_dir, "report_runs"), "report_status")


MOVE_COLUMN_LAST_SQL = (
    "SELECT * EXCLUDE (report_status), report_status FROM report_runs"
)
