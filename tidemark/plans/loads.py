"""Jobs driven by monitoring results: quality-gated loads, reloads, retention and notifications."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.names import parse_table_name
from tidemark.jobs.daily_copy import DailyCopy
from tidemark.jobs.gated_load import GatedLoad
from tidemark.jobs.outbox import Outbox
from tidemark.jobs.retention import RetentionManager
from tidemark.operators.frames import union_all
from tidemark.plans.sql_parts import RULES, trend_sql
from tidemark.plans.warehouse import RUN_DAY, RUN_TIME, YESTERDAY, read, standard_rules
from tidemark.sources.histories import COUNT_HISTORY_SCHEMA, MetricHistory
from tidemark.sources.workspace import create_database

_LOAD_TIMES = {
    "feature_usage": "received_ts",
    "payments": "loaded_at",
    "identity_checks": "checked_at",
}
_RELOAD_TIMES = [RUN_TIME + timedelta(days=offset) for offset in (-1, 0, 1)]
_CUTOFFS = (date(2023, 8, 1), date(2023, 9, 1))
_NOTICE_DAYS = (YESTERDAY - timedelta(days=1), YESTERDAY)


def gated_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid daily batches and quarantine the rest over two runs, and return the log."""
    database = create_database(spark)
    rules = {parse_table_name(name)[1]: rule for name, rule in standard_rules().items()}
    loads = [
        GatedLoad(read(spark, data_dir, name), time_column, rules[name], database, name)
        for name, time_column in _LOAD_TIMES.items()
    ]
    for cutoff in (RUN_DAY, None):
        for load in loads:
            load.run(cutoff)
    return union_all(load.report() for load in loads)


_BATCHES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, {_LOAD_TIMES[table]}::DATE AS load_date, count(*) AS size,
           count(*) FILTER ({condition}) AS passed
    FROM {table} GROUP BY load_date
    """ for _, table, _, _, condition in RULES if table in _LOAD_TIMES)

GATED_DAILY_LOAD_SQL = f"""
WITH compared AS (
    SELECT *, count(*) OVER earlier AS n, sum(size) OVER earlier AS sizes,
           sum(passed) OVER earlier AS passes
    FROM ({_BATCHES_SQL})
    WINDOW earlier AS (PARTITION BY table_name, load_date IS NULL ORDER BY load_date
                       ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), judged AS (
    SELECT *, CASE WHEN load_date IS NULL THEN 'undated' WHEN 2 * size * n < sizes THEN 'low'
                   WHEN size * n > 2 * sizes THEN 'high'
                   WHEN 5 * passed * sizes < 4 * passes * size THEN 'rule_drop'
                   ELSE 'published' END AS verdict
    FROM compared
)
SELECT table_name, load_date, size AS record_count, passed / size AS condition_ratio,
       sizes / n AS baseline_avg, passes / sizes AS baseline_ratio,
       if(verdict = 'published', size, 0) AS published_rows, verdict
FROM judged
"""


def late_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the usage log over three runs, overwriting only the daily partitions with new rows."""
    usage_df = read(spark, data_dir, "feature_usage")
    target = f"{create_database(spark)}.daily_usage"
    daily_copy = DailyCopy(usage_df, target, "usage_id", "event_ts", "received_ts")
    for run_time in _RELOAD_TIMES:
        daily_copy.reload(run_time)
    return daily_copy.summary()


LATE_PARTITION_RELOAD_SQL = f"""
WITH runs AS (SELECT unnest({list(map(str, _RELOAD_TIMES))})::TIMESTAMP AS run_time)
SELECT event_ts::DATE AS event_date, count(DISTINCT usage_id) AS record_count,
       count(*) - record_count AS dropped_rows, max(received_ts) AS last_received,
       max(run_time) AS processing_time, count(DISTINCT run_time) AS times_written
FROM feature_usage ASOF JOIN runs ON received_ts <= run_time GROUP BY event_date
"""


def history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old months of the count history in two runs, and return the unchanged baselines."""
    history = MetricHistory(
        spark, f"{create_database(spark)}.count_history", COUNT_HISTORY_SCHEMA
    )
    history.ensure().start_from(read(spark, data_dir, "count_history"))
    retention = RetentionManager(history)
    for cutoff in _CUTOFFS:
        retention.expire(cutoff)
    return retention.baselines(YESTERDAY)


HISTORY_RETENTION_SQL = f"""
WITH {trend_sql("count_history", YESTERDAY)},
peaks AS (SELECT schema_name, table_name, max(latest_avg) AS peak_avg FROM trend GROUP BY ALL)
SELECT schema_name, table_name, count(*) FILTER (count_date < '{max(_CUTOFFS)}') AS archived_rows,
       count(*) - archived_rows AS kept_rows, min(count_date) AS first_date, peak_avg
FROM count_history LEFT JOIN peaks USING (schema_name, table_name)
GROUP BY schema_name, table_name, peak_avg
"""


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue two days of low-volume and recovery notifications for affected report recipients."""
    outbox = Outbox(spark, f"{create_database(spark)}.outbox")
    history_df, runs_df = (
        read(spark, data_dir, name) for name in ("count_history", "report_runs")
    )
    for day in _NOTICE_DAYS:
        outbox.queue(history_df, runs_df, day)
    return outbox.read()


ALERT_OUTBOX_SQL = f"""
WITH {trend_sql("count_history")},
states AS (
    SELECT schema_name, table_name, count_date, record_count,
           first_date < count_date AND coalesce(record_count < exact_avg / 2, true) AS troubled
    FROM (SELECT schema_name, table_name, min(count_date) AS first_date FROM series GROUP BY ALL)
    CROSS JOIN (SELECT DATE '{YESTERDAY}' - unnest([0, 1, 2]) AS count_date)
    LEFT JOIN averaged USING (schema_name, table_name, count_date)
), notices AS (
    SELECT * FROM states
    QUALIFY troubled <> lag(troubled) OVER (
        PARTITION BY schema_name, table_name ORDER BY count_date)
), readers AS (
    SELECT schema_name, table_name, report_date, report_name, unnest(recipients) AS recipient
    FROM report_runs
)
SELECT count_date AS notice_date, n.schema_name, n.table_name, recipient,
       if(troubled, 'alert', 'recovered') AS notice, record_count,
       list_sort(list_distinct(list(report_name))) AS report_names
FROM notices n LEFT JOIN readers r ON n.schema_name = r.schema_name AND n.table_name = r.table_name
                                  AND report_date <= count_date AND recipient IS NOT NULL
GROUP BY ALL
"""
