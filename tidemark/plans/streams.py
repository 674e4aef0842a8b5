"""Streaming plans that replay stored tables in micro-batches until all input is processed.

Each plan stores its staged input, checkpoint and output under ``work_dir``, which defaults to a
new directory. Rerunning with the same directory resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.registry import RegistryEntry
from tidemark.plans.sql_parts import (
    ACTIVITY_CTES,
    DATED_SALES_CTE,
    IN_LOOKBACK,
    percent_sql,
    trend_sql,
)
from tidemark.plans.warehouse import (
    ACTIVITY_MEASURES,
    RUN_DAY,
    open_warehouse,
    standard_rules,
)
from tidemark.sources.feeds import replay_as_stream
from tidemark.sources.files import Folder
from tidemark.sources.workspace import get_or_create_database, new_folder_path
from tidemark.streaming import daily
from tidemark.streaming.extract import append_extract
from tidemark.streaming.report import track_report
from tidemark.streaming.silences import EventGapDetector


class _StreamWorkspace:
    """Staging, checkpoint and output locations for a streaming query, reused across restarts."""

    def __init__(
        self, spark: SparkSession, data_dir: str, work_dir: str | None
    ) -> None:
        self._spark = spark
        self._warehouse = open_warehouse(spark, data_dir)
        self.folder = Folder(spark, work_dir or new_folder_path(spark, "stream")).uri
        self.checkpoint = f"{self.folder}/checkpoint"

    def stream(self, table: str, schema: str) -> DataFrame:
        staging_dir = f"{self.folder}/input/{table}"
        return replay_as_stream(
            self._spark, self._warehouse.path(table), schema, staging_dir
        )

    def table(self, name: str) -> str:
        return f"{get_or_create_database(self._spark, f'{self.folder}/tables')}.{name}"


def stream_daily_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain daily row counts for the usage and payment feeds, updating as late rows arrive."""
    workspace = _StreamWorkspace(spark, data_dir, work_dir)
    usage = workspace.stream("feature_usage", "event_ts timestamp_ntz")
    payments = workspace.stream("payments", "paid_at timestamp_ntz")
    feeds = [
        RegistryEntry("ops", "feature_usage", "event_ts", usage),
        RegistryEntry("finance", "payments", "paid_at", payments),
    ]
    history_table = workspace.table("count_history")
    daily.track_daily_counts(
        feeds, history_table, workspace.checkpoint
    ).awaitTermination()
    return spark.table(history_table).drop("condition_date")


STREAM_DAILY_COUNTS_SQL = """
WITH arrived (schema_name, table_name, day) AS (
    SELECT 'ops', 'feature_usage', event_ts::DATE FROM feature_usage UNION ALL
    SELECT 'finance', 'payments', paid_at::DATE FROM payments
)
SELECT schema_name, table_name, count(*) AS record_count, day AS count_date,
       strftime(day, '%Y-%m') AS month
FROM arrived WHERE day IS NOT NULL GROUP BY schema_name, table_name, day
"""


def stream_daily_distinct(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain exact daily distinct party and feature counts as usage events arrive."""
    workspace = _StreamWorkspace(spark, data_dir, work_dir)
    schema = "party_id bigint, feature string, event_ts timestamp_ntz"
    usage = workspace.stream("feature_usage", schema)
    target = workspace.table("activity")
    checkpoint = workspace.checkpoint
    query = daily.track_daily_distinct_counts(
        usage, "event_ts", ACTIVITY_MEASURES, target, checkpoint
    )
    query.awaitTermination()
    return spark.table(target).drop("month")


STREAM_DAILY_DISTINCT_SQL = f"WITH {ACTIVITY_CTES} SELECT * FROM activity"


def stream_rule_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the usage feed's daily row count and pass rate, deduplicating redelivered events."""
    workspace = _StreamWorkspace(spark, data_dir, work_dir)
    schema = "usage_id bigint, category string, event_ts timestamp_ntz"
    usage = workspace.stream("feature_usage", schema)
    rule = standard_rules()["ops.feature_usage"]
    target = workspace.table("pass_rates")
    checkpoint = workspace.checkpoint
    query = daily.track_daily_pass_rate(
        usage, "event_ts", usage.columns, rule, target, checkpoint
    )
    query.awaitTermination()
    return spark.table(target).drop("month")


STREAM_RULE_PROFILE_SQL = """
SELECT event_ts::DATE AS count_date, count(*) AS record_count,
       count(*) FILTER (category IN ('A', 'B', 'C')) AS passed_count,
       passed_count / record_count AS condition_ratio
FROM (SELECT DISTINCT usage_id, event_ts, category FROM feature_usage WHERE event_ts IS NOT NULL)
GROUP BY count_date
"""


def stream_volume_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a live report of each table's latest count, handling out-of-order arrivals."""
    workspace = _StreamWorkspace(spark, data_dir, work_dir)
    schema = (
        "schema_name string, table_name string, record_count bigint, count_date date"
    )
    counts = workspace.stream("count_history", schema)
    target = workspace.table("live_report")
    track_report(counts, target, workspace.checkpoint).awaitTermination()
    return spark.table(target).drop("recent_days", "bucket")


STREAM_VOLUME_REPORT_SQL = f"""
WITH {trend_sql("count_history")}
SELECT schema_name, table_name, count_date, record_count, latest_avg AS latest_7_day_avg,
       {percent_sql("latest_avg")} AS percent_of_average
FROM trend QUALIFY count_date = max(count_date) OVER (PARTITION BY schema_name, table_name)
"""


def stream_feed_silences(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect gaps longer than six hours between consecutive events for each feature."""
    workspace = _StreamWorkspace(spark, data_dir, work_dir)
    usage = workspace.stream("feature_usage", "feature string, event_ts timestamp_ntz")
    detector = EventGapDetector(spark, workspace.table("feature_slots"), "feature")
    detector.track(usage, "event_ts", workspace.checkpoint).awaitTermination()
    return detector.silences()


STREAM_FEED_SILENCES_SQL = """
WITH pauses AS (
    SELECT feature, lag(event_ts) OVER (PARTITION BY feature ORDER BY event_ts) AS silent_from,
           event_ts AS silent_until
    FROM feature_usage WHERE feature IS NOT NULL AND event_ts IS NOT NULL
)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM pauses WHERE silent_until > silent_from + INTERVAL 6 HOUR
"""


def stream_lookback_etl(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the sales extract, appending each row in the lookback window exactly once."""
    workspace = _StreamWorkspace(spark, data_dir, work_dir)
    schema = "sale_id bigint, event_date string, region string, sales double, quantity double"
    sales = workspace.stream("regional_sales", schema)
    target = f"{workspace.folder}/extract"
    checkpoint = workspace.checkpoint
    append_extract(sales, target, checkpoint, run_day=RUN_DAY).awaitTermination()
    return spark.read.parquet(target)


# Excludes processing_time, which depends on wall-clock time.
STREAMED_SALES_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT sale_id, day AS event_date, region, sales, quantity,
       date_trunc('month', day)::TIMESTAMP AS month_partition
FROM dated_sales WHERE day {IN_LOOKBACK}
"""
