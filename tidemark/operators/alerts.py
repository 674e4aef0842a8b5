"""Alerting on reports: status summaries, notifications and threshold backtesting."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import DAY_KEY, TABLE_KEY
from tidemark.functions.numbers import safe_ratio
from tidemark.operators.frames import salted_left_join
from tidemark.operators.series import (
    BASELINE_DAYS,
    table_date_window,
    daily_series,
    value_on,
)
from tidemark.operators.volume import Baseline

# Candidate alert thresholds, as percentages of the baseline. A day alerts when it falls below one.
THRESHOLDS = (10, 20, 30, 40, 50, 60, 70, 80, 90)


def summarise_schema_status(status_report: DataFrame) -> DataFrame:
    """Count unhealthy tables per schema and derive ``schema_status``: critical, warning or ok."""

    def count_tables(*statuses: str) -> Column:
        return F.count_if(F.col("report_status").isin(*statuses))

    schema_status = (
        F.when(count_tables("missing", "empty") > 0, "critical")
        .when(count_tables("low", "high") > 0, "warning")
        .otherwise("ok")
    )
    return status_report.groupBy("schema_name").agg(
        F.count("*").alias("table_count"),
        *(
            count_tables(status).alias(f"{status}_tables")
            for status in ("missing", "empty", "low", "high")
        ),
        schema_status.alias("schema_status"),
    )


def detect_status_changes(history: DataFrame, day: date) -> DataFrame:
    """Return the tables that became unhealthy or recovered on ``day``, labelled by ``notice``.

    A previously counted table is unhealthy on a day when its count is missing or less than half
    its trailing average.
    """
    baseline_window = table_date_window().rowsBetween(-BASELINE_DAYS, -1)
    count = F.col("record_count").cast("decimal(20,0)")
    is_low = 2 * count * F.count("*").over(baseline_window).cast("int") < F.sum(
        count
    ).over(baseline_window)

    def is_unhealthy(check_date: date) -> Column:
        return (F.min("count_date") < check_date) & F.coalesce(
            value_on(check_date, "is_low"), F.lit(True)
        )

    unhealthy = is_unhealthy(day)
    was_unhealthy = is_unhealthy(day - timedelta(days=1))
    notice = F.when(unhealthy & ~was_unhealthy, "alert").when(
        was_unhealthy & ~unhealthy, "recovered"
    )
    return (
        daily_series(history, until=day)
        .withColumn("is_low", is_low)
        .groupBy(TABLE_KEY)
        .agg(
            notice.alias("notice"), value_on(day, "record_count").alias("record_count")
        )
        .dropna(subset="notice")
    )


def with_recipients(notices: DataFrame, report_runs: DataFrame, day: date) -> DataFrame:
    """Return one row per notice and ``recipient`` of that table's reports up to ``day``.

    ``report_names`` lists those reports. A notice with no recipients is kept with a null recipient.
    """
    recipients = (
        report_runs.filter(F.col("report_date") <= day)
        .withColumn("recipient", F.explode(F.array_compact("recipients")))
        .groupBy(*TABLE_KEY, "recipient")
        .agg(F.sort_array(F.collect_set("report_name")).alias("report_names"))
    )
    matched = salted_left_join(recipients, notices, TABLE_KEY, "recipient").dropna(
        subset="notice"
    )
    unmatched = notices.join(recipients.select(TABLE_KEY).distinct(), TABLE_KEY, "anti")
    return matched.unionByName(
        unmatched.withColumn("report_names", F.array()), allowMissingColumns=True
    )


def sweep_thresholds(
    replayed_reports: DataFrame,
    report_runs: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Backtest integer percentage alert thresholds against the output of ``replay_reports``.

    An alert is confirmed if a report on that table and day failed; those runs count as caught.
    ``caught_share`` is relative to all failed runs on recorded days. Days are bucketed by integer
    percentage before the thresholds are applied, so extra thresholds add negligible cost.
    """
    failures = (
        report_runs.filter(F.col("report_status") == "failed")
        .groupBy(*TABLE_KEY, F.col("report_date").alias("count_date"))
        .agg(F.count("*").alias("failed"))
    )
    # A null percentage is bucketed at the highest threshold, so it never raises an alert.
    percent_buckets = [
        F.floor(F.least(f"{baseline}_percent", F.lit(max(thresholds)))).alias(
            baseline.value
        )
        for baseline in Baseline
    ]

    def sum_below_threshold(count_column: str) -> Column:
        return F.sum(
            F.when(F.col("level") < F.col("threshold"), F.col(count_column)).otherwise(
                0
            )
        )

    return (
        replayed_reports.join(failures, DAY_KEY, "left")
        .select("failed", *percent_buckets)
        .unpivot("failed", None, "baseline", "level")
        .groupBy("baseline", "level")
        .agg(
            F.count("*").alias("days"),
            F.count("failed").alias("failed_days"),
            F.coalesce(F.sum("failed"), F.lit(0)).alias("failed_runs"),
        )
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("baseline", "threshold")
        .agg(
            sum_below_threshold("days").alias("alerts"),
            sum_below_threshold("failed_days").alias("confirmed_alerts"),
            sum_below_threshold("failed_runs").alias("caught_runs"),
            safe_ratio(sum_below_threshold("failed_runs"), F.sum("failed_runs")).alias(
                "caught_share"
            ),
        )
    )
