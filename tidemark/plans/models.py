"""Forecasting, clustering, failure risk and anomaly models trained on the history tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemark.models.anomalies import compute_anomaly_scores
from tidemark.models.clusters import cluster_weekly_patterns
from tidemark.models.failures import score_runs
from tidemark.models.forecast import forecast_volumes
from tidemark.plans.warehouse import LAST_MONTH, YESTERDAY, read


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the volume forecast on the past week against actual counts and a naive forecast."""
    return forecast_volumes(
        read(spark, data_dir, "count_history"), YESTERDAY - timedelta(days=7)
    )


def weekly_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into four clusters by weekly seasonality so each can use a suitable baseline."""
    return cluster_weekly_patterns(read(spark, data_dir, "count_history"))


def report_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the failure risk of last month's report runs with a model trained on earlier runs."""
    runs_df = read(spark, data_dir, "report_runs")
    history_df = read(spark, data_dir, "count_history")
    return score_runs(runs_df, history_df, LAST_MONTH)


def volume_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each table's days by an anomaly score combining row count, growth and pass rate."""
    return compute_anomaly_scores(
        read(spark, data_dir, "count_history"), read(spark, data_dir, "profile_history")
    )
