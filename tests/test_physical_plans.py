"""Physical plan tests for performance at scale: scan pruning, shuffle counts and data skew."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import (
    BASE_DATE,
    count_history,
    profile_history,
    get_sample_dir,
    settings,
)
from tidemark.functions.dates import DayRange, timestamp_literal
from tidemark.operators import lookback
from tidemark.operators.series import daily_series
from tidemark.plans.index import PLANS
from tidemark.plans.warehouse import LOOKBACK, RUN_DAY, RUN_TIME, read
from tidemark.sources.histories import COUNT_HISTORY_SCHEMA, MetricHistory

# Maximum (file scans, shuffles) allowed for each plan.
PLAN_BUDGETS = {
    "volume_report": (1, 2),
    "volume_report_replay": (1, 2),
    "volume_status_report": (1, 2),
    "ratio_trend_report": (1, 2),
    "history_gaps": (1, 2),
    "history_reconciliation": (2, 2),
    "history_validation": (2, 2),
    "pending_tables": (2, 1),
    "volume_level_shifts": (1, 2),
    "daily_distinct_counts": (1, 2),
    "rolling_distinct_counts": (1, 4),
    "feature_reach_peaks": (1, 3),
    "approx_daily_distinct": (1, 1),
    "approx_heavy_parties": (1, 1),
    "registry_date_ranges": (8, 1),
}


def get_executed_plan(df, capsys):
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def get_scan_details(df, capsys):
    df.explain("formatted")
    return dict(re.findall(r"^(\w+): (.*)$", capsys.readouterr().out, re.MULTILINE))


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plans_stay_within_scan_and_shuffle_budgets(spark, capsys, name):
    plan = get_executed_plan(PLANS[name](spark, get_sample_dir("sf0.001")), capsys)
    max_scans, max_shuffles = PLAN_BUDGETS[name]
    assert 0 < plan.count("FileScan") <= max_scans
    assert len(re.findall(r"- Exchange ", plan)) <= max_shuffles
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_peak_detection_does_not_rescan_activity_log(spark, capsys):
    plan = get_executed_plan(
        PLANS["activity_trend"](spark, get_sample_dir("sf0.001")), capsys
    )
    assert not re.search("FileScan|CartesianProduct|NestedLoopJoin", plan)


def test_extract_prunes_scan_parses_once_and_avoids_shuffle(spark, capsys):
    sales_df = read(spark, get_sample_dir("sf0.001"), "regional_sales")
    extract_df = lookback.extract(sales_df, LOOKBACK, timestamp_literal(RUN_TIME))
    scan = get_scan_details(extract_df, capsys)
    plan = get_executed_plan(extract_df, capsys)
    assert "GreaterThanOrEqual(event_date,2023-09-03)" in scan["PushedFilters"]
    assert re.findall(r"(\w+):", scan["ReadSchema"]) == list(lookback.SALES_COLUMNS)
    assert plan.count("RLIKE") == 1
    assert "Exchange" not in plan


def test_day_filter_on_timestamp_is_pushed_down_as_range(spark, capsys):
    scan = get_scan_details(
        PLANS["filter_previous_day"](spark, get_sample_dir("sf0.001")), capsys
    )
    assert "GreaterThanOrEqual(paid_at,2024-02-29T00:00)" in scan["PushedFilters"]
    assert "LessThan(paid_at,2024-03-01T00:00)" in scan["PushedFilters"]


def test_single_day_history_read_prunes_month_partitions(spark, database, capsys):
    history = MetricHistory(spark, f"{database}.history", COUNT_HISTORY_SCHEMA).ensure()
    history.load(count_history(spark, {"t": [(-40, 1), (0, 1)]}))
    scan = get_scan_details(history.on_days(DayRange.ending(BASE_DATE)), capsys)
    assert "2024-01" in scan["PartitionFilters"]


def test_duplicate_history_rows_are_partially_aggregated_before_shuffle(spark, capsys):
    key_columns = {
        "schema_name": F.lit("s"),
        "table_name": F.col("id") % 2,
        "count_date": F.lit(BASE_DATE),
    }
    history = spark.range(10_000).withColumns(
        key_columns | {"record_count": F.col("id")}
    )
    pre_shuffle_plan = get_executed_plan(daily_series(history), capsys).rsplit(
        "Exchange", 1
    )[1]
    assert "partial_max" in pre_shuffle_plan


def test_skewed_profile_join_key_is_spread_across_partitions(spark, tmp_path):
    history = profile_history(
        spark, {"t": [((RUN_DAY - BASE_DATE).days, 5, 0.5)] * 4000}
    )
    history.write.parquet(f"{tmp_path}/profile_history.parquet")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = PLANS["join_baseline"](spark, str(tmp_path))
        rows_per_partition = Counter(
            row[-1] for row in joined_df.select("*", F.spark_partition_id()).collect()
        )
    assert (
        rows_per_partition.total() == 4000 and max(rows_per_partition.values()) < 1000
    )
