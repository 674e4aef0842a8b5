"""Tests for volume reports, using histories with hand-computed expected results."""

import pytest

from tests.support import (
    BASE_DATE,
    assert_rows_equal,
    count_history,
    day,
    profile_history,
)
from tidemark.operators import alerts, capacity, volume
from tidemark.operators.series import daily_series
from tidemark.operators.volume import Baseline


@pytest.fixture
def history(spark):
    return count_history(
        spark,
        {
            "spike": [(-9, 1000), *((offset, 100) for offset in range(-8, 0)), (0, 50)],
            "gappy": [(-40, 10), (-5, 20), (0, 30)],
            "fresh": [(0, 5)],
            "zero": [(-1, 0), (0, 4)],
            "half_up": [(-1, 20000), (0, 201)],
            "ahead": [(-1, 10), (0, 10), (1, 900), (2, 1)],
            "stale": [(-2, 7), (-1, 9)],
            "rerun": [(-1, 10), (-1, 10), (-1, 4), (0, 3), (0, 5)],
        },
    )


def test_peak_baseline_uses_highest_historical_average(history):
    assert_rows_equal(
        volume.volume_report(history, BASE_DATE).drop("schema_name"),
        [
            ("spike", 50, 1000.0, 5.0, 9),
            ("gappy", 30, 15.0, 200.0, 40),
            ("fresh", 5, None, None, 0),
            ("zero", 4, 0.0, None, 1),
            ("half_up", 201, 20000.0, 1.01, 1),
            ("ahead", 10, 10.0, 100.0, 1),
            ("rerun", 5, 10.0, 50.0, 1),
        ],
    )


def test_latest_baseline_excludes_old_spike(history):
    report_df = volume.volume_report(history, BASE_DATE, Baseline.LATEST).drop(
        "schema_name"
    )
    assert_rows_equal(
        report_df.filter("table_name IN ('spike', 'gappy', 'fresh')"),
        [
            ("spike", 50, 100.0, 50.0, 1),
            ("gappy", 30, 15.0, 200.0, 5),
            ("fresh", 5, None, None, None),
        ],
    )


def test_comparison_series_sorts_by_percentage_with_nulls_last(history):
    series_df = volume.comparison_series(volume.volume_report(history, BASE_DATE))
    assert_rows_equal(
        series_df.select("position", "table_full_name", "bar_extent", "label"),
        [
            (1, "s.half_up", 20000.0, "1.01%"),
            (2, "s.spike", 1000.0, "5.0%"),
            (3, "s.rerun", 10.0, "50.0%"),
            (4, "s.ahead", 10.0, "100.0%"),
            (5, "s.gappy", 30.0, "200.0%"),
            (6, "s.fresh", 5.0, None),
            (7, "s.zero", 4.0, None),
        ],
    )


def test_report_head_skips_tables_missing_from_report(history):
    head_df = volume.report_head(
        history.filter("table_name > 'rerun'"), BASE_DATE, rows=2
    )
    assert_rows_equal(
        head_df.select("position", "table_name"), [(1, "spike"), (2, "zero")]
    )


def test_status_changes_only_when_threshold_is_exceeded(spark):
    current_counts = {"empty": 0, "low": 49, "ok_low": 50, "ok_high": 200, "high": 201}
    tables = {name: [(-1, 100), (0, count)] for name, count in current_counts.items()}
    tables |= {"missing": [(-1, 100), (1, 100)], "new": [(0, 1)]}
    report_df = volume.status_report(count_history(spark, tables), BASE_DATE)
    expected = [(name, name.split("_")[0]) for name in tables]
    assert_rows_equal(report_df["table_name", "report_status"], expected)
    assert_rows_equal(
        alerts.summarise_schema_status(report_df), [("s", 7, 1, 1, 1, 1, "critical")]
    )


def test_ratio_report_uses_profile_with_highest_row_count(spark):
    profiles_df = profile_history(
        spark, {"t": [(-1, 9, 0.5), (0, 5, 0.9), (0, 9, 0.1), (0, 9, 0.25)]}
    )
    assert_rows_equal(
        volume.ratio_report(profiles_df, BASE_DATE), [("s", "t", 0.25, 1, 0.5, 50.0)]
    )


def test_daily_series_keeps_all_dates_including_pre_epoch(spark):
    offsets = [*range(-19760, -19700), *range(-20, 20)]
    history_df = count_history(
        spark, {"t": [(o, o - delta) for o in offsets for delta in (0, 5)]}
    )
    assert_rows_equal(
        daily_series(history_df),
        [("s", "t", day(offset), offset) for offset in offsets],
    )


def test_growth_forecast_preserves_precision_for_large_counts(spark):
    profiles = {
        "growing": [(offset, 10**18 + 3 * offset, 1.0) for offset in (-9, -4, 0)],
        "constant": [(offset, 10**18 + 1, 1.0) for offset in (-9, -4, 0)],
    }
    forecast_df = capacity.growth_forecast(profile_history(spark, profiles), BASE_DATE)
    assert dict(forecast_df["table_name", "rows_per_day"].collect()) == {
        "growing": 3,
        "constant": 0,
    }
