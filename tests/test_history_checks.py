"""Tests for gap detection, validation, rollups and incidents on small, hand-written histories."""

import math
from datetime import date

from tests.support import (
    BASE_DATE,
    assert_rows_equal,
    count_history,
    day,
    profile_history,
)
from tidemark.operators import capacity, history_checks, incidents
from tidemark.operators.registry import registry_from_rows
from tidemark.sources.literals import create_local_relation


def test_gap_detection_treats_zero_as_recorded_and_ignores_future_counts(spark):
    history = count_history(
        spark, {"t": [(-9, 1), (-8, 0), (-5, 1), (-5, 2), (-2, 1), (3, 1)]}
    )
    assert_rows_equal(
        history_checks.gaps(history, BASE_DATE).drop("schema_name", "table_name"),
        [
            (day(-7), day(-6), 2, False),
            (day(-4), day(-3), 2, False),
            (day(-1), BASE_DATE, 2, True),
        ],
    )


def test_pending_tables_include_never_counted_and_unregistered_tables(spark):
    registry = registry_from_rows(
        spark, [("s", "done", "c"), ("s", "never", "c")] * 2, BASE_DATE
    )
    history = count_history(spark, {"done": [(0, 0)], "stale": [(-3, 1), (1, 1)]})
    assert_rows_equal(
        history_checks.pending_tables(registry, history, BASE_DATE),
        [("s", "never", True, None, None), ("s", "stale", False, day(-3), 3)],
    )


def test_validation_reports_multiple_problems_per_day(spark):
    profiles = {
        "sound": [(0, 0, 0.0), (-1, 1, 1.0)],
        "twice": [(0, 1, math.nan)] * 2,
        "worst": [(1, 1, 0.5), (1, 1, 50.0)],
    }
    problems_df = history_checks.problems(profile_history(spark, profiles), BASE_DATE)
    assert_rows_equal(
        problems_df["table_name", "problem"],
        [("twice", problem) for problem in ("repeated", "bad_value")]
        + [("worst", problem) for problem in ("conflicting", "future", "bad_value")],
    )


def test_monthly_volume_compares_only_with_previous_calendar_month(spark):
    history = count_history(
        spark, {"b": [(-80, 10), (-20, 30), (0, 5)], "a": [(-20, 30)]}
    )
    assert_rows_equal(
        capacity.compute_monthly_volume(history).drop("schema_name"),
        [
            ("2023-10", 1, 10, "b", None),
            ("2023-12", 2, 60, "a", None),
            ("2024-01", 1, 5, "b", 5 / 60 * 100),
        ],
    )


def test_incident_spans_missing_days_and_counts_affected_runs(spark):
    history = count_history(spark, {"t": [(0, 100), (1, 20), (4, 0), (5, 20), (6, 0)]})
    report_dates = [day(0), day(1), day(1), day(3), day(4), day(5), None, date.max]
    runs = create_local_relation(
        spark,
        [
            ("s", table, report_date)
            for table in ("t", "other", None)
            for report_date in report_dates
        ],
        "schema_name string, table_name string, report_date date",
    )
    assert_rows_equal(
        incidents.with_affected_runs(
            incidents.find_low_volume_incidents(history), runs
        ),
        [
            ("s", "t", day(1), day(4), 2, 140.0, 4),
            ("s", "t", day(6), day(6), 1, 35.0, 0),
        ],
    )
