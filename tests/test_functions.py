"""Boundary-case tests for column expressions."""

from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import BASE_DATE, day, moment
from tidemark.functions import dates, labels, names, numbers, rules
from tidemark.functions.dates import DayRange
from tidemark.sources.literals import create_local_relation


def evaluate(spark, values, data_type, expression):
    df = create_local_relation(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_parse_iso_date_accepts_padding_and_time_suffix(spark):
    date_strings = [
        "2024-01-10",
        "  2024-01-10 ",
        "2024-01-10T23:59:59",
        "2024-01-10 at\nnoon",
    ]
    assert (
        evaluate(spark, date_strings, "string", dates.parse_iso_date(F.col("x")))
        == [BASE_DATE] * 4
    )


def test_parse_iso_date_returns_null_for_invalid_input(spark):
    # Synthetic malformed dates.
    date_strings = [None, "", "2024", "2024-1-10", "2024-01-10x", "2024-01-10\n"]
    date_strings += ["2023-02-29", "0000-01-01"]
    assert set(
        evaluate(spark, date_strings, "string", dates.parse_iso_date(F.col("x")))
    ) == {None}


@pytest.mark.parametrize("data_type", ["timestamp_ntz", "date", "string"])
def test_lookback_bounds_are_inclusive(spark, data_type):
    timestamps = [moment(-181, "23:59:59.999999"), moment(-180, "00:00"), None]
    timestamps += [moment(0, "23:59:59.999999"), moment(1, "00:00")]
    df = create_local_relation(spark, zip(timestamps), "x timestamp_ntz").select(
        F.col("x").cast(data_type)
    )
    filtered_df = dates.with_date_column(
        df, "x", "day", within=DayRange.lookback(BASE_DATE)
    )
    assert [row.day for row in filtered_df.collect()] == [date(2023, 7, 14), BASE_DATE]


def test_negative_lookback_raises():
    with pytest.raises(ValueError, match="cannot start"):
        DayRange.lookback(BASE_DATE, -1)


def test_seconds_between_rounds_down_and_ignores_dst(spark):
    start = datetime(2024, 3, 10, 1, 30)
    ends = [start + timedelta(seconds=seconds) for seconds in (-0.5, 0.999999, 7200)]
    seconds = dates.seconds_between(dates.timestamp_literal(start), F.col("x"))
    assert evaluate(spark, ends, "timestamp_ntz", seconds) == [-1, 0, 7200]


def test_utc_now_returns_current_utc_time(spark):
    (now,) = spark.range(1).select(dates.utc_now()).first()
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_round_for_report_rounds_decimal_representation_half_up(spark):
    actual = evaluate(
        spark, [1.005, 2.675, 0.125], "double", numbers.round_for_report("x")
    )
    assert actual == [1.01, 2.68, 0.13]


def test_array_statistics_are_null_for_empty_arrays(spark):
    arrays = [[], [5], [9, 1, 2], [1, 2, 4, 9]]
    median = numbers.array_median(F.col("x"))
    mean = numbers.array_mean(F.col("x"))
    assert evaluate(spark, arrays, "array<bigint>", median) == [None, 5, 2, 3]
    assert evaluate(spark, arrays, "array<bigint>", mean) == [None, 5, 4, 4]


def test_deterministic_max_by_breaks_ties_by_lowest_value_and_ignores_null_scores(
    spark,
):
    df = create_local_relation(
        spark, [("a", None), ("c", 7), ("b", 7), ("d", 1)], "name string, n int"
    )
    assert (
        df.agg(numbers.deterministic_max_by(F.col("name"), F.col("n"))).first()[0]
        == "b"
    )


def test_format_percent_avoids_scientific_notation(spark):
    percents = [80.77, 100.0, 0.5, 1e9, None]
    actual = evaluate(spark, percents, "double", labels.format_percent(F.col("x")))
    assert actual == ["80.77%", "100.0%", "0.5%", "1000000000.0%", None]


@pytest.mark.parametrize("name", ["payments", "a.b.c", "crm.", ".crm", ".", ""])
def test_malformed_table_names_are_rejected(spark, name):
    assert evaluate(spark, [name], "string", names.name_parts("x")) == [None]
    with pytest.raises(ValueError, match="schema.table"):
        names.parse_table_name(name)


@given(st.sets(st.tuples(st.text("aA_ .'", max_size=4), st.text("aA_ .'", max_size=4))))
def test_storage_names_are_unique_lowercase_and_identifier_safe(tables):
    storage_names = {names.storage_name(*table) for table in tables}
    assert len(storage_names) == len(tables)
    assert all(
        f"t{name}".isidentifier() and name == name.lower() for name in storage_names
    )


@pytest.mark.parametrize(
    ("build", "data_type", "passing", "failing"),
    [
        (
            lambda: rules.equals("x", "active"),
            "string",
            ["active"],
            ["ACTIVE", "active ", None],
        ),
        (
            lambda: rules.is_recent("x", BASE_DATE),
            "date",
            [day(-30), day(22)],
            [day(-31), None],
        ),
        (lambda: rules.greater_than("x", 1000), "double", [1000.01], [1000.0, None]),
        (lambda: rules.is_true("x"), "boolean", [True], [False, None]),
        (lambda: rules.one_of("x", "ABC"), "string", ["A", "C"], ["D", "a", None]),
        (
            lambda: rules.on_day("x", BASE_DATE).or_null(),
            "date",
            [BASE_DATE, None],
            [day(-1), day(1)],
        ),
        (lambda: rules.between("x", 18, 65), "int", [18, 65], [17, 66, None]),
        (lambda: F.col("x") > 0, "int", [1], [0, None]),
        (lambda: "coalesce(x, 1) > 0", "int", [1, None], [0]),
        (
            lambda: "WHERE x <> 'WHERE it went'",
            "string",
            ["here"],
            ["WHERE it went", None],
        ),
    ],
)
def test_rules_evaluate_to_non_null_booleans(spark, build, data_type, passing, failing):
    results = evaluate(spark, passing + failing, data_type, rules.passes(build()))
    assert results == [True] * len(passing) + [False] * len(failing)
