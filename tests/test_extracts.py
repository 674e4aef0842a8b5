"""Tests for overwriting, rolling forward and merging extracts, including crash recovery."""

import random
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    BASE_DATE,
    SALES_SCHEMA,
    InMemorySources,
    assert_rows_equal,
    day,
    lose_partitions,
    moment,
    stopping_at,
)
from tidemark.functions.dates import DayRange
from tidemark.jobs import extracts
from tidemark.jobs.incremental import CurrentSales, roll_forward
from tidemark.operators.registry import registry_from_rows
from tidemark.sources.literals import create_local_relation
from tidemark.sources.tables import PartitionedTable, replace_table


def make_sales_df(spark, *versions):
    """Build a sales DataFrame from (sale ID, event day offset, load day offset) tuples."""
    rows = (
        (
            sale_id,
            None if event_offset is None else str(day(event_offset)),
            "north",
            1.0,
            1.0,
            moment(load_offset),
        )
        for sale_id, event_offset, load_offset in versions
    )
    return create_local_relation(spark, rows, SALES_SCHEMA)


@pytest.fixture
def source(spark, database):
    sales_df = make_sales_df(spark, (1, -5, 0), (1, -5, 0), (2, 0, 0), (3, None, 0))
    replace_table(sales_df, f"{database}.sales")
    return f"{database}.sales"


@pytest.mark.parametrize("external", [False, True])
def test_extract_overwrites_target_even_with_empty_result(
    spark, source, tmp_path, external
):
    def run(offset, days):
        path = str(tmp_path) if external else None
        return extracts.run_extract(
            spark, source, f"{source}_out", moment(offset), days, path=path
        )

    assert run(0, 180) == run(0, 5) == (day(-5), BASE_DATE, 3)
    assert run(0, 0) == (BASE_DATE, BASE_DATE, 1)
    assert run(-50, 5) == (None, None, 0)
    assert spark.table(f"{source}_out").columns[-2:] == [
        "processing_time",
        "month_partition",
    ]


def test_extract_rejects_source_that_resolves_to_target(spark, source, tmp_path):
    spark.sql(f"CREATE VIEW {source}_view AS SELECT * FROM {source} WHERE sale_id > 1")
    for name in (source, f"spark_catalog.{source.upper()}", f"{source}_view"):
        with pytest.raises(ValueError, match="is the source"):
            extracts.run_extract(spark, name, source, moment(0), path=str(tmp_path))
    assert spark.table(source).count() == 4


@pytest.mark.parametrize("external", [False, True])
def test_failed_run_raises_and_preserves_previous_extract(
    spark, source, tmp_path, external
):
    target = f"{source}_out"
    path = str(tmp_path) if external else None
    extracts.run_extract(spark, source, target, moment(0), path=path)
    failing_sql = (
        f"SELECT * EXCEPT (sales), sales / (quantity - 1) AS sales FROM {source}"
    )
    spark.sql(f"CREATE VIEW {source}_broken AS {failing_sql}")
    with pytest.raises(AnalysisException):
        extracts.run_extract(spark, f"{source}_absent", target, moment(0), path=path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        extracts.run_extract(spark, f"{source}_broken", target, moment(0), path=path)
    assert spark.table(target).count() == 3
    assert not external or spark.read.parquet(path).count() == 3


def test_rows_with_null_or_invalid_dates_are_quarantined_unchanged(spark, database):
    sales_df = make_sales_df(spark, (1, 0, 0), (2, None, 0), (3, 1, 0)).replace(
        str(day(1)), "soon"
    )
    extracts.run_audited_extract(
        sales_df, f"{database}.kept", f"{database}.held", moment(0)
    )
    _, null_date_row, invalid_date_row = sales_df.collect()
    quarantine_df = spark.table(f"{database}.held")
    assert_rows_equal(
        quarantine_df, [(*null_date_row, "missing"), (*invalid_date_row, "unreadable")]
    )
    assert spark.table(f"{database}.kept").count() == 1


def test_audit_fails_when_write_drops_rows(spark, database):
    with patch.object(extracts, "replace_table", lambda df, name: df.limit(0)):
        with pytest.raises(RuntimeError, match="were counted"):
            extracts.run_audited_extract(
                make_sales_df(spark, (1, 0, 0)), "kept", "held", moment(0)
            )


def test_extract_registered_preserves_all_columns(spark, database):
    rows = [(BASE_DATE, [None, "a"], {"n": None}), (day(-181), [], None)]
    runs_df = create_local_relation(
        spark, rows, "at date, tags array<string>, layout struct<n: int>"
    )
    registry = registry_from_rows(
        spark, [("ops", "runs", "at"), ("ops", "gone", "at")], BASE_DATE
    )
    sources = InMemorySources(spark, runs=runs_df)
    for _ in range(2):
        summary = extracts.extract_registered(registry, sources, database, moment(0))
        assert_rows_equal(summary, [("ops", "runs", BASE_DATE, BASE_DATE, 1)])
    extract_df = spark.table(f"{database}.ops__runs")
    assert_rows_equal(extract_df, [(*rows[0], moment(0), moment(-9, "00:00"))])


@pytest.fixture
def roll(spark, database):
    """Return a function that runs ``roll_forward`` with a two-day lookback by default.

    The source has expiring, duplicate, early-arriving, late-arriving and later-loaded sales.
    """
    source_df = make_sales_df(
        spark, (1, -2, -2), (2, 0, 0), (2, 0, 0), (3, 1, -1), (4, -1, 1), (5, 1, 2)
    )

    def run_roll_forward(offset, days=2):
        return roll_forward(source_df, f"{database}.recent", moment(offset), days)

    return run_roll_forward


def collect_processing_offsets(extract_df):
    return [
        (row.sale_id, (row.processing_time.date() - BASE_DATE).days)
        for row in extract_df.collect()
    ]


def test_roll_forward_does_not_rewrite_existing_rows(roll):
    retained_files = {
        file for file in roll(0).inputFiles() if f"event_date={BASE_DATE}" in file
    }
    assert_rows_equal(
        collect_processing_offsets(roll(1)), [(2, 0), (2, 0), (3, 1), (4, 1)]
    )
    files = set(roll(1).inputFiles())
    assert set() < retained_files < files
    assert set(roll(1).inputFiles()) == files


@pytest.mark.parametrize("step", ["drop_partitions", "append", "set_property"])
def test_roll_forward_retry_does_not_lose_or_duplicate_rows(roll, step):
    roll(0)
    with stopping_at(PartitionedTable, step):
        roll(1)
    assert_rows_equal(
        collect_processing_offsets(roll(1)), [(2, 0), (2, 0), (3, 1), (4, 1)]
    )


def test_later_run_recovers_from_interrupted_run(roll):
    roll(0)
    with stopping_at(PartitionedTable, "set_property"):
        roll(1)
    assert_rows_equal(
        collect_processing_offsets(roll(2, days=4)),
        [(1, 2), (2, 0), (2, 0), (3, 2), (4, 2), (5, 2)],
    )


def test_roll_forward_appends_late_rows_timestamped_before_previous_run(
    spark, database
):
    initial_sales = [(1, -1, -1), (2, 0, 0)]
    roll_forward(make_sales_df(spark, *initial_sales), f"{database}.recent", moment(0))
    updated_df = make_sales_df(
        spark, *initial_sales, (1, -1, -1), (3, -1, -1), (4, -5, -1)
    )
    for _ in range(2):
        extract_df = roll_forward(updated_df, f"{database}.recent", moment(1))
        assert_rows_equal(
            collect_processing_offsets(extract_df),
            [(1, 0), (2, 0), (1, 1), (3, 1), (4, 1)],
        )


def test_roll_forward_rejects_earlier_run_time(roll):
    roll(1)
    with pytest.raises(ValueError, match="already been advanced"):
        roll(0)


@pytest.mark.parametrize("seed", [0, 1])
def test_merge_keeps_latest_versions_regardless_of_arrival_order(spark, database, seed):
    rng = random.Random(seed)
    versions = [
        (
            rng.randrange(25),
            rng.choice([None, -60, -30, -1, 0, 1]),
            rng.randrange(-3, 0),
        )
        for _ in range(90)
    ]
    current = CurrentSales(spark, f"{database}.current")
    for batch in range(3):
        current.merge(
            make_sales_df(spark, *versions[batch::3]), DayRange.lookback(BASE_DATE, 40)
        )
    sorted_versions = sorted(
        versions, key=lambda v: (v[2], -999 if v[1] is None else v[1])
    )
    latest_by_id = {
        sale_id: event_offset for sale_id, event_offset, _ in sorted_versions
    }
    expected = [
        (sale_id, day(event_offset))
        for sale_id, event_offset in latest_by_id.items()
        if event_offset in (-30, -1, 0)
    ]
    assert_rows_equal(current.read()["sale_id", "event_date"], expected)


@pytest.mark.parametrize(
    "stop",
    [
        {"method": "replace_partitions", "damage": lose_partitions},
        {"method": "drop_partitions"},
        {"method": "append"},
        {"method": "delete"},
    ],
)
def test_merge_is_retryable_after_crash_and_replay_writes_nothing(
    spark, database, stop
):
    table_name = f"{database}.current"
    date_range = DayRange.lookback(BASE_DATE, 40)
    initial_df = make_sales_df(spark, (1, -30, -9), (2, 0, -9))
    updates_df = make_sales_df(spark, (1, 0, 0), (2, None, 0))
    CurrentSales(spark, table_name).merge(initial_df, date_range)
    with stopping_at(PartitionedTable, **stop):
        CurrentSales(spark, table_name).merge(updates_df, date_range)
    current = CurrentSales(spark, table_name)
    current.merge(updates_df, date_range)
    files = current.read().inputFiles(), current.withdrawn.read().inputFiles()
    current.merge(updates_df.union(initial_df), date_range)
    assert_rows_equal(current.read()["sale_id", "event_date"], [(1, BASE_DATE)])
    assert (current.read().inputFiles(), current.withdrawn.read().inputFiles()) == files


def test_merge_breaks_load_time_ties_by_date_sales_quantity_and_region(spark, database):
    # Each pair holds the winning version, then one that leads only on lower-priority tiebreakers.
    version_pairs = [
        [(BASE_DATE, "a", 1.0, 1.0), (day(-1), "z", 9.0, 9.0)],
        [(BASE_DATE, "a", -1.0, 1.0), (BASE_DATE, "z", None, 9.0)],
        [(BASE_DATE, "a", 1.0, 2.0), (BASE_DATE, "z", 1.0, 1.0)],
        [(BASE_DATE, "a", None, None), (BASE_DATE, "Z", None, None)],
    ]
    rows = [
        (sale_id, str(event_date), *values, moment(0))
        for sale_id, versions in enumerate(version_pairs)
        for event_date, *values in versions
    ]
    current = CurrentSales(spark, f"{database}.current")
    current.merge(
        create_local_relation(spark, rows, SALES_SCHEMA), DayRange.lookback(BASE_DATE)
    )
    assert_rows_equal(
        current.read().drop("sale_id", "loaded_at"),
        [winner for winner, _ in version_pairs],
    )


def test_merge_adds_and_expires_sales_as_lookback_window_advances(spark, database):
    current = CurrentSales(spark, f"{database}.current")
    current.merge(
        make_sales_df(spark, (1, -2, 0), (2, 1, 0)), DayRange.lookback(BASE_DATE, 2)
    )
    current.merge(make_sales_df(spark), DayRange.lookback(day(1), 2))
    current.merge(make_sales_df(spark, (1, 0, -5)), DayRange.lookback(day(1), 2))
    assert_rows_equal(current.read()["sale_id", "event_date"], [(2, day(1))])


def test_withdrawn_sales_are_deduplicated_and_can_be_purged(spark, database):
    current = CurrentSales(spark, f"{database}.current")
    date_range = DayRange.lookback(BASE_DATE, 2)
    current.merge(
        make_sales_df(spark, (1, None, -9), (2, -9, -9), (3, 5, -9), (4, None, 0)),
        date_range,
    )
    current.merge(make_sales_df(spark, (1, -9, -8), (2, 0, -8)), date_range)
    withdrawn_df = current.withdrawn.read()["sale_id", "event_date"]
    assert_rows_equal(withdrawn_df, [(1, day(-9)), (3, day(5)), (4, None)])
    current.forget(moment(-1), date_range)
    assert_rows_equal(current.withdrawn.read().select("sale_id"), [(3,), (4,)])
