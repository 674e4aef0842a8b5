"""Idempotency and failure recovery tests for gated loads, daily copies, retention and the outbox."""

import pytest

from tests.support import (
    BASE_DATE,
    assert_rows_equal,
    count_history,
    day,
    lose_partitions,
    moment,
    stopping_at,
)
from tidemark.jobs.daily_copy import DailyCopy
from tidemark.jobs.gated_load import GatedLoad
from tidemark.jobs.outbox import Outbox
from tidemark.jobs.retention import RetentionManager
from tidemark.sources.histories import COUNT_HISTORY_SCHEMA, MetricHistory
from tidemark.sources.literals import create_local_relation
from tidemark.sources.tables import PartitionedTable


def make_gated_load(spark, database, batches):
    """Build a GatedLoad whose source has the given passing and failing row counts per day."""
    rows = [
        (None if offset is None else moment(offset), is_good)
        for offset, (pass_count, fail_count) in batches.items()
        for is_good in [True] * pass_count + [False] * fail_count
    ]
    source_df = create_local_relation(spark, rows, "at timestamp_ntz, is_good boolean")
    return GatedLoad(source_df, "at", "is_good", database, "feed")


@pytest.mark.parametrize(
    "stop", [{"method": "append", "call": 2}, {"method": "rewrite"}]
)
def test_interrupted_load_writes_rows_exactly_once_and_uses_strict_thresholds(
    spark, database, stop
):
    batches = {0: (10, 0), 1: (4, 1), 2: (3, 0), 3: (13, 0), 4: (5, 5), None: (2, 0)}
    with stopping_at(PartitionedTable, **stop):
        make_gated_load(spark, database, batches).run()
    load = make_gated_load(spark, database, batches)
    load.run()
    files = load.published.read().inputFiles()
    load.run()
    assert load.published.read().inputFiles() == files
    assert_rows_equal(
        load.published.read().groupBy("load_date").count(),
        [(BASE_DATE, 10), (day(1), 5)],
    )
    quarantine_counts = load.quarantine.read().groupBy("verdict").count()
    assert_rows_equal(
        quarantine_counts, [("low", 3), ("high", 13), ("rule_drop", 10), ("undated", 2)]
    )


def test_batch_with_late_rows_is_revalidated_against_logged_baseline(spark, database):
    make_gated_load(spark, database, {0: (10, 0), 1: (2, 0)}).run()
    load = make_gated_load(spark, database, {1: (9, 0)})
    load.run()
    report = load.report()["baseline_avg", "published_rows"]
    assert_rows_equal(report, [(None, 10), (10.0, 9)])
    assert load.quarantine.read().isEmpty()


@pytest.mark.parametrize(
    "stop",
    [{"method": "replace_partitions", "damage": lose_partitions}, {"method": "append"}],
)
def test_interrupted_reload_recovers_and_skips_unchanged_partitions(
    spark, database, stop
):
    events = [
        (1, -9, -9),
        (2, -1, -1),
        (2, -1, 1),
        (3, 0, 1),
        (4, None, 0),
        (5, None, 1),
    ]
    rows = [
        (id, None if at is None else moment(at), moment(seen))
        for id, at, seen in events
    ]
    source_df = create_local_relation(
        spark, rows, "id int, at timestamp_ntz, seen timestamp_ntz"
    )
    daily_copy = DailyCopy(source_df, f"{database}.copy", "id", "at", "seen")
    assert daily_copy.reload(moment(0)) == 1
    unchanged_files = {
        file for file in daily_copy.table.read().inputFiles() if str(day(-9)) in file
    }
    with stopping_at(PartitionedTable, **stop):
        daily_copy.reload(moment(1))
    for _ in range(2):
        DailyCopy(source_df, f"{database}.copy", "id", "at", "seen").reload(moment(1))
    assert_rows_equal(
        daily_copy.summary()[
            "event_date", "record_count", "dropped_rows", "times_written"
        ],
        [(day(-9), 1, 0, 1), (day(-1), 1, 1, 2), (BASE_DATE, 1, 0, 1), (None, 2, 0, 2)],
    )
    assert set() < unchanged_files < set(daily_copy.table.read().inputFiles())


@pytest.fixture
def history(spark, database):
    metric_history = MetricHistory(
        spark, f"{database}.history", COUNT_HISTORY_SCHEMA
    ).ensure()
    daily_counts = [(-70, 10), (-70, 90), (-30, 10), (-20, 20), (0, 1)]
    metric_history.load(count_history(spark, {"t": daily_counts, "gone": [(-70, 4)]}))
    return metric_history


@pytest.mark.parametrize(
    "stop",
    [
        {"method": "append", "call": 2},
        {"method": "set_property"},
        {"method": "replace_partitions", "damage": lose_partitions},
    ],
)
def test_interrupted_retention_does_not_lose_or_duplicate_rows(history, stop):
    original_rows = history.read().collect()
    january_files = {file for file in history.read().inputFiles() if "2024-01" in file}
    with stopping_at(PartitionedTable, **stop):
        RetentionManager(history).expire(day(-25))
    retention = RetentionManager(history)
    retention.expire(day(-25))
    assert_rows_equal(
        history.read().unionByName(retention.archive.read().drop("run")), original_rows
    )
    expected = [("s", "t", 3, 2, day(-70), 90.0), ("s", "gone", 1, 0, day(-70), None)]
    assert_rows_equal(retention.baselines(BASE_DATE), expected)
    assert not any(
        "_archive" in file for file in retention.baselines(BASE_DATE).inputFiles()
    )
    assert (
        january_files < set(history.read().inputFiles())
        and history.statistics().row_count == 2
    )


def test_backfilled_days_older_than_cutoff_are_archived(spark, history):
    retention = RetentionManager(history)
    retention.expire(day(-25))
    history.load(count_history(spark, {"t": [(-80, 0)]}))
    retention.expire(day(-25))
    baselines_df = retention.baselines(BASE_DATE).filter("table_name = 't'")
    assert_rows_equal(baselines_df, [("s", "t", 4, 2, day(-80), 45.0)])


def test_notification_is_queued_once_per_status_change_and_recipient(spark, database):
    history = count_history(
        spark,
        {"t": [(-3, 10), (-2, 4), (-1, 0), (0, 10)], "unread": [(-3, 10), (-2, 5)]},
    )
    runs = create_local_relation(
        spark,
        [
            ("s", "t", day(-5), "daily", ["a", None, "a"]),
            ("s", "t", BASE_DATE, None, ["b"]),
        ],
        "schema_name string, table_name string, report_date date, report_name string,"
        " recipients array<string>",
    )
    outbox = Outbox(spark, f"{database}.outbox")
    original_append = PartitionedTable.append
    with stopping_at(
        PartitionedTable,
        "append",
        damage=lambda table, df: original_append(table, df.limit(1)),
    ):
        outbox.queue(history, runs, BASE_DATE)
    for offset in (-2, -1, -1, 0):
        outbox.queue(history, runs, day(offset))
    assert_rows_equal(
        outbox.read().drop("schema_name"),
        [
            (day(-2), "t", "a", "alert", 4, ["daily"]),
            (day(-1), "unread", None, "alert", None, []),
            (BASE_DATE, "t", "a", "recovered", 10, ["daily"]),
            (BASE_DATE, "t", "b", "recovered", 10, []),
        ],
    )
