"""Tests for the daily count and rule monitors: reruns, failure recovery and late-arriving data."""

from datetime import date
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    BASE_DATE,
    InMemorySources,
    assert_rows_equal,
    count_history,
    day,
    lose_partitions,
    moment,
    profile_history,
    query_duckdb,
    stopping_at,
)
from tidemark.functions import rules
from tidemark.functions.dates import DayRange
from tidemark.jobs.daily_counts import DailyCountMonitor
from tidemark.jobs.rule_profiles import RuleMonitor, quarantine_failures
from tidemark.jobs.upkeep import compact
from tidemark.operators import drift
from tidemark.operators.registry import registry_from_rows, get_usable_entries
from tidemark.plans import monitors
from tidemark.plans.sql_parts import REGISTRY_CTES
from tidemark.plans.warehouse import YESTERDAY
from tidemark.sources.histories import MetricHistory
from tidemark.sources.literals import create_local_relation
from tidemark.sources.readers import CatalogSources, ParquetFolder
from tidemark.sources.tables import PartitionedTable, replace_table


@pytest.fixture
def sources(spark):
    timestamps = [
        moment(-2),
        moment(-1, "00:00"),
        moment(-1, "23:59:59.999999"),
        moment(0, "00:00"),
    ]
    df = create_local_relation(
        spark, zip([*timestamps, None], [1, 2, 2, -1, None]), "at timestamp_ntz, n int"
    )
    return InMemorySources(spark, busy=df, idle=df.limit(0))


@pytest.fixture
def entries(spark):
    registry_rows = [
        ("s", "busy", "at"),
        ("s", "idle", "at"),
        ("s", "gone", "at"),
        ("x", "busy", "n"),
    ]
    return registry_from_rows(spark, registry_rows, day(-100))


@pytest.fixture
def open_monitor(sources, database):
    """Return a factory that builds a new monitor on the same tables, simulating a job restart."""
    return lambda: DailyCountMonitor(
        sources, f"{database}.r", f"{database}.h", tables_per_write=1
    )


def read_counts(monitor):
    return monitor.history.read().select("table_name", "count_date", "record_count")


def make_failing_df(spark):
    error = F.raise_error(F.lit("this table must not be read"))
    return spark.range(1).select(
        error.cast("date").alias("at"), error.cast("int").alias("n")
    )


def test_run_records_zero_counts_and_logs_unusable_entries(
    open_monitor, entries, caplog
):
    monitor = open_monitor()
    monitor.run(entries, BASE_DATE)
    assert_rows_equal(
        read_counts(monitor), [("busy", day(-1), 2), ("idle", day(-1), 0)]
    )
    assert monitor.history.statistics().row_count == 2
    assert "'s'.'gone' by 'at': unknown_table" in caplog.text
    assert "'x'.'busy' by 'n': not_temporal" in caplog.text


def test_rerun_is_idempotent_and_does_not_scan_sources(
    spark, sources, open_monitor, entries
):
    report = open_monitor().run(entries, BASE_DATE).collect()
    sources.tables = dict.fromkeys(sources.tables, make_failing_df(spark))
    assert_rows_equal(open_monitor().run(entries, BASE_DATE), report)
    assert read_counts(open_monitor()).count() == 2


def test_restart_counts_only_pending_tables(spark, sources, open_monitor, entries):
    with stopping_at(MetricHistory, "record", call=2):
        open_monitor().run(entries, BASE_DATE)
    assert_rows_equal(read_counts(open_monitor()), [("busy", day(-1), 2)])
    sources.tables["busy"] = make_failing_df(spark)
    open_monitor().run(entries, BASE_DATE)
    assert_rows_equal(
        read_counts(open_monitor()), [("busy", day(-1), 2), ("idle", day(-1), 0)]
    )


def test_run_overwrites_registry_and_partitions_history_by_count_month(
    open_monitor, entries
):
    monitor = open_monitor()
    monitor.register(entries, BASE_DATE)
    monitor.run(entries.filter("table_name = 'idle'"), date(2024, 2, 1))
    assert_rows_equal(
        monitor.registry.read(), [("s", "idle", "at", None, None, date(2024, 2, 1))]
    )
    assert monitor.registry.partitions() == [("2024-02-01",)]
    assert monitor.history.partitions() == [("2024-01",)]


def test_empty_registry_returns_empty_results(open_monitor, entries):
    monitor = open_monitor()
    assert monitor.run(entries.limit(0), BASE_DATE).isEmpty()
    assert monitor.recount(DayRange.ending(BASE_DATE)).isEmpty()


def test_backfill_fills_gaps_and_preserves_recorded_days(spark, open_monitor, entries):
    monitor = open_monitor()
    date_range = DayRange(day(-3), day(-1))
    monitor.history.load(count_history(spark, {"busy": [(-2, 77), (-2, 77)]}))
    monitor.register(entries.filter("table_name = 'busy'"), BASE_DATE)
    assert_rows_equal(
        monitor.record(date_range)["count_date", "record_count"],
        [(day(-3), 0), (day(-1), 2)],
    )
    assert monitor.record(date_range).isEmpty()
    assert_rows_equal(
        read_counts(monitor).select("record_count"), [(0,), (77,), (77,), (2,)]
    )


def test_interrupted_recount_recovers_without_rewriting_other_months(
    spark, open_monitor, entries
):
    monitor = open_monitor()
    date_range = DayRange(day(-2), day(-1))
    initial_counts = {
        "busy": [(-30, 5), (-3, 6), (-3, 6), (-1, 9), (-1, 8)],
        "other": [(-1, 7)],
    }
    monitor.history.load(count_history(spark, initial_counts))
    monitor.register(entries.filter("table_name = 'busy'"), BASE_DATE)
    december_files = {
        file for file in monitor.history.read().inputFiles() if "month=2023-12" in file
    }
    with stopping_at(PartitionedTable, "replace_partitions", damage=lose_partitions):
        monitor.recount(date_range)
    open_monitor().recount(date_range)
    expected_counts = initial_counts | {
        "busy": [(-30, 5), (-3, 6), (-3, 6), (-2, 1), (-1, 2)]
    }
    assert_rows_equal(
        monitor.history.read(), count_history(spark, expected_counts).collect()
    )
    assert set() < december_files < set(monitor.history.read().inputFiles())
    assert monitor.history.statistics().row_count == 6


def test_multi_table_recount_rewrites_once_and_rerun_is_noop(spark, sources, database):
    sources.tables = {f"t{i}": sources.tables["busy"] for i in range(40)}
    monitor = DailyCountMonitor(sources, f"{database}.r", f"{database}.h")
    monitor.history.load(count_history(spark, dict.fromkeys(sources.tables, [(-1, 9)])))
    entries = [("s", name, "at") for name in sources.tables]
    monitor.register(registry_from_rows(spark, entries, BASE_DATE), BASE_DATE)
    with patch.object(
        monitor.history, "rewrite", wraps=monitor.history.rewrite
    ) as rewrite_spy:
        monitor.recount(DayRange.ending(day(-1)))
        files = monitor.history.read().inputFiles()
        monitor.recount(DayRange.ending(day(-1)))
    assert rewrite_spy.call_count == 1
    assert monitor.history.read().inputFiles() == files


def corrupt_files(files):
    """Corrupt the given files so that reading any of them fails the test."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"no longer Parquet")


@pytest.mark.parametrize(
    ("partition", "expression", "wanted"),
    [
        (("p", None), "date(at)", "2024-01-09"),
        (("p", None), "string(date(at))", "2024-01-09"),
        (("p", None), "int(date_format(at, 'yyyyMMdd'))", "20240109"),
        ((None, "p"), "date_format(at, 'yyyy-MM')", "2024-01"),
        ((None, "p"), "trunc(at, 'month')", "2024-01-01"),
    ],
)
def test_single_day_source_read_prunes_other_partitions(
    spark, database, tmp_path, partition, expression, wanted
):
    df = create_local_relation(
        spark, zip(map(moment, [-40, -9, -1, -1, 0, 30])), "at timestamp_ntz"
    )
    df = df.withColumn("p", F.expr(expression))
    df.write.saveAsTable(f"{database}.t", partitionBy="p", path=str(tmp_path))
    corrupt_files(
        file
        for file in tmp_path.glob("*/*.parquet")
        if file.parent.name != f"p={wanted}"
    )
    monitor = DailyCountMonitor(CatalogSources(spark), f"{database}.r", f"{database}.h")
    monitor.run(
        registry_from_rows(spark, [(database, "t", "at", *partition)], BASE_DATE),
        BASE_DATE,
    )
    assert_rows_equal(read_counts(monitor), [("t", day(-1), 2)])
    entries = get_usable_entries(monitor.registry.read(), monitor.sources)
    assert drift.detect_count_drift(entries, monitor.history.read()).collect() == []
    assert len(drift.compute_null_drift(spark, entries, day(-1), days=3).collect()) == 2


def test_noop_rerun_does_not_scan_old_history_partitions(spark, open_monitor, entries):
    monitor = open_monitor()
    monitor.history.load(count_history(spark, {"busy": [(-30, 5)]}))
    monitor.run(entries, BASE_DATE)
    files = (Path(urlsplit(file).path) for file in monitor.history.read().inputFiles())
    corrupt_files(file for file in files if file.parent.name == "month=2023-12")
    assert open_monitor().record(DayRange.ending(day(-1))).isEmpty()
    assert monitor.history.statistics().row_count == 3


def test_report_optionally_uses_stored_history_columns(spark, open_monitor):
    monitor = open_monitor()
    history = count_history(spark, {"t": [(0, 5)]})
    monitor.history.load(history.withColumn("condition_date", F.lit(day(-3))))
    assert monitor.report(BASE_DATE).first().condition_date == BASE_DATE
    assert monitor.report(BASE_DATE, stored_columns=True).first().condition_date == day(
        -3
    )


def test_existing_monitor_detects_late_arriving_files(
    spark, sources, database, tmp_path
):
    monitor = DailyCountMonitor(
        ParquetFolder(spark, tmp_path), f"{database}.r", f"{database}.h"
    )
    writer = sources.tables["busy"].write.mode("append")
    writer.parquet(str(tmp_path / "busy.parquet"))
    monitor.run(registry_from_rows(spark, [("s", "busy", "at")], BASE_DATE), BASE_DATE)
    writer.parquet(str(tmp_path / "busy.parquet"))
    changes = monitor.recount(DayRange.ending(day(-1)))
    assert_rows_equal(changes, [("s", "busy", day(-1), 2, 4, "updated")])


def test_interrupted_compaction_recovers_without_data_loss(spark, open_monitor):
    history = open_monitor().history
    history.load(count_history(spark, {"t": [(-30, 1), (-30, 2), (0, 3), (0, 3)]}))
    with stopping_at(PartitionedTable, "replace_partitions", damage=lose_partitions):
        compact(history)
    compact(open_monitor().history)
    assert_rows_equal(
        read_counts(open_monitor()), [("t", day(-30), 2), ("t", BASE_DATE, 3)]
    )
    assert history.statistics().row_count == 2


def test_compaction_deduplicates_profile_history(spark, sources, database):
    history = RuleMonitor(sources, {}, f"{database}.h").history
    history.load(profile_history(spark, {"t": [(0, 5, 0.9), (0, 9, 0.1), (0, 9, 0.2)]}))
    compact(history)
    assert_rows_equal(history.read(), [("s", "t", 9, BASE_DATE, 0.2, "2024-01")])


def test_rule_monitor_resumes_without_reprofiling_tables(spark, sources, database):
    def make_rule_monitor():
        conditions = {"s.busy": "n > 0", "s.idle": rules.greater_than("n", 0)}
        return RuleMonitor(sources, conditions, f"{database}_new.h", tables_per_write=1)

    with stopping_at(MetricHistory, "record", call=2):
        make_rule_monitor().run(BASE_DATE)
    sources.tables["busy"] = make_failing_df(spark)
    assert_rows_equal(
        make_rule_monitor().run(BASE_DATE).collect(),
        make_rule_monitor().run(BASE_DATE).collect(),
    )
    assert_rows_equal(
        make_rule_monitor().history.read(),
        [
            ("s", "busy", 5, BASE_DATE, 0.6, "2024-01"),
            ("s", "idle", 0, BASE_DATE, 0.0, "2024-01"),
        ],
    )


def test_rule_supports_subqueries_and_run_date(spark, sources, database):
    replace_table(sources.tables["busy"], f"{database}.busy")
    replace_table(spark.range(3), f"{database}.known")
    rule = f"WHERE n IN (SELECT id FROM {database}.known WHERE id > 0) AND at >= run_date - 1"
    monitor = RuleMonitor(
        CatalogSources(spark), {f"{database}.busy": rule}, f"{database}.h"
    )
    monitor.record(BASE_DATE)
    assert_rows_equal(
        monitor.history.read()["record_count", "condition_ratio"], [(5, 0.4)]
    )


def test_rule_monitor_raises_on_malformed_names_and_missing_tables(sources, database):
    with pytest.raises(ValueError, match="schema.table"):
        RuleMonitor(sources, {"busy": "true"}, f"{database}.h")
    with pytest.raises(LookupError, match="s.gone"):
        RuleMonitor(sources, {"s.gone": "true"}, f"{database}.h").run(BASE_DATE)


def test_healthy_tables_are_recorded_when_others_fail(spark, sources, database):
    sources.tables["broken"] = make_failing_df(spark)
    conditions = dict.fromkeys(["s.absent", "s.broken", "s.busy"], "n > 0") | {
        "s.idle": "typo > 0"
    }
    monitor = RuleMonitor(sources, conditions, f"{database}.h")
    with pytest.raises(LookupError, match="s.absent"):
        monitor.record(BASE_DATE)
    assert_rows_equal(read_counts(monitor), [("busy", BASE_DATE, 5)])


def test_source_run_date_and_reason_columns_are_preserved(spark, database):
    rows = [(day(-age), "mine") for age in (0, 40, 50, 60)]
    sources = InMemorySources(
        spark, t=create_local_relation(spark, rows, "run_date date, reason string")
    )
    conditions = {"s.t": rules.is_recent("run_date", BASE_DATE)}
    with pytest.raises(ValueError, match="both a column and the run day"):
        RuleMonitor(
            sources, {"s.t": "run_date > '2024-01-01'"}, f"{database}.h"
        ).record(BASE_DATE)
    RuleMonitor(sources, conditions, f"{database}.h").record(BASE_DATE)
    assert spark.table(f"{database}.h").first().condition_ratio == 0.25
    for options, reason_column in (({}, "_reason"), ({"reason_column": "why"}, "why")):
        quarantined_df = quarantine_failures(sources, conditions, database, **options)[
            "s.t"
        ]
        assert_rows_equal(
            quarantined_df["reason", reason_column], [("mine", "value")] * 3
        )


def test_rule_default_replaces_null_values(sources, database):
    conditions = {
        "a.busy": rules.between("n", 0, 1),
        "b.busy": rules.between("n", 0, 1, default=0),
    }
    monitor = RuleMonitor(sources, conditions, f"{database}.h")
    monitor.record(BASE_DATE)
    assert_rows_equal(
        monitor.history.read()["schema_name", "condition_ratio"],
        [("a", 0.2), ("b", 0.4)],
    )


def test_rerun_overwrites_quarantine_table(sources, database):
    quarantine_failures(sources, {"s.busy": rules.greater_than("n", 5)}, database)
    quarantine_tables = quarantine_failures(
        sources, {"s.busy": rules.greater_than("n", 0)}, database
    )
    assert_rows_equal(
        quarantine_tables["s.busy"],
        [(moment(0, "00:00"), -1, "value"), (None, None, "missing")],
    )


def test_column_null_drift_matches_duckdb(spark, data_dir):
    statements = [
        f"""SELECT '{schema.replace("'", "''")}', '{table}', '{column}',
                   avg(({column} IS NULL)::INT) FILTER (age_in_days = 0) AS today,
                   avg(({column} IS NULL)::INT) FILTER (age_in_days > 0) AS earlier, today - earlier
            FROM (SELECT *, DATE '{YESTERDAY}' - {date_column}::DATE AS age_in_days FROM {table})
            WHERE age_in_days BETWEEN 0 AND 7 HAVING count(*) > 0"""
        for schema, table, date_column in query_duckdb(
            data_dir, f"WITH {REGISTRY_CTES} SELECT * FROM usable"
        )
        for column in pq.read_schema(f"{data_dir}/{table}.parquet").names
    ]
    expected = query_duckdb(data_dir, " UNION ALL ".join(statements))
    assert_rows_equal(monitors.column_null_drift(spark, data_dir), expected)
