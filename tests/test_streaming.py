"""Tests for streaming queries with late data, duplicates and checkpoint recovery."""

import time
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tests.support import (
    BASE_DATE,
    SALES_SCHEMA,
    assert_matches_sql,
    assert_rows_equal,
    day,
    lose_partitions,
    moment,
    get_sample_dir,
    stopping_at,
)
from tidemark.operators.registry import RegistryEntry
from tidemark.plans import streams
from tidemark.plans.index import PLANS
from tidemark.plans.warehouse import read
from tidemark.sources.feeds import read_file_stream, replay_as_stream
from tidemark.sources.literals import create_local_relation
from tidemark.sources.tables import PartitionedTable
from tidemark.streaming import daily
from tidemark.streaming.extract import append_extract
from tidemark.streaming.report import track_report
from tidemark.streaming.silences import EventGapDetector

EVENT_SCHEMA = "id bigint, name string, at timestamp_ntz"


class FileStreamSource:
    """A Parquet input directory and the checkpoint location of the query that reads it."""

    def __init__(self, spark, folder, schema):
        self.spark, self.schema = spark, schema
        self.folder = str(folder / "feed")
        self.checkpoint = str(folder / "checkpoint")

    def deliver(self, *rows):
        rows = create_local_relation(self.spark, rows, self.schema)
        rows.coalesce(1).write.parquet(self.folder, mode="append")

    def stream(self):
        return read_file_stream(self.spark, self.folder, self.schema, files_per_batch=1)


def crash_during_partition_swap():
    return stopping_at(PartitionedTable, "replace_partitions", damage=lose_partitions)


def test_late_rows_update_daily_counts_exactly_once(spark, database, tmp_path):
    source = FileStreamSource(spark, tmp_path, EVENT_SCHEMA)
    history_table = f"{database}.history"

    def run_stream():
        entry = RegistryEntry("s", "t", "at", source.stream())
        daily.track_daily_counts(
            [entry], history_table, source.checkpoint
        ).awaitTermination()
        return spark.table(history_table)["count_date", "record_count"]

    source.deliver(
        (1, "a", moment(-400)), (2, "a", moment(0)), (3, "a", moment(1)), (4, "a", None)
    )
    assert_rows_equal(run_stream(), [(day(-400), 1), (BASE_DATE, 1), (day(1), 1)])
    source.deliver((1, "a", moment(-400)), (5, "a", moment(0)))
    with crash_during_partition_swap():
        run_stream()
    assert_rows_equal(run_stream(), [(day(-400), 2), (BASE_DATE, 2), (day(1), 1)])


def test_distinct_counts_deduplicate_across_restarts(spark, database, tmp_path):
    source = FileStreamSource(spark, tmp_path, EVENT_SCHEMA)
    target = f"{database}.series"

    def run_stream():
        stream_df = source.stream()
        measures = {"ids": "id", "names": "name"}
        daily.track_daily_distinct_counts(
            stream_df, "at", measures, target, source.checkpoint
        ).awaitTermination()

    source.deliver((1, "a", moment(0)), (1, "", moment(0)), (None, None, moment(-400)))
    run_stream()
    source.deliver((1, "A", moment(0)), (2, "a", moment(0)), (3, "b", None))
    with crash_during_partition_swap():
        run_stream()
    run_stream()
    assert_rows_equal(
        spark.table(target).drop("month"), [(BASE_DATE, 2, 3), (day(-400), 0, 0)]
    )


def test_running_stream_deduplicates_with_rocksdb_state_store(
    spark, database, tmp_path
):
    source = FileStreamSource(spark, tmp_path, EVENT_SCHEMA)
    target = f"{database}.rates"
    events = [(1, "A", moment(0)), (1, None, moment(0)), (2, "A", moment(0))]

    def start_query(interval=None):
        stream_df = source.stream()
        return daily.track_daily_pass_rate(
            stream_df,
            "at",
            stream_df.columns,
            "name = 'A'",
            target,
            source.checkpoint,
            interval,
        )

    source.deliver(*events, *events)
    start_query().awaitTermination()
    query = start_query("100 milliseconds")
    try:
        source.deliver(*events, (3, "B", moment(0)))
        query.processAllAvailable()
        assert_rows_equal(spark.table(target).drop("month"), [(BASE_DATE, 4, 2, 0.5)])
        assert "rocksdb" in query.recentProgress[-1].json
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_streaming_report_handles_duplicate_and_out_of_order_days(
    spark, database, tmp_path
):
    schema = (
        "schema_name string, table_name string, count_date date, record_count bigint"
    )
    source = FileStreamSource(spark, tmp_path, schema)
    target = f"{database}.report"

    def run_stream():
        track_report(source.stream(), target, source.checkpoint).awaitTermination()

    december_rows = [("s", "t", day(-days_ago), 10) for days_ago in range(11, 20)]
    source.deliver(("s", "stopped", day(-15), 4), *december_rows)
    run_stream()
    source.deliver(
        *(
            ("s", "t", day(-days_ago), n)
            for days_ago, n in [(0, 5), (11, 80), (12, 1), (50, 999)]
        )
    )
    with crash_during_partition_swap():
        run_stream()
    run_stream()
    assert_rows_equal(
        spark.table(target).drop("recent_days", "bucket"),
        [
            ("s", "t", BASE_DATE, 5, 20.0, 25.0),
            ("s", "stopped", day(-15), 4, None, None),
        ],
    )


def test_late_events_split_then_close_event_gap(spark, database, tmp_path):
    source = FileStreamSource(spark, tmp_path, EVENT_SCHEMA)
    detector = EventGapDetector(spark, f"{database}.slots", "name")

    def ingest_and_get_gap_seconds(*event_times):
        source.deliver(*((1, "", moment(0, event_time)) for event_time in event_times))
        detector.track(source.stream(), "at", source.checkpoint).awaitTermination()
        return sorted(row.silent_seconds for row in detector.silences().collect())

    assert ingest_and_get_gap_seconds("01:00", "20:00", "20:00") == [19 * 3600]
    assert ingest_and_get_gap_seconds("07:00:00.000001") == [6 * 3600, 13 * 3600 - 1]
    assert ingest_and_get_gap_seconds("07:00", "08:00", "14:00") == []


def test_replayed_batch_is_not_appended_twice(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, SALES_SCHEMA)
    target = str(tmp_path / "target")

    def ingest(*dates):
        source.deliver(
            *((1, date_str, None, None, None, moment(0)) for date_str in dates)
        )
        append_extract(
            source.stream(), target, source.checkpoint, run_day=BASE_DATE
        ).awaitTermination()

    ingest(str(BASE_DATE), str(BASE_DATE), "n/a", str(day(1)))
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    ingest(str(day(-180)))
    assert_rows_equal(
        spark.read.parquet(target).select("event_date"),
        [(BASE_DATE,), (BASE_DATE,), (day(-180),)],
    )


def test_streaming_extract_defaults_to_current_date(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, SALES_SCHEMA)
    target = str(tmp_path / "target")
    today = datetime.now(UTC).date()

    def ingest_and_get_sale_ids(*ages_in_days):
        sales = (
            (age, str(today - timedelta(age)), None, None, None, moment(0))
            for age in ages_in_days
        )
        source.deliver(*sales)
        append_extract(
            source.stream(), target, source.checkpoint, days_lookback=10
        ).awaitTermination()
        return spark.read.parquet(target).select("sale_id")

    assert_rows_equal(ingest_and_get_sale_ids(-5, 20), [])
    assert_rows_equal(ingest_and_get_sale_ids(0, 5), [(0,), (5,)])


@pytest.mark.parametrize("files", [1, 6])
def test_replay_streams_all_rows_in_multiple_batches(spark, tmp_path, files):
    path = str(tmp_path / "table")
    staging_dir = tmp_path / "staging"
    batches = []
    spark.range(100, numPartitions=files).write.parquet(path)
    # Simulate the temporary directory left by an interrupted copy.
    (staging_dir / "copy-0" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        writer = replay_as_stream(
            spark, path, "id bigint", staging_dir
        ).writeStream.trigger(availableNow=True)
        writer = writer.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
        writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert len(batches) == 3
    assert_rows_equal(sum(batches, []), zip(range(100)))


@pytest.fixture(scope="module", params=[1, 6])
def split_warehouse(request, spark, tmp_path_factory):
    """Write each sample table used by the streaming plans as one or six Parquet files."""
    folder = tmp_path_factory.mktemp("split")
    for name in ("feature_usage", "payments", "count_history", "regional_sales"):
        df = read(spark, get_sample_dir("sf0.001"), name)
        df.repartition(request.param).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", [name for name in PLANS if name.startswith("stream_")])
def test_interrupted_plan_resumes_from_checkpoint(
    spark, split_warehouse, tmp_path, name
):
    original_trigger = DataStreamWriter.trigger

    def trigger_yearly(writer, **_):
        return original_trigger(writer, processingTime="365 days")

    def stop_after_first_batch(query):
        while query.isActive and not query.recentProgress:
            time.sleep(0.05)
        query.stop()

    with (
        patch.object(DataStreamWriter, "trigger", trigger_yearly),
        stopping_at(StreamingQuery, "awaitTermination", damage=stop_after_first_batch),
    ):
        PLANS[name](spark, split_warehouse, str(tmp_path))
    assert [
        commit_file.name
        for commit_file in (tmp_path / "checkpoint" / "commits").glob("[0-9]*")
    ] == ["0"]
    result_df = PLANS[name](spark, split_warehouse, str(tmp_path)).drop(
        "processing_time"
    )
    reference_sql = getattr(streams, f"{name.upper()}_SQL", streams.STREAMED_SALES_SQL)
    assert_matches_sql(result_df, split_warehouse, reference_sql)


def test_small_batch_rewrites_one_report_file_and_cleans_up_rdd_checkpoints(
    spark, database, tmp_path
):
    schema = (
        "schema_name string, table_name string, count_date date, record_count bigint"
    )
    source = FileStreamSource(spark, tmp_path, schema)
    target = f"{database}.report"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))

    def ingest_and_list_files(*rows):
        source.deliver(*rows)
        track_report(source.stream(), target, source.checkpoint).awaitTermination()
        return set(spark.table(target).inputFiles())

    initial_files = ingest_and_list_files(
        *(("s", f"t{i}", BASE_DATE, 1) for i in range(200))
    )
    updated_files = ingest_and_list_files(("s", "t7", day(1), 2))
    assert len(initial_files) >= 16 and len(initial_files - updated_files) == 1
    assert ingest_and_list_files(("s", "t7", day(1), 2)) == updated_files
    assert set(checkpoint_dir.glob("*/rdd-*")) <= checkpoints_before
