"""Tests for table storage, source lookups and the shared workspace."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import (
    BASE_DATE,
    assert_rows_equal,
    count_history,
    lose_partitions,
    query_duckdb,
    stopping_at,
)
from tidemark.functions.dates import DayRange
from tidemark.plans import monitors
from tidemark.sources import workspace
from tidemark.sources.histories import COUNT_HISTORY_SCHEMA, MetricHistory
from tidemark.sources.literals import create_local_relation
from tidemark.sources.readers import CatalogSources, ParquetFolder
from tidemark.sources.tables import PartitionedTable, replace_table

SCHEMA = "id int, value string, part string"
INITIAL_ROWS = [
    (1, "a", "x"),
    (1, "a", "x"),
    (2, "b", "x"),
    (3, "c", "y=1/2"),
    (4, "d", "z"),
]


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_relation(spark, values, SCHEMA)


@pytest.fixture
def table(spark, database, rows):
    table = PartitionedTable(spark, f"{database}.t", SCHEMA, ["part"]).ensure()
    table.append(rows(*INITIAL_ROWS))
    return table


def get_partition_files(table, partition_value):
    return {
        file
        for file in table.read().inputFiles()
        if f"/part={partition_value}/" in file
    }


def test_ensure_creates_missing_database_and_preserves_rows(spark, database, rows):
    table = PartitionedTable(spark, f"{database}_new.t", SCHEMA, ["part"]).ensure()
    table.append(rows(*INITIAL_ROWS).select("part", "value", "id"))
    assert_rows_equal(table.ensure().read(), INITIAL_ROWS)
    assert table.partitions() == [("x",), ("y=1/2",), ("z",)]


def test_overwrites_single_partition_or_entire_table(table, rows):
    table.replace_partitions(rows((9, "n", "x")))
    assert_rows_equal(table.read(), [(9, "n", "x"), *INITIAL_ROWS[3:]])
    table.replace(rows((8, "m", "x")))
    assert_rows_equal(table.read(), [(8, "m", "x")])


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_upsert_rewrites_only_changed_partitions(
    table, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "tidemark.sources.tables._MOST_KEYS_TO_BROADCAST", broadcast_limit
    )
    files_before = get_partition_files(table, "z")
    updates_df = rows((1, "new", "x"), (3, "moved", "w"), (5, "added", "w"))
    table.upsert(updates_df, ["id"], deletions=rows((2, None, None)))
    assert_rows_equal(table.read(), [*updates_df.collect(), (4, "d", "z")])
    assert table.partitions() == [("w",), ("x",), ("z",)]
    assert get_partition_files(table, "z") == files_before != set()


def test_rewrite_and_upsert_handle_null_partition_values(table, rows):
    table.replace(rows((1, "a", None), (2, "b", None)))
    table.rewrite(table.read(), table.partitions())
    table.upsert(rows((1, "moved", "x")), ["id"])
    assert_rows_equal(table.read(), [(1, "moved", "x"), (2, "b", None)])
    table.upsert(rows((2, "moved", "x")), ["id"])
    assert table.partitions() == [("x",)]


def test_rewrite_drops_staging_table(spark, database, table):
    table.rewrite(table.read().distinct(), table.partitions())
    assert [
        catalog_table.name for catalog_table in spark.catalog.listTables(database)
    ] == ["t"]


def test_rewrite_interrupted_during_staging_leaves_table_unchanged(table):
    with stopping_at(PartitionedTable, "set_property"):
        table.rewrite(table.read().distinct(), table.partitions())
    assert_rows_equal(table.ensure().read(), INITIAL_ROWS)


def test_rewrite_interrupted_during_swap_recovers_on_next_run(table):
    with stopping_at(PartitionedTable, "replace_partitions", damage=lose_partitions):
        table.rewrite(table.read().distinct(), table.partitions())
    assert table.read().isEmpty()
    with pytest.raises(RuntimeError, match="was stopped"):
        table.rewrite(table.read().distinct())
    assert_rows_equal(table.ensure().read(), set(INITIAL_ROWS))


def test_ensure_rejects_mismatched_partitioning(spark, database, rows):
    replace_table(rows(*INITIAL_ROWS), f"{database}.flat")
    with pytest.raises(ValueError, match="partitioned by"):
        PartitionedTable(spark, f"{database}.flat", SCHEMA, ["part"]).ensure()


def test_reseeding_history_adds_only_missing_rows(spark, database):
    history = MetricHistory(spark, f"{database}.history", COUNT_HISTORY_SCHEMA).ensure()
    seed_df = count_history(spark, {"t": [(-30, 1), (-30, 1), (0, 5), (0, 6)]})
    history.start_from(seed_df.filter("month = '2023-12'"))
    for _ in range(2):
        history.start_from(seed_df)
        assert_rows_equal(history.read(), seed_df.collect())


def test_rows_in_wrong_month_partition_are_found_and_corrected(spark, database):
    history = MetricHistory(spark, f"{database}.history", COUNT_HISTORY_SCHEMA).ensure()
    history.load(count_history(spark, {"t": [(0, 5)]}).replace("2024-01", "1999-09"))
    assert history.on_days(DayRange.ending(BASE_DATE)).count() == 1
    history.correct(count_history(spark, {"t": [(0, 6)]}))
    assert_rows_equal(history.read(), [("s", "t", 6, BASE_DATE, BASE_DATE, "2024-01")])


def test_catalog_statistics_update_after_each_batch(spark, data_dir):
    batch_stats = sorted(monitors.append_and_analyze(spark, data_dir).collect())
    statements = (
        f"""SELECT '{name}', {batch}, count(*) FILTER (count_date >= '{start}'), count(*),
                   count(DISTINCT date_trunc('month', count_date))
            FROM {name} WHERE count_date < '{end}'"""
        for name in ("count_history", "profile_history")
        for batch, start, end in [
            (1, "0001-01-01", "2024-02-01"),
            (2, "2024-02-01", "9999-12-31"),
        ]
    )
    assert_rows_equal(
        [row[:-1] for row in batch_stats],
        query_duckdb(data_dir, " UNION ALL ".join(statements)),
    )
    assert all((row.size_bytes > 0) == (row.catalog_rows > 0) for row in batch_stats)
    assert all(
        a.size_bytes <= b.size_bytes
        for a, b in zip(batch_stats[::2], batch_stats[1::2])
    )


def test_external_table_is_replaced_in_place(spark, database, tmp_path):
    for df in (
        spark.range(9),
        spark.range(0),
        spark.range(5),
        spark.sql("SELECT 'new' shape"),
    ):
        assert_rows_equal(
            replace_table(df, f"{database}.t", str(tmp_path)), df.collect()
        )
        assert_rows_equal(spark.read.parquet(str(tmp_path)), df.collect())
    assert spark.catalog.getTable(f"{database}.t").tableType == "EXTERNAL"


@pytest.mark.parametrize(
    "name", ["notes.txt", ".keep", f"part-00000-{'0' * 36}-c000.parquet"]
)
def test_location_with_unrelated_files_is_rejected_and_unchanged(
    spark, database, tmp_path, name
):
    replace_table(spark.range(3), f"{database}.t", str(tmp_path))
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), f"{database}.other", str(tmp_path))
    (tmp_path / name).write_text("not part of the table")
    files_before = set(tmp_path.iterdir())
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), f"{database}.t", str(tmp_path))
    assert set(tmp_path.iterdir()) == files_before


def test_ensure_adds_new_schema_columns_to_existing_table(spark, table):
    evolved_table = PartitionedTable(
        spark, table.name, f"{SCHEMA}, note string", ["part"]
    ).ensure()
    assert_rows_equal(
        evolved_table.read()["id", "note"], [(row[0], None) for row in INITIAL_ROWS]
    )


def test_source_lookup_prevents_path_traversal_and_sql_injection(
    spark, database, tmp_path
):
    for name in ("inside/known", "outside"):
        spark.range(2).write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = ParquetFolder(spark, str(tmp_path / "inside"))
    folder.attach("known", database)
    for sources in (folder, CatalogSources(spark)):
        assert sources.find(database, "known").count() == 2
        # Synthetic invalid and malicious table names.
        for name in ("absent", "../outside", "*", "known` WHERE `id", "known; --", ""):
            assert sources.find(database, name) is None


def test_workspace_uses_configured_checkpoint_dir(spark, database):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    workspace.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > checkpoints_before
    assert checkpoint_dir in spark.catalog.getDatabase(database).locationUri


def test_checkpoint_dir_is_optional_only_in_local_mode():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "local[2]"
    assert workspace.get_shared_folder(session).startswith("file:/")
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)
