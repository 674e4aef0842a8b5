"""Helpers for building small tables and comparing results."""

import itertools
import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.sources.histories import COUNT_HISTORY_SCHEMA, PROFILE_HISTORY_SCHEMA
from tidemark.sources.literals import create_local_relation
from tidemark.sources.tables import PartitionedTable

BASE_DATE = date(2024, 1, 10)

SALES_SCHEMA = """
    sale_id bigint, event_date string, region string, sales double, quantity double,
    loaded_at timestamp_ntz
"""


def get_sample_dir(name: str) -> str:
    """Return the path of the named sample warehouse under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def load_count_series(
    data_dir: str, end_date: date = date.max
) -> dict[tuple, list[tuple[date, int]]]:
    """Load each table's (date, max count) pairs from the count history, sorted by date."""
    series = defaultdict(list)
    for schema, table, count_date, count in query_duckdb(
        data_dir,
        f"""SELECT schema_name, table_name, count_date, max(record_count) FROM count_history
            WHERE count_date <= '{end_date}' GROUP BY ALL ORDER BY count_date""",
    ):
        series[schema, table].append((count_date, count))
    return series


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(
    target_cls: type,
    method: str,
    call: int = 1,
    damage: Callable[..., None] | None = None,
) -> Iterator[None]:
    """Inject a crash at invocation number ``call`` of ``method`` and assert that the job fails.

    That invocation skips the real method and runs ``damage``, if given, before raising.
    """
    original = getattr(target_cls, method)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if damage is not None:
            damage(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with patch.object(target_cls, method, inject_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def lose_partitions(table: PartitionedTable, rows: DataFrame) -> None:
    """Simulate an overwrite that fails after deleting the old files but before writing new ones."""
    table.drop_partitions(rows.select(*table.partition_by).distinct().collect())


class InMemorySources:
    """Source tables stored in a dictionary keyed by table name."""

    def __init__(self, spark: SparkSession, **tables: DataFrame) -> None:
        self.spark = spark
        self.tables = tables

    def find(self, schema_name: str, table_name: str) -> DataFrame | None:
        return self.tables.get(table_name)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``BASE_DATE``."""
    return BASE_DATE + timedelta(days=offset)


def moment(offset: int, time_of_day: str = "12:00") -> datetime:
    """Return the timestamp at ``time_of_day``, ``offset`` days after ``BASE_DATE``."""
    return datetime.combine(day(offset), time.fromisoformat(time_of_day))


def count_history(
    spark: SparkSession,
    counts_by_table: Mapping[str, Iterable[tuple[int, int]]],
    schema_name: str = "s",
) -> DataFrame:
    """Build a count history from (day offset, count) pairs per table."""
    rows = (
        (schema_name, table, count, day(offset), day(offset), f"{day(offset):%Y-%m}")
        for table, counts in counts_by_table.items()
        for offset, count in counts
    )
    return create_local_relation(spark, rows, COUNT_HISTORY_SCHEMA)


def profile_history(
    spark: SparkSession,
    profiles_by_table: Mapping[str, Iterable[tuple[int, int, float]]],
) -> DataFrame:
    """Build a profile history from (day offset, total, ratio) triples per table."""
    rows = (
        ("s", table, total, day(offset), ratio, f"{day(offset):%Y-%m}")
        for table, profiles in profiles_by_table.items()
        for offset, total, ratio in profiles
    )
    return create_local_relation(spark, rows, PROFILE_HISTORY_SCHEMA)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates.

    Floats are compared with a tolerance because summation order can vary.
    """
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(_normalise_value, rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            pytest.fail(f"Found {actual_row} where {expected_row} was expected")
    assert len(actual) == len(
        expected
    ), f"Found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == schema.simpleString()
    assert_rows_equal(actual, zip(*(column.to_pylist() for column in expected.columns)))


def _normalise_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, Row | tuple | list)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
