"""Test drift between last week's values and a baseline against a pure Python reference."""

from collections import Counter
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import BASE_DATE, assert_rows_equal, day, query_duckdb, settings
from tidemark.functions.dates import DayRange
from tidemark.operators.drift import compute_value_drift
from tidemark.operators.registry import RegistryEntry
from tidemark.plans import monitors
from tidemark.plans.sql_parts import REGISTRY_CTES
from tidemark.sources.literals import create_local_relation

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NAN = float("nan")


def reference_drift_metrics(recent: list, baseline: list, is_numeric: bool) -> tuple:
    recent_freq, baseline_freq = (
        Counter((v != v, v if v == v else 0) for v in sample)
        for sample in (recent, baseline)
    )
    counts = len(recent), len(baseline), len(recent_freq.keys() - baseline_freq.keys())
    if not recent or not baseline:
        return *counts, None
    diffs = [
        recent_freq[key] / len(recent) - baseline_freq[key] / len(baseline)
        for key in sorted(recent_freq | baseline_freq)
    ]
    return *counts, (
        max(map(abs, accumulate(diffs))) if is_numeric else sum(map(abs, diffs)) / 2
    )


def test_warehouse_value_drift_matches_reference(spark, data_dir):
    expected = []
    for schema, table, date_column in query_duckdb(
        data_dir, f"WITH {REGISTRY_CTES} SELECT * FROM usable"
    ):
        for field in pq.read_schema(f"{data_dir}/{table}.parquet"):
            numeric_checks = (
                pa.types.is_integer,
                pa.types.is_floating,
                pa.types.is_decimal,
            )
            is_numeric = any(check(field.type) for check in numeric_checks)
            is_categorical = field.type in (pa.string(), pa.large_string(), pa.bool_())
            if field.name.endswith("_id") or not (is_numeric or is_categorical):
                continue
            rows = query_duckdb(
                data_dir,
                f"""SELECT {date_column}::DATE >= '2024-02-23', {field.name} AS value FROM {table}
                    WHERE {date_column}::DATE BETWEEN '2023-09-03' AND '2024-02-29' AND value NOT NULL""",
            )
            samples = (
                [value for row_is_recent, value in rows if row_is_recent == is_recent]
                for is_recent in (True, False)
            )
            expected.append(
                (
                    schema,
                    table,
                    field.name,
                    *reference_drift_metrics(*samples, is_numeric),
                )
            )
    with settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(monitors.column_value_drift(spark, data_dir), expected)


def test_numeric_values_are_compared_exactly(spark):
    rows = [
        (day(-1), 2**62, Decimal("-0.01"), NAN),
        (day(-1), 2**62, Decimal("10.00"), -0.0),
        (BASE_DATE, 2**62 + 1, Decimal("10.00"), NAN),
        (BASE_DATE, 2**62 + 1, None, 0.0),
    ]
    source_df = create_local_relation(
        spark, rows, "at date, big bigint, money decimal(9,2), real double"
    )
    drift_df = compute_value_drift(
        spark,
        [RegistryEntry("s", "t", "at", source_df)],
        DayRange.ending(BASE_DATE),
        day(-9),
    )
    assert_rows_equal(
        drift_df.drop("schema_name", "table_name"),
        [("big", 2, 2, 1, 1.0), ("money", 1, 2, 0, 0.5), ("real", 2, 2, 0, 0.0)],
    )
