"""Small test warehouses. All values, including the malformed strings, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_sample_dir
from tidemark.plans.warehouse import RUN_DAY, SOURCE_TABLES, YESTERDAY

_CONFIG_TABLES = ("table_registry", "table_rules")
_TABLES = (
    *SOURCE_TABLES,
    "count_history",
    "profile_history",
    "events",
    *_CONFIG_TABLES,
)

# Near-duplicate names, plus two that sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_NAMES = [
    "a",
    "A",
    "a ",
    "",
    "a.b",
    "café",
    "café",
    "～",
    "\U0001f600",
    "it's",
]

# Midnights, range boundaries, exact six-hour gaps, the Unix epoch, and a New York DST gap.
_EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(timestamp_str)
    for timestamp_str in (
        "1969-12-31 23:59:59.500000",
        "1970-01-01 00:00:00",
        "2023-03-12 02:30:00",
        "2023-09-02 23:59:59.999999",
        "2023-09-03 00:00:00",
        "2024-01-22 08:00:00",
        "2024-01-30 08:00:00",
        "2024-01-31 23:59:59.999999",
        "2024-02-01 00:00:00",
        "2024-02-08 10:00:00",
        "2024-02-21 23:00:00",
        "2024-02-22 00:00:00",
        "2024-02-28 18:00:00",
        "2024-02-29 00:00:00",
        "2024-02-29 06:00:00.000001",
        "2024-02-29 12:00:00",
        "2024-02-29 23:59:59.999999",
        "2024-03-01 00:00:00",
        "2024-03-01 12:00:00",
        "2024-03-01 12:00:00.000001",
        "2024-03-02 00:00:00",
        "2999-12-31 00:00:00",
    )
]

_DATE_STRINGS = [
    *(str(ts.date()) for ts in _EDGE_CASE_TIMESTAMPS),
    *(" 2024-01-05  ", "2024-03-01T", "2024-03-01T23:59:59", "2024-01-05 noon\nor so"),
    *(
        "2024-01-05\n",
        "\t2024-01-05",
        "2024-01-05x",
        "2024-1-5",
        "2024-01",
        "2024",
        "+2024-01-05",
    ),
    *("2023-02-29", "0000-01-01", "２０２４-01-05", "05/01/2024", "", " "),
]

_REGISTRY = [
    ("ops", "feature_usage", "received_ts", date(2024, 1, 1)),
    ("ops", "feature_usage", "event_ts", date(2024, 2, 1)),
    ("ops", "feature_usage", "event_ts", date(2024, 2, 1)),
    ("OPS", "feature_usage", "received_ts", date(2024, 2, 1)),
    ("ops", "report_runs", "updated_date", date(2024, 2, 1)),
    ("ops", "report_runs", "report_date", date(2024, 2, 1)),
    ("it's `odd`, {really}", "payments", "paid_at", date(2024, 2, 1)),
    ("crm", "accounts", "opened_date", date(2024, 1, 1)),
    ("crm", "accounts", "status", date(2024, 2, 1)),
    ("crm", "parties", "SIGNED_UP_AT", date(2024, 2, 1)),
    ("crm", "Parties", "signed_up_at", date(2024, 2, 1)),
    ("crm", "count_history", "count_date", date(2024, 2, 1)),
    ("crm", "report_runs", "layout.kind", date(2024, 2, 1)),
    ("crm", "payments", "paid_at) OR true --", date(2024, 2, 1)),
]

_RULES = [
    (1, "finance.payments", "amount > 1000"),
    (2, "finance.payments", "amount > 1000"),
    (3, " other .payments", "cast(paid_at as date) >= run_date - 7"),
    (4, "finance.payments", "cast(channel || 'x' as int) > 0"),
    (5, "finance.payments", "(amount > 0 and"),
    (6, "finance.payments", "no_such_column is null"),
    (7, "finance.payments", "count(*) > 0"),
    (8, "finance.Payments", "true"),
    (9, "payments", "true"),
    (10, ".payments", "true"),
    (11, "a.b.payments", "true"),
    (12, "ops.report_runs", "layout.page_count > 1"),
]


def write_empty_warehouse(folder: Path) -> None:
    """Write a warehouse in which only the registry and rules tables contain rows."""
    _write_tables(folder, {"table_registry": _REGISTRY, "table_rules": _RULES})


def write_awkward_warehouse(folder: Path, seed: int = 0) -> None:
    """Write a warehouse with nulls, duplicates, ties, near-duplicate names and boundary values."""
    rng = random.Random(seed)

    def choose_or_null(*values: object) -> object:
        return rng.choice([*values, None])

    def random_id() -> int | None:
        return choose_or_null(1, 1, 1, *range(-1, 12))

    def random_date() -> date | None:
        return choose_or_null(*(ts.date() for ts in _EDGE_CASE_TIMESTAMPS))

    def random_ts() -> datetime | None:
        return choose_or_null(*_EDGE_CASE_TIMESTAMPS)

    def random_ingest_ts() -> datetime:
        return rng.choice(_EDGE_CASE_TIMESTAMPS[-12:])

    def random_str() -> str | None:
        return choose_or_null(*_EDGE_CASE_NAMES)

    def random_float() -> float | None:
        return choose_or_null(-2.5, 0.0, 1.0, 1e6)

    def make_rows_with_duplicates(num_rows: int, *generators) -> list[tuple]:
        rows = [
            (rng.randrange(num_rows // 3), *(generate() for generate in generators))
            for _ in range(num_rows)
        ]
        return rows + rows[::7]

    def make_unique_rows(num_rows: int, *generators) -> list[tuple]:
        return [
            (key, *(generate() for generate in generators)) for key in range(num_rows)
        ]

    def one_of(*values: object):
        return lambda: choose_or_null(*values)

    random_amount = one_of(-5, 0, 1000, 1001)
    tables = [("s", name) for name in _EDGE_CASE_NAMES] + [
        ("S", "a"),
        ("s.a", "b"),
        ("ops", "feature_usage"),
    ]
    rows_by_table = {
        "feature_usage": make_rows_with_duplicates(
            300,
            random_id,
            random_str,
            one_of("A", "C", "D", "a"),
            random_ts,
            random_ingest_ts,
            random_str,
        ),
        "regional_sales": make_rows_with_duplicates(
            300,
            one_of(*_DATE_STRINGS),
            random_str,
            random_float,
            random_float,
            random_ingest_ts,
            random_str,
        ),
        "payments": make_rows_with_duplicates(
            90, random_id, random_amount, random_str, random_ts, random_ingest_ts
        ),
        "parties": make_unique_rows(10, random_str, one_of(17, 18, 65, 66), random_ts),
        "accounts": make_unique_rows(
            20, random_id, one_of("active", "active", "ACTIVE", "active "), random_date
        ),
        "support_cases": make_rows_with_duplicates(
            30, random_id, random_date, random_str, random_str
        ),
        "identity_checks": make_rows_with_duplicates(
            30, random_id, one_of(True, False), random_ts
        ),
        "report_runs": make_unique_rows(
            200,
            *(
                random_str,
                one_of("ok", "failed", "FAILED", ""),
                one_of("s", "s", "S"),
                random_str,
            ),
            *(random_date, random_date, random_amount, one_of([], [None], ["b", "a"])),
            one_of(
                {"kind": None, "page_count": None}, {"kind": "wide", "page_count": 2}
            ),
        ),
        "events": make_rows_with_duplicates(
            200, random_ts, random_id, random_str, random_float, random_str
        ),
        "count_history": _generate_history(
            rng, tables, lambda day: day - timedelta(rng.choice([0, 0, 1]))
        ),
        "profile_history": _generate_history(
            rng,
            tables,
            lambda _: rng.choice([0.0, 0.25, 0.25, 0.5, 0.5, 1.0, 1.005, -0.1, 40.0]),
        ),
        "table_registry": _REGISTRY,
        "table_rules": _RULES,
    }
    # Add days that are already recorded, but in the wrong month partition.
    rows_by_table["count_history"] += [
        ("ops", "report_runs", 99, YESTERDAY, YESTERDAY, "2020-01")
    ] * 2
    rows_by_table["profile_history"] += [("crm", "parties", 99, RUN_DAY, 0.5, "March")]
    _write_tables(folder, rows_by_table)


def _generate_history(
    rng: random.Random, tables: list[tuple[str, str]], metric_fn
) -> list[tuple]:
    """Generate variable-length series with gaps, reruns, outages, level shifts, and huge or negative counts."""
    rows = []
    for index, table in enumerate(tables):
        num_days = (1, 2, 9, 20, 45, 70)[index % 6]
        last_day = RUN_DAY + timedelta(rng.choice([-40, -1, 0, 0, 2]))
        base_count = rng.choice([0, 4, 200, 200, 5 * 10**10])
        for days_ago in range(num_days):
            if rng.random() < 0.03:
                base_count *= 3
            day = last_day - timedelta(days_ago)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                count = math.floor(
                    base_count * rng.choice([1] * 30 + [1.25] * 6 + [0, 0, 0.5, 2, -1])
                )
                rows.append((*table, count, day, metric_fn(day), f"{day:%Y-%m}"))
    rng.shuffle(rows)
    return rows


def _write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    for name in _TABLES:
        schema = pq.read_schema(Path(get_sample_dir("sf0.001")) / f"{name}.parquet")
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
