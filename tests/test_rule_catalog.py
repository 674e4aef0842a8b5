"""Tests for user-defined rules: invalid rules are isolated, while infrastructure errors propagate."""

import duckdb
import pytest

from tests.support import (
    BASE_DATE,
    InMemorySources,
    assert_rows_equal,
    connect_duckdb,
    day,
)
from tidemark.operators.rule_catalog import profile_rules
from tidemark.plans import quality
from tidemark.plans.warehouse import RUN_DAY, SOURCE_TABLES
from tidemark.sources.literals import create_local_relation

# Synthetic invalid and malicious rule expressions.
INVALID_RULES = [
    *(
        "",
        "n",
        "'true'",
        "*",
        "n > 0 and",
        "n > 0 oops",
        "n > 0) or (true",
        "true; DROP TABLE t",
    ),
    *(
        "absent > 0",
        "sum(n) > 0",
        "rank() over (order by n) = 1",
        "explode(array(true))",
    ),
    *(
        "1 / n > 0",
        "cast(text as int) > 0",
        "text rlike '('",
        "raise_error('no') is null",
    ),
    *("format_string('%d', text) = ''", "size(sequence(5, n, 1)) > 0"),
    "timestamp_seconds(n * 9000000000000000) > now()",
    *("length(unbase64(text)) > 0", "xpath_boolean(text, 'a')"),
    "size(sequence(1L, n * 10000000000)) > 0",
    "reflect('java.lang.Integer', 'parseInt', text) = '1'",
]


def make_rules_df(spark, rule_texts):
    rows = ((rule_id, "s.t", rule_text) for rule_id, rule_text in enumerate(rule_texts))
    return create_local_relation(
        spark, rows, "rule_id bigint, table_full_name string, rule_text string"
    )


def reference_rule_profile(connection, table_full_name, rule_text):
    name_parts = table_full_name.split(".")
    null_metrics = [None] * 5
    if len(name_parts) != 2 or not all(name_parts):
        return None, None, "bad_name", *null_metrics
    if name_parts[1] not in SOURCE_TABLES:
        return *name_parts, "unknown_table", *null_metrics
    subquery = f"(SELECT *, DATE '{RUN_DAY}' AS run_date FROM {name_parts[1]})"
    try:
        total, *outcome_counts = (
            connection.execute(
                f"SELECT count(*) FROM {subquery} WHERE {condition}"
            ).fetchall()[0][0]
            for condition in (
                "true",
                rule_text,
                f"NOT ({rule_text})",
                f"({rule_text}) IS NULL",
            )
        )
    except duckdb.Error:
        return *name_parts, "bad_rule", *null_metrics
    return *name_parts, "ok", total, *outcome_counts, outcome_counts[0] / max(total, 1)


def test_batched_rule_profiles_match_per_rule_reference(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        rules = connection.execute("SELECT * FROM table_rules").fetchall()
        expected = [
            (rule_id, *reference_rule_profile(connection, *rule))
            for rule_id, *rule in rules
        ]
    assert_rows_equal(quality.rule_catalog_profile(spark, data_dir), expected)


def test_invalid_rules_do_not_affect_valid_rules(spark):
    rows = [(0, "run_date", day(-8)), (1, "x", day(-7)), (None, None, BASE_DATE)]
    source_df = create_local_relation(
        spark, rows, "n int, text string, at date"
    ).repartition(2)
    valid_rules = {
        "n > 0 -- a comment": (1, 1, 1),
        "t.at >= run_date - 7": (2, 1, 0),
        "text = 'run_date'": (1, 1, 1),
    }
    rules_df = make_rules_df(spark, [*valid_rules, *INVALID_RULES])
    results_df = profile_rules(rules_df, InMemorySources(spark, t=source_df), BASE_DATE)
    assert [row[3:8] for row in sorted(results_df.collect())] == [
        *(("ok", 3, *outcome_counts) for outcome_counts in valid_rules.values()),
        *[("bad_rule", None, None, None, None)] * len(INVALID_RULES),
    ]


def test_corrupt_file_raises_instead_of_marking_rule_invalid(spark, tmp_path):
    spark.range(3, numPartitions=1).write.parquet(str(tmp_path / "t"))
    sources = InMemorySources(spark, t=spark.read.parquet(str(tmp_path / "t")))
    next((tmp_path / "t").glob("*.parquet")).write_bytes(b"")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        profile_rules(make_rules_df(spark, ["id > 0"]), sources, BASE_DATE)


def test_unreadable_view_raises_instead_of_marking_rule_invalid(spark):
    sources = InMemorySources(spark, t=spark.range(3).selectExpr("1 / id AS n"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        profile_rules(make_rules_df(spark, ["n > 0"]), sources, BASE_DATE)
