"""Tests for unions, column ordering, distributed row numbers and salted joins."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, settings
from tidemark.operators.frames import (
    move_last,
    salted_left_join,
    union_or_empty,
    union_all,
    with_row_number,
)
from tidemark.sources.literals import create_local_relation


def test_move_last_is_idempotent(spark):
    df = create_local_relation(
        spark, [(1, "ok", 2)], "`a.b` int, report_status string, c int"
    )
    reordered_df = move_last(move_last(df, "report_status"), "report_status")
    assert reordered_df.columns == ["a.b", "c", "report_status"]
    assert_rows_equal(reordered_df, [(1, 2, "ok")])


def test_move_last_rejects_missing_column(spark):
    with pytest.raises(ValueError, match="report_status"):
        move_last(spark.range(1), "report_status")


def test_union_all_matches_columns_by_name_and_keeps_duplicates(spark):
    df = create_local_relation(spark, [(1, 2)], "a int, b int")
    assert_rows_equal(union_all([df, df.select("b", "a"), df]), [(1, 2)] * 3)


def test_union_of_empty_list_requires_schema(spark):
    assert union_or_empty(spark, [], "a int").dtypes == [("a", "int")]
    with pytest.raises(ValueError, match="At least one"):
        union_all([])


def test_row_numbers_are_consecutive_across_partitions(spark):
    shuffled_df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(shuffled_df, F.desc("value"))
        assert numbered_df.rdd.getNumPartitions() > 1
        assert_rows_equal(numbered_df, [(5000 - value, value) for value in range(5000)])


def test_salted_left_join_preserves_rows_and_distributes_skewed_key(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", F.expr("CASE WHEN id > 5 THEN least(id, 9) END")
    )
    lookup_df = create_local_relation(
        spark, [(6, "rare"), (9, "busy"), (50, "unused")], "key long, v string"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_left_join(skewed_df, lookup_df, ["key"], row_id="id")
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left").collect())
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 600
