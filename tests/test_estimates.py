"""Tests that sketch and sample estimates stay within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import BASE_DATE, assert_rows_equal, query_duckdb, settings
from tidemark.operators import sketches
from tidemark.operators.profiles import profile_sample
from tidemark.plans import activity, quality
from tidemark.plans.steps.measures import CONDITION_RATIO_SQL
from tidemark.plans.warehouse import SOURCE_TABLES

PARTY_DAYS_SQL = """
    (SELECT party_id, event_ts::DATE AS day FROM feature_usage
     WHERE party_id IS NOT NULL AND event_ts IS NOT NULL)
"""


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=3) if exact else 0


def collect_by_key(df, num_key_cols):
    return {
        tuple(row[:num_key_cols]): tuple(row[num_key_cols:]) for row in df.collect()
    }


def test_daily_distinct_estimates(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        """SELECT event_ts::DATE, count(*), count(DISTINCT party_id), count(DISTINCT feature)
           FROM feature_usage WHERE event_ts IS NOT NULL GROUP BY 1""",
    )
    assert collect_by_key(activity.approx_daily_distinct(spark, data_dir), 1) == {
        (day,): (row_count, approx_estimate(parties), approx_estimate(features))
        for day, row_count, parties, features in exact
    }


def test_period_distinct_estimates(spark, data_dir):
    counts_sql = f"count(DISTINCT day), count(DISTINCT party_id) FROM {PARTY_DAYS_SQL}"
    exact = query_duckdb(
        data_dir,
        f"""SELECT 'week', date_trunc('week', day)::DATE, {counts_sql} GROUP BY 2 UNION ALL
            SELECT 'month', date_trunc('month', day)::DATE, {counts_sql} GROUP BY 2 UNION ALL
            SELECT 'all', min(day), {counts_sql} HAVING count(*) > 0""",
    )
    assert collect_by_key(activity.approx_period_distinct(spark, data_dir), 2) == {
        (grain, start): (days, approx_estimate(parties))
        for grain, start, days, parties in exact
    }


def test_merging_large_sketches_tolerates_duplicates(spark):
    events_df = spark.range(900_000).select(
        (F.col("id") % 400_001).alias("party_id"),
        F.date_add(F.lit(BASE_DATE), (F.col("id") % 3).cast("int")).alias("at"),
    )
    sketches_df = sketches.build_daily_sketches(events_df, "at", "party_id")
    periods = sketches.estimate_period_distinct(
        sketches_df.union(sketches_df), "parties"
    ).collect()
    assert [(row.active_days, row.parties) for row in periods] == [
        (3, approx_estimate(400_001))
    ] * 3


def test_distinct_count_includes_empty_string_and_excludes_null(spark):
    df = spark.sql("VALUES ('', NULL::string), (NULL, NULL) AS t(blank, absent)")
    assert_rows_equal(
        sketches.compute_column_statistics(df),
        [("blank", 2, 1, 1), ("absent", 2, 2, 0)],
    )


def test_column_statistics(spark, data_dir):
    columns = query_duckdb(
        data_dir,
        f"""SELECT table_name, column_name FROM information_schema.columns
            WHERE table_name IN {SOURCE_TABLES} AND column_name NOT IN ('recipients', 'layout')""",
    )
    statements = (
        f"SELECT '{table}', '{name}', count(*), count({name}), count(DISTINCT {name}) FROM {table}"
        for table, name in columns
    )
    assert collect_by_key(quality.approx_column_statistics(spark, data_dir), 2) == {
        (table, name): (
            row_count,
            row_count - non_null_count,
            approx_estimate(distinct_count),
        )
        for table, name, row_count, non_null_count, distinct_count in query_duckdb(
            data_dir, " UNION ALL ".join(statements)
        )
    }


def test_heavy_hitter_party_estimates(spark, data_dir):
    estimates = collect_by_key(activity.approx_heavy_parties(spark, data_dir), 2)
    for month, party, row_count, month_total in query_duckdb(
        data_dir,
        f"""SELECT month, party_id, count(*), sum(count(*)) OVER (PARTITION BY month)
            FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM {PARTY_DAYS_SQL}) GROUP BY 1, 2""",
    ):
        if estimate := estimates.pop((month, party), None):
            assert row_count >= 0.01 * month_total
            assert estimate == (
                pytest.approx(row_count, abs=0.005 * month_total),
                month_total,
            )
        else:
            assert row_count < 0.02 * month_total
    assert not estimates


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    party = F.expr(
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 102 = 1 THEN -2 ELSE id END"
    )
    events_df = spark.range(500_000).select(
        party.alias("party_id"), F.lit(BASE_DATE).alias("at")
    )
    assert collect_by_key(
        sketches.find_heavy_hitters(events_df, "at", "party_id"), 2
    ) == {("2024-01", -1): (pytest.approx(10_000, abs=2_500), 500_000)}


def test_delay_percentiles(spark, data_dir):
    estimates = collect_by_key(quality.approx_arrival_delays(spark, data_dir), 2)
    exact = query_duckdb(
        data_dir,
        """SELECT feed, strftime(happened, '%Y-%m'),
                  list_sort(list(floor((epoch_us(arrived) - epoch_us(happened))::DECIMAL(30, 0)
                                       * 0.000001)::BIGINT))
           FROM (SELECT 'feature_usage', event_ts, received_ts FROM feature_usage UNION ALL
                 SELECT 'payments', paid_at, loaded_at FROM payments) t(feed, happened, arrived)
           WHERE happened IS NOT NULL GROUP BY 1, 2""",
    )
    assert len(estimates) == len(exact)
    for feed, month, delays in exact:
        row_count, *percentiles, max_delay = estimates[feed, month]
        assert (row_count, max_delay) == (len(delays), delays[-1])
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (quantile + 0.002) * row_count + 1
            assert bisect_right(delays, estimate) >= (quantile - 0.002) * row_count - 1


def test_sampled_pass_rates(spark, data_dir):
    estimates = collect_by_key(quality.sampled_rule_profile(spark, data_dir), 1)
    assert len(estimates) == 7
    for name, exact_count, _, exact_ratio in query_duckdb(
        data_dir, CONDITION_RATIO_SQL
    ):
        row_count, sample_count, ratio, margin = estimates[(name.split(".")[1],)]
        assert row_count == exact_count
        assert abs(sample_count - 0.1 * row_count) <= 1 + 1.5 * math.sqrt(row_count)
        if sample_count:
            assert margin == pytest.approx(2.5 / math.sqrt(sample_count))
            assert abs(ratio - exact_ratio) <= margin
        else:
            assert (ratio, margin) == (None, None)


def test_duplicate_rows_are_sampled_independently_regardless_of_file_splits(
    spark, tmp_path
):
    duplicates_df = spark.range(100_000, numPartitions=1).select(
        F.lit("same").alias("text")
    )
    duplicates_df.write.option("parquet.block.size", 8192).parquet(str(tmp_path / "t"))
    df = spark.read.parquet(str(tmp_path / "t"))
    baseline = profile_sample(df, "true").first()
    assert baseline.sample_count == pytest.approx(10_000, abs=475)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        assert profile_sample(df, "true").first() == baseline
    assert profile_sample(df, "true", seed=1).first() != baseline


def test_identical_files_in_different_partitions_are_sampled_independently(
    spark, tmp_path
):
    source_df = spark.range(3650, numPartitions=1).selectExpr(
        "'same' AS text", "id % 365 AS day"
    )
    source_df.write.parquet(str(tmp_path / "t"), partitionBy="day")
    df = spark.read.parquet(str(tmp_path / "t"))
    counts = {
        profile_sample(df, "true", seed=seed).first().sample_count for seed in range(4)
    }
    assert len(counts) > 1 and all(abs(count - 365) <= 92 for count in counts)


def test_sampling_rejects_views(spark):
    with pytest.raises(ValueError, match="not a view"):
        profile_sample(spark.range(3), "true")
