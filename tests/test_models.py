"""Model tests on holdout periods and synthetic series with known patterns."""

import math
import random
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    BASE_DATE,
    assert_rows_equal,
    count_history,
    day,
    profile_history,
    query_duckdb,
    get_sample_dir,
    load_count_series,
)
from tidemark.models import failures
from tidemark.models.anomalies import compute_anomaly_scores
from tidemark.models.clusters import cluster_weekly_patterns
from tidemark.models.forecast import forecast_volumes
from tidemark.plans import models
from tidemark.plans.warehouse import LAST_MONTH, YESTERDAY, read
from tidemark.sources.literals import create_local_relation

WEEKLY_PATTERN = (100, 110, 100, 90, 80, 20, 0)


def make_weekly_series(pattern, offsets, scale=1):
    return [(offset, pattern[day(offset).weekday()] * scale) for offset in offsets]


def test_forecasts_cover_all_tables_with_sufficient_history(spark, data_dir):
    training_end = YESTERDAY - timedelta(days=7)
    forecast_dates = [training_end + timedelta(days=horizon) for horizon in range(1, 8)]
    expected = []
    for table, series in load_count_series(data_dir).items():
        if (
            len(
                training_counts := [
                    count for date, count in series if date <= training_end
                ]
            )
            >= 14
        ):
            naive_count = statistics.fmean(training_counts[-7:])
            expected += [
                (*table, date, dict(series).get(date), naive_count)
                for date in forecast_dates
            ]
    forecasts = models.volume_forecast(spark, data_dir).collect()
    assert_rows_equal([row[:-1] for row in forecasts], expected)
    assert all(0 <= row.predicted_count < math.inf for row in forecasts)


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_trailing_average_on_holdout_week(spark, sample):
    forecasts = (
        models.volume_forecast(spark, get_sample_dir(sample)).dropna().toPandas()
    )

    def compute_smape(predicted):
        actual = forecasts.actual_count
        return ((predicted - actual).abs() / (predicted + actual)).fillna(0).mean()

    assert len(forecasts) >= 500
    assert compute_smape(forecasts.predicted_count) <= 0.7 * compute_smape(
        forecasts.naive_count
    )


def test_forecast_learns_weekly_seasonality_despite_outage_and_ignores_future_data(
    spark,
):
    counts = dict(make_weekly_series(WEEKLY_PATTERN, range(-55, 1))) | {-1: 0, 3: 10**9}
    forecasts = forecast_volumes(count_history(spark, {"t": counts.items()}), BASE_DATE)
    expected = [
        (day(offset), float(count))
        for offset, count in make_weekly_series(WEEKLY_PATTERN, range(1, 8))
    ]
    assert_rows_equal(forecasts["count_date", "predicted_count"], expected)


def test_each_table_is_assigned_to_nearest_centroid(spark, data_dir):
    profiles = {}
    for table, series in load_count_series(data_dir).items():
        by_weekday = [
            [count for date, count in series if date.weekday() == i] for i in range(7)
        ]
        if (
            all(by_weekday)
            and sum(means := list(map(statistics.fmean, by_weekday))) > 0
        ):
            profiles[table] = np.array(means) / sum(means)
    clusters_df = models.weekly_pattern_clusters(spark, data_dir)
    rows = {tuple(row[:2]): row for row in clusters_df.collect()}
    assert rows.keys() == profiles.keys()
    centroids = {
        cluster: np.mean(
            [profiles[t] for t in rows if rows[t].cluster_id == cluster], axis=0
        )
        for cluster in {row.cluster_id for row in rows.values()}
    }
    assert sorted(centroids) == list(
        range(min(4, len(set(map(tuple, profiles.values())))))
    )
    for table, row in rows.items():
        distances = {
            cluster: math.dist(profiles[table], centroids[cluster])
            for cluster in centroids
        }
        assert row.weekend_share == pytest.approx(profiles[table][5:].sum())
        assert row.centre_distance == pytest.approx(
            distances[row.cluster_id], abs=0.001
        )
        assert distances[row.cluster_id] <= min(distances.values()) + 0.001


@pytest.mark.parametrize("rare_patterns", [0, 1, 3])
def test_clustering_separates_rare_patterns_and_is_scale_invariant(
    spark, rare_patterns
):
    tables = {
        f"office{i}": make_weekly_series(WEEKLY_PATTERN, range(7), scale=i)
        for i in range(1, 200)
    }
    for i in range(rare_patterns):
        tables[f"rare{i}"] = make_weekly_series(
            (*WEEKLY_PATTERN[:6], 1000**i), range(7)
        )
    cluster_sizes = (
        cluster_weekly_patterns(count_history(spark, tables))
        .groupBy("cluster_id")
        .count()
    )
    assert sorted(size for _, size in cluster_sizes.collect()) == [
        1
    ] * rare_patterns + [199]


def test_failure_model_scores_every_run_in_month(spark, data_dir):
    scored_runs = models.report_failure_model(spark, data_dir).collect()
    labels_sql = """SELECT run_id, nullif(report_status, '') = 'failed' FROM report_runs
                WHERE strftime(report_date, '%Y-%m') = '2024-02'"""
    assert_rows_equal(
        [row[:2] for row in scored_runs], query_duckdb(data_dir, labels_sql)
    )
    assert all(0 <= row.failure_risk <= 1 for row in scored_runs)


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_failure_model_meets_minimum_auc_on_holdout(spark, sample):
    runs = (
        models.report_failure_model(spark, get_sample_dir(sample)).dropna().toPandas()
    )
    failure_count = runs.is_failed.sum()
    success_count = (~runs.is_failed).sum()
    mann_whitney_u = (
        runs.failure_risk.rank()[runs.is_failed].sum()
        - failure_count * (failure_count + 1) / 2
    )
    assert min(failure_count, success_count) >= 50
    assert mann_whitney_u / (failure_count * success_count) >= 0.75


def test_risk_scores_have_no_label_or_future_data_leakage(spark):
    runs, history = (
        read(spark, get_sample_dir("sf0.01"), t)
        for t in ("report_runs", "count_history")
    )
    runs = runs.where("report_date <= '2024-02-15'")
    training_status = F.when(
        F.col("report_date") < LAST_MONTH.first, F.col("report_status")
    )
    masked_runs = runs.withColumn("report_status", training_status.otherwise("failed"))
    truncated_history = history.where("count_date <= '2024-02-15'")
    assert_rows_equal(
        failures.score_runs(masked_runs, truncated_history, LAST_MONTH).drop(
            "is_failed"
        ),
        failures.score_runs(runs, history, LAST_MONTH).drop("is_failed").collect(),
    )


def test_staleness_weight_stays_positive_despite_a_few_successful_stale_runs(spark):
    rows = [(run < 30, 0, 0.0) for run in range(1000)]
    rows += [(run < 5, 1, 0.125) for run in range(50)] + [(False, 1, 0.375)] * 12
    runs = create_local_relation(
        spark, rows, "is_failed boolean, is_uncounted int, staleness double"
    )
    missing_features = {
        name: F.lit(0) for name in failures.FEATURE_COLUMNS if name not in runs.columns
    }
    weights = failures.fit_failure_model(runs.withColumns(missing_features)).weights
    assert weights["staleness"] > 0
    assert min(weights.values()) >= 0


def test_anomaly_scores_are_finite_and_ranked(spark, data_dir):
    rows = models.volume_anomaly_scores(spark, data_dir).collect()
    expected_keys_sql = """SELECT schema_name, table_name, count_date FROM count_history UNION
               SELECT schema_name, table_name, count_date - 1 FROM profile_history"""
    assert_rows_equal(
        [row[1:4] for row in rows], query_duckdb(data_dir, expected_keys_sql)
    )
    assert all(0 <= row.anomaly_score < math.inf for row in rows)
    ranked_scores = sorted(
        (row.position, row.anomaly_score) for row in rows if row.position
    )
    top_scores = sorted((row.anomaly_score for row in rows), reverse=True)[
        : len(ranked_scores)
    ]
    assert ranked_scores == list(enumerate(top_scores, start=1))


def test_injected_anomalies_are_ranked_and_weekend_dips_are_not(spark):
    rng, counts, profiles = random.Random(0), {}, {}
    for table in ("outage", "double_load", "purge", "bad_rows", "sound"):
        counts[table], profiles[table], total = [], [], 10**12
        for offset, baseline in make_weekly_series(
            (100, 110, 100, 90, 80, 40, 30), range(-70, 20), scale=1000
        ):
            fault = table if offset == 0 else None
            multiplier = {"outage": 0, "double_load": 2}.get(fault, 1)
            count = multiplier * round(baseline * rng.gauss(1, 0.03))
            total = total // 2 if fault == "purge" else total + count
            ratio = 0.5 if fault == "bad_rows" else rng.gauss(0.9, 0.002)
            counts[table].append((offset, count))
            profiles[table].append((offset + 1, total, ratio))
    scores = compute_anomaly_scores(
        count_history(spark, counts), profile_history(spark, profiles)
    )
    main_signals = {
        row[2:4]: row.main_signal for row in scores.dropna(subset="position").collect()
    }
    assert main_signals.keys() == {
        (table, BASE_DATE) for table in counts if table != "sound"
    }
    assert (main_signals["purge", BASE_DATE], main_signals["bad_rows", BASE_DATE]) == (
        "growth",
        "condition_ratio",
    )
