"""Predict the probability that a report run fails from the state of its source table."""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import DayRange
from tidemark.functions.names import DAY_KEY, TABLE_KEY
from tidemark.functions.numbers import indicator
from tidemark.operators.frames import salted_left_join
from tidemark.operators.series import max_per_day
from tidemark.operators.volume import HIGH_RATIO, LOW_RATIO
from tidemark.sources.literals import create_local_relation
from tidemark.sources.workspace import materialize

FEATURE_COLUMNS = (
    "is_uncounted",
    "staleness",
    "is_empty",
    "is_low",
    "shortfall",
    "is_high",
)

# The staleness feature saturates at 1.0 after this many days without a row count.
_MAX_STALENESS_DAYS = 8


@dataclass(frozen=True)
class FailureModel:
    """A logistic regression model. Weights are feature coefficients for the log-odds of failure."""

    intercept: float
    weights: dict[str, float]

    def risk(self) -> Column:
        """Return the failure probability as an expression over the feature columns."""
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def with_features(report_runs: DataFrame, history: DataFrame) -> DataFrame:
    """Return each run's ``is_failed`` label and its table's features as of the run date.

    Run dates are unioned into the history as rows with a null count, so one window per table gives
    point-in-time values. Features range from 0 to 1, and are all zero for runs on unknown tables.
    """
    status = F.col("report_status")
    runs = report_runs.select(
        "run_id",
        *TABLE_KEY,
        F.col("report_date").alias("count_date"),
        F.when(status != "", status == "failed").alias("is_failed"),
    )
    run_dates = runs.select(*DAY_KEY, F.lit(True).alias("is_asked")).dropna()
    timeline = history.unionByName(run_dates, allowMissingColumns=True)
    daily_counts = max_per_day(timeline, "record_count", "is_asked")
    return salted_left_join(
        runs, _compute_features(daily_counts), DAY_KEY, row_id="run_id"
    ).fillna(0, list(FEATURE_COLUMNS))


def fit_failure_model(runs: DataFrame) -> FailureModel:
    """Fit a logistic regression on the labelled rows returned by ``with_features``.

    The features have low cardinality, so runs are first aggregated to one weighted row per label
    and feature combination. This makes the cost per iteration independent of the number of runs.

    Every feature indicates a fault, and some are rare, so overfitting to a few successful runs
    could rate a long-stale table as low risk. Coefficients are therefore constrained to be
    non-negative, and each feature gets a weak prior of one failed and one successful run, which
    observed runs quickly outweigh.
    """
    features = F.array(*FEATURE_COLUMNS).cast("array<double>").alias("features")
    observed = runs.dropna(subset="is_failed").groupBy("is_failed", features).count()
    prior_features = np.eye(len(FEATURE_COLUMNS) + 1, len(FEATURE_COLUMNS)).tolist()
    prior = create_local_relation(
        runs.sparkSession,
        product((True, False), prior_features, [1]),
        "is_failed boolean, features array<double>, count bigint",
    )
    training_data = materialize(observed.unionByName(prior)).select(
        F.col("is_failed").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
        "count",
    )
    lower_bounds = Matrices.dense(1, len(FEATURE_COLUMNS), [0.0] * len(FEATURE_COLUMNS))
    model = LogisticRegression(
        weightCol="count", lowerBoundsOnCoefficients=lower_bounds, tol=1e-4
    ).fit(training_data)
    return FailureModel(
        model.intercept, dict(zip(FEATURE_COLUMNS, map(float, model.coefficients)))
    )


def score_runs(report_runs: DataFrame, history: DataFrame, days: DayRange) -> DataFrame:
    """Predict ``failure_risk`` for runs dated within ``days``, training on earlier runs."""
    day = F.col("count_date")
    runs = materialize(
        with_features(
            report_runs.filter(F.col("report_date") <= days.last),
            history.filter(day <= days.last),
        ).drop(*TABLE_KEY)
    )
    model = fit_failure_model(runs.filter(day < days.first))
    runs_to_score = runs.filter(day >= days.first)
    return runs_to_score.select(
        "run_id", "is_failed", model.risk().alias("failure_risk")
    )


def _compute_features(daily_counts: DataFrame) -> DataFrame:
    """Compute features per table and run date, dropping all-zero rows (the common case)."""
    count = F.col("record_count")
    day = F.col("day_number")
    by_day = Window.partitionBy(*TABLE_KEY).orderBy(day)
    by_weekday = Window.partitionBy(*TABLE_KEY, F.weekday("count_date")).orderBy(day)
    metrics = daily_counts.withColumn(
        "day_number", F.unix_date("count_date")
    ).withColumns(
        {
            "days_stale": day
            - F.coalesce(F.max(F.when(count.isNotNull(), day)).over(by_day), day),
            "of_week": F.try_divide(
                count, F.avg(count).over(by_day.rangeBetween(-7, -1))
            ),
            "of_weekday": F.try_divide(
                count, F.avg(count).over(by_weekday.rangeBetween(-28, -1))
            ),
        }
    )
    # A fault must deviate from both baselines: a quiet weekend is low only against the trailing
    # week, and a level shift only against the same weekday in previous weeks.
    max_ratio = F.greatest("of_week", "of_weekday")
    min_ratio = F.least("of_week", "of_weekday")
    is_low = (count > 0) & (max_ratio < LOW_RATIO)
    shortfall = F.round(1 - F.greatest(max_ratio, F.lit(0)) / LOW_RATIO, 1)
    features = metrics.filter("is_asked").select(
        *DAY_KEY,
        indicator(F.col("days_stale") > 0).alias("is_uncounted"),
        F.least(F.col("days_stale") / _MAX_STALENESS_DAYS, F.lit(1.0)).alias(
            "staleness"
        ),
        indicator((count == 0) & max_ratio.isNotNull()).alias("is_empty"),
        indicator(is_low).alias("is_low"),
        F.when(is_low, shortfall).otherwise(0.0).alias("shortfall"),
        indicator(min_ratio > HIGH_RATIO).alias("is_high"),
    )
    return features.filter(F.greatest(*FEATURE_COLUMNS) > 0)
