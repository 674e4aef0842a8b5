"""Tests for iterative baselines and outage groups, with naive references in exact arithmetic."""

import statistics
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, count_history, load_count_series
from tidemark.operators import kernels
from tidemark.operators.incidents import group_shared_outages
from tidemark.plans import histories
from tidemark.plans.warehouse import YESTERDAY

# Low cardinality makes ties likely, and the largest values exceed double precision.
COUNTS = st.lists(
    st.sampled_from([0, 0, 0, 1, 2, 50, 2**62, 2**62 + 1]), min_size=1, max_size=40
)


def sum_squared_errors(counts):
    return sum(count**2 for count in counts) - Fraction(sum(counts) ** 2, len(counts))


def reference_clip(counts, passes=0):
    if len(counts) == 1:
        return 1, passes, float(counts[0]), None
    mean = Fraction(sum(counts), len(counts))
    variance = sum_squared_errors(counts) / (len(counts) - 1)
    inliers = [count for count in counts if (count - mean) ** 2 <= 9 * variance]
    if inliers != counts:
        return reference_clip(inliers, passes + 1)
    return len(counts), passes, float(mean), statistics.stdev(counts)


def reference_segment(counts, min_length, start=0):
    splits = range(min_length, len(counts) - min_length + 1)
    errors = [
        (sum_squared_errors(counts[:split]) + sum_squared_errors(counts[split:]), split)
        for split in splits
    ]
    if not errors or min(errors)[0] >= sum_squared_errors(counts) / 2:
        return [(start, len(counts), sum(counts) / len(counts))]
    split = min(errors)[1]
    left, right = counts[:split], counts[split:]
    return reference_segment(left, min_length, start) + reference_segment(
        right, min_length, start + split
    )


@given(COUNTS)
@settings(deadline=None)
def test_clipping_matches_reference(counts):
    assert kernels.clip_outliers(counts, 3) == pytest.approx(reference_clip(counts))


@given(COUNTS, st.integers(1, 7))
@settings(deadline=None)
def test_segmentation_matches_reference(counts, min_length):
    assert list(kernels.segment_by_level(counts, min_length)) == reference_segment(
        counts, min_length
    )


def test_clipping_keeps_values_at_exactly_three_sigma():
    assert kernels.clip_outliers([7, 13, *[10] * 17], 3) == (19, 0, 10.0, 1.0)
    assert kernels.clip_outliers([7, 13, *[10] * 18], 3) == (18, 1, 10.0, 0.0)


def test_segmentation_rejects_split_that_only_halves_error():
    assert list(kernels.segment_by_level([0, 2, 2, 4], 2)) == [(0, 4, 2.0)]


def test_smoothing_caps_effect_of_outage_or_duplicate_load():
    levels = kernels.iter_smoothed_levels([0, 80, 0, 1000, 1], weight=0.25, limit=2)
    assert list(levels) == [None, 0, 80, 70, 87.5]


def test_clipped_baseline_plan_matches_reference(spark, data_dir):
    assert_rows_equal(
        histories.clipped_baseline(spark, data_dir),
        [
            (*table_key, len(series), *reference_clip([count for _, count in series]))
            for table_key, series in load_count_series(data_dir, YESTERDAY).items()
        ],
    )


def test_level_shifts_plan_matches_reference(spark, data_dir):
    assert_rows_equal(
        histories.volume_level_shifts(spark, data_dir),
        [
            (*table_key, series[start][0], series[start + length - 1][0], length, mean)
            for table_key, series in load_count_series(data_dir, YESTERDAY).items()
            for start, length, mean in reference_segment(
                [count for _, count in series], 7
            )
        ],
    )


def test_shared_outages_group_tables_transitively_but_not_across_schemas(spark):
    chained_tables = {f"t{i:03}": [(-i, 0), (-i - 1, 0), (5, 1)] for i in range(300)}
    other_tables = {
        "alone": [(3, 0), (4, 1)],
        "unused": [(0, 0), (3, 0)],
        "rerun": [(0, 0), (0, 2)],
    }
    history_df = count_history(spark, chained_tables | other_tables).union(
        count_history(spark, {"elsewhere": [(0, 0), (1, 1)]}, schema_name="other")
    )
    assert_rows_equal(
        group_shared_outages(history_df),
        [
            *(("s", name, 2, "t000", 300) for name in chained_tables),
            ("s", "alone", 1, "alone", 1),
            ("other", "elsewhere", 1, "elsewhere", 1),
        ],
    )
