"""Tests for distinct counts, using event logs small enough to verify by hand."""

from tests.support import BASE_DATE, assert_rows_equal, day, moment
from tidemark.operators import activity
from tidemark.sources.literals import create_local_relation

MEASURES = {"parties": "party_id", "features": "feature"}


def log(spark, *events):
    """Build a usage log from (day offset, party, feature) tuples."""
    rows = ((moment(offset), party, feature) for offset, party, feature in events)
    return create_local_relation(
        spark, rows, "at timestamp_ntz, party_id bigint, feature string"
    )


def test_peak_ties_resolve_to_earliest_day_for_each_measure(spark):
    events_df = log(spark, (2, 1, "a"), (1, 2, ""), (1, 2, ""), (0, None, None))
    daily_counts_df = activity.count_daily_distinct(events_df, "at", MEASURES)
    assert_rows_equal(
        activity.flag_peaks(
            daily_counts_df, {"parties": "party_peak", "features": "feature_peak"}
        ),
        [
            (BASE_DATE, 0, 0, False, False),
            (day(1), 1, 1, True, True),
            (day(2), 1, 1, False, False),
        ],
    )


def test_rolling_distinct_drops_value_after_exact_window_length(spark):
    events_df = log(
        spark, (0, 1, "a"), (1, 1, "b"), (2, 2, None), (3, None, None), (4, None, None)
    )
    assert_rows_equal(
        activity.count_rolling_distinct(events_df, "at", MEASURES, spans=[3]),
        [
            (day(0), 1, 1),
            (day(1), 1, 2),
            (day(2), 2, 2),
            (day(3), 2, 1),
            (day(4), 1, 0),
        ],
    )


def test_party_counts_as_returning_after_more_than_seven_days(spark):
    events_df = log(
        spark, (0, 1, "a"), (7, 1, "a"), (7, 1, "b"), (15, 1, "a"), (16, None, "a")
    )
    assert_rows_equal(
        activity.count_new_and_returning(events_df, "at"),
        [(day(0), 1, 1, 0, 0), (day(7), 1, 0, 1, 0), (day(15), 1, 0, 0, 1)],
    )
