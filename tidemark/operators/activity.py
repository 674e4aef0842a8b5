"""Exact distinct counts over an event log: per day, over rolling windows and per group.

``measures`` maps the name of each result column to the column whose distinct values it counts.
Events are always deduplicated to (day, value) pairs first. This uses map-side aggregation, so
neither a high-volume sender nor a busy day skews the work onto a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import with_date_column
from tidemark.functions.labels import format_label
from tidemark.functions.numbers import deterministic_max_by, safe_ratio
from tidemark.operators.frames import union_all
from tidemark.sources.workspace import materialize


def with_event_date(events: DataFrame, time_column: str) -> DataFrame:
    """Add a ``date`` column derived from ``time_column`` and drop events where it is null."""
    return with_date_column(events, time_column, "date").filter(
        F.col("date").isNotNull()
    )


def explode_measures(
    events: DataFrame, time_column: str, measures: Mapping[str, str]
) -> DataFrame:
    """Return one row per event and measure, with the date and all other measures set to null.

    Deduplicating these rows gives the distinct values of every measure from a single scan.
    """

    def measure_struct(measure: str) -> Column:
        values = {name: F.lit(None) for name in measures} | {
            measure: F.col(measures[measure])
        }
        return F.struct(*(value.alias(name) for name, value in values.items()))

    return with_event_date(events, time_column).select(
        "date", F.inline(F.array(*map(measure_struct, measures)))
    )


def count_daily_distinct(
    events: DataFrame, time_column: str, measures: Mapping[str, str]
) -> DataFrame:
    """Count the distinct non-null values of each measure on every day that has events."""
    counts = (F.count_distinct(column).alias(name) for name, column in measures.items())
    return with_event_date(events, time_column).groupBy("date").agg(*counts)


def find_peaks(series: DataFrame, titles: Mapping[str, str]) -> DataFrame:
    """Return the maximum, its earliest date and a caption for each column in ``titles``."""

    def peak_struct(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.max(measure).alias("peak_value"),
            deterministic_max_by(F.col("date"), F.col(measure)).alias("peak_date"),
            format_label(titles[measure], F.max(measure)).alias("caption"),
        )

    return series.agg(F.array(*map(peak_struct, titles)).alias("peaks")).select(
        F.inline("peaks")
    )


def flag_peaks(series: DataFrame, flag_columns: Mapping[str, str]) -> DataFrame:
    """Flag the earliest day on which each measure in ``flag_columns`` reaches its maximum."""
    # The series is used twice, and Spark does not reliably reuse a plan with distinct counts.
    series = materialize(series)
    flag_exprs = {
        flag: F.bool_or(F.col("measure") == measure)
        for measure, flag in flag_columns.items()
    }
    peak_days = (
        find_peaks(series, flag_columns)
        .groupBy(F.col("peak_date").alias("date"))
        .agg(*(is_peak.alias(flag) for flag, is_peak in flag_exprs.items()))
    )
    # Safe to broadcast: there is at most one peak day per measure.
    return series.join(F.broadcast(peak_days), "date", "left").fillna(
        False, list(flag_exprs)
    )


def count_rolling_distinct(
    events: DataFrame,
    time_column: str,
    measures: Mapping[str, str],
    spans: Sequence[int] = (7, 21),
) -> DataFrame:
    """Count distinct values over trailing calendar-day windows, as ``<measure>_<span>_day``.

    On any day, only the latest occurrence of a value counts. Occurrences are therefore aggregated
    by date and by how long they remain the latest, and only those aggregates, a few per day, are
    exploded over the following days. The event log itself is never multiplied by the window size.
    """
    next_seen = F.lead("date").over(Window.partitionBy(*measures).orderBy("date"))
    age = F.col("age")
    return (
        explode_measures(events, time_column, measures)
        .distinct()
        .withColumn(
            "days_latest", F.least(F.datediff(next_seen, "date"), F.lit(max(spans)))
        )
        .groupBy("date", "days_latest")
        .agg(*(F.count(name).alias(name) for name in measures))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_latest") - 1)))
        .groupBy(F.date_add("date", age).alias("date"))
        .agg(
            F.bool_or(age == 0).alias("has_events"),
            *(
                F.sum(F.when(age < span, F.col(name))).alias(f"{name}_{span}_day")
                for span in spans
                for name in measures
            ),
        )
        .filter("has_events")
        .drop("has_events")
    )


def get_active_party_days(events: DataFrame, time_column: str) -> DataFrame:
    """Return one row per ``party_id`` and day on which it was active."""
    return (
        with_event_date(events, time_column)
        .select("party_id", "date")
        .dropna()
        .distinct()
    )


def count_new_and_returning(
    events: DataFrame, time_column: str, max_gap_days: int = 7
) -> DataFrame:
    """Count each day's new, continuing and returning (gap above ``max_gap_days``) parties."""
    previous_day = F.lag("date").over(Window.partitionBy("party_id").orderBy("date"))
    gap_days = F.col("pause")
    return (
        get_active_party_days(events, time_column)
        .withColumn("pause", F.datediff("date", previous_day))
        .groupBy("date")
        .agg(
            F.count("*").alias("unique_party_count"),
            F.count_if(gap_days.isNull()).alias("new_parties"),
            F.count_if(gap_days <= max_gap_days).alias("continuing_parties"),
            F.count_if(gap_days > max_gap_days).alias("returning_parties"),
        )
    )


def summarise_usage_by_group(
    events: DataFrame, time_column: str, group_column: str
) -> DataFrame:
    """Summarise active days, distinct parties and the peak day per value of ``group_column``."""
    day, party_count = F.col("date"), F.col("parties")
    daily_party_count = F.when(day.isNotNull(), party_count)
    return (
        with_event_date(events, time_column)
        .filter(F.col(group_column).isNotNull())
        .groupingSets([[group_column, "date"], [group_column]], group_column, "date")
        .agg(F.count_distinct("party_id").alias("parties"))
        .groupBy(group_column)
        .agg(
            F.min(day).alias("earliest_date"),
            F.max(day).alias("latest_date"),
            F.count(day).alias("active_days"),
            F.max(F.when(day.isNull(), party_count)).alias("unique_party_count"),
            F.max(daily_party_count).alias("peak_party_count"),
            deterministic_max_by(day, daily_party_count).alias("peak_date"),
        )
    )


def count_parties_by_segment(
    events: DataFrame, time_column: str, segments: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each day's active parties in each segment and in the intersection of all segments.

    A segment is any DataFrame with a ``party_id`` column; it may contain duplicates.
    """
    memberships = (
        union_all(
            members.select(
                "party_id",
                *(F.lit(name == segment_name).alias(name) for name in segments),
            )
            for segment_name, members in segments.items()
        )
        .groupBy("party_id")
        .agg(*(F.bool_or(name).alias(name) for name in segments))
    )
    return (
        get_active_party_days(events, time_column)
        .join(memberships, "party_id", "left")
        .groupBy("date")
        .agg(
            F.count("*").alias("unique_party_count"),
            *(F.count_if(name).alias(name) for name in segments),
            F.count_if(F.array_min(F.array(*segments))).alias("passing_all"),
        )
        .withColumn("condition_ratio", safe_ratio("passing_all", "unique_party_count"))
    )
