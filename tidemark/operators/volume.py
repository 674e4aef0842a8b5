"""Reports that compare daily volume with historical baselines."""

from collections.abc import Mapping
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import (
    DayRange,
    column_as_date,
    days_between,
    with_date_column,
)
from tidemark.functions.labels import format_percent
from tidemark.functions.names import DAY_KEY, TABLE_KEY, qualified_name
from tidemark.functions.numbers import percent_of, round_for_report
from tidemark.operators.frames import with_row_number
from tidemark.operators.series import (
    BASELINE_DAYS,
    table_date_window,
    daily_series,
    deduplicate_by_max_count,
    trailing_average,
    filter_as_of,
    value_on,
)

LOW_RATIO = 0.5
HIGH_RATIO = 2.0


class Baseline(StrEnum):
    """The trailing average a report uses as a table's baseline."""

    PEAK = "peak"
    LATEST = "latest"


def build_trend_table(
    history: DataFrame, run_day: date, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return each table's daily counts with their trailing average and age as of ``run_day``."""
    return daily_series(history).select(
        "*",
        round_for_report(trailing_average(baseline_days)).alias("trailing_avg"),
        days_between("count_date", F.lit(run_day)).alias("days_diff"),
    )


def compute_table_baselines(
    history: DataFrame, day: date, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute one row of baseline metrics per table recorded on or before ``day``.

    Each row has the day's count, the peak and latest baselines, and the days since the first and
    previous counts. The aggregation reuses the window's partitioning, so combining the count with
    its baselines needs neither a join nor a second scan.
    """
    previous_day = F.max(F.when(F.col("count_date") < day, F.col("count_date")))
    return (
        daily_series(history, until=day)
        .withColumn("trailing_avg", trailing_average(baseline_days))
        .groupBy(TABLE_KEY)
        .agg(
            value_on(day, "record_count").alias("record_count"),
            round_for_report(F.max("trailing_avg")).alias("peak_avg"),
            round_for_report(value_on(day, "trailing_avg")).alias("latest_avg"),
            days_between(F.min("count_date"), F.lit(day)).alias(
                "days_since_first_count"
            ),
            days_between(previous_day, F.lit(day)).alias("days_since_previous_count"),
        )
    )


def volume_report(
    history: DataFrame,
    day: date,
    baseline: Baseline = Baseline.PEAK,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Report the count of each table recorded on ``day`` as a percentage of its baseline.

    Both baselines use the same output schema. With ``PEAK``, ``latest_7_day_avg`` is the table's
    highest trailing average to date and ``days_since_last_count`` is measured from its first count.
    With ``LATEST``, they are the trailing average on ``day`` and the days since the previous count.
    """
    avg_column, age_column = {
        Baseline.PEAK: ("peak_avg", "days_since_first_count"),
        Baseline.LATEST: ("latest_avg", "days_since_previous_count"),
    }[Baseline(baseline)]
    return _drop_null_counts(
        compute_table_baselines(history, day, baseline_days)
    ).select(
        *TABLE_KEY,
        "record_count",
        F.col(avg_column).alias("latest_7_day_avg"),
        round_for_report(percent_of("record_count", avg_column)).alias(
            "percent_of_average"
        ),
        F.col(age_column).alias("days_since_last_count"),
    )


def with_stored_columns(
    report_df: DataFrame, history: DataFrame, day: date
) -> DataFrame:
    """Enrich a report with any extra columns from the deduplicated history rows for ``day``."""
    deduplicated_df = deduplicate_by_max_count(
        history.filter(F.col("count_date") == day)
    )
    return report_df.join(deduplicated_df.drop("count_date", "record_count"), TABLE_KEY)


def build_combined_report(histories: Mapping[str, tuple[DataFrame, date]]) -> DataFrame:
    """Full outer join the reports of several histories, each with its own day and column prefix.

    Each history contributes ``<prefix>_count``, ``_avg`` and ``_percent``, followed by its extra
    columns, which are prefixed only on a name collision. These columns are null for tables missing
    from that history on its report day.
    """
    combined_df = None
    for prefix, (history, day) in histories.items():
        report_df = volume_report(history, day).drop("days_since_last_count")
        report_df = report_df.toDF(
            *TABLE_KEY, f"{prefix}_count", f"{prefix}_avg", f"{prefix}_percent"
        )
        report_df = with_stored_columns(report_df, history, day)
        if combined_df is not None:
            rename_map = {
                name: f"{prefix}_{name}"
                for name in combined_df.drop(*TABLE_KEY).columns
            }
            report_df = combined_df.join(
                report_df.withColumnsRenamed(rename_map), TABLE_KEY, "full"
            )
        combined_df = report_df
    return combined_df


def build_two_baseline_report(
    history: DataFrame, day: date, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Build the volume report with both the peak and latest baselines."""
    return _drop_null_counts(
        compute_table_baselines(history, day, baseline_days)
    ).select(
        *TABLE_KEY,
        "record_count",
        "peak_avg",
        round_for_report(percent_of("record_count", "peak_avg")).alias("peak_percent"),
        "latest_avg",
        round_for_report(percent_of("record_count", "latest_avg")).alias(
            "latest_percent"
        ),
        "days_since_first_count",
    )


def replay_reports(history: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Recompute the volume report as of every recorded day, using both baselines."""
    cumulative_window = table_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily_series(history)
        .withColumn("latest_avg", round_for_report(trailing_average(baseline_days)))
        .withColumn(
            "latest_percent", round_for_report(percent_of("record_count", "latest_avg"))
        )
        .withColumn("peak_avg", F.max("latest_avg").over(cumulative_window))
        .withColumn(
            "peak_percent", round_for_report(percent_of("record_count", "peak_avg"))
        )
    )


def report_head(
    history: DataFrame, day: date, rows: int = 100, baseline: Baseline = Baseline.PEAK
) -> DataFrame:
    """Return the first ``rows`` volume report rows in schema and table order, numbered from 1.

    The tables are selected first, so only their history rows are shuffled.
    """
    recorded_tables_df = (
        history.filter(F.col("count_date") == day).select(TABLE_KEY).distinct()
    )
    selected_tables_df = F.broadcast(recorded_tables_df.orderBy(TABLE_KEY).limit(rows))
    report_df = volume_report(
        history.join(selected_tables_df, TABLE_KEY, "semi"), day, baseline
    )
    return with_row_number(report_df, *TABLE_KEY)


def rank_by_lowest_percent(report_df: DataFrame) -> DataFrame:
    """Number a report's rows by ascending ``percent_of_average``, with nulls last."""
    return with_row_number(
        report_df, F.asc_nulls_last("percent_of_average"), *TABLE_KEY
    )


def comparison_series(report_df: DataFrame) -> DataFrame:
    """Convert a volume report to count-versus-baseline bar chart data, lowest percentage first."""
    return rank_by_lowest_percent(report_df).select(
        "position",
        qualified_name().alias("table_full_name"),
        "record_count",
        "latest_7_day_avg",
        "percent_of_average",
        F.greatest(F.col("record_count").cast("double"), "latest_7_day_avg").alias(
            "bar_extent"
        ),
        format_percent(F.col("percent_of_average")).alias("label"),
    )


def status_report(
    history: DataFrame, day: date, low: float = LOW_RATIO, high: float = HIGH_RATIO
) -> DataFrame:
    """Assign a status to every table recorded by ``day``, including those the volume report omits.

    The first matching status is used: missing, empty, new (no baseline yet), low, high, then ok.
    """
    count = F.col("record_count")
    baseline = F.col("baseline")
    status = (
        F.when(count.isNull(), "missing")
        .when(count == 0, "empty")
        .when(baseline.isNull(), "new")
        .when(count < baseline * low, "low")
        .when(count > baseline * high, "high")
        .otherwise("ok")
    )
    return _compare_to_trailing_average(
        daily_series(history, until=day), day, "record_count"
    ).select(
        *TABLE_KEY, count, baseline.alias("baseline_avg"), status.alias("report_status")
    )


def ratio_report(profile_history: DataFrame, day: date) -> DataFrame:
    """Report each table's rule pass rate on ``day`` as a percentage of its trailing average."""
    profiles_df = deduplicate_by_max_count(filter_as_of(profile_history, day))
    return (
        _compare_to_trailing_average(profiles_df, day, "condition_ratio")
        .filter(F.col("condition_ratio").isNotNull())
        .withColumnRenamed("baseline", "baseline_ratio")
        .withColumn(
            "percent_of_average", percent_of("condition_ratio", "baseline_ratio")
        )
    )


def calendar_report(
    history: DataFrame, day: date, lookback_weeks: int = 4
) -> DataFrame:
    """Compare ``day`` with the previous seven calendar days and the same weekday in prior weeks.

    Unlike the trailing average, these baselines do not extend further back when there are gaps.
    The weekday median accounts for weekly seasonality, such as lower weekend volume.
    """
    age_days = days_between("count_date", F.lit(day))
    count = F.col("record_count")
    in_prior_week = age_days.between(1, 7)
    is_same_weekday = (age_days > 0) & (age_days % 7 == 0)
    in_lookback = DayRange.lookback(day, 7 * lookback_weeks).contains(
        F.col("count_date")
    )
    baselines_df = (
        daily_series(
            history.filter(
                in_lookback & ((age_days == 0) | in_prior_week | is_same_weekday)
            )
        )
        .groupBy(TABLE_KEY)
        .agg(
            value_on(day, "record_count").alias("record_count"),
            F.count_if(in_prior_week).alias("week_days"),
            F.avg(F.when(in_prior_week, count)).alias("week_avg"),
            F.count_if(is_same_weekday).alias("weekday_days"),
            F.median(F.when(is_same_weekday, count)).alias("weekday_median"),
        )
    )
    return _drop_null_counts(baselines_df).select(
        *TABLE_KEY,
        count,
        "week_days",
        "week_avg",
        percent_of(count, "week_avg").alias("percent_of_week"),
        "weekday_days",
        "weekday_median",
        percent_of(count, "weekday_median").alias("percent_of_weekday"),
    )


def build_feed_history(
    events_df: DataFrame, schema_name: str, feed_column: str, time_column: str
) -> DataFrame:
    """Aggregate events into a daily count history, using ``feed_column`` as the table name."""
    return (
        events_df.select(
            F.lit(schema_name).alias("schema_name"),
            F.col(feed_column).alias("table_name"),
            column_as_date(events_df, time_column).alias("count_date"),
        )
        .dropna()
        .groupBy(DAY_KEY)
        .agg(F.count("*").alias("record_count"))
    )


def compute_volume_breakdown(
    rows: DataFrame,
    group_column: str,
    time_column: str,
    day: date,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Break down a table's volume change on ``day`` by ``group_column``.

    Days with no rows count as zero, so the group changes sum to the table's total change and a
    group that no longer appears is reported with its full decrease.
    """
    row_date = F.col("_day")
    return (
        with_date_column(
            rows, time_column, "_day", within=DayRange.lookback(day, baseline_days)
        )
        .groupBy(group_column)
        .agg(
            F.count_if(row_date == day).alias("record_count"),
            (F.count_if(row_date < day) / baseline_days).alias("baseline_avg"),
        )
        .withColumn("row_change", F.col("record_count") - F.col("baseline_avg"))
        .withColumn("percent_of_average", percent_of("record_count", "baseline_avg"))
    )


def _drop_null_counts(df: DataFrame) -> DataFrame:
    return df.filter(F.col("record_count").isNotNull())


def _compare_to_trailing_average(
    series_df: DataFrame, day: date, column: str
) -> DataFrame:
    """Return each table's ``column`` value on ``day`` (if recorded) and its trailing average."""
    date_desc_window = Window.partitionBy(*TABLE_KEY).orderBy(F.desc("count_date"))
    in_baseline = F.col("steps_back").between(1, BASELINE_DAYS)
    return (
        series_df.withColumn(
            "steps_back", F.count_if(F.col("count_date") < day).over(date_desc_window)
        )
        .groupBy(TABLE_KEY)
        .agg(
            value_on(day, column).alias(column),
            F.count_if(in_baseline).alias("baseline_days"),
            F.avg(F.when(in_baseline, F.col(column))).alias("baseline"),
        )
    )
