"""Incident analysis: low-volume periods, affected report runs and shared outages."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.names import TABLE_KEY
from tidemark.operators.frames import salted_left_join
from tidemark.operators.kernels import find_connected_components
from tidemark.operators.series import table_date_window, daily_series, trailing_average
from tidemark.operators.volume import LOW_RATIO
from tidemark.sources.workspace import materialize


def find_low_volume_incidents(
    history: DataFrame, low_ratio: float = LOW_RATIO
) -> DataFrame:
    """Find consecutive recorded days below ``low_ratio`` times their trailing average.

    Each incident includes its total row shortfall as ``missing_rows``.
    """
    count = F.col("record_count")
    average = F.col("trailing_avg")
    is_low = F.coalesce(count < average * low_ratio, F.lit(False))
    return (
        daily_series(history)
        .withColumn("trailing_avg", trailing_average())
        .withColumn("sound_days_before", F.count_if(~is_low).over(table_date_window()))
        .filter(is_low)
        .groupBy(*TABLE_KEY, "sound_days_before")
        .agg(
            F.min("count_date").alias("first_date"),
            F.max("count_date").alias("last_date"),
            F.count("*").alias("low_days"),
            F.sum(average - count).alias("missing_rows"),
        )
        .drop("sound_days_before")
    )


def with_affected_runs(incidents: DataFrame, report_runs: DataFrame) -> DataFrame:
    """Add the number of report runs that read each incident's table during the incident.

    Daily run counts are unioned with the incidents, and the latest incident is forward-filled by
    date. This avoids a range join, which would pair every incident with every run.
    """
    incident_struct = F.struct(*incidents.drop(*TABLE_KEY).columns)
    incident_starts = incidents.select(
        *TABLE_KEY, F.col("first_date").alias("day"), incident_struct.alias("spell")
    )
    run_counts = report_runs.groupBy(
        *TABLE_KEY, F.col("report_date").alias("day")
    ).count()
    fill_window = Window.partitionBy(*TABLE_KEY).orderBy("day")
    return (
        incident_starts.unionByName(run_counts, allowMissingColumns=True)
        .withColumn("spell", F.last("spell", ignorenulls=True).over(fill_window))
        .filter(F.col("day") <= F.col("spell.last_date"))
        .select(*TABLE_KEY, "spell.*", "count")
        .groupBy(incidents.columns)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("affected_runs"))
    )


def group_shared_outages(history: DataFrame) -> DataFrame:
    """Group the tables in a schema that share an empty day, directly or transitively.

    Tables that never had rows are excluded. To avoid pairwise table comparisons, each table adds
    edges between its own empty days, giving a graph whose size is bounded by the date range rather
    than the number of tables. Each table is assigned to the component of its first empty day.
    """
    tables = materialize(_tables_with_empty_days(history))
    join_keys = ["schema_name", "first_day"]
    group_window = Window.partitionBy("schema_name", "group_day")
    groups = (
        tables.groupBy(join_keys)
        .agg(F.min("table_name").alias("first_name"), F.count("*").alias("tables"))
        .join(_find_day_components(tables), join_keys)
        .select(
            *join_keys,
            F.min("first_name").over(group_window).alias("group_name"),
            F.sum("tables").over(group_window).alias("group_size"),
        )
    )
    members = tables.withColumn("zero_days", F.size("days").cast("long")).drop("days")
    return salted_left_join(members, groups, join_keys, row_id="table_name").drop(
        "first_day"
    )


def _tables_with_empty_days(history: DataFrame) -> DataFrame:
    """Return each table's zero-count days and the earliest of them, as days since the epoch."""
    count = F.col("record_count")
    return (
        daily_series(history)
        .select(
            *TABLE_KEY,
            F.when(count == 0, F.unix_date("count_date")).alias("day"),
            (count > 0).alias("has_rows"),
        )
        .groupBy(TABLE_KEY)
        .agg(
            F.collect_list("day").alias("days"), F.bool_or("has_rows").alias("has_rows")
        )
        .filter(F.col("has_rows") & (F.size("days") > 0))
        .select(*TABLE_KEY, "days", F.array_min("days").alias("first_day"))
    )


def _find_day_components(tables: DataFrame) -> DataFrame:
    """Map each empty day in a schema to the earliest day in its connected component."""

    def label_components(key: tuple[pa.Scalar, ...], edges: pa.Table) -> pa.Table:
        components = find_connected_components(
            zip(edges["first_day"].to_pylist(), edges["day"].to_pylist())
        )
        return pa.table(
            {
                "schema_name": pa.repeat(key[0], len(components)),
                "first_day": pa.array(components.keys(), pa.int32()),
                "group_day": pa.array(components.values(), pa.int32()),
            }
        )

    return (
        tables.select("schema_name", "first_day", F.explode("days").alias("day"))
        .distinct()
        .groupBy("schema_name")
        .applyInArrow(
            label_components, "schema_name string, first_day int, group_day int"
        )
    )
