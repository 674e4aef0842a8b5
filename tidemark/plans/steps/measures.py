"""Monitoring counts, ratios and baselines, computed without writing any output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import DayRange
from tidemark.functions.names import DAY_KEY, TABLE_KEY, parse_table_name
from tidemark.operators import frames, lookback, volume
from tidemark.operators.frames import with_source_labels
from tidemark.operators.profiles import profile
from tidemark.operators.registry import count_days, build_date_spine, get_usable_entries
from tidemark.plans.sql_parts import (
    DATED_SALES_CTE,
    REGISTRY_CTES,
    RULES,
    report_sql,
    trend_sql,
)
from tidemark.plans.warehouse import (
    RUN_DAY,
    SOURCE_TABLES,
    YESTERDAY,
    open_warehouse,
    union_per_table,
    read,
    standard_rules,
)


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table."""
    row_count = F.count("*").alias("record_count")
    return union_per_table(
        spark, data_dir, SOURCE_TABLES, lambda _, df: df.agg(row_count)
    )


TABLE_ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS record_count FROM {table}"
    for table in SOURCE_TABLES
)


def day_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yesterday's rows for each usable registry entry, regardless of recorded history."""
    warehouse = open_warehouse(spark, data_dir)
    entries = get_usable_entries(warehouse.read("table_registry"), warehouse)
    date_range = DayRange.ending(YESTERDAY)
    date_spine = build_date_spine(spark, (entry.key for entry in entries), date_range)
    return count_days((entry.row_days(date_range) for entry in entries), date_spine)


DAY_ROW_COUNT_SQL = f"""
WITH {REGISTRY_CTES}
SELECT schema_name, table_name, DATE '{YESTERDAY}' AS count_date,
       count(*) FILTER (day = DATE '{YESTERDAY}') AS record_count, count_date AS condition_date
FROM usable LEFT JOIN source_days USING (table_name, condition_column)
GROUP BY schema_name, table_name
"""


def condition_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, pass count and pass rate for each table that has a rule."""
    return frames.union_all(
        with_source_labels(
            profile(read(spark, data_dir, parse_table_name(name)[1]), rule),
            full_name=name,
        )
        for name, rule in standard_rules().items()
    )


CONDITION_RATIO_SQL = " UNION ALL ".join(f"""
    SELECT '{schema}.{table}' AS full_name, count(*) AS record_count,
           count(*) FILTER ({condition}) AS passed_count,
           passed_count / greatest(record_count, 1) AS condition_ratio
    FROM {table}
    """ for schema, table, _, _, condition in RULES)


def date_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table's earliest and latest valid dates and its total row count."""
    return lookback.date_range_stats(read(spark, data_dir, "regional_sales"))


DATE_RANGE_STATS_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT min(day) AS earliest_date, max(day) AS latest_date, count(*) AS total_records
FROM dated_sales
"""


def baseline_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled table's peak baseline and days since first count, even if inactive."""
    baselines = volume.compute_table_baselines(
        read(spark, data_dir, "profile_history"), RUN_DAY
    )
    return baselines.select(*TABLE_KEY, "peak_avg", "days_since_first_count")


BASELINE_BY_TABLE_SQL = f"""
WITH {trend_sql("profile_history", RUN_DAY)}
SELECT schema_name, table_name, max(latest_avg) AS peak_avg,
       max(DATE '{RUN_DAY}' - count_date) AS days_since_first_count
FROM trend GROUP BY schema_name, table_name
"""


def join_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join today's raw profile rows, including duplicates, to their table baselines."""
    profiles = read(spark, data_dir, "profile_history").filter(
        F.col("count_date") == RUN_DAY
    )
    # Duplicates differ only by file path and row index, so salt on those to spread them over tasks.
    salted = profiles.withColumn(
        "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    baselines = baseline_by_table(spark, data_dir)
    return frames.salted_left_join(salted, baselines, TABLE_KEY, "_place").drop(
        "_place"
    )


JOIN_BASELINE_SQL = f"""
SELECT * FROM profile_history JOIN ({BASELINE_BY_TABLE_SQL}) USING (schema_name, table_name)
WHERE count_date = DATE '{RUN_DAY}'
"""


def sort_by_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank today's volume report by percentage of baseline, lowest first."""
    history = read(spark, data_dir, "profile_history")
    return volume.rank_by_lowest_percent(volume.volume_report(history, RUN_DAY))


SORT_BY_PERCENT_SQL = f"""
WITH {report_sql("profile_history", RUN_DAY)}
SELECT row_number() OVER (ORDER BY percent_of_average NULLS LAST, schema_name, table_name)
           AS position, *
FROM report
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the row counts from the count and profile histories, keeping duplicates."""
    return frames.union_all(
        with_source_labels(
            read(spark, data_dir, name).select(*DAY_KEY, "record_count"),
            history_name=name,
        )
        for name in ("count_history", "profile_history")
    )


UNION_ALL_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS history_name, {', '.join(DAY_KEY)}, record_count FROM {name}"
    for name in ("count_history", "profile_history")
)
