"""Metric history analysis: validation, incident detection, growth and robust baselines."""

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import baselines, capacity, history_checks, incidents
from tidemark.operators.frames import with_source_labels, union_all
from tidemark.plans.sql_parts import trend_sql
from tidemark.plans.warehouse import RUN_DAY, YESTERDAY, read

# Latest valid count date for each history table.
_LAST_DAYS = {"count_history": YESTERDAY, "profile_history": RUN_DAY}


def pending_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables with no count for yesterday, which the volume report would silently omit."""
    return history_checks.pending_tables(
        read(spark, data_dir, "table_registry"),
        read(spark, data_dir, "count_history"),
        YESTERDAY,
    )


PENDING_TABLES_SQL = f"""
WITH registered AS (SELECT DISTINCT schema_name, table_name, true AS listed FROM table_registry),
counted AS (
    SELECT schema_name, table_name, max(count_date) AS last_count_date
    FROM count_history WHERE count_date <= DATE '{YESTERDAY}' GROUP BY ALL
)
SELECT schema_name, table_name, listed IS NOT NULL AS is_registered, last_count_date,
       DATE '{YESTERDAY}' - last_count_date AS days_stale
FROM registered FULL JOIN counted USING (schema_name, table_name)
WHERE last_count_date IS DISTINCT FROM DATE '{YESTERDAY}'
"""


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each table's count history, which widen its trailing average window."""
    return history_checks.gaps(read(spark, data_dir, "count_history"), YESTERDAY)


HISTORY_GAPS_SQL = f"""
WITH calendar AS (
    SELECT schema_name, table_name,
           unnest(generate_series(min(count_date), DATE '{YESTERDAY}', INTERVAL 1 DAY))::DATE
               AS count_date
    FROM count_history GROUP BY schema_name, table_name
),
uncounted AS (
    SELECT *, count_date - (row_number() OVER (
        PARTITION BY schema_name, table_name ORDER BY count_date))::INT AS island
    FROM calendar ANTI JOIN count_history USING (schema_name, table_name, count_date)
)
SELECT schema_name, table_name, min(count_date) AS gap_start, max(count_date) AS gap_end,
       count(*) AS missing_days, max(count_date) = DATE '{YESTERDAY}' AS is_open
FROM uncounted GROUP BY schema_name, table_name, island
"""


def history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate, conflicting, future-dated and invalid rows in both history tables."""
    return union_all(
        with_source_labels(
            history_checks.problems(read(spark, data_dir, name), max_date),
            history_name=name,
        )
        for name, max_date in _LAST_DAYS.items()
    )


HISTORY_VALIDATION_SQL = f"""
WITH both_histories AS (
    SELECT 'count_history' AS history_name, DATE '{YESTERDAY}' AS last_day, * FROM count_history
    UNION ALL BY NAME
    SELECT 'profile_history' AS history_name, DATE '{RUN_DAY}' AS last_day, * FROM profile_history
),
checked AS (
    SELECT history_name, schema_name, table_name, count_date,
           unnest([
               CASE WHEN count(*) > 1 AND count(DISTINCT h) = 1 THEN 'repeated' END,
               CASE WHEN count(DISTINCT h) > 1 THEN 'conflicting' END,
               CASE WHEN bool_or(count_date > last_day) THEN 'future' END,
               CASE WHEN bool_or(record_count < 0 OR month <> strftime(count_date, '%Y-%m')
                                 OR condition_ratio NOT BETWEEN 0 AND 1) THEN 'bad_value' END
           ]) AS problem,
           count(*) AS row_count, min(record_count) AS lowest_count,
           max(record_count) AS highest_count
    FROM both_histories h GROUP BY history_name, schema_name, table_name, count_date
)
SELECT * FROM checked WHERE problem IS NOT NULL
"""


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's day-over-day growth with its recorded daily row counts."""
    return history_checks.reconcile_histories(
        read(spark, data_dir, "count_history"), read(spark, data_dir, "profile_history")
    )


HISTORY_RECONCILIATION_SQL = """
WITH counts AS (
    SELECT schema_name, table_name, count_date, max(record_count) AS counted
    FROM count_history GROUP BY ALL
),
totals AS (
    SELECT schema_name, table_name, count_date, max(record_count) AS total
    FROM profile_history GROUP BY ALL
),
next_totals AS (
    SELECT schema_name, table_name, count_date - 1 AS count_date, total AS next_total FROM totals
),
compared AS (
    SELECT *, next_total - total - counted AS difference
    FROM counts NATURAL JOIN totals NATURAL JOIN next_totals
)
SELECT schema_name, table_name, count(*) AS days_compared,
       count(*) FILTER (difference <> 0) AS days_different,
       sum(counted)::BIGINT AS counted_rows, sum(next_total - total)::BIGINT AS grown_rows,
       first(count_date ORDER BY abs(difference) DESC, count_date) AS worst_date,
       first(difference ORDER BY abs(difference) DESC, count_date) AS worst_difference
FROM compared GROUP BY schema_name, table_name
"""


def schema_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly row volume per schema, with the largest table and month-over-month change."""
    return capacity.compute_monthly_volume(read(spark, data_dir, "count_history"))


SCHEMA_MONTHLY_VOLUME_SQL = f"""
WITH {trend_sql("count_history")},
per_table AS (
    SELECT schema_name, table_name, date_trunc('month', count_date) AS first_day,
           sum(record_count) AS records
    FROM series GROUP BY ALL
),
per_schema AS (
    SELECT schema_name, first_day, count(*) AS table_count, sum(records)::BIGINT AS total_records,
           first(table_name ORDER BY records DESC, table_name) AS largest_table
    FROM per_table GROUP BY schema_name, first_day
)
SELECT a.schema_name, strftime(a.first_day, '%Y-%m') AS month, a.table_count, a.total_records,
       a.largest_table, a.total_records / nullif(b.total_records, 0) * 100 AS percent_of_previous
FROM per_schema a LEFT JOIN per_schema b
    ON a.schema_name = b.schema_name AND a.first_day = b.first_day + INTERVAL 1 MONTH
"""


def table_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's growth in rows per day and extrapolate its size 30 days ahead."""
    return capacity.growth_forecast(read(spark, data_dir, "profile_history"), RUN_DAY)


TABLE_GROWTH_FORECAST_SQL = f"""
WITH {trend_sql("profile_history", RUN_DAY)}
SELECT schema_name, table_name, count(*) AS days_used,
       regr_slope(record_count, count_date - DATE '{RUN_DAY}') AS rows_per_day,
       regr_intercept(record_count, count_date - DATE '{RUN_DAY}' - 30) AS forecast_count
FROM series GROUP BY schema_name, table_name HAVING count(*) >= 2
"""


def low_volume_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive low-volume days into incidents, with missing rows and affected runs."""
    incidents_df = incidents.find_low_volume_incidents(
        read(spark, data_dir, "count_history")
    )
    return incidents.with_affected_runs(
        incidents_df, read(spark, data_dir, "report_runs")
    )


LOW_VOLUME_SPELLS_SQL = f"""
WITH {trend_sql("count_history")},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY schema_name, table_name ORDER BY count_date) AS step
    FROM trend
),
low AS (
    SELECT *, step - row_number() OVER (PARTITION BY schema_name, table_name ORDER BY step) AS spell
    FROM numbered WHERE record_count < exact_avg / 2
),
spells AS (
    SELECT schema_name, table_name, min(count_date) AS first_date, max(count_date) AS last_date,
           count(*) AS low_days, sum(exact_avg - record_count) AS missing_rows
    FROM low GROUP BY schema_name, table_name, spell
)
SELECT *, (SELECT count(*) FROM report_runs r
           WHERE r.schema_name = s.schema_name AND r.table_name = s.table_name
             AND r.report_date BETWEEN s.first_date AND s.last_date) AS affected_runs
FROM spells s
"""


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables that share zero-row days, which suggests a common upstream load."""
    return incidents.group_shared_outages(read(spark, data_dir, "count_history"))


SHARED_OUTAGE_GROUPS_SQL = f"""
WITH RECURSIVE {trend_sql("count_history")},
empty_days AS (
    SELECT schema_name, table_name, count_date FROM series
    QUALIFY record_count = 0 AND max(record_count) OVER (PARTITION BY schema_name, table_name) > 0
),
links AS (
    SELECT DISTINCT schema_name, a.table_name AS member, b.table_name AS neighbour
    FROM empty_days a JOIN empty_days b USING (schema_name, count_date)
),
reached AS (
    SELECT schema_name, table_name, table_name AS member FROM empty_days
    UNION
    SELECT schema_name, table_name, neighbour FROM reached JOIN links USING (schema_name, member)
),
tallies AS (SELECT schema_name, table_name, count(*) AS zero_days FROM empty_days GROUP BY ALL)
SELECT schema_name, table_name, zero_days, min(member) AS group_name, count(*) AS group_size
FROM reached JOIN tallies USING (schema_name, table_name) GROUP BY ALL
"""


def smoothed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponentially smoothed, outlier-resistant baseline for each recorded day."""
    return baselines.compute_smoothed_baseline(read(spark, data_dir, "count_history"))


SMOOTHED_BASELINE_SQL = f"""
WITH {trend_sql("count_history")}
SELECT *, list_reduce(
    list(record_count::DOUBLE) OVER (PARTITION BY schema_name, table_name ORDER BY count_date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    lambda level, n: CASE WHEN level <= 0 THEN n
                          ELSE 0.75 * level + 0.25 * least(greatest(n, level / 2), level * 2) END
) AS baseline
FROM series
"""


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's baseline daily volume and spread after iterative outlier removal."""
    return baselines.clipped_baseline(read(spark, data_dir, "count_history"), YESTERDAY)


def volume_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each table's history at sustained level shifts so outdated peaks can be excluded."""
    return baselines.level_shifts(read(spark, data_dir, "count_history"), YESTERDAY)
