"""Lookback extract plans: full refresh, audit, incremental load and upsert."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import extracts
from tidemark.jobs.incremental import CurrentSales, roll_forward
from tidemark.operators import lookback
from tidemark.plans.sql_parts import DATED_SALES_CTE, IN_LOOKBACK, REGISTRY_CTES
from tidemark.plans.warehouse import (
    LAST_MONTH,
    LOOKBACK,
    RUN_DAY,
    RUN_TIME,
    open_warehouse,
    read,
)
from tidemark.sources.literals import create_local_relation
from tidemark.sources.workspace import create_database, new_folder_path

_PREVIOUS_RUN_TIME = RUN_TIME - timedelta(days=1)

# (run date, lookback days) for successive runs: default, shorter window, backdated and single day.
_SUCCESSIVE_RUNS = (
    (RUN_DAY, 180),
    (RUN_DAY, 30),
    (date(2020, 1, 1), 180),
    (RUN_DAY, 0),
)


def _source_and_target(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Register the sales table in a new database and return the source and target table names."""
    database = create_database(spark)
    return (
        open_warehouse(spark, data_dir).attach("regional_sales", database),
        f"{database}.recent",
    )


def lookback_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the last 180 days of sales as an external table, and read it back."""
    source, target = _source_and_target(spark, data_dir)
    extracts.run_extract(
        spark, source, target, RUN_TIME, path=new_folder_path(spark, "extract")
    )
    return spark.table(target)


LOOKBACK_ETL_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT day AS event_date, region, sales, quantity, TIMESTAMP '{RUN_TIME}' AS processing_time,
       date_trunc('month', day)::TIMESTAMP AS month_partition
FROM dated_sales WHERE day {IN_LOOKBACK}
"""


def lookback_etl_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract to the same target with several run dates and lookbacks, and summarise each run."""
    source, target = _source_and_target(spark, data_dir)
    path = new_folder_path(spark, "extract")
    summaries = []
    for run_day, lookback_days in _SUCCESSIVE_RUNS:
        run_time = datetime.combine(run_day, RUN_TIME.time())
        summary = extracts.run_extract(
            spark, source, target, run_time, lookback_days, path=path
        )
        summaries.append((run_day, lookback_days, *summary))
    schema = f"run_date date, days_lookback int, {extracts.SUMMARY_SCHEMA}"
    return create_local_relation(spark, summaries, schema)


LOOKBACK_ETL_SUMMARY_SQL = f"WITH {DATED_SALES_CTE}" + " UNION ALL ".join(f"""
    SELECT DATE '{run_day}' AS run_date, {days} AS days_lookback, min(day) AS earliest_date,
           max(day) AS latest_date, count(*) AS total_records
    FROM dated_sales WHERE DATE '{run_day}' - day BETWEEN 0 AND {days}
    """ for run_day, days in _SUCCESSIVE_RUNS)


def lookback_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract, quarantine sales without a valid date, and count source rows by outcome."""
    sales_df = read(spark, data_dir, "regional_sales")
    database = create_database(spark)
    target = f"{database}.recent"
    quarantine = f"{database}.quarantine"
    return extracts.run_audited_extract(sales_df, target, quarantine, RUN_TIME)


LOOKBACK_ROW_FATES_SQL = f"""
WITH {DATED_SALES_CTE},
fates AS (SELECT unnest({list(lookback.ROW_OUTCOMES)}) AS fate),
sorted_out AS (
    SELECT *, CASE WHEN event_date IS NULL THEN 'missing' WHEN day IS NULL THEN 'unreadable'
                   WHEN day {IN_LOOKBACK} THEN 'kept'
                   WHEN day > DATE '{RUN_DAY}' THEN 'future' ELSE 'too_old' END AS fate
    FROM dated_sales
)
SELECT fate, count(sale_id) AS row_count, count(DISTINCT sale_id) AS sale_count,
       min(day) AS earliest_date, max(day) AS latest_date
FROM fates LEFT JOIN sorted_out USING (fate) GROUP BY fate
"""


def lookback_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yesterday's extract and roll it forward to today without rewriting retained rows."""
    sales_df = read(spark, data_dir, "regional_sales")
    target = f"{create_database(spark)}.recent"
    roll_forward(sales_df, target, _PREVIOUS_RUN_TIME)
    return roll_forward(sales_df, target, RUN_TIME)


LOOKBACK_ROLL_FORWARD_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT sale_id, day AS event_date, region, sales, quantity,
       CASE WHEN loaded_at <= TIMESTAMP '{_PREVIOUS_RUN_TIME}' AND day < DATE '{RUN_DAY}'
            THEN TIMESTAMP '{_PREVIOUS_RUN_TIME}'
            ELSE TIMESTAMP '{RUN_TIME}' END AS processing_time,
       date_trunc('month', day)::TIMESTAMP AS month_partition
FROM dated_sales WHERE day {IN_LOOKBACK} AND loaded_at <= TIMESTAMP '{RUN_TIME}'
"""


def lookback_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each sale loaded before last month, then upsert later loads."""
    sales_df = read(spark, data_dir, "regional_sales")
    current_sales = CurrentSales(spark, f"{create_database(spark)}.current_sales")
    is_initial_load = F.col("loaded_at").cast("date") < LAST_MONTH.first
    current_sales.merge(sales_df.filter(is_initial_load), LOOKBACK)
    current_sales.merge(sales_df.filter(~is_initial_load), LOOKBACK)
    return current_sales.read()


LOOKBACK_UPSERT_SQL = f"""
WITH {DATED_SALES_CTE}
SELECT sale_id, day AS event_date, region, sales, quantity, loaded_at FROM dated_sales
QUALIFY day {IN_LOOKBACK} AND row_number() OVER (
    PARTITION BY sale_id ORDER BY loaded_at DESC, day DESC NULLS LAST, sales DESC NULLS LAST,
                                  quantity DESC NULLS LAST, region DESC NULLS LAST) = 1
"""


def lookback_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and quantity by month and region over the last 180 days."""
    return lookback.compute_region_totals(
        read(spark, data_dir, "regional_sales"), LOOKBACK
    )


LOOKBACK_REGION_TOTALS_SQL = f"""
SELECT month_partition, region, count(*) AS total_records, sum(sales) AS total_sales,
       sum(quantity) AS total_quantity,
       count(*) / sum(count(*)) OVER (PARTITION BY month_partition) AS row_share
FROM ({LOOKBACK_ETL_SQL}) GROUP BY month_partition, region
"""


def registry_lookback_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the last 180 days of every registered table, and summarise the saved tables."""
    warehouse = open_warehouse(spark, data_dir)
    registry_df = warehouse.read("table_registry")
    return extracts.extract_registered(
        registry_df, warehouse, create_database(spark), RUN_TIME
    )


REGISTRY_LOOKBACK_EXTRACT_SQL = f"""
WITH {REGISTRY_CTES}
SELECT schema_name, table_name, min(day) AS earliest_date, max(day) AS latest_date,
       count(day) AS total_records
FROM usable
LEFT JOIN (SELECT * FROM source_days WHERE day {IN_LOOKBACK}) USING (table_name, condition_column)
GROUP BY schema_name, table_name
"""
