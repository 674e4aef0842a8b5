"""A live volume report over a stream of history rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.names import TABLE_KEY
from tidemark.functions.numbers import array_mean, percent_of, round_for_report
from tidemark.operators.series import BASELINE_DAYS, daily_series
from tidemark.sources.tables import PartitionedTable, with_bucket
from tidemark.streaming.runtime import start

_REPORT_SCHEMA = """
    schema_name string, table_name string, count_date date, record_count bigint,
    latest_7_day_avg double, percent_of_average double,
    recent_days array<struct<count_date: date, record_count: bigint>>, bucket int
"""


def track_report(
    history_stream: DataFrame,
    target_table: str,
    checkpoint_location: str,
    trigger_interval: str | None = None,
    num_buckets: int = 16,
) -> StreamingQuery:
    """Start a query that upserts each table's latest count and trailing average into ``target_table``.

    Each report row stores its table's last eight days in ``recent_days``; older days cannot affect
    the result. Merging counts is idempotent and order-independent, so the report table needs no
    separate state. It is split into ``num_buckets`` partitions by table key. Each micro-batch reads
    only the buckets containing its tables and rewrites only those with changed rows.
    """
    spark = history_stream.sparkSession
    report_table = PartitionedTable(
        spark, target_table, _REPORT_SCHEMA, ["bucket"]
    ).ensure()
    num_buckets = report_table.bucket_count(num_buckets)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table_keys_df = with_bucket(
            batch_df.select(TABLE_KEY).distinct(), TABLE_KEY, num_buckets
        )
        existing_df = report_table.read_beside(table_keys_df).join(
            table_keys_df, TABLE_KEY, "semi"
        )
        history_df = existing_df.select(*TABLE_KEY, F.inline("recent_days"))
        merged_df = _build_report_rows(
            history_df.unionByName(batch_df.select(history_df.columns))
        )
        changed_df = merged_df.join(existing_df, [*TABLE_KEY, "recent_days"], "anti")
        report_table.upsert(
            with_bucket(changed_df, TABLE_KEY, num_buckets), [*TABLE_KEY, "bucket"]
        )

    return start(
        spark,
        history_stream.writeStream.foreachBatch(upsert_batch),
        checkpoint_location,
        trigger_interval,
    )


def _build_report_rows(history_df: DataFrame) -> DataFrame:
    days_desc = F.sort_array(
        F.collect_list(F.struct("count_date", "record_count")), asc=False
    )
    baseline_counts = F.slice("recent_days.record_count", 2, BASELINE_DAYS)
    return (
        daily_series(history_df)
        .groupBy(TABLE_KEY)
        .agg(F.slice(days_desc, 1, BASELINE_DAYS + 1).alias("recent_days"))
        .select("*", F.inline(F.slice("recent_days", 1, 1)))
        .withColumn("latest_7_day_avg", round_for_report(array_mean(baseline_counts)))
        .withColumn(
            "percent_of_average",
            round_for_report(percent_of("record_count", "latest_7_day_avg")),
        )
    )
