"""Streaming daily metrics: row counts, distinct counts and pass rates."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.names import DAY_KEY
from tidemark.functions.numbers import safe_ratio
from tidemark.functions.rules import Condition
from tidemark.operators.activity import explode_measures
from tidemark.operators.frames import union_all
from tidemark.operators.profiles import count_daily_passes
from tidemark.operators.registry import RegistryEntry
from tidemark.sources.histories import COUNT_HISTORY_SCHEMA, MetricHistory, with_month
from tidemark.sources.tables import PartitionedTable, to_schema_ddl
from tidemark.streaming.runtime import deduplicate_stream, start


def track_daily_counts(
    feeds: Iterable[RegistryEntry],
    history: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count each feed's rows per day, and upsert the updated days into a count history.

    The state store holds each day's total, so replaying a batch is idempotent.
    """
    counts_df = (
        union_all(feed.row_days() for feed in feeds)
        .dropna()
        .groupBy(DAY_KEY)
        .agg(F.count("*").alias("record_count"))
        .withColumn("condition_date", F.col("count_date"))
    )
    spark = counts_df.sparkSession
    history_table = MetricHistory(spark, history, COUNT_HISTORY_SCHEMA).ensure()
    writer = counts_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda batch_df, _: history_table.correct(batch_df))
    return start(spark, writer, checkpoint, interval)


def track_daily_distinct_counts(
    events: DataFrame,
    time_column: str,
    measures: Mapping[str, str],
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain exact daily distinct counts for each measure in the ``target`` table."""
    daily_df = (
        deduplicate_stream(explode_measures(events, time_column, measures))
        .groupBy("date")
        .agg(*(F.count(name).alias(name) for name in measures))
    )
    return _write_daily_series(daily_df, "date", target, checkpoint, interval)


def track_daily_pass_rate(
    events: DataFrame,
    time_column: str,
    dedup_columns: Sequence[str],
    rule: Condition,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily row counts and pass rates in the ``target`` table, ignoring redeliveries.

    Events are deduplicated on ``dedup_columns``, which must include the time column and every
    column the rule tests, so that the result does not depend on which duplicate arrives first.
    """
    deduplicated_df = deduplicate_stream(
        events.select(*dedup_columns).dropna(subset=time_column)
    )
    daily_df = count_daily_passes(deduplicated_df, time_column, rule).select(
        "count_date",
        F.col("day_count").alias("record_count"),
        F.col("day_passed").alias("passed_count"),
        safe_ratio("day_passed", "day_count").alias("condition_ratio"),
    )
    return _write_daily_series(daily_df, "count_date", target, checkpoint, interval)


def _write_daily_series(
    daily_df: DataFrame,
    date_column: str,
    target: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Write the complete series, one row per day, after every micro-batch."""
    spark = daily_df.sparkSession
    output_df = with_month(daily_df, date_column)
    table = PartitionedTable(
        spark, target, to_schema_ddl(output_df), ["month"]
    ).ensure()
    writer = output_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda batch_df, _: table.replace_partitions(batch_df))
    return start(spark, writer, checkpoint, interval)
