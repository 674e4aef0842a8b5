"""Streaming version of the lookback extract."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.dates import DEFAULT_LOOKBACK_DAYS, utc_now, with_date_column
from tidemark.functions.names import column_named
from tidemark.operators.lookback import (
    DATE_COLUMN,
    KEYED_SALES_COLUMNS,
    with_load_metadata,
)
from tidemark.streaming.runtime import start


def append_extract(
    source_df: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    *,
    run_day: date | None = None,
    days_lookback: int = DEFAULT_LOOKBACK_DAYS,
    date_column: str = DATE_COLUMN,
    columns: Sequence[str] = KEYED_SALES_COLUMNS,
) -> StreamingQuery:
    """Append incoming rows within the lookback window to the Parquet folder ``path``, exactly once.

    The window ends on ``run_day``, defaulting to the UTC date of each micro-batch. The file sink
    logs the files of each committed batch, and Spark reads only those.
    """
    today = utc_now().cast("date") if run_day is None else F.lit(run_day)
    is_recent = column_named(date_column).between(
        F.date_sub(today, days_lookback), today
    )
    recent_df = with_date_column(source_df, date_column, date_column).filter(is_recent)
    output_df = with_load_metadata(recent_df, utc_now(), date_column, columns)
    writer = output_df.writeStream.format("parquet").option("path", path)
    return start(source_df.sparkSession, writer, checkpoint, interval)
