"""A persistent notification queue for report users whose tables drop in volume or recover."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import TABLE_KEY
from tidemark.operators.alerts import with_recipients, detect_status_changes
from tidemark.sources.tables import PartitionedTable
from tidemark.sources.workspace import materialize

_SCHEMA = """
    schema_name string, table_name string, recipient string, notice string, record_count bigint,
    report_names array<string>, notice_date date
"""


class Outbox:
    """An outbox backed by table ``name``, created if missing. Consumers handle delivery."""

    def __init__(self, spark: SparkSession, name: str = "metrics.alert_outbox") -> None:
        self.table = PartitionedTable(spark, name, _SCHEMA, ["notice_date"]).ensure()

    def queue(
        self, history_df: DataFrame, report_runs_df: DataFrame, day: date
    ) -> None:
        """Append notifications for ``day``, skipping any queued by a previous or interrupted run."""
        notifications_df = with_recipients(
            materialize(detect_status_changes(history_df, day)), report_runs_df, day
        )
        # Struct fields compare null-safely, so rows with a null recipient are deduplicated too.
        join_key = F.struct(*TABLE_KEY, "recipient")
        queued_df = (
            self.table.read()
            .filter(F.col("notice_date") == day)
            .select(join_key.alias("queued"))
        )
        new_df = notifications_df.join(queued_df, join_key == F.col("queued"), "anti")
        self.table.append(new_df.withColumn("notice_date", F.lit(day)))

    def read(self) -> DataFrame:
        """Return all queued notifications."""
        df = self.table.read()
        return df.select("notice_date", *df.drop("notice_date").columns)
