"""Load a feed through a data quality gate, publishing only the daily batches that pass."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import column_as_date
from tidemark.functions.rules import Condition, passes
from tidemark.operators.frames import with_source_labels
from tidemark.operators.series import BASELINE_DAYS
from tidemark.sources.tables import PartitionedTable, to_schema_ddl
from tidemark.sources.workspace import materialize

PUBLISHED = "published"

_LOG_SCHEMA = """
    load_date date, record_count bigint, passed_count bigint, condition_ratio double,
    baseline_avg double, baseline_ratio double, verdict string, table_name string
"""
_METRIC_COLUMNS = ["load_date", "record_count", "passed_count"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for a batch's row count and pass rate, as multiples of the baseline."""

    low: Decimal = Decimal("0.5")
    high: Decimal = Decimal(2)
    rule_drop: Decimal = Decimal("0.8")


class GatedLoad:
    """Loads a feed into ``<name>`` or ``<name>_quarantine``, logging to ``<database>.load_log``.

    Rows are batched by the date of ``time_column``; rows without a date form a separate batch. A
    batch's baseline is the previous seven dated batches, whether published or quarantined.
    """

    def __init__(
        self,
        feed: DataFrame,
        time_column: str,
        rule: Condition,
        database: str,
        name: str,
        thresholds: QualityThresholds = QualityThresholds(),
    ) -> None:
        if conflicts := {"load_date", "verdict"} & set(map(str.lower, feed.columns)):
            raise ValueError(
                f"The load adds columns that {name} has already: {sorted(conflicts)}"
            )
        self._rows = feed.withColumn("load_date", column_as_date(feed, time_column))
        self._rule = rule
        self._name = name
        self._limits = thresholds

        def ensure_table(
            table_name: str, schema: str, partition_column: str
        ) -> PartitionedTable:
            full_name = f"{database}.{table_name}"
            return PartitionedTable(
                feed.sparkSession, full_name, schema, [partition_column]
            ).ensure()

        schema = to_schema_ddl(self._rows)
        self.published = ensure_table(name, schema, "load_date")
        self.quarantine = ensure_table(
            f"{name}_quarantine", f"{schema}, verdict string", "load_date"
        )
        self.log = ensure_table("load_log", _LOG_SCHEMA, "table_name")

    def run(self, cutoff_date: date | None = None) -> None:
        """Validate and write batches with new rows, optionally only those before ``cutoff_date``.

        A batch is committed once it is logged. Partial output from an interrupted run is dropped
        before the batch is rewritten, so no rows are lost or duplicated.
        """
        df = (
            self._rows
            if cutoff_date is None
            else self._rows.filter(F.col("load_date") < cutoff_date)
        )
        batches_df = materialize(self._judged(df))
        pending_df = batches_df.filter("is_due").drop("is_due")
        verdicts = dict(
            pending_df.select(F.col("load_date").cast("string"), "verdict").collect()
        )
        if not verdicts:
            return
        for table in (self.published, self.quarantine):
            table.drop_partitions(
                [
                    partition
                    for partition in table.partitions()
                    if partition[0] in verdicts
                ]
            )
        # Small enough to broadcast: there is only one verdict per date.
        verdicts_df = F.broadcast(pending_df.selectExpr("load_date AS _day", "verdict"))
        labeled_df = df.join(
            verdicts_df, F.col("load_date").eqNullSafe(F.col("_day"))
        ).drop("_day")
        self.published.append(
            labeled_df.filter(F.col("verdict") == PUBLISHED).drop("verdict")
        )
        self.quarantine.append(labeled_df.filter(F.col("verdict") != PUBLISHED))
        unchanged_df = self._logged().join(
            verdicts_df, F.col("load_date").eqNullSafe(F.col("_day")), "anti"
        )
        self.log.rewrite(
            unchanged_df.unionByName(
                with_source_labels(pending_df, table_name=self._name)
            )
        )

    def report(self) -> DataFrame:
        """Return every logged batch with its published row count as ``published_rows``."""
        counts_df = (
            self.published.read()
            .groupBy("load_date")
            .agg(F.count("*").alias("published_rows"))
        )
        metrics = ("record_count", "condition_ratio", "baseline_avg", "baseline_ratio")
        return (
            self._logged()
            .join(counts_df, "load_date", "left")
            .select("table_name", "load_date", *metrics, "published_rows", "verdict")
            .fillna(0, "published_rows")
        )

    def _logged(self) -> DataFrame:
        return self.log.read().filter(F.col("table_name") == self._name)

    def _judged(self, df: DataFrame) -> DataFrame:
        """Compute the verdict for every batch, including logged batches no longer in the feed."""
        counts_df = df.groupBy("load_date").agg(
            F.count("*").alias("record_count"),
            F.count_if(passes(self._rule)).alias("passed_count"),
        )
        combined_df = with_source_labels(counts_df, is_logged=False).union(
            with_source_labels(self._logged().select(_METRIC_COLUMNS), is_logged=True)
        )
        largest_version = F.max(
            F.struct("record_count", "is_logged", "passed_count")
        ).alias("batch")
        is_undated = F.col("load_date").isNull()
        date_window = Window.partitionBy(is_undated).orderBy("load_date")
        baseline_window = date_window.rowsBetween(-BASELINE_DAYS, -1)
        size = F.col("record_count")
        passed = F.col("passed_count")
        batch_count = F.count("*").over(baseline_window)
        total_size = F.sum(size).over(baseline_window)
        total_passed = F.sum(passed).over(baseline_window)
        low = self._limits.low
        high = self._limits.high
        rule_drop = self._limits.rule_drop
        verdict = (
            F.when(is_undated, "undated")
            .when(
                _decimal_product(size, batch_count)
                < _decimal_product(total_size, 1) * low,
                "low",
            )
            .when(
                _decimal_product(size, batch_count)
                > _decimal_product(total_size, 1) * high,
                "high",
            )
            .when(
                _decimal_product(passed, total_size)
                < _decimal_product(total_passed, size) * rule_drop,
                "rule_drop",
            )
            .otherwise(PUBLISHED)
        )
        return (
            combined_df.groupBy("load_date")
            .agg(largest_version)
            .select("load_date", "batch.*")
            .select(
                *_METRIC_COLUMNS,
                (passed / size).alias("condition_ratio"),
                F.try_divide(total_size, batch_count).alias("baseline_avg"),
                (total_passed / total_size).alias("baseline_ratio"),
                verdict.alias("verdict"),
                (~F.col("is_logged")).alias("is_due"),
            )
        )


def _decimal_product(left: Column, right: Column | int) -> Column:
    """Multiply counts as decimals so comparisons at a threshold boundary are exact."""
    return left.cast("decimal(15,0)") * F.lit(right).cast("decimal(15,0)")
