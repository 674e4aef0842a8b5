"""Monitor each table's row count and the fraction of rows that pass its rule."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tidemark.errors import summarise_error, is_cancellation
from tidemark.functions.dates import DayRange
from tidemark.functions.names import (
    TABLE_KEY,
    parse_table_name,
    qualified_name,
    storage_name,
)
from tidemark.functions.rules import Condition, Rule, with_run_date_for_condition
from tidemark.operators.frames import with_source_labels, union_all
from tidemark.operators.profiles import filter_failing_rows, profile
from tidemark.operators.registry import find_missing_days
from tidemark.operators.volume import Baseline, volume_report
from tidemark.parallel import map_concurrently
from tidemark.sources.histories import PROFILE_HISTORY_SCHEMA, MetricHistory
from tidemark.sources.readers import Sources
from tidemark.sources.tables import replace_table

logger = logging.getLogger(__name__)


class RuleMonitor:
    """One rule per ``schema.table``, and the history of their profiles, created if missing.

    Tables are profiled ``tables_per_write`` at a time, which bounds the size of a plan and the work
    that a stop can cost.
    """

    def __init__(
        self,
        sources: Sources,
        rules: Mapping[str, Condition],
        history: str = "metrics.profile_history",
        tables_per_write: int = 20,
    ) -> None:
        self.sources = sources
        self.rules = {parse_table_name(name): rule for name, rule in rules.items()}
        self.history = MetricHistory(
            sources.spark, history, PROFILE_HISTORY_SCHEMA
        ).ensure()
        self.tables_per_write = tables_per_write

    def run(self, run_date: date) -> DataFrame:
        """Run the daily job: profile the tables and return the volume report."""
        self.record(run_date)
        return self.report(run_date)

    def record(self, run_date: date) -> None:
        """Profile tables with no history row for ``run_date``; other tables are not read.

        A day's row count cannot be backfilled, so a missing table or a rule that raises an error
        does not block the other tables. The first error is raised after they are recorded.
        """
        run_range = DayRange.ending(run_date)
        pending = sorted(
            find_missing_days(
                self.history.on_days(run_range), self.rules, run_range
            ).collect()
        )
        logger.info("Profiling %d of %d tables", len(pending), len(self.rules))
        failures = []
        for keys in batched(pending, self.tables_per_write):
            failures += self._record_healthy(keys)
        self.history.analyze()
        if failures:
            raise failures[0]

    def report(self, day: date, baseline: Baseline = Baseline.PEAK) -> DataFrame:
        """Return the volume report for every table in the history, with qualified table names."""
        report_df = volume_report(self.history.read(), day, baseline)
        metric_columns = report_df.drop(*TABLE_KEY).columns
        return report_df.select(
            *TABLE_KEY, qualified_name().alias("table_full_name"), *metric_columns
        )

    def _record_healthy(self, keys: Sequence[tuple[str, str, date]]) -> list[Exception]:
        """Write the profiles as one batch, retrying per table on failure, and return any errors."""
        try:
            self.history.record(union_all(self._profile(*key) for key in keys))
        except (LookupError, ValueError, PySparkException, Py4JJavaError) as error:
            if is_cancellation(error):
                raise
            if len(keys) > 1:
                return [
                    failure for key in keys for failure in self._record_healthy([key])
                ]
            logger.error(
                "Cannot profile %s.%s: %s", *keys[0][:2], summarise_error(error)
            )
            return [error]
        return []

    def _profile(self, schema: str, table: str, run_date: date) -> DataFrame:
        rule = self.rules[schema, table]
        source_df = with_run_date_for_condition(
            rule, _read_required_table(self.sources, schema, table), run_date
        )
        metrics_df = profile(source_df, rule).drop("passed_count")
        return with_source_labels(
            metrics_df, schema_name=schema, table_name=table, count_date=run_date
        )


def quarantine_failures(
    sources: Sources,
    rules: Mapping[str, Rule],
    database: str,
    reason_column: str = "reason",
) -> dict[str, DataFrame]:
    """Overwrite ``<database>.<schema>__<table>_failures`` with each table's failing rows.

    Returns the quarantined rows keyed by ``schema.table``. Source tables are not modified.
    """
    keys = {name: parse_table_name(name) for name in rules}

    def quarantine_table(name: str) -> DataFrame:
        failed_df = filter_failing_rows(
            _read_required_table(sources, *keys[name]), rules[name], reason_column
        )
        return replace_table(
            failed_df, f"{database}.{storage_name(*keys[name])}_failures"
        )

    return dict(zip(rules, map_concurrently(sources.spark, quarantine_table, rules)))


def _read_required_table(
    sources: Sources, schema_name: str, table_name: str
) -> DataFrame:
    df = sources.find(schema_name, table_name)
    if df is None:
        raise LookupError(
            f"There is a rule for {schema_name}.{table_name}, but no such table"
        )
    return df
