"""Run a monitor, an extract or a built-in plan. Exit with a non-zero status if the job fails."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import starmap
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.dates import DEFAULT_LOOKBACK_DAYS, DayRange
from tidemark.functions.names import DAY_KEY, TABLE_KEY, parse_table_name
from tidemark.jobs.daily_counts import DailyCountMonitor
from tidemark.jobs.extracts import SUMMARY_SCHEMA, run_extract
from tidemark.jobs.incremental import CurrentSales, roll_forward
from tidemark.jobs.rule_profiles import RuleMonitor
from tidemark.jobs.upkeep import compact
from tidemark.operators import baselines, capacity, history_checks, volume
from tidemark.operators.lookback import DATE_COLUMN, SALES_COLUMNS, date_range_stats
from tidemark.operators.registry import registry_from_rows
from tidemark.operators.volume import Baseline
from tidemark.plans.index import PLANS
from tidemark.sources.histories import MetricHistory
from tidemark.sources.literals import create_local_relation
from tidemark.sources.readers import CatalogSources, ParquetFolder, Sources
from tidemark.sources.tables import to_schema_ddl

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], DataFrame]

# Reports, other than the volume report, that take only a history DataFrame and a date.
_REPORTS: dict[str, Callable[[DataFrame, date], DataFrame]] = {
    "status": volume.status_report,
    "calendar": volume.calendar_report,
    "pass-rates": volume.ratio_report,
    "gaps": history_checks.gaps,
    "problems": history_checks.problems,
    "growth": capacity.growth_forecast,
    "normal-volume": baselines.clipped_baseline,
    "level-shifts": baselines.level_shifts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing any active SparkSession, and print or save its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:28} {plan.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tidemark {args.command}")
    if args.hive:
        builder = builder.enableHiveSupport()
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    spark.sparkContext.setLogLevel(args.spark_log_level)
    if (
        args.job is not _plan
        and spark.conf.get("spark.sql.catalogImplementation") != "hive"
    ):
        logger.warning(
            "Without a metastore no later run will know these tables; see --hive"
        )
    result_df = args.job(spark, args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record and report yesterday's row counts for the registered tables."""
    entries = starmap(
        _parse_registry_row, json.loads(args.registry.read_text()).items()
    )
    monitor = _build_count_monitor(spark, args)
    run_day = args.run_time.date()
    monitor.register(registry_from_rows(spark, entries, run_day), run_day)
    monitor.record(DayRange.ending(_yesterday(args), args.days))
    return monitor.report(_yesterday(args), args.baseline).orderBy(TABLE_KEY)


def _recount(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recount recent days to include late-arriving rows."""
    day_range = DayRange.ending(_yesterday(args), args.days)
    return _build_count_monitor(spark, args).recount(day_range).orderBy(DAY_KEY)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate a count or profile history to one row per table and day."""
    schema = to_schema_ddl(spark.table(args.history))
    history = MetricHistory(spark, args.history, schema).ensure()
    compact(history)
    return date_range_stats(history.read(), "count_date")


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record each table's row count and rule pass rate, and report on the row counts."""
    rules = json.loads(args.rules.read_text())
    run_day = args.run_time.date()
    monitor = RuleMonitor(
        _build_sources(spark, args), rules, f"{args.database}.profile_history"
    )
    monitor.record(run_day)
    return monitor.report(run_day, args.baseline).orderBy(TABLE_KEY)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a report from a history table as of the given date."""
    history_df = spark.table(args.history)
    if args.kind == "volume":
        report_df = volume.volume_report(history_df, args.day, args.baseline)
    else:
        report_df = _REPORTS[args.kind](history_df, args.day)
    return report_df.orderBy(TABLE_KEY)


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the target table with the source rows in the lookback window."""
    summary = run_extract(
        spark,
        args.source,
        args.target,
        args.run_time,
        args.days,
        path=args.path,
        date_column=args.date_column,
        columns=args.columns,
    )
    return create_local_relation(spark, [summary], SUMMARY_SCHEMA)


def _roll_forward(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally refresh a sales extract up to the run time."""
    source_df = spark.table(args.source)
    return date_range_stats(
        roll_forward(source_df, args.target, args.run_time, args.days)
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a batch of sales into an extract, keeping the latest version of each sale."""
    sales = CurrentSales(spark, args.target)
    run_day = args.run_time.date()
    sales.merge(spark.table(args.source), DayRange.lookback(run_day, args.days))
    return date_range_stats(sales.read())


def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in plan on a directory of Parquet tables."""
    return PLANS[args.name](spark, args.data_dir)


def _parse_registry_row(
    name: str, raw_config: str | dict[str, str]
) -> tuple[str | None, ...]:
    config = {"column": raw_config} if isinstance(raw_config, str) else raw_config
    partition_columns = config.get("day_partition"), config.get("month_partition")
    return *parse_table_name(name), config["column"], *partition_columns


def _build_sources(spark: SparkSession, args: Namespace) -> Sources:
    return ParquetFolder(spark, args.folder) if args.folder else CatalogSources(spark)


def _build_count_monitor(spark: SparkSession, args: Namespace) -> DailyCountMonitor:
    registry_table = f"{args.database}.table_registry"
    history_table = f"{args.database}.count_history"
    return DailyCountMonitor(_build_sources(spark, args), registry_table, history_table)


def _yesterday(args: Namespace) -> date:
    return args.run_time.date() - timedelta(days=1)


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> ArgumentParser:
    run_time_parser = ArgumentParser(add_help=False)
    now = datetime.now(UTC).isoformat()
    run_time_parser.add_argument(
        "--run-time", type=_parse_utc_time, default=now, help="ISO, UTC; default: now"
    )
    monitor_parser = ArgumentParser(add_help=False, parents=[run_time_parser])
    monitor_parser.add_argument(
        "--database", default="metrics", help="holds the registry and histories"
    )
    monitor_parser.add_argument(
        "--folder", help="read FOLDER/<table>.parquet instead of catalog tables"
    )
    baseline_parser = ArgumentParser(add_help=False)
    baseline_parser.add_argument(
        "--baseline", type=Baseline, choices=Baseline, default=Baseline.PEAK
    )
    lookback_parser = ArgumentParser(add_help=False, parents=[run_time_parser])
    lookback_parser.add_argument("source", help="table to read")
    lookback_parser.add_argument("target", help="table to write")
    lookback_parser.add_argument(
        "--days", type=int, default=DEFAULT_LOOKBACK_DAYS, help="the lookback"
    )

    parser = ArgumentParser(prog="tidemark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, *parents: ArgumentParser) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.add_argument("--rows", type=int, default=100, help="rows to print")
        subparser.add_argument(
            "--output", help="save the whole result as Parquet in this new folder"
        )
        subparser.add_argument(
            "--hive", action="store_true", help="use the Hive metastore as catalog"
        )
        subparser.add_argument(
            "--spark-log-level", default="ERROR", help="how much Spark itself logs"
        )
        subparser.set_defaults(job=job)
        return subparser

    count_parser = add_command("count", _count, monitor_parser, baseline_parser)
    count_parser.add_argument(
        "registry", type=Path, help="JSON object of schema.table to date column"
    )
    count_parser.add_argument(
        "--days", type=int, default=1, help="fill in missing days this far back"
    )
    recount_parser = add_command("recount", _recount, monitor_parser)
    recount_parser.add_argument(
        "--days", type=int, default=7, help="days to count again"
    )
    add_command("compact", _compact).add_argument("history", help="history table")
    profile_parser = add_command("profile", _profile, monitor_parser, baseline_parser)
    profile_parser.add_argument(
        "rules", type=Path, help="JSON object of schema.table to SQL condition"
    )
    report_parser = add_command("report", _report, baseline_parser)
    report_parser.add_argument("history", help="history table")
    report_parser.add_argument("day", type=date.fromisoformat, help="day to report on")
    report_parser.add_argument(
        "--kind", choices=["volume", *_REPORTS], default="volume"
    )
    extract_parser = add_command("extract", _extract, lookback_parser)
    extract_parser.add_argument(
        "--path", help="make the target an external table in this new folder"
    )
    extract_parser.add_argument(
        "--date-column", default=DATE_COLUMN, help="column that dates a row"
    )
    extract_parser.add_argument(
        "--columns", nargs="+", default=SALES_COLUMNS, help="columns to keep"
    )
    add_command("roll-forward", _roll_forward, lookback_parser)
    add_command("merge", _merge, lookback_parser)
    plan_parser = add_command("plan", _plan)
    plan_parser.add_argument(
        "name", choices=PLANS, metavar="name", help="see the plans command"
    )
    plan_parser.add_argument(
        "data_dir", help="folder with a <table>.parquet for each table"
    )
    subparsers.add_parser("plans", help="List the ready-made plans.")
    return parser
