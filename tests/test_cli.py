"""End-to-end tests for the CLI commands."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_rows_equal, query_duckdb, get_sample_dir
from tidemark.cli import main
from tidemark.plans import extracts, histories, volume
from tidemark.plans.index import PLANS
from tidemark.plans.warehouse import open_warehouse

RUN_TIME_ARGS = ["--run-time", "2024-03-01T13:00+01:00"]


@pytest.fixture
def folder():
    return get_sample_dir("sf0.001")


def write_settings_file(tmp_path, content):
    (tmp_path / "settings.json").write_text(json.dumps(content))
    return str(tmp_path / "settings.json")


def test_count_recount_compact_and_report_commands(
    spark, database, folder, tmp_path, capsys
):
    common_args = ["--database", database, "--folder", folder, *RUN_TIME_ARGS]
    main(
        [
            "count",
            write_settings_file(tmp_path, {"ops.feature_usage": "event_ts"}),
            "--days=5",
            *common_args,
        ]
    )
    main(["recount", "--days=3", *common_args])
    main(["compact", f"{database}.count_history"])
    expected_sql = """SELECT event_ts::DATE AS day, count(*) FROM feature_usage
                  WHERE day BETWEEN '2024-02-25' AND '2024-02-29' GROUP BY day"""
    history_df = spark.table(f"{database}.count_history")
    assert_rows_equal(
        history_df["count_date", "record_count"], query_duckdb(folder, expected_sql)
    )
    capsys.readouterr()
    main(["report", f"{database}.count_history", "2024-02-27", "--baseline", "latest"])
    assert "|feature_usage|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("kind", "statement"),
    [("status", volume.VOLUME_STATUS_REPORT_SQL), ("gaps", histories.HISTORY_GAPS_SQL)],
    ids=["status", "gaps"],
)
def test_report_writes_output_and_rejects_existing_path(
    spark, database, folder, tmp_path, kind, statement
):
    history_table = open_warehouse(spark, folder).attach("count_history", database)
    args = [
        "report",
        history_table,
        "2024-02-29",
        "--kind",
        kind,
        "--output",
        str(tmp_path / "out"),
    ]
    main(args)
    assert_rows_equal(spark.read.parquet(args[-1]), query_duckdb(folder, statement))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)


def test_profile_command_writes_profile_history(spark, database, folder, tmp_path):
    rules_path = write_settings_file(tmp_path, {"crm.parties": "age >= 18"})
    main(
        [
            "profile",
            rules_path,
            "--database",
            database,
            "--folder",
            folder,
            *RUN_TIME_ARGS,
        ]
    )
    assert_rows_equal(
        spark.table(f"{database}.profile_history")["record_count", "condition_ratio"],
        query_duckdb(
            folder,
            "SELECT count(*), count(*) FILTER (age >= 18) / count(*) FROM parties",
        ),
    )


@pytest.mark.parametrize(
    ("command", "statement"),
    [
        ("extract", extracts.LOOKBACK_ETL_SQL),
        ("roll-forward", extracts.LOOKBACK_ROLL_FORWARD_SQL),
        ("merge", extracts.LOOKBACK_UPSERT_SQL),
    ],
    ids=["extract", "roll-forward", "merge"],
)
def test_extract_commands_match_reference_sql(
    spark, database, folder, command, statement
):
    source_table = open_warehouse(spark, folder).attach("regional_sales", database)
    main([command, source_table, f"{database}.recent", *RUN_TIME_ARGS])
    expected = query_duckdb(folder, f"SELECT event_date, region FROM ({statement})")
    assert_rows_equal(
        spark.table(f"{database}.recent")["event_date", "region"], expected
    )


def test_errors_propagate_to_caller(database):
    with pytest.raises(AnalysisException):
        main(["extract", f"{database}.absent", f"{database}.recent"])


def test_plans_are_listed_one_per_line_and_can_be_run(spark, folder, capsys):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    main(["plan", "series_peak", folder])
    assert "Max Features: " in capsys.readouterr().out
