"""End-to-end tests for the monthly job, from CSV files to reports, via the Python API and the CLI."""

from datetime import date

import duckdb
import pytest

from tallyhouse.cli import main
from tallyhouse.jobs.monthly import (
    Status,
    durable_mart_publish,
    monthly_etl_restart,
    monthly_etl_run,
    run_monthly_job,
)
from tallyhouse.jobs.refresh import read_summary
from tallyhouse.plain_sql import statement
from tallyhouse.sources.warehouse import Warehouse, create_empty_warehouse
from tests.datasets import CLEAN_EXAMPLE, WORKED_EXAMPLE
from tests.support import list_data_files, write_delivery


def read_report_lines(report_dir):
    return [
        line
        for path in sorted(list_data_files(report_dir))
        for line in path.read_text().splitlines()
    ]


def test_stage_failure_aborts_run_and_preserves_last_good_reports(spark, tmp_path):
    warehouse = create_empty_warehouse(spark)
    reports_dir = tmp_path / "reports"

    def run_job(name, rows, **extra_text):
        delivery_dir = write_delivery(tmp_path / name, rows, **extra_text)
        (result,) = run_monthly_job(
            warehouse,
            {date(2024, 4, 1): delivery_dir},
            str(reports_dir),
            "job_raw",
            "job_models",
        )
        return result.status

    assert run_job("headers", {}) is Status.MART_EMPTY
    assert not reports_dir.exists()
    assert run_job("clean", CLEAN_EXAMPLE) is Status.REPORTED
    report_files = list_data_files(reports_dir)
    assert (
        run_job("broken", WORKED_EXAMPLE, games="made-up junk\n") is Status.LOAD_FAILED
    )
    assert spark.table("job_models.monthly_summary").count() == 5
    assert run_job("unconverted", WORKED_EXAMPLE) is Status.CHECKS_FAILED
    assert spark.table("job_models.monthly_summary").count() == 6
    assert list_data_files(reports_dir) == report_files


def test_cli_runs_job_and_exits_nonzero_on_failure(spark, tmp_path):
    table_args = ["--tables", str(tmp_path / "tables")]
    report_args = ["--reports", str(tmp_path / "reports")]
    input_args = ["--input", write_delivery(tmp_path / "clean", CLEAN_EXAMPLE)]
    assert [
        main(["run", *table_args, *report_args, *input_args]) for _ in range(2)
    ] == [0, 0]
    assert read_report_lines(tmp_path / "reports" / "monthly_dynamics") == [
        "month,place,total_deposits_usd,total_withdrawals_usd,total_bets_usd",
        "2024-01-01,1,391.66,0.03,10.00",
        "2024-02-01,2,0.00,20.00,0.00",
        "2024-03-01,3,0.00,0.00,20.00",
    ]
    country_ranks = [
        line[:4] for line in read_report_lines(tmp_path / "reports" / "by_country")[1:]
    ]
    assert country_ranks == ["DE,1", "RU,2", "UK,3", "US,3"]
    duckdb_result = duckdb.sql(
        f"SELECT count(*) FROM '{tmp_path}/tables/monthly_summary.parquet/month=*/*.parquet'"
    )
    assert duckdb_result.fetchall() == [(5,)]
    assert main(["check", *table_args]) == 0
    assert (
        main(["run", *table_args, *report_args, "--input", str(tmp_path / "nowhere")])
        == 1
    )
    assert (
        main(
            [
                "load",
                *table_args,
                "--input",
                write_delivery(tmp_path / "unconverted", WORKED_EXAMPLE),
            ]
        )
        == 0
    )
    assert main(["check", *table_args]) == 1


def test_cli_runs_queries(spark, worked_example, empty, tmp_path, capsys):
    assert (
        main(
            [
                "sql",
                "--tables",
                worked_example,
                "SELECT max(net_usd) FROM analytics.monthly_summary",
            ]
        )
        == 0
    )
    assert "291.63" in capsys.readouterr().out
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "--tables",
                worked_example,
                "plans.reports.by_country",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 4
    assert (
        main(["report", "--tables", empty, "--reports", str(tmp_path / "reports")]) == 1
    )
    assert not (tmp_path / "reports").exists()
    assert main(["check", "--tables", str(tmp_path / "nowhere")]) == 2
    with pytest.raises(SystemExit, match="2"):
        main(["query", "--tables", empty, "plans.marts.no_such_query"])


def test_cli_quarantines_invalid_records_idempotently(spark, tmp_path):
    delivery_dir = write_delivery(
        tmp_path / "in",
        CLEAN_EXAMPLE,
        games="made-up junk\n9,99,2024-01-01,1,USD,1,1\n",
    )
    (tmp_path / "in" / "withdrawals.csv").unlink()
    tables_dir = str(tmp_path / "tables")
    quarantine_dir = str(tmp_path / "quarantine")
    for _ in range(2):
        assert (
            main(
                [
                    "load",
                    "--tables",
                    tables_dir,
                    "--input",
                    delivery_dir,
                    "--quarantine",
                    quarantine_dir,
                ]
            )
            == 0
        )
    quarantine_df = spark.read.parquet(quarantine_dir).select("record_id", "reason")
    assert sorted(quarantine_df.collect()) == [
        (5, "field_count"),
        (6, "parent:player_id"),
    ]
    expected = {name: len(rows) for name, rows in CLEAN_EXAMPLE.items()} | {
        "withdrawals": 0
    }
    assert Warehouse(spark, tables_dir).row_counts() == expected
