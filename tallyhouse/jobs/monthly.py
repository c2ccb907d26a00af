"""The monthly job: load a delivery, publish the models, store the mart, run the checks, write the reports."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from enum import Enum

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.jobs.exports import export_reports
from tallyhouse.jobs.refresh import (
    is_stored,
    default_mart_dir,
    read_summary,
    write_summary,
)
from tallyhouse.loading.deliveries import (
    LoadReport,
    validate_deliveries,
    load_deliveries,
    load_delivery,
    unpack_source_archive,
)
from tallyhouse.operators.frames import run_concurrently, from_rows
from tallyhouse.plans.catalog import (
    ANALYTICS,
    MART,
    RAW,
    create_namespaces,
    publish,
    staging_models,
)
from tallyhouse.plans.marts import (
    SUMMARY_DDL,
    USD_TOTALS,
    rollup_measures,
    build_monthly_summary,
)
from tallyhouse.plans.staging import ExchangeRates
from tallyhouse.quality.checks import CheckResult
from tallyhouse.quality.suite import CHECKS, failed_checks
from tallyhouse.schema import RAW_TABLES, TOTAL_TYPE
from tallyhouse.sources.storage import append_parquet, make_dirs
from tallyhouse.sources.warehouse import Warehouse, create_empty_warehouse

# Replays publish to separate namespaces so that they never repoint the live models.
REPLAY_NAMESPACES = ("replay_raw", "replay_analytics")


class Status(str, Enum):
    """The first stage of a run that failed, or ``REPORTED`` on success."""

    LOAD_FAILED = "load_failed"
    CHECKS_FAILED = "checks_failed"
    MART_EMPTY = "mart_empty"
    REPORTED = "reported"


@dataclass(frozen=True)
class RunResult:
    """The outcome of a run. ``failed_checks`` and the ``mart`` metrics are None if the load failed."""

    status: Status
    load: LoadReport
    failed_checks: Sequence[CheckResult] | None = None
    mart: Row | None = None


def run_monthly_job(
    warehouse: Warehouse,
    deliveries: Mapping[date, str],
    reports_dir: str,
    raw_namespace: str = RAW,
    analytics_namespace: str = ANALYTICS,
    mart_dir: str | None = None,
) -> Iterator[RunResult]:
    """Lazily run the job for each delivery directory, oldest first, yielding one result per run.

    A run stops at its first failing stage, and does not block later runs. A rejected delivery changes nothing.
    An accepted one writes the mart to ``mart_dir`` (by default in the warehouse) for other processes to read.
    If checks fail, the new mart stays visible but the previous reports are not overwritten.
    """
    is_published = False
    for load_report in load_deliveries(warehouse, deliveries):
        if not load_report.accepted:
            yield RunResult(Status.LOAD_FAILED, load_report)
            continue
        if not is_published:
            publish(warehouse, raw_namespace, analytics_namespace)
            is_published = True
        yield _store_check_and_report(
            load_report, warehouse, mart_dir or default_mart_dir(warehouse), reports_dir
        )


def monthly_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly job over all archived deliveries, starting from an empty warehouse.

    Returns one row per run with its status, the mart metrics after it, and the date of the last run to write reports.
    """
    warehouse = create_empty_warehouse(spark)
    deliveries = unpack_source_archive(Warehouse(spark, data_dir))
    create_namespaces(spark, *REPLAY_NAMESPACES, parent=warehouse.root)
    mart_metrics = (0, *[Decimal(0)] * len(USD_TOTALS))
    reports_as_of = None
    rows = []
    for run in run_monthly_job(
        warehouse, deliveries, f"{warehouse.root}/reports", *REPLAY_NAMESPACES
    ):
        mart_metrics = run.mart or mart_metrics
        if run.status is Status.REPORTED:
            reports_as_of = run.load.delivery_date
        failed_check_count = (
            None if run.failed_checks is None else len(run.failed_checks)
        )
        rows.append(
            (
                run.load.delivery_date,
                run.status.value,
                failed_check_count,
                *mart_metrics,
                reports_as_of,
            )
        )
    totals_ddl = ", ".join(f"{name} {TOTAL_TYPE}" for name in USD_TOTALS)
    return from_rows(
        spark,
        rows,
        f"delivery_date date, status string, failed_checks bigint, mart_rows bigint, {totals_ddl}, reports_as_of date",
    )


def durable_mart_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly job and return a snapshot of the stored mart, read by path, after each run.

    Each snapshot is read in a new session, which shares no tables or file listings with the job.
    """
    warehouse = create_empty_warehouse(spark)
    deliveries = unpack_source_archive(Warehouse(spark, data_dir))
    create_namespaces(spark, *REPLAY_NAMESPACES, parent=warehouse.root)
    mart_dir = default_mart_dir(warehouse)
    snapshots_dir = f"{warehouse.root}/seen"
    make_dirs(spark, snapshots_dir)
    for run in run_monthly_job(
        warehouse, deliveries, f"{warehouse.root}/reports", *REPLAY_NAMESPACES
    ):
        reader_session = spark.newSession()
        if is_stored(reader_session, mart_dir):
            snapshot = read_summary(reader_session, mart_dir).withColumn(
                "delivery_date", date_literal(run.load.delivery_date)
            )
            append_parquet(snapshot.write, snapshots_dir)
    return spark.read.schema(f"delivery_date date, {SUMMARY_DDL}").parquet(
        snapshots_dir
    )


def monthly_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: load the archived deliveries with one load interrupted, and return the mart.

    The first load that writes to multiple tables is interrupted before its last write. It is retried using
    only the stored tables and the same input files, then rerun to verify idempotency. The resulting mart
    must match that of an uninterrupted run.
    """
    warehouse = create_empty_warehouse(spark)
    deliveries = unpack_source_archive(Warehouse(spark, data_dir))
    if interrupted_date := _load_until_interrupted(warehouse, deliveries):
        load_delivery(warehouse, deliveries[interrupted_date], interrupted_date)
        rerun_report, *_ = load_deliveries(
            warehouse,
            {day: path for day, path in deliveries.items() if day >= interrupted_date},
        )
        if not rerun_report.accepted or rerun_report.inserted:
            raise RuntimeError(
                f"repeating the finished load of {interrupted_date} gave {rerun_report}"
            )
    return build_monthly_summary(warehouse)


def _store_check_and_report(
    load_report: LoadReport, warehouse: Warehouse, mart_dir: str, reports_dir: str
) -> RunResult:
    rates = ExchangeRates.of(warehouse)
    staged_models = staging_models(warehouse, rates)

    def check_staging() -> list[CheckResult]:
        return failed_checks(
            staged_models, [check for check in CHECKS if check.model != MART]
        )

    def store_and_check_mart() -> list[CheckResult]:
        write_summary(warehouse, mart_dir, rates)
        # Checks and reports both read the stored mart, so consumers see exactly the data that was checked.
        stored_models = {MART: read_summary(warehouse.spark, mart_dir)}
        return failed_checks(
            stored_models, [check for check in CHECKS if check.model == MART]
        )

    failures = sum(
        run_concurrently(
            warehouse.spark, lambda step: step(), (check_staging, store_and_check_mart)
        ),
        [],
    )
    summary = read_summary(warehouse.spark, mart_dir)
    mart_metrics = summary.agg(
        F.count("*").alias("mart_rows"), *rollup_measures(USD_TOTALS)
    ).first()
    if failures:
        return RunResult(Status.CHECKS_FAILED, load_report, failures, mart_metrics)
    if not mart_metrics.mart_rows:
        return RunResult(Status.MART_EMPTY, load_report, failures, mart_metrics)
    export_reports(summary, reports_dir)
    return RunResult(Status.REPORTED, load_report, failures, mart_metrics)


def _load_until_interrupted(
    warehouse: Warehouse, deliveries: Mapping[date, str]
) -> date | None:
    """Load deliveries until one can be interrupted between two table writes. Return its date, or None."""
    for day, path in deliveries.items():
        for delivery in validate_deliveries(warehouse, {day: path}):
            tables_with_inserts = [
                table for table in RAW_TABLES if delivery.report.inserted[table.name]
            ]
            if len(tables_with_inserts) > 1:
                delivery.store(tables_with_inserts[:-1])
                return day
            delivery.store()
    return None
