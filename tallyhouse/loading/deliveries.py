"""Strict loader: a delivery of seven CSV files is accepted or rejected as a whole.

Parquet enforces no constraints and has no transactions, so all validation runs before the first write.
Only new keys are inserted, which makes loads idempotent: a load interrupted between two tables can be
completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.loading.admission import (
    DELIVERIES_PER_PASS,
    FILE_PARTITION_COLUMNS,
    evaluate_deliveries,
)
from tallyhouse.loading.records import cast_records, with_table_name
from tallyhouse.operators.frames import run_concurrently, from_rows
from tallyhouse.schema import CSV_RECORDS, DEPENDENCY_LEVELS, RAW_TABLES, Table
from tallyhouse.sources.csv_files import read_deliveries, unpack_archive, drop_headers
from tallyhouse.sources.storage import materialize, new_scratch_path, scratch_folder
from tallyhouse.sources.warehouse import Warehouse, create_empty_warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Per-table counts of received (``offered``) and ``inserted`` rows, and any ``problems`` that caused rejection."""

    delivery_date: date
    offered: Counter[str]
    problems: Sequence[str]
    inserted: Counter[str] = field(default_factory=Counter)

    @property
    def accepted(self) -> bool:
        return not self.problems


@dataclass(frozen=True)
class ValidatedDelivery:
    """A delivery that has been through validation but has not been written yet."""

    warehouse: Warehouse
    report: LoadReport
    new_records: DataFrame | None = None

    def store(self, tables: Sequence[Table] = RAW_TABLES) -> None:
        """Append the new rows to ``tables``, parent tables first. This is a no-op for a rejected delivery."""

        def append(table: Table) -> None:
            self.warehouse.append(
                table, self.new_records.filter(F.col("table_name") == table.name)
            )

        for level in DEPENDENCY_LEVELS:
            tables_to_append = [
                table
                for table in level
                if table in tables and self.report.inserted[table.name]
            ]
            run_concurrently(self.warehouse.spark, append, tables_to_append)


def load_delivery(warehouse: Warehouse, folder: str, delivery_date: date) -> LoadReport:
    """Validate the delivery in ``folder`` and insert its new rows if it passes."""
    (report,) = load_deliveries(warehouse, {delivery_date: folder})
    return report


def load_deliveries(
    warehouse: Warehouse, folders: Mapping[date, str]
) -> Iterator[LoadReport]:
    """Lazily load a backlog of deliveries, oldest first. Each is loaded only when its report is requested."""
    for delivery in validate_deliveries(warehouse, folders):
        delivery.store()
        report = delivery.report
        for table in RAW_TABLES:
            log.info(
                "%s: %d offered, %d inserted",
                table.name,
                report.offered[table.name],
                report.inserted[table.name],
            )
        yield report


def validate_deliveries(
    warehouse: Warehouse, folders: Mapping[date, str]
) -> Iterator[ValidatedDelivery]:
    """Validate deliveries, oldest first. The caller must store each accepted one before requesting the next.

    Every record must have the right field count, types and lengths, even if its key already exists. These
    checks do not depend on the warehouse, so they run over the whole backlog in one pass. Primary and
    foreign keys are checked in batches of deliveries.
    """
    warehouse.create()
    if not folders:
        return
    with scratch_folder(warehouse.spark) as scratch_dir:
        records_df, files_by_date = read_deliveries(
            warehouse.spark, folders, scratch_dir
        )
        typed_df = cast_records(with_table_name(drop_headers(records_df)))
        typed_df = materialize(
            typed_df.drop("raw_text", "open_quote"), scratch_dir, FILE_PARTITION_COLUMNS
        )
        pending_reports = _build_file_validation_reports(typed_df, files_by_date)
        for start in range(0, len(pending_reports), DELIVERIES_PER_PASS):
            batch_reports = pending_reports[start : start + DELIVERIES_PER_PASS]
            delivery_dates = [
                report.delivery_date for report in batch_reports if report.accepted
            ]
            results = evaluate_deliveries(
                warehouse, typed_df, delivery_dates, scratch_dir
            )
            for report in batch_reports:
                if report.accepted:
                    problems, inserted, new_records_df = results[report.delivery_date]
                    yield ValidatedDelivery(
                        warehouse,
                        replace(report, problems=problems, inserted=inserted),
                        new_records_df,
                    )
                else:
                    yield ValidatedDelivery(warehouse, report)


def unpack_source_archive(source: Warehouse) -> dict[date, str]:
    """Unpack the archived deliveries into the shared scratch directory and return their folders, oldest first."""
    return unpack_archive(
        source.read(CSV_RECORDS), new_scratch_path(source.spark, "landing")
    )


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived deliveries into an empty warehouse and return audit counts per delivery and table."""
    warehouse = create_empty_warehouse(spark)
    reports = list(
        load_deliveries(warehouse, unpack_source_archive(Warehouse(spark, data_dir)))
    )
    stored_counts = warehouse.rows_by_delivery()
    running_totals = Counter()
    audit_rows = []
    for report, name in product(reports, [table.name for table in RAW_TABLES]):
        day = report.delivery_date
        running_totals[name] += stored_counts[name, day]
        audit_rows.append(
            (
                day,
                name,
                report.accepted,
                report.offered[name],
                report.inserted[name],
                running_totals[name],
            )
        )
    return from_rows(
        spark,
        audit_rows,
        "delivery_date date, table_name string, accepted boolean, offered bigint, inserted bigint, stored_rows bigint",
    )


def _build_file_validation_reports(
    typed_df: DataFrame, files_by_date: Mapping[date, set[str]]
) -> list[LoadReport]:
    """Build a report per delivery listing missing files and each distinct combination of errors in each file."""
    received_counts = defaultdict(Counter)
    problems = {
        day: [
            f"{table.file_name} is missing"
            for table in RAW_TABLES
            if table.file_name not in file_names
        ]
        for day, file_names in files_by_date.items()
    }
    counts_df = typed_df.groupBy("delivery_date", "table_name", "faults").agg(
        F.count("*"), F.min("record_id")
    )
    for day, table, errors, count, line in sorted(counts_df.collect()):
        received_counts[day][table] += count
        if errors:
            problems[day].append(
                f"{table}.csv has {count} malformed records, the first on line {line} ({errors})"
            )
    return [
        LoadReport(day, received_counts[day], problems[day])
        for day in sorted(files_by_date)
    ]
