"""Exports for use outside Spark: the two CSV reports and the monthly ledger store."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import total
from tallyhouse.operators.frames import run_concurrently, from_rows, union_by_name
from tallyhouse.plans.marts import USD_TOTALS, build_monthly_summary
from tallyhouse.plans.reports import totals_by_country, totals_by_month
from tallyhouse.plans.staging import (
    ExchangeRates,
    transactions,
    build_usd_ledger,
    with_month,
)
from tallyhouse.schema import (
    RATE_TYPE,
    TOTAL_TYPE,
    TRANSACTION_COLUMNS,
    TRANSACTION_TABLES,
    TXN_FEED,
    USD,
    Table,
)
from tallyhouse.sources.partitions import create_partitioned_writer, replace_months
from tallyhouse.sources.storage import materialize, new_scratch_path, scratch_folder
from tallyhouse.sources.warehouse import Warehouse

# Maps each report name to its label column.
REPORTS = {"monthly_dynamics": "month", "by_country": "country"}

_TOTALS_DDL = ", ".join(f"{name} {TOTAL_TYPE}" for name in USD_TOTALS)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LEDGER_DDL = ", ".join(
    [
        f"{field.name} {field.type}"
        for field in TXN_FEED.fields
        if field.name in TRANSACTION_COLUMNS
    ]
    + [f"rate_date date, rate_to_usd {RATE_TYPE}, amount_usd {USD}, month date"]
)


class EmptyMartError(RuntimeError):
    """Raised when the mart has no rows to report, which means that no data has been loaded."""


def export_reports(summary: DataFrame, reports_dir: str) -> None:
    """Write the totals by month and by country as CSV to separate subdirectories, overwriting existing reports.

    ``summary`` is read three times, so it should be materialized.
    """
    if summary.isEmpty():
        raise EmptyMartError("the monthly summary is empty")
    # The unpartitioned window is safe because there is only one row per month.
    by_month = totals_by_month(summary).withColumn(
        "place", F.row_number().over(Window.orderBy("month"))
    )
    reports = dict(zip(REPORTS, (by_month, totals_by_country(summary))))

    def write_report(name: str) -> None:
        df = (
            reports[name]
            .select(REPORTS[name], "place", *USD_TOTALS)
            .orderBy("place", REPORTS[name])
        )
        df.write.csv(f"{reports_dir}/{name}", mode="overwrite", **_CSV_OPTIONS)

    run_concurrently(summary.sparkSession, write_report, reports)


def read_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Read and union both CSV reports. Labels are never null, so blank labels are read as empty strings."""
    ddl = f"label string, place bigint, {_TOTALS_DDL}"
    reports = [
        spark.read.csv(
            f"{reports_dir}/{name}",
            ddl,
            multiLine=True,
            lineSep="\n",
            mode="FAILFAST",
            **_CSV_OPTIONS,
        ).select(F.lit(name).alias("report"), "*")
        for name in REPORTS
    ]
    return union_by_name(reports).fillna("", "label")


def report_export(
    spark: SparkSession, data_dir: str, reports_dir: str | None = None
) -> DataFrame:
    """Write the two reports to ``reports_dir`` and read them back. An empty mart produces no files and no rows."""
    reports_dir = reports_dir or new_scratch_path(spark, "reports")
    with scratch_folder(spark) as scratch_dir:
        try:
            export_reports(
                materialize(
                    build_monthly_summary(Warehouse(spark, data_dir)), scratch_dir
                ),
                reports_dir,
            )
        except EmptyMartError:
            return from_rows(
                spark, [], f"report string, label string, place bigint, {_TOTALS_DDL}"
            )
    return read_reports(spark, reports_dir)


def write_ledger_store(warehouse: Warehouse, store_dir: str) -> None:
    """Write all transactions with their USD amounts to a new store partitioned by kind and month."""
    create_partitioned_writer(build_usd_ledger(warehouse), "kind", "month").parquet(
        store_dir
    )


def rewrite_ledger_months(
    warehouse: Warehouse, store_dir: str, months: Collection[date]
) -> None:
    """Recompute USD amounts for the given months and overwrite only those partitions."""
    rates = ExchangeRates.of(warehouse)
    converted = {
        table: with_month(
            rates.convert(transactions(warehouse, [table], months=months))
        ).drop("kind")
        for table in TRANSACTION_TABLES
    }

    def overwrite_partitions(table: Table) -> None:
        replace_months(converted[table], f"{store_dir}/kind={table.kind}", months)

    run_concurrently(warehouse.spark, overwrite_partitions, TRANSACTION_TABLES)


def read_ledger_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the ledger store. Filters on ``kind`` or ``month`` use partition pruning."""
    return spark.read.schema(_LEDGER_DDL).parquet(store_dir)


def monthly_ledger_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the ledger store, refresh its latest month, and return control totals from the written files."""
    warehouse = Warehouse(spark, data_dir)
    store_dir = store_dir or new_scratch_path(spark, "ledger")
    write_ledger_store(warehouse, store_dir)
    if (
        latest_month := transactions(warehouse)
        .agg(month_start(F.max("txn_date")))
        .first()[0]
    ):
        rewrite_ledger_months(warehouse, store_dir, [latest_month])
    return (
        read_ledger_store(spark, store_dir)
        .groupBy("kind", "month")
        .agg(
            F.count("*").alias("row_cnt"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            total("amount_usd").alias("total_usd"),
            F.count_if(F.isnull("amount_usd")).alias("unconverted_cnt"),
        )
    )
