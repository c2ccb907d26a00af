"""Compact the small files that incremental loads leave in the transaction tables. Row data is unchanged."""

from __future__ import annotations

from datetime import date

from tallyhouse.operators.frames import run_concurrently
from tallyhouse.schema import TRANSACTION_TABLES, Table
from tallyhouse.sources import storage
from tallyhouse.sources.partitions import list_month_partitions
from tallyhouse.sources.warehouse import LINEAGE_COLUMN_TYPES, Warehouse

SMALL_FILE_BYTES = 32 << 20
# Target file size as a multiple of the small-file threshold, so new files stay above it if they compress better.
HEADROOM_FACTOR = 4


def file_sizes_by_month(warehouse: Warehouse, table: Table) -> dict[date, list[int]]:
    """Return data file sizes in bytes per month partition. Only lists directories; no file is opened."""
    spark = warehouse.spark
    path = warehouse.path(table)
    return {
        month: storage.get_file_sizes(spark, f"{path}/month={month}")
        for month in list_month_partitions(spark, path)
    }


def compact_transactions(
    warehouse: Warehouse, small_bytes: int = SMALL_FILE_BYTES
) -> dict[str, list[date]]:
    """Compact month partitions with multiple files under ``small_bytes`` and return those months by table name."""
    warehouse.recover()
    months = run_concurrently(
        warehouse.spark,
        lambda table: _compact_table(warehouse, table, small_bytes),
        TRANSACTION_TABLES,
    )
    return {
        table.name: rewritten for table, rewritten in zip(TRANSACTION_TABLES, months)
    }


def _compact_table(warehouse: Warehouse, table: Table, small_bytes: int) -> list[date]:
    """Compact one table and return the rewritten months.

    Tiny files are mostly overhead, so the output can be smaller than estimated. Partitions that still have
    multiple small files are compacted again, into fewer files.
    """
    rewritten = set()
    while target_file_counts := {
        month: max(
            1, min(sum(sizes) // (HEADROOM_FACTOR * small_bytes), len(sizes) - 1)
        )
        for month, sizes in file_sizes_by_month(warehouse, table).items()
        if sum(size < small_bytes for size in sizes) > 1
    }:
        months = sorted(target_file_counts)
        warehouse.replace_months(
            table,
            warehouse.read(table, *LINEAGE_COLUMN_TYPES, months=months),
            months,
            target_file_counts,
        )
        rewritten |= target_file_counts.keys()
    return sorted(rewritten)
