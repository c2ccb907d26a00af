"""The warehouse: a directory of named Parquet tables."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal, is_in_dates, month_start
from tallyhouse.operators.frames import run_concurrently, union_by_name
from tallyhouse.schema import PARENT_TABLES, RAW_TABLES, Table
from tallyhouse.sources import partitions, storage

# Optional lineage columns that record how a row was loaded. They read as null from files that lack them.
LINEAGE_COLUMN_TYPES = {"delivery_date": "date", "feed_action": "string"}

_PATH_PROPERTY = "tallyhouse.path"
# An overwrite is first staged in full in a journal under this hidden directory. Two marker files track its progress.
_JOURNALS = "_replacements"
_READY = "READY"
_FINISHED = "FINISHED"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """Tables at ``<root>/<name>.parquet``, always read with their declared schemas.

    A table may be a single file or a directory. Transaction tables created here are partitioned
    by month. Only one job may write at a time. After :meth:`register`, the raw tables are also available
    in the catalog, which reflects every write from any ``Warehouse`` instance.
    """

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        """Return the path of a table's file or directory."""
        return f"{self.root}/{table.name}.parquet"

    def read(
        self,
        table: Table,
        *lineage_columns: str,
        months: Collection[date] | None = None,
    ) -> DataFrame:
        """Read a table with the requested ``lineage_columns``, optionally filtered to ``months``."""
        ddl = ", ".join(
            [
                table.ddl,
                *[f"{name} {LINEAGE_COLUMN_TYPES[name]}" for name in lineage_columns],
            ]
        )
        if months is None:
            df = self.spark.read.schema(ddl).parquet(self.path(table))
        elif self.is_monthly(table):
            df = self.spark.read.schema(f"{ddl}, month date").parquet(self.path(table))
            df = df.filter(is_in_dates(F.col("month"), months))
        else:
            # The simple lower bound can be pushed down, which lets the scan skip older files.
            date_col = F.col(table.date_column)
            df = self.read(table, *lineage_columns).filter(
                date_col >= date_literal(min(months, default=date.max))
            )
            df = df.filter(is_in_dates(month_start(date_col), months))
        return df.select(*table.columns, *lineage_columns)

    def parents(self) -> dict[str, DataFrame]:
        """Return the three parent tables referenced by foreign keys, keyed by name."""
        return {table.name: self.read(table) for table in PARENT_TABLES}

    def is_monthly(self, table: Table) -> bool:
        """Return whether the table is partitioned by month."""
        return bool(table.kind) and all(
            name.startswith("month=")
            for name in storage.list_names(self.spark, self.path(table))
        )

    def row_counts(self, tables: Sequence[Table] = RAW_TABLES) -> dict[str, int]:
        """Return each table's row count, which Spark reads from the Parquet footers."""
        table_names_df = union_by_name(
            self.read(table).select(F.lit(table.name).alias("name")) for table in tables
        )
        return {table.name: 0 for table in tables} | dict(
            table_names_df.groupBy("name").count().collect()
        )

    def rows_by_delivery(self) -> Counter[tuple[str, date | None]]:
        """Count the rows of the raw tables by table name and delivery date."""
        lineage_df = union_by_name(
            self.read(table, "delivery_date").select(
                F.lit(table.name).alias("name"), "delivery_date"
            )
            for table in RAW_TABLES
        )
        return Counter(
            {
                (name, day): count
                for name, day, count in lineage_df.groupBy(lineage_df.columns)
                .count()
                .collect()
            }
        )

    def create(self, tables: Sequence[Table] = RAW_TABLES) -> Warehouse:
        """Prepare for writing: create any missing tables as empty and :meth:`recover` the existing ones."""
        for table in tables:
            storage.make_dirs(self.spark, self.path(table))
        return self.recover(tables)

    def recover(self, tables: Sequence[Table] = RAW_TABLES) -> Warehouse:
        """Complete any overwrite interrupted by a crash. Jobs that write call this before reading."""
        for table in tables:
            for name in list(storage.list_names(self.spark, self._journals(table))):
                journal_dir = f"{self._journals(table)}/{name}"
                markers = set(storage.list_names(self.spark, journal_dir))
                if _READY in markers and _FINISHED not in markers:
                    self._apply(table, journal_dir)
                    storage.write_text_file(
                        self.spark,
                        f"{journal_dir}/{_FINISHED}",
                        "this folder can be deleted",
                    )
                log.warning(
                    "%s holds a copy of rows from a run that broke off, and can be deleted",
                    journal_dir,
                )
        return self

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table. The caller is responsible for validating its constraints."""
        if self.is_monthly(table):
            writer = partitions.create_partitioned_writer(
                _with_month(table, df), "month"
            )
        else:
            writer = _conform_to_schema(table, df).hint("rebalance").write
        storage.append_parquet(writer, self.path(table))
        self._refresh(table)

    def replace_months(
        self,
        table: Table,
        df: DataFrame,
        months: Collection[date],
        file_counts: Mapping[date, int] | None = None,
    ) -> None:
        """Overwrite the given months of a transaction table with ``df``, which may be read from that table."""
        if not self.is_monthly(table):
            raise ValueError(f"{self.path(table)} is not split into month folders")
        if months:
            self._replace(table, df, months, file_counts)

    def replace_all(self, table: Table, df: DataFrame) -> None:
        """Overwrite an unpartitioned table with ``df``, which may be read from that table."""
        if table.kind:
            raise ValueError(f"{table.name} is replaced month by month")
        self._replace(table, df, [], None)

    def copy(self, tables: Sequence[Table], root: str | None = None) -> Warehouse:
        """Copy ``tables`` to a new warehouse, located in the shared directory by default."""
        target = Warehouse(
            self.spark, root or storage.new_scratch_path(self.spark, "warehouse")
        )
        run_concurrently(
            self.spark, lambda table: target.append(table, self.read(table)), tables
        )
        return target

    def register(self, namespace: str) -> None:
        """Register the raw tables as external tables in an existing catalog namespace, without copying data."""
        for table in RAW_TABLES:
            self._declare(table, namespace)
            self._refresh(table, [namespace])

    def _journals(self, table: Table) -> str:
        return f"{self.root}/{_JOURNALS}/{table.name}"

    def _replace(
        self,
        table: Table,
        df: DataFrame,
        months: Collection[date],
        file_counts: Mapping[date, int] | None,
    ) -> None:
        """Overwrite via a journal. Spark deletes before it renames, so the new rows are kept until it finishes."""
        with storage.journal_folder(self.spark, self._journals(table)) as journal_dir:
            _conform_to_schema(table, df).write.parquet(f"{journal_dir}/rows")
            for month in months:
                storage.make_dirs(self.spark, f"{journal_dir}/month={month}")
            storage.write_text_file(
                self.spark,
                f"{journal_dir}/{_READY}",
                "these rows replace the months beside them",
            )
            self._apply(table, journal_dir, file_counts)

    def _apply(
        self,
        table: Table,
        journal_dir: str,
        file_counts: Mapping[date, int] | None = None,
    ) -> None:
        df = self.spark.read.parquet(f"{journal_dir}/rows")
        if table.kind:
            months = partitions.list_month_partitions(self.spark, journal_dir)
            partitions.replace_months(
                _with_month(table, df), self.path(table), months, file_counts
            )
        else:
            df.write.parquet(self.path(table), mode="overwrite")
        self._refresh(table)

    def _declared_path(self, table: Table, namespace: str) -> str | None:
        """Return the registered path: None if the table is not in the catalog, empty if it is not a warehouse table."""
        catalog = self._catalog
        if not catalog.tableExists(namespace.lower(), table.name):
            return None
        path = (
            catalog.getTable(namespace.lower(), table.name)
            .properties()
            .get(_PATH_PROPERTY)
        )
        return path.get() if path.isDefined() else ""

    @property
    def _catalog(self):
        """The metastore, accessed directly. Every write checks it, and using SQL would plan a query each time."""
        return self.spark._jsparkSession.sharedState().externalCatalog()

    def _declare(self, table: Table, namespace: str) -> None:
        name = f"{namespace}.{table.name}"
        path = storage.qualify_path(self.spark, self.path(table))
        registered_path = self._declared_path(table, namespace)
        if registered_path == path:
            return
        if registered_path == "":
            raise ValueError(f"{name} exists and is not a warehouse table")
        if registered_path:
            # The table is external, so dropping it removes the catalog entry and keeps the files.
            self.spark.sql(f"DROP TABLE {name}")
        partition_clause = (
            "PARTITIONED BY (month date)" if self.is_monthly(table) else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet {partition_clause} "
            f"LOCATION :path TBLPROPERTIES ('{_PATH_PROPERTY}' = :path)",
            args={"path": path},
        )

    def _refresh(self, table: Table, namespaces: Sequence[str] | None = None) -> None:
        """Refresh the partitions and file listing of every catalog entry that points to the table."""
        path = storage.qualify_path(self.spark, self.path(table))
        for namespace in (
            namespaces or self._catalog.listDatabases().mkString(" ").split()
        ):
            if self._declared_path(table, namespace) == path:
                name = f"`{namespace}`.{table.name}"
                if self.is_monthly(table):
                    self.spark.catalog.recoverPartitions(name)
                self.spark.catalog.refreshTable(name)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with seven empty raw tables in the shared directory."""
    return Warehouse(spark, storage.new_scratch_path(spark, "warehouse")).create()


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    typed_columns = [F.col(field.name).cast(field.type) for field in table.fields]
    return df.select(
        *typed_columns, *[name for name in LINEAGE_COLUMN_TYPES if name in df.columns]
    )


def _with_month(table: Table, df: DataFrame) -> DataFrame:
    return _conform_to_schema(table, df).withColumn(
        "month", month_start(table.date_column)
    )
