"""Parquet tables partitioned by month, whose partitions can be read and overwritten individually."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal, is_in_dates
from tallyhouse.sources import storage


def create_partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer partitioned by ``columns``.

    Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    """
    return df.hint("rebalance", *columns).write.partitionBy(*columns)


def replace_months(
    df: DataFrame,
    path: str,
    months: Collection[date],
    file_counts: Mapping[date, int] | None = None,
) -> None:
    """Overwrite the given month partitions of the table at ``path`` with ``df``; other months are unchanged.

    ``df`` must have a ``month`` column and may be read from the same table. ``file_counts`` sets the number of
    output files per month; if omitted, Spark sizes the files.
    """
    if not months:
        return
    spark = df.sparkSession
    partition_dirs = [f"{path}/month={month}" for month in months]
    old_files = {
        partition_dir: next(storage.list_names(spark, partition_dir), None)
        for partition_dir in partition_dirs
    }
    df = df.filter(is_in_dates(F.col("month"), months))
    writer = (
        _create_writer_with_file_count(df, file_counts)
        if file_counts
        else create_partitioned_writer(df, "month")
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    # Dynamic overwrite only replaces partitions that receive rows, so explicitly clear any that received none.
    for partition_dir, old_file in old_files.items():
        if old_file and storage.exists(spark, f"{partition_dir}/{old_file}"):
            df.drop("month").limit(0).write.parquet(partition_dir, mode="overwrite")


def list_month_partitions(spark: SparkSession, path: str) -> list[date]:
    """Return the sorted months that have a partition directory in the table at ``path``."""
    names = [
        name for name in storage.list_names(spark, path) if name.startswith("month=")
    ]
    return sorted(date.fromisoformat(name.removeprefix("month=")) for name in names)


def get_distinct_months(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``month`` values. There are at most twelve per year to collect."""
    return sorted(df.agg(F.collect_set("month")).first()[0])


def _create_writer_with_file_count(
    df: DataFrame, file_counts: Mapping[date, int]
) -> DataFrameWriter:
    """Return a writer that uses one task per requested output file."""
    month_index = (
        F.array_position(F.array(*map(date_literal, file_counts)), F.col("month")) - 1
    ).cast("int")
    offset = F.lit([0, *accumulate(file_counts.values())])[month_index]
    file_count = F.lit(list(file_counts.values()))[month_index]
    partition_id = offset + F.pmod(F.hash(*df.columns), file_count)
    return (
        df.repartitionById(sum(file_counts.values()), partition_id)
        .write.partitionBy("month")
        .option("maxRecordsPerFile", 0)
    )
