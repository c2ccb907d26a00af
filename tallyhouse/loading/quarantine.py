"""Lenient loader: store valid records, quarantine invalid ones, and report an outcome for every record.

A record's outcome never depends on a later record, so any number of deliveries can be processed at once,
one table dependency level at a time. For each new key, the loader inserts the first valid record whose
parents had arrived by its delivery date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.loading.records import (
    RECORD_KEY,
    extract_data_records,
    read_stored_keys,
    cast_records,
    with_record_key,
    with_table_name,
)
from tallyhouse.operators.frames import run_concurrently, union_by_name
from tallyhouse.operators.joins import (
    anti_join_stored,
    lookup_join,
    prefilter_by_batch_keys,
)
from tallyhouse.schema import CSV_RECORDS, DEPENDENCY_LEVELS, Table
from tallyhouse.sources.csv_files import read_deliveries, drop_headers
from tallyhouse.sources.storage import (
    append_parquet,
    make_dirs,
    materialize,
    scratch_folder,
)
from tallyhouse.sources.warehouse import Warehouse, create_empty_warehouse

_RECORD_ID_COLUMNS = ["record_id", "delivery_date", "table_name"]


def load_leniently(
    warehouse: Warehouse, records_df: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Store the valid records and return each record's ``outcome``. The input needs a ``table_name`` column.

    The outcome is ``malformed``, ``skipped`` (duplicate key), ``orphan`` or ``inserted``. Malformed and orphan
    records are appended to ``quarantine_dir`` with their raw text and ``reason``.
    """
    with scratch_folder(warehouse.spark) as scratch_dir:
        typed_df = materialize(with_record_key(cast_records(records_df)), scratch_dir)
        malformed_df = typed_df.filter(F.col("faults") != "").withColumn(
            "outcome", F.lit("malformed")
        )
        parent_arrivals = {
            name: df.select("id", date_literal(date.min).alias("arrived"))
            for name, df in warehouse.create().parents().items()
        }
        classified_dfs = []
        for level in DEPENDENCY_LEVELS:
            candidates_df = _with_missing_parents(typed_df, level, parent_arrivals)
            if any(table.kind for table in level):
                # Transaction tables are large, and the next step reads its input several times.
                candidates_df = materialize(candidates_df, scratch_dir)
            classified_dfs.append(
                materialize(
                    _with_outcome(candidates_df, read_stored_keys(warehouse, level)),
                    scratch_dir,
                )
            )
            for name in parent_arrivals.keys() & {table.name for table in level}:
                new_parents_df = _filter_inserted(classified_dfs[-1], name).select(
                    "id", F.col("delivery_date").alias("arrived")
                )
                parent_arrivals[name] = parent_arrivals[name].union(new_parents_df)

        outcomes_df = union_by_name([malformed_df, *classified_dfs])
        _append_to_quarantine(
            outcomes_df.filter(F.col("outcome").isin("malformed", "orphan")),
            quarantine_dir,
        )
        for level, df in zip(DEPENDENCY_LEVELS, classified_dfs):
            _append_accepted_records(warehouse, level, df)
        return materialize(outcomes_df.select(*_RECORD_ID_COLUMNS, "outcome"))


def load_folders_leniently(
    warehouse: Warehouse, folders: Mapping[date, str], quarantine_dir: str
) -> DataFrame:
    """Run :func:`load_leniently` on deliveries on disk. Missing files are treated as empty."""
    with scratch_folder(warehouse.spark) as scratch_dir:
        records_df, _ = read_deliveries(warehouse.spark, folders, scratch_dir)
        return load_leniently(
            warehouse, with_table_name(drop_headers(records_df)), quarantine_dir
        )


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived deliveries leniently into an empty warehouse and return each record's outcome."""
    warehouse = create_empty_warehouse(spark)
    records_df = extract_data_records(Warehouse(spark, data_dir).read(CSV_RECORDS))
    return load_leniently(warehouse, records_df, f"{warehouse.root}/quarantine")


def _with_missing_parents(
    typed_df: DataFrame,
    tables: Sequence[Table],
    parent_arrivals: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the well-formed records of ``tables``, with missing or late-arriving parents listed in ``faults``."""
    records_df = typed_df.filter(
        (F.col("faults") == "")
        & F.col("table_name").isin(*[table.name for table in tables])
    )
    violations = []
    for key in dict.fromkeys(key for table in tables for key in table.foreign_keys):
        arrival_column = f"{key.name}_arrived"
        records_df = lookup_join(
            records_df,
            parent_arrivals[key.parent].toDF(key.name, arrival_column),
            [key.name],
            "left",
        )
        is_parent_missing = F.isnull(arrival_column) | (
            F.col(arrival_column) > F.col("delivery_date")
        )
        violations.append(
            F.when(F.isnotnull(key.name) & is_parent_missing, f"parent:{key.name}")
        )
    return records_df.withColumn("faults", F.concat_ws(",", *violations)).select(
        *typed_df.columns
    )


def _with_outcome(candidates_df: DataFrame, stored_keys_df: DataFrame) -> DataFrame:
    """Add ``outcome`` by comparing each record's position with the first valid occurrence of its key.

    A stored key has an all-null position, which sorts first, so existing rows take precedence.
    """
    position = F.struct("delivery_date", "record_id")
    first_position = F.col("claim")
    occurrences_df = union_by_name(
        [
            candidates_df.filter(F.col("faults") == ""),
            prefilter_by_batch_keys(stored_keys_df, candidates_df, RECORD_KEY),
        ]
    )
    first_positions_df = occurrences_df.groupBy(*RECORD_KEY).agg(
        F.min(position).alias("claim")
    )
    outcome = (
        F.when(position > first_position, "skipped")
        .when(position == first_position, "inserted")
        .otherwise("orphan")
    )
    return lookup_join(candidates_df, first_positions_df, RECORD_KEY, "left").select(
        *candidates_df.columns, outcome.alias("outcome")
    )


def _append_to_quarantine(records_df: DataFrame, quarantine_dir: str) -> None:
    """Quarantine records, skipping any already present with the same text, line, table and delivery date."""
    spark = records_df.sparkSession
    records_df = records_df.select(
        *_RECORD_ID_COLUMNS, "raw_text", "outcome", F.col("faults").alias("reason")
    )
    make_dirs(spark, quarantine_dir)
    quarantined_df = spark.read.schema(records_df.schema).parquet(quarantine_dir)
    append_parquet(
        anti_join_stored(
            records_df, quarantined_df, [*_RECORD_ID_COLUMNS, "raw_text"]
        ).write,
        quarantine_dir,
    )


def _append_accepted_records(
    warehouse: Warehouse, tables: Sequence[Table], classified_df: DataFrame
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda table: warehouse.append(
            table, _filter_inserted(classified_df, table.name)
        ),
        tables,
    )


def _filter_inserted(classified_df: DataFrame, table_name: str) -> DataFrame:
    return classified_df.filter(
        (F.col("table_name") == table_name) & (F.col("outcome") == "inserted")
    )
