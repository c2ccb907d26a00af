"""Helpers for writing test tables and deliveries and for comparing results."""

from __future__ import annotations

import csv
import itertools
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.plain_sql import statement
from tallyhouse.schema import (
    CSV_RECORDS,
    ERASURE_REQUESTS,
    PAYOUTS,
    PLAYER_FEED,
    RATE_FEED,
    RAW_TABLES,
    TXN_FEED,
)

TABLES = (
    *RAW_TABLES,
    TXN_FEED,
    PLAYER_FEED,
    RATE_FEED,
    CSV_RECORDS,
    PAYOUTS,
    ERASURE_REQUESTS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
}
# DuckDB returns integer sums as 128-bit HUGEINT.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "HUGEINT": "bigint",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def create_arrow_table(table, rows) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Dates, timestamps and decimals may be given as strings."""
    columns = {
        field.name: pa.array(
            [None if row[i] is None else str(row[i]) for row in rows], pa.string()
        )
        for i, field in enumerate(table.fields)
    }
    return pa.table(columns).cast(
        pa.schema({field.name: _ARROW_TYPES[field.type] for field in table.fields})
    )


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def write_tables(data_dir: Path, rows_by_table: dict) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_tables(data_dir: str) -> dict:
    return {
        table.name: collect_tuples(pq.read_table(f"{data_dir}/{table.name}.parquet"))
        for table in TABLES
    }


def write_delivery(delivery_dir: Path, rows_by_table: dict, **extra_text: str) -> str:
    """Write one CSV file per raw table with a header and its rows, then append any extra text verbatim."""
    delivery_dir.mkdir(parents=True)
    for table in RAW_TABLES:
        with open(
            delivery_dir / table.file_name, "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator="\n").writerows(
                [table.columns, *rows_by_table.get(table.name, [])]
            )
            file.write(extra_text.get(table.name, ""))
    return str(delivery_dir)


def collect_tuples(data) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(data) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(data if isinstance(data, list) else collect_tuples(data))


def read_warehouse_rows(warehouse, *lineage_columns: str) -> dict[str, Counter]:
    return {
        table.name: to_multiset(warehouse.read(table, *lineage_columns))
        for table in RAW_TABLES
    }


def list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def exact_page_rank(nodes, edges, damping: float = 0.85) -> np.ndarray:
    """Solve the PageRank linear system and return the scores in the order of ``nodes``."""
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(index), len(index)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(len(index)) - damping * transition_matrix.T,
        np.full(len(index), 1 - damping) / len(index),
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class StageMetrics(NamedTuple):
    shuffled_rows: int
    shuffled_bytes: int
    written_bytes: int


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the Spark stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long-running session, skipped stages are the first to be evicted from the status store.
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.append(
                StageMetrics(
                    stage.shuffleWriteRecords(),
                    stage.shuffleWriteBytes(),
                    stage.outputBytes(),
                )
            )


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB over ``data_dir`` and return the schema (using Spark type names) and the rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        if Path(data_dir, "documents.parquet").exists():
            connection.execute(
                f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
            )
        result = connection.execute(sql)
        dtypes = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return dtypes, result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def assert_matches_definition(result_df, query_name: str, data_dir: str) -> None:
    assert_matches_sql(result_df, statement(query_name), data_dir)


def assert_matches_sql(result_df, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the schema and rows returned by ``sql``. Only doubles are compared approximately."""
    expected_dtypes, expected = run_sql(data_dir, sql)
    assert result_df.dtypes == expected_dtypes
    double_indices = [
        i for i, (_, dtype) in enumerate(result_df.dtypes) if dtype == "double"
    ]

    def get_row_key(row):
        return tuple(value for i, value in enumerate(row) if i not in double_indices)

    actual = collect_tuples(result_df)
    actual_keys = Counter(map(get_row_key, actual))
    expected_keys = Counter(map(get_row_key, expected))
    assert (list(actual_keys - expected_keys), list(expected_keys - actual_keys)) == (
        [],
        [],
    )
    expected_by_key = {get_row_key(row): row for row in expected}
    for row, i in itertools.product(actual, double_indices):
        expected_value = expected_by_key[get_row_key(row)][i]
        assert row[i] == (
            None if expected_value is None else pytest.approx(expected_value, rel=1e-12)
        )
