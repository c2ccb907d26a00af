"""Parse raw CSV records into typed rows.

Records from all seven files are parsed in one pass. The output schema is the union of all tables' fields;
columns that do not belong to a record's table are null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import trim_to_length, parse, split_fields
from tallyhouse.operators.frames import union_by_name
from tallyhouse.schema import (
    CSV_RECORDS,
    CURRENCY_RATES,
    RAW_TABLES,
    TRANSACTION_COLUMNS,
    TRANSACTION_TABLES,
    Field,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse

MAX_FIELDS = max(len(table.fields) for table in RAW_TABLES)
# Composite key shared by all tables. The numeric column comes first because it makes sorting by key cheap.
RECORD_KEY = ["key_number", "key_text", "table_name"]


def case_by_table(
    expr_fn: Callable[[Table], str | int | None], tables: Sequence[Table] = RAW_TABLES
) -> Column:
    """Build a CASE on ``table_name`` from the SQL that ``expr_fn`` returns for each table, defaulting to null."""
    cases = [
        f"WHEN '{table.name}' THEN {expr_fn(table)}"
        for table in tables
        if expr_fn(table) is not None
    ]
    return F.expr(f"CASE table_name {' '.join(cases)} END")


def extract_data_records(
    records_df: DataFrame, tables: Sequence[Table] = RAW_TABLES
) -> DataFrame:
    """Return the archived records for ``tables`` with ``table_name`` added and each file's header removed.

    Fields are mapped by position, so the first record is skipped regardless of its content.
    """
    filtered_df = records_df.filter(
        F.col("file_name").isin(*[table.file_name for table in tables])
    )
    return with_table_name(
        filtered_df.join(
            F.broadcast(headers(records_df, tables)), "record_id", "left_anti"
        )
    )


def headers(records_df: DataFrame, tables: Sequence[Table] = RAW_TABLES) -> DataFrame:
    """Return the first ``record_id`` of each archived file for ``tables``. There are at most seven per day."""
    filtered_df = records_df.filter(
        F.col("file_name").isin(*[table.file_name for table in tables])
    )
    return filtered_df.groupBy("delivery_date", "file_name").agg(
        F.min("record_id").alias("record_id")
    )


def with_table_name(df: DataFrame) -> DataFrame:
    """Replace ``file_name`` with the name of the file's target table."""
    return df.withColumn("table_name", F.substring_index("file_name", ".", 1)).drop(
        "file_name"
    )


def split_records(records_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array, which is null unless the record is valid UTF-8 with the expected field count."""
    text = F.col("raw_text")
    is_well_formed = (
        F.size("fields") == case_by_table(lambda table: len(table.fields))
    ) & F.is_valid_utf8(text)
    return records_df.withColumn("fields", split_fields(text)).withColumn(
        "fields", F.when(is_well_formed, F.col("fields"))
    )


def cast_records(
    records_df: DataFrame, tables: Sequence[Table] = RAW_TABLES
) -> DataFrame:
    """Add a typed column for each field of ``tables``, and a ``faults`` column of validation errors.

    ``faults`` is empty for a valid record. Otherwise it is ``open_quote`` if a record read from a file has
    that flag, or ``field_count``, or a comma-separated list of ``type:<column>`` and ``length:<column>``.
    """
    fields = list(dict.fromkeys(field for table in tables for field in table.fields))
    text_exprs = [f"{_field_text_sql(field)} AS {field.name}_text" for field in fields]
    typed_columns = [
        _cast_field(field, F.col(f"{field.name}_text")).alias(field.name)
        for field in fields
    ]
    errors = F.expr(f"concat_ws(',', {', '.join(map(_field_violation_sql, fields))})")
    errors = F.when(F.isnull("fields"), "field_count").otherwise(errors)
    if "open_quote" in records_df.columns:
        errors = F.when(F.col("open_quote"), "open_quote").otherwise(errors)
    return (
        split_records(records_df)
        .withColumn("table_no", case_by_table(RAW_TABLES.index))
        .selectExpr("*", *text_exprs)
        .select("*", *typed_columns)
        # The explode blocks predicate pushdown on faults, which would repeat the parsing for every reference.
        .select(
            *records_df.columns,
            *[field.name for field in fields],
            F.explode(F.array(errors)).alias("faults"),
        )
    )


def with_record_key(typed_df: DataFrame) -> DataFrame:
    """Add the ``RECORD_KEY`` columns. The records must have been cast for all seven tables."""
    return typed_df.withColumns(
        {
            "key_number": case_by_table(_key_number_sql),
            "key_text": case_by_table(_key_text_sql),
        }
    )


def read_stored_keys(
    warehouse: Warehouse, tables: Sequence[Table] = RAW_TABLES
) -> DataFrame:
    """Return the ``RECORD_KEY`` of every stored row."""
    return union_by_name(
        warehouse.read(table)
        .selectExpr(_key_number_sql(table), _key_text_sql(table), f"'{table.name}'")
        .toDF(*RECORD_KEY)
        for table in tables
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the delivered records into positional text fields and flag whether each is well-formed."""
    records_df = split_records(
        extract_data_records(Warehouse(spark, data_dir).read(CSV_RECORDS))
    )
    return records_df.select(
        "record_id",
        "delivery_date",
        "table_name",
        F.isnotnull("fields").alias("well_shaped"),
        *[
            F.get("fields", index).alias(f"field_{index + 1}")
            for index in range(MAX_FIELDS)
        ],
    )


def violations(records_df: DataFrame) -> DataFrame:
    """Return one row per missing file, malformed record, type error and length violation in the deliveries."""
    error_parts = F.split("fault", ":")
    record_violations_df = (
        cast_records(extract_data_records(records_df))
        .filter(F.col("faults") != "")
        .select(
            "delivery_date",
            "table_name",
            "record_id",
            F.explode(F.split("faults", ",")).alias("fault"),
        )
        .withColumns({"column_name": F.get(error_parts, 1), "rule": error_parts[0]})
        .drop("fault")
    )
    expected_files = [table.file_name for table in RAW_TABLES]
    delivered_files = F.collect_set(
        F.when(F.col("file_name").isin(*expected_files), F.col("file_name"))
    )
    missing_files_df = (
        records_df.groupBy("delivery_date")
        .agg(
            F.explode(F.array_except(F.lit(expected_files), delivered_files)).alias(
                "file_name"
            )
        )
        .withColumn("rule", F.lit("missing_file"))
    )
    return union_by_name([record_violations_df, with_table_name(missing_files_df)])


def csv_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CSV violations that would make the loader reject a delivery, except foreign key violations."""
    return violations(Warehouse(spark, data_dir).read(CSV_RECORDS))


def csv_typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of the three transaction files, cast to a common schema."""
    records_df = extract_data_records(
        Warehouse(spark, data_dir).read(CSV_RECORDS), TRANSACTION_TABLES
    )
    return (
        cast_records(records_df, TRANSACTION_TABLES)
        .filter(F.col("faults") == "")
        .withColumn(
            "kind", case_by_table(lambda table: f"'{table.kind}'", TRANSACTION_TABLES)
        )
        .withColumn(
            "txn_date",
            case_by_table(lambda table: table.date_column, TRANSACTION_TABLES),
        )
        .select("record_id", "delivery_date", *TRANSACTION_COLUMNS)
    )


def _key_number_sql(table: Table) -> str:
    """Return SQL for the numeric part of the record key: the id, or the date for a currency rate."""
    return "bigint(unix_date(date))" if table is CURRENCY_RATES else "id"


def _key_text_sql(table: Table) -> str:
    return "currency" if table is CURRENCY_RATES else "''"


def _field_text_sql(field: Field) -> str:
    """Return SQL that extracts a field's text by its position in the record's table, or null if it is absent."""
    positions = [
        table.fields.index(field) if field in table.fields else MAX_FIELDS
        for table in RAW_TABLES
    ]
    return f"get(fields, get(array{tuple(positions)}, table_no))"


def _cast_field(field: Field, text: Column) -> Column:
    """Cast ``text`` to the field's type, returning null on a type or length violation."""
    return (
        trim_to_length(text, field.max_length)
        if field.max_length
        else parse(text, field.type)
    )


def _field_violation_sql(field: Field) -> str:
    rule = "length" if field.max_length else "type"
    return f"if({field.name} IS NULL AND {field.name}_text IS NOT NULL, '{rule}:{field.name}', NULL)"
