"""Tests for the strict and lenient CSV loaders. All corrupt records are synthetic."""

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.loading.deliveries import (
    validate_deliveries,
    load_deliveries,
    load_delivery,
    load_raw,
)
from tallyhouse.loading.quarantine import (
    load_folders_leniently,
    load_leniently,
    load_with_quarantine,
)
from tallyhouse.loading.records import extract_data_records
from tallyhouse.schema import CSV_RECORDS, DEPOSITS, PLAYERS, RAW_TABLES
from tallyhouse.sources.warehouse import Warehouse, create_empty_warehouse
from tests.datasets import WORKED_EXAMPLE
from tests.row_by_row import lenient_load, strict_load
from tests.support import (
    to_multiset,
    read_warehouse_rows,
    read_tables,
    collect_tuples,
    write_delivery,
    write_tables,
)

DAY = date(2024, 4, 1)
NEW_PLAYER = {"players": [(6, "2024-01-01", "vip", "IN")]}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a shared warehouse loaded with the worked example. Tests must leave it unchanged."""
    warehouse = create_empty_warehouse(spark)
    load_delivery(
        warehouse,
        write_delivery(tmp_path_factory.mktemp("first") / "in", WORKED_EXAMPLE),
        DAY,
    )
    return warehouse


def test_load_delivery_writes_typed_rows_and_is_idempotent(
    spark, loaded, worked_example, tmp_path
):
    reload_report = load_delivery(
        loaded, write_delivery(tmp_path / "in", WORKED_EXAMPLE), DAY
    )
    assert reload_report.accepted and not any(reload_report.inserted.values())
    assert reload_report.offered == {
        name: len(rows) for name, rows in WORKED_EXAMPLE.items()
    }
    assert read_warehouse_rows(loaded) == read_warehouse_rows(
        Warehouse(spark, worked_example)
    )


@pytest.mark.parametrize(
    "table, text, problem",
    [
        (
            "games",
            "9,1,2024-01-01,1,USD,1\n",
            "1 malformed records, the first on line 2 (field_count)",
        ),
        ("games", "\n\n", "2 malformed records, the first on line 2 (field_count)"),
        (
            "deposits",
            '1,1,2024-01-09,1,"1,50",EUR\n',
            "1 malformed records, the first on line 2 (type:amount)",
        ),
        (
            "players",
            "7,2024-01-01,vip,USA\n",
            "1 malformed records, the first on line 3 (length:country)",
        ),
        (
            "deposits",
            "9,99,2024-01-09,1,1,EUR\n",
            "1 new records with an unknown player_id, the first on line 2",
        ),
        (
            "games_map",
            "2,Cards,9\n2,Cards,1\n",
            "1 new records with an unknown provider_id, the first on line 2",
        ),
    ],
)
def test_invalid_record_rejects_entire_delivery(
    spark, loaded, worked_example, tmp_path, table, text, problem
):
    report = load_delivery(
        loaded, write_delivery(tmp_path / "in", NEW_PLAYER, **{table: text}), DAY
    )
    assert report.problems == [f"{table}.csv has {problem}"]
    assert read_warehouse_rows(loaded) == read_warehouse_rows(
        Warehouse(spark, worked_example)
    )


@pytest.mark.parametrize(
    "content", ["id,name\n3,Café\n".encode("latin-1"), b"id,name\r3,Three\r4,Four\r"]
)
def test_rejects_unsupported_encodings_and_line_endings(loaded, tmp_path, content):
    delivery_dir = write_delivery(tmp_path / "in", {})
    (tmp_path / "in" / "providers_map.csv").write_bytes(content)
    (problem,) = load_delivery(loaded, delivery_dir, DAY).problems
    assert problem.startswith("providers_map.csv has 1 malformed records")


@pytest.mark.parametrize(
    "first_lines, line", [('id,"name', 1), ('id,name\n3,"open', 2)]
)
def test_rejects_unclosed_quote_regardless_of_file_size(
    loaded, tmp_path, first_lines, line
):
    delivery_dir = write_delivery(tmp_path / "in", {})
    (tmp_path / "in" / "providers_map.csv").write_text(first_lines + "\n4,Four" * 1_500)
    report = load_delivery(loaded, delivery_dir, DAY)
    assert report.problems == [
        f"providers_map.csv has 1 malformed records, the first on line {line} (open_quote)"
    ]
    assert report.offered["providers_map"] == 1_501


def test_skips_archived_header_even_if_malformed(spark, tmp_path):
    files = [
        (header, size)
        for size in (5, 999, 1_000, 1_500)
        for header in ('id,"name', "id\rname")
    ]
    records = []
    for month, (header, size) in enumerate(files, 1):
        day = date(2025, month, 1)
        records += [(day, table.file_name, header) for table in RAW_TABLES]
        records += [
            (day, "providers_map.csv", f"{month}{i:04},name") for i in range(size)
        ]
    data_dir = write_tables(
        tmp_path,
        {"csv_records": [(index, *record) for index, record in enumerate(records)]},
    )
    audit_df = (
        load_raw(spark, data_dir)
        .filter("table_name = 'providers_map'")
        .select("accepted", "offered", "inserted")
    )
    assert collect_tuples(audit_df) == [(True, size, size) for _, size in files]


def test_quarantine_keeps_distinct_records_with_same_line_and_date(spark, tmp_path):
    warehouse = create_empty_warehouse(spark)
    quarantine_dir = str(tmp_path / "quarantine")
    for name, text in (("morning", '1,"open\n2,Two'), ("evening", "junk")):
        load_folders_leniently(
            warehouse,
            {DAY: write_delivery(tmp_path / name, {}, providers_map=text)},
            quarantine_dir,
        )
    quarantine_df = spark.read.parquet(quarantine_dir).select("raw_text", "reason")
    assert to_multiset(quarantine_df) == to_multiset(
        [('1,"open', "open_quote"), ("junk", "field_count")]
    )
    assert warehouse.row_counts()["providers_map"] == 1


def test_reports_absent_and_empty_files_as_missing(loaded, tmp_path):
    assert len(load_delivery(loaded, str(tmp_path / "nowhere"), DAY).problems) == len(
        RAW_TABLES
    )
    delivery_dir = write_delivery(tmp_path / "in", NEW_PLAYER)
    (tmp_path / "in" / "games.csv").write_text("")
    assert load_delivery(loaded, delivery_dir, DAY).problems == ["games.csv is missing"]


def test_skips_existing_key_even_with_invalid_foreign_key(
    spark, loaded, worked_example, tmp_path
):
    report = load_delivery(
        loaded,
        write_delivery(tmp_path / "in", {}, deposits="1,99,2020-01-01,1,5,USD\n"),
        DAY,
    )
    assert report.accepted
    assert read_warehouse_rows(loaded) == read_warehouse_rows(
        Warehouse(spark, worked_example)
    )


def test_deduplication_keeps_first_record_across_file_splits(
    spark, session_with, tmp_path
):
    deposits = [
        (key, 1, "2024-01-01", 1, f"{version}.005", "USD")
        for version in range(1, 90)
        for key in (1, 2)
    ]
    warehouse = create_empty_warehouse(spark)
    with session_with({"spark.sql.files.maxPartitionBytes": "500"}):
        load_delivery(
            warehouse,
            write_delivery(tmp_path / "in", WORKED_EXAMPLE | {"deposits": deposits}),
            DAY,
        )
    assert (
        collect_tuples(warehouse.read(DEPOSITS).select("amount"))
        == [(Decimal("1.01"),)] * 2
    )


@pytest.mark.parametrize("tables_written", [1, 4, 6])
def test_rerun_completes_interrupted_load(
    spark, worked_example, tmp_path, tables_written
):
    warehouse = create_empty_warehouse(spark)
    delivery_dir = write_delivery(tmp_path / "in", WORKED_EXAMPLE)
    for delivery in validate_deliveries(warehouse, {DAY: delivery_dir}):
        delivery.store(RAW_TABLES[:tables_written])
    report = load_delivery(Warehouse(spark, warehouse.root), delivery_dir, DAY)
    assert set(report.inserted) == {table.name for table in RAW_TABLES[tables_written:]}
    assert read_warehouse_rows(warehouse) == read_warehouse_rows(
        Warehouse(spark, worked_example)
    )


def test_ignores_uncommitted_output_from_killed_load(spark, worked_example, tmp_path):
    warehouse = create_empty_warehouse(spark)
    staging_dir = Path(
        warehouse.path(PLAYERS), "_temporary", "0", "task_202404010000_0001_m_000000"
    )
    staging_dir.mkdir(parents=True)
    shutil.copy(
        Warehouse(spark, worked_example).path(PLAYERS),
        staging_dir / "part-00000.parquet",
    )
    load_delivery(warehouse, write_delivery(tmp_path / "in", WORKED_EXAMPLE), DAY)
    assert read_warehouse_rows(warehouse) == read_warehouse_rows(
        Warehouse(spark, worked_example)
    )


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_strict_loader_matches_reference_implementation(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = [
        (
            day,
            name,
            accepted,
            input_counts[name],
            sum(row[-1] == day for row in rows),
            len(rows),
        )
        for day, accepted, input_counts, tables in strict_load(
            read_tables(data_dir)["csv_records"]
        )
        for name, rows in tables.items()
    ]
    assert to_multiset(load_raw(spark, data_dir)) == to_multiset(expected)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_primary_and_foreign_key_checks_ignore_rejected_deliveries(
    spark, session_with, tmp_path, threshold
):
    def make_deposit(key, player_id, amount):
        return (key, player_id, "2024-01-01", 1, amount, "USD")

    player_1, player_2 = ((key, "2024-01-01", "vip", "DE") for key in (1, 2))
    backlog = [
        {
            "providers_map": [(1, "Bank")],
            "players": [player_1],
            "deposits": [make_deposit(1, 1, 10)],
        },
        {
            "players": [player_2],
            "deposits": [make_deposit(2, 2, 20), make_deposit(3, 99, 20)],
        },
        {"deposits": [make_deposit(2, 2, 30), make_deposit(4, 2, 30)]},
        {
            "deposits": [
                make_deposit(1, 99, 40),
                make_deposit(2, 1, 40),
                make_deposit(2, 99, 41),
            ]
        },
        {"deposits": [make_deposit(2, 99, 50)]},
        {"players": [player_2], "deposits": [make_deposit(3, 2, 60)]},
        {"deposits": [make_deposit(3, 99, 70), make_deposit(4, 2, 70)]},
    ]
    delivery_dirs = {
        date(2024, n, 1): write_delivery(tmp_path / str(n), rows)
        for n, rows in enumerate(backlog, 1)
    }
    warehouse = create_empty_warehouse(spark)
    with session_with({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        reports = list(load_deliveries(warehouse, delivery_dirs))
    assert [report.accepted for report in reports] == [
        True,
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    assert reports[2].problems == [
        "deposits.csv has 2 new records with an unknown player_id, the first on line 2"
    ]
    assert [report.inserted["deposits"] for report in reports] == [1, 0, 0, 1, 0, 1, 1]
    assert sorted(collect_tuples(warehouse.read(DEPOSITS).select("id", "amount"))) == [
        (1, 10),
        (2, 40),
        (3, 60),
        (4, 70),
    ]


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_lenient_loader_matches_reference_implementation(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    outcomes, _ = lenient_load(read_tables(data_dir)["csv_records"])
    assert to_multiset(load_with_quarantine(spark, data_dir)) == to_multiset(outcomes)


def test_incremental_lenient_load_populates_tables_and_quarantine(
    spark, session_with, awkward, tmp_path
):
    archive = read_tables(awkward)["csv_records"]
    outcomes, tables = lenient_load(archive)
    warehouse = create_empty_warehouse(spark)
    records_df = extract_data_records(Warehouse(spark, awkward).read(CSV_RECORDS))
    with session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch_filter in (
            "delivery_date < '2025-03-01'",
            "delivery_date >= '2025-03-01'",
        ):
            load_leniently(
                warehouse, records_df.filter(batch_filter), str(tmp_path / "quarantine")
            )

    assert read_warehouse_rows(warehouse, "delivery_date") == {
        name: to_multiset(rows) for name, rows in tables.items()
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    raw_text_by_id = {record_id: text for record_id, _, _, text in archive}
    assert to_multiset(
        quarantine_df.select("record_id", "raw_text", "outcome")
    ) == to_multiset(
        [
            (key, raw_text_by_id[key], outcome)
            for key, _, _, outcome in outcomes
            if outcome in ("malformed", "orphan")
        ]
    )
    reasons = {reason for (reason,) in collect_tuples(quarantine_df.select("reason"))}
    assert {
        "field_count",
        "type:amount",
        "length:country",
        "parent:player_id",
    } <= reasons and "" not in reasons
