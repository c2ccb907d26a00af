"""Tests for player erasure and small-file compaction."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.jobs.compaction import compact_transactions, file_sizes_by_month
from tallyhouse.jobs.erasure import FIRST_PLACEHOLDER_ID, erase_players
from tallyhouse.plans.marts import build_monthly_summary
from tallyhouse.schema import DEPOSITS, ERASURE_REQUESTS, RAW_TABLES
from tallyhouse.sources.warehouse import Warehouse
from tests.datasets import WORKED_EXAMPLE
from tests.support import to_multiset, list_data_files, create_df, write_tables

JANUARY, FEBRUARY, MAY = (date(2024, month, 1) for month in (1, 2, 5))
ERASED_PLAYER_IDS = {2, 4, 99}


@pytest.fixture
def source(spark, tmp_path):
    """Return the worked example plus two orphan deposits, one whose player ID collides with the first placeholder."""
    orphans = [
        (7, 99, "2024-05-05", 1, "5", "USD"),
        (8, FIRST_PLACEHOLDER_ID + 1, "2024-06-06", 1, "5", "USD"),
    ]
    requests = [
        (i, player_id, "2026-01-01 00:00")
        for i, player_id in enumerate([*ERASED_PLAYER_IDS, 2, None])
    ]
    rows = WORKED_EXAMPLE | {
        "deposits": WORKED_EXAMPLE["deposits"] + orphans,
        "erasure_requests": requests,
    }
    return Warehouse(spark, write_tables(tmp_path / "source", rows))


def read_player_ids_from_files(warehouse) -> set[int]:
    tables = [pq.ParquetFile(path).read() for path in list_data_files(warehouse.root)]
    id_cols = [
        (table, "id" if "registration_date" in table.column_names else "player_id")
        for table in tables
    ]
    return {
        player_id
        for table, col in id_cols
        if col in table.column_names
        for player_id in table[col].to_pylist()
    }


def test_erasure_rewrites_only_affected_partitions_and_preserves_mart(source):
    warehouse = source.copy(RAW_TABLES)
    files_before = list_data_files(warehouse.root)
    rewritten_months = erase_players(warehouse, source.read(ERASURE_REQUESTS))
    assert rewritten_months == {
        "deposits": [JANUARY, MAY],
        "withdrawals": [FEBRUARY],
        "games": [],
    }
    files_after = list_data_files(warehouse.root)
    expected = {
        "players.parquet",
        *(f"month={month}" for month in (JANUARY, FEBRUARY, MAY)),
    }
    assert {path.parent.name for path in files_before - files_after} == expected
    assert not read_player_ids_from_files(warehouse) & ERASED_PLAYER_IDS
    assert to_multiset(build_monthly_summary(warehouse)) == to_multiset(
        build_monthly_summary(source)
    )
    assert (
        main(
            [
                "erase",
                "--tables",
                warehouse.root,
                "--requests",
                source.path(ERASURE_REQUESTS),
            ]
        )
        == 0
    )
    assert list_data_files(warehouse.root) == files_after


def test_rerun_completes_interrupted_erasure(source, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    warehouse = source.copy(RAW_TABLES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "replace_all", raise_interrupted)
        erase_players(warehouse, source.read(ERASURE_REQUESTS))
    erase_players(warehouse, source.read(ERASURE_REQUESTS))
    assert not read_player_ids_from_files(warehouse) & ERASED_PLAYER_IDS
    assert to_multiset(build_monthly_summary(warehouse)) == to_multiset(
        build_monthly_summary(source)
    )


def test_compaction_rewrites_only_partitions_with_multiple_small_files(spark, source):
    warehouse = source.copy(RAW_TABLES)
    for deposit_id in (50, 51):
        warehouse.append(
            DEPOSITS,
            create_df(spark, DEPOSITS, [(deposit_id, 1, "2024-01-20", 1, "12", "EUR")]),
        )
    rows_before = to_multiset(warehouse.read(DEPOSITS))
    files_before = list_data_files(warehouse.root)
    assert compact_transactions(warehouse) == {
        "deposits": [JANUARY],
        "withdrawals": [],
        "games": [],
    }
    files_after = list_data_files(warehouse.root)
    assert [path.parent for path in files_after - files_before] == [
        Path(warehouse.path(DEPOSITS), f"month={JANUARY}")
    ]
    assert (
        len(files_before - files_after) == 3
        and to_multiset(warehouse.read(DEPOSITS)) == rows_before
    )
    assert main(["compact", "--tables", warehouse.root]) == 0
    assert list_data_files(warehouse.root) == files_after


def test_compaction_splits_large_partition_into_multiple_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path)).create()
    exprs = ["id", "xxhash64(id)", "DATE '2024-01-05'", "1L", "decimal(id)", "'USD'"]
    for start in range(0, 20_000, 5_000):
        warehouse.append(
            DEPOSITS,
            spark.range(start, start + 5_000)
            .selectExpr(*exprs)
            .toDF(*DEPOSITS.columns),
        )
    for deposit_id in (-1, -2):
        warehouse.append(
            DEPOSITS,
            create_df(spark, DEPOSITS, [(deposit_id, 1, "2024-01-20", 1, "12", "EUR")]),
        )
    compact_transactions(warehouse, small_bytes=15_000)
    sizes = file_sizes_by_month(warehouse, DEPOSITS)[JANUARY]
    assert len(sizes) > 1 and min(sizes) >= 15_000
    assert warehouse.read(DEPOSITS).count() == 20_002
