"""Tests for merging feeds into warehouse tables and incrementally refreshing the mart."""

import shutil
from datetime import date

import pytest

from tallyhouse.jobs import refresh
from tallyhouse.loading.merges import (
    INCOMPLETE_TRANSACTIONS,
    insert_transactions,
    upsert_transactions,
)
from tallyhouse.plans.marts import build_monthly_summary
from tallyhouse.schema import DEPOSITS, RAW_TABLES, TXN_FEED, WITHDRAWALS
from tallyhouse.sources import partitions
from tallyhouse.sources.warehouse import Warehouse
from tests.datasets import WORKED_EXAMPLE
from tests.support import (
    to_multiset,
    list_data_files,
    create_df,
    collect_tuples,
    write_tables,
)

NOON = "2024-04-01 12:00:00"
LATE_DEPOSIT = (1, NOON, "deposit", 50, 1, "2024-01-20", 1, "12", "EUR", None)
LATE_PLAYER = (1, NOON, 99, "2023-01-01", "vip", "IN")
BACK_DATED_RATE = (1, NOON, "2024-02-20", "RUB", "50")


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return the worked example plus two May deposits, one referencing a player that is not loaded yet."""
    may_deposits = [
        (7, 99, "2024-05-05", 1, "5", "USD"),
        (8, 1, "2024-05-06", 1, "5", "USD"),
    ]
    rows = WORKED_EXAMPLE | {"deposits": WORKED_EXAMPLE["deposits"] + may_deposits}
    return Warehouse(spark, write_tables(tmp_path / "source", rows)).copy(
        RAW_TABLES, str(tmp_path / "tables")
    )


def test_incomplete_rows_are_quarantined_once_and_do_not_block_valid_rows(
    spark, warehouse
):
    incomplete = (0, NOON, "deposit", 50, 1, "2024-01-20", 1, None, "EUR", None)
    feed_df = create_df(spark, TXN_FEED, [incomplete, incomplete, LATE_DEPOSIT])
    assert [insert_transactions(warehouse, feed_df) for _ in range(2)] == [1, 0]
    assert to_multiset(warehouse.read(INCOMPLETE_TRANSACTIONS)) == to_multiset(
        create_df(spark, TXN_FEED, [incomplete])
    )


def test_upsert_clears_emptied_partition_and_skips_unaffected_partitions(
    spark, warehouse
):
    files_before = list_data_files(warehouse.root)
    feed_df = create_df(
        spark,
        TXN_FEED,
        [(1, NOON, "withdrawal", 2, 2, "2024-06-30", 1, "1500", "RUB", None)],
    )
    assert upsert_transactions(warehouse, feed_df) == 1
    assert sorted(
        collect_tuples(warehouse.read(WITHDRAWALS).select("id", "withdrawal_date"))
    ) == [
        (1, date(2024, 1, 5)),
        (2, date(2024, 6, 30)),
    ]
    files_after = list_data_files(warehouse.root)
    assert {path.parent.name for path in files_before ^ files_after} == {
        "month=2024-02-01",
        "month=2024-06-01",
    }
    assert upsert_transactions(warehouse, feed_df) == 0
    assert list_data_files(warehouse.root) == files_after


@pytest.mark.parametrize(
    "feeds, months",
    [
        ({"txn_feed": [LATE_DEPOSIT]}, [date(2024, 1, 1)]),
        ({"player_feed": [LATE_PLAYER]}, [date(2024, 5, 1)]),
        ({"rate_feed": [BACK_DATED_RATE]}, [date(2024, 2, 1)]),
        (
            {"rate_feed": [(1, NOON, "2024-02-20", "USD", "2")]},
            [date(2024, 3, 1), date(2024, 5, 1)],
        ),
        ({"rate_feed": [(1, NOON, "2024-02-20", "USD", "1")]}, []),
    ],
)
def test_refresh_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path, feeds, months
):
    mart_dir = str(tmp_path / "mart")
    feeds = Warehouse(spark, write_tables(tmp_path / "feeds", feeds))
    refresh.write_summary(warehouse, mart_dir)
    files_before = list_data_files(mart_dir)
    assert refresh.refresh_summary(warehouse, feeds, mart_dir) == months
    assert refresh.refresh_summary(warehouse, feeds, mart_dir) == []
    assert {path.parent.name for path in files_before ^ list_data_files(mart_dir)} == {
        f"month={month}" for month in months
    }
    assert to_multiset(refresh.read_summary(spark, mart_dir)) == to_multiset(
        build_monthly_summary(warehouse)
    )


def test_rerun_completes_refresh_interrupted_before_final_insert(
    spark, warehouse, tmp_path, monkeypatch
):
    rows = {
        "txn_feed": [LATE_DEPOSIT],
        "player_feed": [LATE_PLAYER],
        "rate_feed": [BACK_DATED_RATE],
    }
    mart_dir = str(tmp_path / "mart")
    feeds = Warehouse(spark, write_tables(tmp_path / "feeds", rows))
    refresh.write_summary(warehouse, mart_dir)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "append_transactions", raise_interrupted)
        refresh.refresh_summary(warehouse, feeds, mart_dir)
    refresh.refresh_summary(warehouse, feeds, mart_dir)
    assert warehouse.read(DEPOSITS).count() == 9
    assert to_multiset(refresh.read_summary(spark, mart_dir)) == to_multiset(
        build_monthly_summary(warehouse)
    )


@pytest.mark.parametrize(
    "feeds, months",
    [
        ({"player_feed": [LATE_PLAYER]}, {date(2024, 5, 1)}),
        ({"rate_feed": [(1, NOON, "2024-01-20", "RUB", "50")]}, {date(2024, 1, 1)}),
    ],
)
def test_refresh_prunes_partitions_for_new_player_or_rate(
    spark, warehouse, tmp_path, monkeypatch, feeds, months
):
    mart_dir = str(tmp_path / "mart")
    months_read = set()
    original_transactions = refresh.transactions
    refresh.write_summary(warehouse, mart_dir)

    def transactions_spy(warehouse, months):
        months_read.update(months)
        return original_transactions(warehouse, months=months)

    monkeypatch.setattr(refresh, "transactions", transactions_spy)
    refresh.refresh_summary(
        warehouse, Warehouse(spark, write_tables(tmp_path / "feeds", feeds)), mart_dir
    )
    assert months_read == months


def test_refresh_backfills_deposits_of_late_arriving_player(spark, warehouse, tmp_path):
    mart_dir = str(tmp_path / "mart")
    refresh.write_summary(warehouse, mart_dir)
    orphan_deposit = (1, NOON, "deposit", 50, 99, "2024-08-20", 1, "12", "USD", None)
    for name, row in (("txn_feed", orphan_deposit), ("player_feed", LATE_PLAYER)):
        refresh.refresh_summary(
            warehouse,
            Warehouse(spark, write_tables(tmp_path / name, {name: [row]})),
            mart_dir,
        )
    assert to_multiset(refresh.read_summary(spark, mart_dir)) == to_multiset(
        build_monthly_summary(warehouse)
    )


def test_rebuild_drops_partition_with_no_remaining_rows(spark, warehouse, tmp_path):
    mart_dir = str(tmp_path / "mart")
    refresh.write_summary(warehouse, mart_dir)
    date_correction = (1, NOON, "deposit", 8, 1, "2024-06-06", 1, "5", "USD", None)
    upsert_transactions(warehouse, create_df(spark, TXN_FEED, [date_correction]))
    refresh.write_summary(warehouse, mart_dir)
    assert to_multiset(refresh.read_summary(spark, mart_dir)) == to_multiset(
        build_monthly_summary(warehouse)
    )


def test_rerun_restores_partition_lost_in_crash(spark, warehouse, monkeypatch):
    def crash_between_delete_and_rename(_df, path, months, _files):
        shutil.rmtree(f"{path}/month={min(months)}")
        raise InterruptedError

    feed_df = create_df(spark, TXN_FEED, [LATE_DEPOSIT])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(partitions, "replace_months", crash_between_delete_and_rename)
        upsert_transactions(warehouse, feed_df)
    assert upsert_transactions(warehouse, feed_df) == 0
    assert (
        insert_transactions(
            warehouse,
            create_df(spark, TXN_FEED, [(2, NOON, "deposit", 51, *LATE_DEPOSIT[4:])]),
        )
        == 1
    )
    assert warehouse.recover().read(DEPOSITS).count() == 10
