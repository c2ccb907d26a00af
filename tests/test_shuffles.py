"""Test query shuffle volume with automatic broadcast joins disabled."""

import pytest

from tallyhouse.learning.factorisation import factorise
from tallyhouse.loading.merges import upsert_transactions
from tallyhouse.plans import players
from tallyhouse.quality import incoming
from tallyhouse.schema import BETS, TRANSACTION_TABLES, TXN_FEED
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_definition,
    stages_run,
    collect_tuples,
    write_tables,
)

STORED_BETS = 20_000


@pytest.fixture(autouse=True)
def without_broadcasts(session_with):
    with session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write one month of bets and a feed with ten updates and two inserts."""
    bets = [
        (n, n % 499, f"2024-01-{n % 28 + 1:02}", "1", "USD", 1, n % 101)
        for n in range(STORED_BETS)
    ]
    feed = [
        (n, "2024-04-01 12:00:00", "bet", n * 2_000, 1, "2024-01-01", 1, "2", "USD", 1)
        for n in range(12)
    ]
    catalogue = [(n, f"game {n}", 1) for n in range(101)]
    return write_tables(
        tmp_path_factory.mktemp("bets"),
        {"games": bets, "txn_feed": feed, "games_map": catalogue},
    )


def test_upsert_shuffles_stored_rows_only_to_rewrite_their_partition(spark, data_dir):
    source = Warehouse(spark, data_dir)
    warehouse = source.copy(TRANSACTION_TABLES)
    with stages_run(spark) as stages:
        assert [
            upsert_transactions(warehouse, source.read(TXN_FEED)) for _ in range(2)
        ] == [12, 0]
    assert (
        STORED_BETS < sum(stage.shuffled_rows for stage in stages) < STORED_BETS + 500
    )


def test_ignored_corrections_shuffles_only_stored_rows_matching_feed_keys(
    spark, data_dir
):
    with stages_run(spark) as stages:
        assert_matches_definition(
            incoming.ignored_corrections(spark, data_dir),
            "ignored_corrections",
            data_dir,
        )
    assert 0 < sum(stage.shuffled_rows for stage in stages) < 500


def test_ignored_corrections_does_not_shuffle_rows_with_unique_keys(spark, tmp_path):
    id_amount_pairs = [(n, "1") for n in range(20_000)] + [
        (7, "2"),
        (900, "1"),
        (900, "3"),
        (5_000, "1"),
    ]
    feed = [
        (
            seq_no,
            "2024-04-01 12:00:00",
            "bet",
            bet_id,
            1,
            "2024-01-01",
            1,
            amount,
            "USD",
            1,
        )
        for seq_no, (bet_id, amount) in enumerate(id_amount_pairs)
    ]
    bets = [(n, 1, "2024-01-01", "4", "USD", 1, 1) for n in (900, 12_000, 30_000)]
    input_dir = write_tables(tmp_path, {"games": bets, "txn_feed": feed + feed[-4:]})
    with stages_run(spark) as stages:
        assert_matches_definition(
            incoming.ignored_corrections(spark, input_dir),
            "ignored_corrections",
            input_dir,
        )
    assert 0 < sum(stage.shuffled_rows for stage in stages) < len(feed) / 10


@pytest.mark.parametrize("tasks", [10, 20])
def test_betting_streaks_partition_count_scales_with_bet_count(spark, data_dir, tasks):
    streaks_df = players.betting_streaks(
        spark, data_dir, bets_per_task=STORED_BETS // tasks
    )
    assert streaks_df.rdd.getNumPartitions() == tasks
    assert_matches_definition(streaks_df, "betting_streaks", data_dir)


def test_uniqueness_check_shuffles_only_incoming_ids(spark, data_dir):
    with stages_run(spark) as stages:
        assert_matches_definition(
            incoming.check_unique(spark, data_dir), "check_unique", data_dir
        )
    assert 0 < sum(stage.shuffled_rows for stage in stages) < 500


def test_factorise_shuffles_histories_once_and_matches_join_strategy(
    spark, data_dir, tmp_path
):
    interactions_df = (
        Warehouse(spark, data_dir).read(BETS).select("player_id", "game_id")
    )
    with stages_run(spark) as stages:
        broadcast_result = sorted(
            collect_tuples(factorise(interactions_df, str(tmp_path)).tastes)
        )
    assert 0 < sum(stage.shuffled_rows for stage in stages) < STORED_BETS
    join_result = sorted(
        collect_tuples(
            factorise(interactions_df, str(tmp_path), games_per_broadcast=100).tastes
        )
    )
    assert broadcast_result == [
        (player_id, games_played, pytest.approx(factors, abs=1e-9))
        for player_id, games_played, factors in join_result
    ]
