"""Test approximate aggregations against exact results."""

import itertools
from collections import Counter, defaultdict

import pytest

from tallyhouse.plain_sql import statement
from tallyhouse.plans import estimates
from tests.datasets import WORKED_EXAMPLE
from tests.support import fetch_sql_rows, collect_tuples, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write a dataset with far more players than a sketch retains, a few heavy hitters and three providers (two overlap)."""
    players_by_provider = {
        1: range(60_000),
        2: range(40_000, 90_000),
        3: range(100_000, 100_010),
    }
    bets = [
        (player, provider)
        for provider, players in players_by_provider.items()
        for player in players
    ]
    bets += [
        (player, 1)
        for player, count in {5: 50_000, 6: 1_700, 7: 780}.items()
        for _ in range(count)
    ]
    rows_by_table = {
        "games": [
            (n, player, "2024-01-20", "1", "USD", provider, 1)
            for n, (player, provider) in enumerate(bets)
        ],
        "players": [
            (n, "2023-01-01", "vip", "DE" if n < 70_000 else "US")
            for n in range(90_000)
        ],
        "withdrawals": [
            (n, 1, "2024-01-20", 1, f"999999999999999{n}.37", "USD") for n in range(10)
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("crowded"), WORKED_EXAMPLE | rows_by_table
    )


@pytest.fixture(params=["medium", "awkward", "crowded", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_players_are_within_five_percent(spark, data_dir):
    cube_sql = (
        f"SELECT * FROM ({statement('summary_cube')}) WHERE registration_type IS NULL"
    )
    exact = {row[:2]: row[-2:] for row in fetch_sql_rows(data_dir, cube_sql)}
    actual = collect_tuples(estimates.approx_active_players(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(exact.keys())
    for month, country, txn_cnt, player_count in actual:
        assert txn_cnt == exact[month, country][0]
        assert player_count == pytest.approx(exact[month, country][1], rel=0.05, abs=2)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_sql = f"SELECT kind, country, list(amount_usd) FROM ({statement('union_ledger')}) WHERE amount_usd IS NOT NULL"
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, amounts_sql + " GROUP BY ALL")
    }
    actual = collect_tuples(estimates.approx_amount_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(exact.keys())
    for kind, country, txn_cnt, *quantile_estimates in actual:
        values = exact[kind, country]
        assert txn_cnt == len(values) and quantile_estimates == sorted(
            quantile_estimates
        )
        for quantile, estimate in zip(estimates.QUANTILES.values(), quantile_estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) / txn_cnt <= quantile + 0.005
            )
            assert (
                sum(value <= estimate for value in values) / txn_cnt >= quantile - 0.005
            )


def test_heavy_bettors_include_all_frequent_players_and_exclude_infrequent_ones(
    spark, data_dir
):
    bet_counts_sql = "SELECT date_trunc('month', game_date)::DATE, player_id, count(*) FROM games GROUP BY ALL"
    counts = fetch_sql_rows(data_dir, bet_counts_sql)
    exact = {row[:2]: row[2] for row in counts}
    bets_by_month = Counter()
    for month, _, count in counts:
        bets_by_month[month] += count
    actual = collect_tuples(estimates.approx_heavy_bettors(spark, data_dir))
    assert {
        key for key, count in exact.items() if count * 100 >= bets_by_month[key[0]]
    } <= {row[:2] for row in actual}
    for month, player, total_bets, estimate in actual:
        assert total_bets == bets_by_month[month]
        assert (
            exact[month, player]
            >= 0.005 * total_bets
            >= abs(estimate - exact[month, player])
        )


def test_provider_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    players_by_provider = defaultdict(set)
    for provider, player in fetch_sql_rows(
        data_dir, "SELECT provider_id, player_id FROM games"
    ):
        players_by_provider[provider].add(player)
    actual = sorted(collect_tuples(estimates.approx_provider_overlap(spark, data_dir)))
    assert [row[:2] for row in actual] == list(
        itertools.combinations(sorted(players_by_provider), 2)
    )
    for a, b, approx_union, approx_intersection in actual:
        union_size = len(players_by_provider[a] | players_by_provider[b])
        assert (
            abs(approx_union - union_size)
            <= max(2, 0.05 * union_size)
            >= abs(
                approx_intersection
                - len(players_by_provider[a] & players_by_provider[b])
            )
        )
        assert 0 <= approx_intersection <= approx_union
