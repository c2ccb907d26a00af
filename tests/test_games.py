"""Test game PageRank and bundles (frequent itemsets) against brute-force implementations."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.plans.games import game_bundles, game_flow_rank
from tests.support import (
    to_multiset,
    exact_page_rank,
    fetch_sql_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def borderline(tmp_path_factory):
    """Write bets for 700 players, where one game pair has exactly 2% support and another is one player short."""
    baskets = [(9, 10)] * 14 + [(3, 4)] * 13 + [(3,)] * 673
    bets = [
        (player, game) for player, basket in enumerate(baskets) for game in basket * 2
    ]
    rows = [
        (n, player, "2024-01-01", "1", "USD", 1, game)
        for n, (player, game) in enumerate(bets)
    ]
    return write_tables(tmp_path_factory.mktemp("borderline"), {"games": rows})


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_flow_rank_matches_exact_page_rank(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    bets = fetch_sql_rows(
        data_dir,
        "SELECT player_id, game_id FROM games ORDER BY player_id, game_date, id",
    )
    transitions = [
        (a[1], b[1])
        for a, b in itertools.pairwise(bets)
        if a[0] == b[0] and a[1] != b[1]
    ]
    games = sorted({game for _, game in bets})
    in_degree = Counter(dst for _, dst in transitions)
    out_degree = Counter(src for src, _ in transitions)

    actual = sorted(collect_tuples(game_flow_rank(spark, data_dir)))
    assert [row[:3] for row in actual] == [
        (game, in_degree[game], out_degree[game]) for game in games
    ]
    expected_scores = exact_page_rank(
        games, [(*transition, 1) for transition in transitions]
    )
    np.testing.assert_allclose([row[3] for row in actual], expected_scores, rtol=1e-7)


@pytest.mark.parametrize("dataset", ["small", "medium", "borderline", "empty"])
def test_bundles_match_brute_force_frequent_itemsets(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    players_by_game = defaultdict(set)
    for game, player in fetch_sql_rows(
        data_dir, "SELECT game_id, player_id FROM games"
    ):
        players_by_game[game].add(player)
    all_players = set().union(*players_by_game.values())

    def extend_bundle(bundle, players, candidates):
        shared_players = {game: players & players_by_game[game] for game in candidates}
        frequent_games = [
            game
            for game in candidates
            if len(shared_players[game]) >= 10
            and len(shared_players[game]) * 50 >= len(all_players)
        ]
        for i, game in enumerate(frequent_games):
            if bundle:
                support_count = len(shared_players[game])
                yield ",".join(map(str, [*bundle, game])), len(
                    bundle
                ) + 1, support_count, support_count / len(all_players)
            yield from extend_bundle(
                [*bundle, game], shared_players[game], frequent_games[i + 1 :]
            )

    assert to_multiset(game_bundles(spark, data_dir)) == to_multiset(
        list(extend_bundle([], all_players, sorted(players_by_game)))
    )
