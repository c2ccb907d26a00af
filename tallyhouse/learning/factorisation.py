"""Skew-resistant alternating least squares for implicit feedback (Hu, Koren and Volinsky, ICDM 2008).

Spark's built-in ALS sends the factors of all players of a game to one task, and supports only 32-bit ids. Here
each task solves for its own players' factors and emits only partial sums of each game's normal equations. These
are combined by a regular aggregation, so a game with a billion players costs one row per task.

Player histories are aggregated once. Game factors are broadcast for a typical catalogue, so no iteration
shuffles the histories. If the catalogue is too large to broadcast, they are joined to the player-game pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.workers import map_batches
from tallyhouse.sources.storage import materialize

RANK = 12
CONFIDENCE = 4.0
REGULARISATION = 0.2
ITERATIONS = 6
PAIRS_PER_STEP = 50_000
# Approximate number of games per broadcast (about 10 MB of factors).
GAMES_PER_BROADCAST = 100_000

_UPPER = np.triu_indices(RANK)
# The moments of a vector are the constant 1, the vector itself, and the upper triangle of its outer product.
_MOMENTS = [f"moment_{i}" for i in range(1 + RANK + len(_UPPER[0]))]
_MOMENTS_DDL = ", ".join(f"{name} double" for name in _MOMENTS)


class Factors(NamedTuple):
    """Latent factors of players and games.

    ``tastes`` holds the player factors: ``player_id``, ``tried`` (played game ids) and ``factors``.
    ``traits`` holds the game factors: ``game_id`` and ``factors``.
    """

    tastes: DataFrame
    traits: DataFrame


def factorise(
    played: DataFrame, scratch: str, games_per_broadcast: int = GAMES_PER_BROADCAST
) -> Factors:
    """Fit factors whose dot products approximate 1 for the distinct ``played`` pairs and 0 for all others."""
    initial_factors = [(F.xxhash64("game_id", F.lit(i)) / 2.0**64) for i in range(RANK)]
    game_factors = materialize(
        played.select("game_id")
        .distinct()
        .withColumn("factors", F.array(*initial_factors)),
        scratch,
    )
    if game_factors.count() <= games_per_broadcast:
        played_ids = F.sort_array(F.collect_list("game_id")).alias("tried")
        histories = played.dropna(subset="game_id").groupBy("player_id").agg(played_ids)
        solve_players = partial(
            _solve_players_by_broadcast, materialize(histories, scratch)
        )
    else:
        solve_players = partial(_solve_players_by_join, played)
    for _ in range(ITERATIONS):
        partial_moments = solve_players(
            game_factors, _emit_partial_moments, f"game_id bigint, {_MOMENTS_DDL}"
        )
        moment_sums = materialize(
            partial_moments.groupBy("game_id")
            .sum(*_MOMENTS)
            .toDF("game_id", *_MOMENTS),
            scratch,
        )
        _, *all_players = moment_sums.filter(F.isnull("game_id")).first()
        solve_games = partial(_solve_games, all_players=np.array(all_players))
        game_factors = map_batches(
            moment_sums.filter(F.isnotnull("game_id")),
            solve_games,
            "game_id bigint, factors array<double>",
        )
        game_factors = materialize(game_factors, scratch)
    player_factors = solve_players(
        game_factors,
        _emit_player_factors,
        "player_id bigint, tried array<bigint>, factors array<double>",
    )
    return Factors(materialize(player_factors, scratch), game_factors)


def as_matrix(factors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of factors to a matrix with one row per vector."""
    return factors.flatten().to_numpy().reshape(-1, RANK)


def _solve_players_by_broadcast(
    histories: DataFrame, game_factors: DataFrame, emit, schema: str
) -> DataFrame:
    """Solve for player factors, shipping ``game_factors`` in the task closure to avoid shuffling the histories."""
    games = game_factors.dropna(subset="game_id").toArrow().sort_by("game_id")
    game_ids = games["game_id"].to_numpy()
    factors = as_matrix(games["factors"].combine_chunks())

    def get_game_moments(players: pa.RecordBatch) -> np.ndarray:
        played_ids, inverse_indices = np.unique(
            players["tried"].flatten().to_numpy(), return_inverse=True
        )
        return _compute_moments(factors[np.searchsorted(game_ids, played_ids)])[
            inverse_indices
        ]

    return _solve_players(histories, game_factors, get_game_moments, emit, schema)


def _solve_players_by_join(
    played: DataFrame, game_factors: DataFrame, emit, schema: str
) -> DataFrame:
    """Solve for player factors after joining ``game_factors`` to the player-game pairs."""
    games = F.sort_array(F.collect_list(F.struct("game_id", "factors"))).alias("games")
    games_by_player = (
        lookup_join(played, game_factors, ["game_id"]).groupBy("player_id").agg(games)
    )
    histories = games_by_player.selectExpr(
        "player_id", "games.game_id AS tried", "games.factors AS factors"
    )

    def get_game_moments(players: pa.RecordBatch) -> np.ndarray:
        return _compute_moments(as_matrix(players["factors"].flatten()))

    return _solve_players(histories, game_factors, get_game_moments, emit, schema)


def _solve_players(
    histories: DataFrame,
    game_factors: DataFrame,
    get_game_moments: Callable,
    emit,
    schema: str,
) -> DataFrame:
    """Solve for player factors given ``game_factors``, and ``emit`` rows. A history must have no duplicate games."""
    gram_exprs = [
        f"sum(factors[{row}] * factors[{column}])" for row, column in zip(*_UPPER)
    ]
    global_moments = np.array(
        [*[0] * (1 + RANK), *game_factors.selectExpr(*gram_exprs).first()]
    )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(batch["tried"].value_lengths().to_numpy(), dtype=np.int64)
                // PAIRS_PER_STEP
            )
            boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
            for players in (
                batch[start:end] for start, end in zip(boundaries, boundaries[1:])
            ):
                game_ids = players["tried"].flatten()
                counts = players["tried"].value_lengths().to_numpy()
                observed_moments = np.add.reduceat(
                    get_game_moments(players), np.cumsum(counts) - counts
                )
                yield emit(
                    players["player_id"],
                    counts,
                    game_ids.to_numpy(),
                    _solve_normal_equations(observed_moments, global_moments),
                )

    return map_batches(histories, solve_batches, schema)


def _emit_partial_moments(
    _players: pa.Array,
    counts: np.ndarray,
    games: np.ndarray,
    player_factors: np.ndarray,
) -> pa.RecordBatch:
    """Sum the players' moments by game, adding the total over all these players under a null ``game_id``."""
    moments = _compute_moments(player_factors)
    order = np.argsort(games, kind="stable")
    game_ids, group_starts = np.unique(games[order], return_index=True)
    by_game = np.add.reduceat(
        moments[np.repeat(np.arange(len(counts)), counts)[order]], group_starts
    )
    columns = np.vstack([by_game, moments.sum(axis=0)]).T
    return pa.record_batch(
        [pa.array([*game_ids.tolist(), None], pa.int64()), *columns],
        ["game_id", *_MOMENTS],
    )


def _emit_player_factors(
    players: pa.Array, counts: np.ndarray, games: np.ndarray, player_factors: np.ndarray
) -> pa.RecordBatch:
    played_ids = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), games
    )
    return pa.record_batch(
        {"player_id": players, "tried": played_ids, "factors": list(player_factors)}
    )


def _solve_games(
    batches: Iterator[pa.RecordBatch], all_players: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        factors = _solve_normal_equations(
            np.column_stack(batch.columns[1:]), all_players
        )
        yield pa.record_batch({"game_id": batch["game_id"], "factors": list(factors)})


def _compute_moments(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(vectors)), vectors, vectors[:, _UPPER[0]] * vectors[:, _UPPER[1]]]
    )


def _solve_normal_equations(
    observed_moments: np.ndarray, global_moments: np.ndarray
) -> np.ndarray:
    """Solve for one side's factors from the other side's moments, summed over each row's interactions and globally."""
    matrices = np.zeros((len(observed_moments), RANK, RANK))
    gram_entries = (global_moments + CONFIDENCE * observed_moments)[:, 1 + RANK :]
    matrices[:, _UPPER[0], _UPPER[1]] = matrices[:, _UPPER[1], _UPPER[0]] = gram_entries
    matrices += REGULARISATION * observed_moments[:, 0, None, None] * np.eye(RANK)
    return np.linalg.solve(
        matrices, (1 + CONFIDENCE) * observed_moments[:, 1 : 1 + RANK, None]
    )[:, :, 0]
