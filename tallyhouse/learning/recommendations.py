"""Recommend unplayed games to each player using matrix factorisation."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.learning.factorisation import GAMES_PER_BROADCAST, as_matrix, factorise
from tallyhouse.learning.features import filter_before_cutoff
from tallyhouse.operators.frames import from_rows, union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.workers import map_batches
from tallyhouse.plans.staging import transactions
from tallyhouse.schema import BETS, GAMES_MAP
from tallyhouse.sources.storage import materialize, scratch_folder
from tallyhouse.sources.warehouse import Warehouse

CUTOFF = date(2025, 10, 1)
# Number of scores a task holds in memory at a time.
SCORES_PER_STEP = 4_000_000


def recommend(
    played: DataFrame, top_k: int = 5, games_per_broadcast: int = GAMES_PER_BROADCAST
) -> DataFrame:
    """Return the ``top_k`` unplayed games for each player, given distinct ``player_id`` and ``game_id`` pairs.

    Every game is scored for every player, so a player who has played nearly all of them still gets the rest.
    """
    spark = played.sparkSession
    with scratch_folder(spark) as scratch:
        played = materialize(played, scratch)
        if played.isEmpty():
            return from_rows(
                spark,
                [],
                "player_id bigint, place bigint, game_id bigint, score double",
            )
        player_factors, game_factors = factorise(played, scratch, games_per_broadcast)
        num_shards = -(-game_factors.count() // games_per_broadcast)
        shard_id = F.pmod(F.xxhash64("game_id"), F.lit(num_shards))
        shards = (
            game_factors.filter(shard_id == i).toArrow() for i in range(num_shards)
        )
        candidates = union_by_name(
            _top_unplayed_games(player_factors, games, top_k, scratch)
            for games in shards
            if len(games)
        )
        rank = F.row_number().over(
            Window.partitionBy("player_id").orderBy(F.desc("score"), "game_id")
        )
        ranked = candidates.select(
            "player_id", rank.cast("bigint").alias("place"), "game_id", "score"
        )
        return materialize(ranked.filter(F.col("place") <= top_k))


def game_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five unplayed catalogue games for each player, training on all bets before ``cutoff``."""
    warehouse = Warehouse(spark, data_dir)
    played = (
        filter_before_cutoff(transactions(warehouse, [BETS]), cutoff)
        .select("player_id", "game_id")
        .distinct()
    )
    catalogue = warehouse.read(GAMES_MAP).select(F.col("id").alias("game_id"))
    return recommend(lookup_join(played, catalogue, ["game_id"], "left_semi"))


def _top_unplayed_games(
    player_factors: DataFrame, games: pa.Table, top_k: int, scratch: str
) -> DataFrame:
    """Return each player's top unplayed games in one catalogue shard, destroying its broadcast afterwards."""
    games = games.sort_by("game_id")
    games_broadcast = player_factors.sparkSession.sparkContext.broadcast(
        (games["game_id"].to_numpy(), as_matrix(games["factors"].combine_chunks()))
    )
    chunk_size = max(1, SCORES_PER_STEP // len(games))
    k = min(top_k, len(games))

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        game_ids, factors = games_broadcast.value
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                players = batch[start : start + chunk_size]
                # Round so that floating-point differences from summation order do not affect the ranking.
                scores = np.round(as_matrix(players["factors"]) @ factors.T, 9)
                played_ids = players["tried"].flatten().to_numpy()
                player_indices = np.repeat(
                    np.arange(len(players)), players["tried"].value_lengths().to_numpy()
                )
                in_shard = np.isin(played_ids, game_ids)
                scores[
                    player_indices[in_shard],
                    np.searchsorted(game_ids, played_ids[in_shard]),
                ] = -np.inf
                top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
                candidates = {
                    "player_id": np.repeat(players["player_id"].to_numpy(), k),
                    "game_id": game_ids[top_indices].ravel(),
                    "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
                }
                yield pa.record_batch(candidates).filter(
                    np.isfinite(candidates["score"])
                )

    try:
        return materialize(
            map_batches(
                player_factors,
                select_top_k,
                "player_id bigint, game_id bigint, score double",
            ),
            scratch,
        )
    finally:
        games_broadcast.destroy()
