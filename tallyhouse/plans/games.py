"""Game reports: top games by stakes, PageRank over game transitions, and games frequently played together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.operators.graph import page_rank
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.operators.ordered import build_ordered_groups
from tallyhouse.plans.marts import GRAIN, compute_player_subtotals
from tallyhouse.plans.staging import read_player_countries, build_usd_ledger
from tallyhouse.schema import BETS, GAMES_MAP, PROVIDERS_MAP
from tallyhouse.sources.storage import materialize, scratch_folder
from tallyhouse.sources.warehouse import Warehouse


def top_games(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` games by USD stakes per month and country, including ties.

    The provider comes from the game catalogue, regardless of the provider recorded on the bets.
    """
    warehouse = Warehouse(spark, data_dir)
    providers = warehouse.read(PROVIDERS_MAP).withColumnRenamed("id", "provider_id")
    catalogue = warehouse.read(GAMES_MAP).withColumnRenamed("id", "game_id")
    rank = F.rank().over(Window.partitionBy(*GRAIN).orderBy(F.desc("total_bets_usd")))
    return (
        compute_player_subtotals(
            build_usd_ledger(warehouse, [BETS]), ["month", "game_id"]
        )
        .join(read_player_countries(warehouse), "player_id")
        .groupBy(*GRAIN, "game_id")
        .agg(
            total("amount_usd").alias("total_bets_usd"),
            F.sum("txn_cnt").alias("bets_cnt"),
            F.count("*").alias("players_cnt"),
        )
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(catalogue, "game_id", "left")
        .join(providers, "provider_id", "left")
        .select(
            *GRAIN,
            "game_id",
            "game_name",
            "provider_name",
            "total_bets_usd",
            "bets_cnt",
            "players_cnt",
            F.col("place").cast("bigint"),
        )
    )


def count_game_transitions(bets: DataFrame) -> DataFrame:
    """Count transitions from game ``src`` to game ``dst`` between a player's consecutive bets.

    The count is returned as ``weight``. ``src`` is null for a player's first bet.
    """
    bets = bets.select("player_id", "game_date", "id", F.col("game_id").alias("dst"))
    return (
        build_ordered_groups(bets, ["player_id"], ["game_date", "id"])
        .preceding(lasts={"src": F.col("dst")})
        .rows.groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )


def game_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games with PageRank over players' switches between games, for ordering the lobby."""
    transitions = materialize(
        count_game_transitions(Warehouse(spark, data_dir).read(BETS))
    )
    is_switch = F.col("src") != F.col("dst")
    games = materialize(
        transitions.withColumn(
            "switches", F.when(is_switch, F.col("weight")).otherwise(0)
        )
        .selectExpr(
            "stack(2, dst, switches, 0L, src, 0L, switches) AS (node, switches_in, switches_out)"
        )
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in ("switches_in", "switches_out")])
    )
    scores = page_rank(games.select("node"), transitions.filter(is_switch))
    return games.join(scores, "node").withColumnRenamed("node", "game_id")


def game_bundles(
    spark: SparkSession, data_dir: str, min_percent: int = 2, min_players: int = 10
) -> DataFrame:
    """Find frequent itemsets of two or more games played by the same players, for cross-promotion.

    The minimum support is ``min_percent`` percent of all betting players or ``min_players``, whichever is higher.
    """
    bets = Warehouse(spark, data_dir).read(BETS)
    with scratch_folder(spark) as scratch:
        baskets = materialize(
            bets.selectExpr("player_id AS basket", "game_id AS item").distinct(),
            scratch,
        )
        player_count = baskets.select("basket").distinct().count()
        itemsets = frequent_itemsets(
            baskets,
            min_count=max(min_players, (player_count * min_percent + 99) // 100),
        )
    return itemsets.select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("game_ids"),
        F.size("items").cast("bigint").alias("games_cnt"),
        F.col("count").alias("players_cnt"),
        (F.col("count") / player_count).alias("support"),
    )
