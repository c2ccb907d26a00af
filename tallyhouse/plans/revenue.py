"""Gross gaming revenue and player funds liability, accounting for both stakes and payouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, month_starts
from tallyhouse.functions.money import coalesce_zero, to_usd, total
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.marts import GRAIN, compute_player_subtotals
from tallyhouse.plans.staging import (
    ExchangeRates,
    read_player_countries,
    transactions,
    with_month,
)
from tallyhouse.schema import BET, BETS, DEPOSIT, PAYOUTS, TOTAL_TYPE
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.warehouse import Warehouse

PAYOUT = "payout"


def gaming_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross gaming revenue (stakes minus winnings) in USD by month, country, provider and game.

    This is the basis for taxes and provider fees. Each payout is booked and converted on its own date and
    attributed to the player, provider and game of its bet. Payouts with no matching bet and all transactions
    of unknown players are dropped.
    """
    warehouse = Warehouse(spark, data_dir)
    bets = transactions(warehouse, [BETS])
    payouts = warehouse.read(PAYOUTS).selectExpr(
        "bet_id AS id", "payout_date AS txn_date", "amount"
    )
    winnings = lookup_join(
        payouts, bets.drop("kind", "txn_date", "amount"), ["id"]
    ).withColumn("kind", F.lit(PAYOUT))
    ledger = with_month(
        ExchangeRates.of(warehouse).convert(union_by_name([bets, winnings]))
    )
    is_bet = F.col("kind") == BET
    stakes_usd = F.col("stakes_usd")
    winnings_usd = F.col("winnings_usd")
    return (
        compute_player_subtotals(ledger, ["month", "provider_id", "game_id"])
        .join(read_player_countries(warehouse), "player_id")
        .groupBy(*GRAIN, "provider_id", "game_id")
        .agg(
            total("amount_usd", is_bet).alias("stakes_usd"),
            total("amount_usd", ~is_bet).alias("winnings_usd"),
            F.sum(F.when(is_bet, F.col("txn_cnt")).otherwise(0)).alias("bets_cnt"),
            F.sum(F.when(~is_bet, F.col("txn_cnt")).otherwise(0)).alias("payouts_cnt"),
        )
        .select(
            *GRAIN,
            "provider_id",
            "game_id",
            stakes_usd,
            winnings_usd,
            (stakes_usd - winnings_usd).cast(TOTAL_TYPE).alias("revenue_usd"),
            F.when(
                stakes_usd > 0, winnings_usd.cast("double") / stakes_usd.cast("double")
            ).alias("return_to_player"),
            "bets_cnt",
            "payouts_cnt",
        )
    )


def player_funds_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end counts and totals of positive (owed to players) and overdrawn wallets per currency.

    Wallets are keyed by player and currency and are never netted against each other. Totals are accumulated from
    deltas in the months a wallet has activity, which avoids generating a row per month for inactive wallets.
    """
    warehouse = Warehouse(spark, data_dir)
    wallet_window = Window.partitionBy("player_id", "currency").orderBy("month")
    balances = _monthly_movements(warehouse).withColumn(
        "balance", F.sum("movement").over(wallet_window)
    )
    closing = _balance_measures(F.col("balance"))
    opening = _balance_measures(F.col("balance") - F.col("movement"))
    deltas = [F.sum(closing[name] - opening[name]).alias(name) for name in closing]
    deltas = materialize(balances.groupBy("currency", "month").agg(*deltas))

    last_month = deltas.agg(F.max("month")).scalar()
    month_ranges = (
        deltas.groupBy("currency")
        .agg(F.min("month").alias("first"))
        .withColumn("last", last_month)
    )
    month_spine = month_ranges.select(
        "currency", F.explode(month_starts("first", "last")).alias("month")
    )
    currency_window = Window.partitionBy("currency").orderBy("month")
    month_end_totals = month_spine.join(
        deltas, ["currency", "month"], "left"
    ).withColumns(
        {name: F.sum(name).over(currency_window) for name in closing}
        | {"month_end": F.last_day("month")}
    )
    measures = [
        measure
        for balance_type in ("owed", "overdrawn")
        for measure in (
            F.col(f"{balance_type}_cnt"),
            coalesce_zero(F.col(f"{balance_type}_amount")).alias(
                f"{balance_type}_amount"
            ),
            to_usd(f"{balance_type}_amount", "rate_to_usd", TOTAL_TYPE).alias(
                f"{balance_type}_usd"
            ),
        )
    ]
    return (
        ExchangeRates.of(warehouse)
        .attach(month_end_totals, "month_end")
        .select("month", "currency", *measures)
    )


def _monthly_movements(warehouse: Warehouse) -> DataFrame:
    """Return each wallet's net ``movement`` per month. Payouts are pre-aggregated before the join to bets."""
    amount = F.col("amount")
    ledger = with_month(transactions(warehouse))
    ledger = ledger.withColumn(
        "amount", F.when(F.col("kind") == DEPOSIT, amount).otherwise(-amount)
    )
    payouts = (
        warehouse.read(PAYOUTS)
        .groupBy(F.col("bet_id").alias("id"), month_start("payout_date").alias("month"))
        .agg(F.sum(amount).alias("amount"))
        .join(warehouse.read(BETS).select("id", "player_id", "currency"), "id")
    )
    movement = F.sum(amount).cast(TOTAL_TYPE).alias("movement")
    return (
        union_by_name([ledger, payouts])
        .groupBy("player_id", "currency", "month")
        .agg(movement)
    )


def _balance_measures(balance: Column) -> dict[str, Column]:
    """Return a wallet's contribution to each liability measure, given its balance."""
    return {
        "owed_cnt": (balance > 0).cast("bigint"),
        "owed_amount": F.greatest(balance, F.lit(0)),
        "overdrawn_cnt": (balance < 0).cast("bigint"),
        "overdrawn_amount": F.least(balance, F.lit(0)),
    }
