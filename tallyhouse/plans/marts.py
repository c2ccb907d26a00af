"""The monthly summary mart and its variants at other grains and in other currencies.

All of them pre-aggregate transactions per player before joining to the player's country. The players
table grows with the platform and will eventually be too large to broadcast. Pre-aggregating limits the
join's shuffle to a few rows per player and month, however skewed the bet counts are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import multiply_by_rate, total
from tallyhouse.plans.staging import (
    ExchangeRates,
    read_player_countries,
    signed_inflow,
    select_player_attributes,
    transactions,
    build_usd_ledger,
    with_month,
)
from tallyhouse.schema import KINDS, PLAYERS, PROVIDERS_MAP, TOTAL_TYPE
from tallyhouse.sources.warehouse import Warehouse

GRAIN = ["month", "country"]
USD_TOTALS = [f"total_{kind}s_usd" for kind in KINDS]
COUNTS = [f"{kind}s_cnt" for kind in KINDS]
MEASURES = [*USD_TOTALS, "net_usd", *COUNTS]
SUMMARY_DDL = ", ".join(
    ["month date, country string"]
    + [f"{name} {'bigint' if name in COUNTS else TOTAL_TYPE}" for name in MEASURES]
)


def compute_player_subtotals(
    ledger: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``amount_usd`` and ``txn_cnt`` per player, transaction kind and the ``by`` columns."""
    return ledger.groupBy("player_id", "kind", *by).agg(
        F.sum("amount_usd").alias("amount_usd"),
        F.count("*").alias("txn_cnt"),
        *extra_aggs,
    )


def totals_by_kind(
    amount_col: str = "amount_usd", alias_template: str = "total_{}s_usd"
) -> list[Column]:
    """Return one sum of ``amount_col`` per transaction kind, named by formatting ``alias_template`` with the kind."""
    return [
        total(amount_col, F.col("kind") == kind).alias(alias_template.format(kind))
        for kind in KINDS
    ]


def counts_by_kind() -> list[Column]:
    """Return aggregate expressions that sum ``txn_cnt`` for each transaction kind."""
    return [
        F.sum(F.when(F.col("kind") == kind, F.col("txn_cnt")).otherwise(0)).alias(name)
        for kind, name in zip(KINDS, COUNTS)
    ]


def mart_measures() -> list[Column]:
    """Return aggregate expressions that derive the mart's seven measures from :func:`compute_player_subtotals`."""
    return [
        *totals_by_kind(),
        total(signed_inflow()).alias("net_usd"),
        *counts_by_kind(),
    ]


def rollup_measures(measures: Sequence[str] = tuple(MEASURES)) -> list[Column]:
    """Return aggregate expressions that roll the mart's measures up to a coarser grain."""
    return [
        (F.sum(name) if name in COUNTS else total(name)).alias(name)
        for name in measures
    ]


def summarize(
    ledger: DataFrame, player_countries: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a USD ledger to one row per combination of month, country and ``by`` columns with transactions.

    Transactions of unknown players are dropped. Those with a null USD amount are counted but not summed.
    """
    return (
        compute_player_subtotals(ledger, ["month", *by])
        .join(player_countries, "player_id")
        .groupBy(*GRAIN, *by)
        .agg(*mart_measures())
    )


def build_monthly_summary(warehouse: Warehouse) -> DataFrame:
    """Build the unsorted monthly summary for a warehouse."""
    return summarize(build_usd_ledger(warehouse), read_player_countries(warehouse))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main mart: USD totals, net inflow and transaction counts by month and player country."""
    return build_monthly_summary(Warehouse(spark, data_dir)).orderBy(*GRAIN)


def summary_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary broken down by provider.

    Each bet is attributed to the provider recorded on it. Unknown providers have a null name.
    """
    warehouse = Warehouse(spark, data_dir)
    providers = warehouse.read(PROVIDERS_MAP).withColumnRenamed("id", "provider_id")
    return (
        summarize(
            build_usd_ledger(warehouse),
            read_player_countries(warehouse),
            by=["provider_id"],
        )
        .join(providers, "provider_id", "left")
        .select(*GRAIN, "provider_id", "provider_name", *MEASURES)
    )


def summary_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary broken down by currency, with both original and USD amounts."""
    warehouse = Warehouse(spark, data_dir)
    return (
        compute_player_subtotals(
            build_usd_ledger(warehouse),
            ["month", "currency"],
            F.sum("amount").alias("amount"),
        )
        .join(read_player_countries(warehouse), "player_id")
        .groupBy(*GRAIN, "currency")
        .agg(*totals_by_kind("amount", "{}s_amount"), *mart_measures())
    )


def summary_in_currency(warehouse: Warehouse, currency: str) -> DataFrame:
    """Return monthly totals in the given reporting currency, with a count of unconverted transactions.

    Amounts are converted via USD at the rates for the transaction date. Those already in ``currency``
    are left unchanged.
    """
    rates = ExchangeRates.of(warehouse)
    usd_ledger = rates.convert(transactions(warehouse)).select(
        "player_id",
        "kind",
        "txn_date",
        "amount_usd",
        F.when(F.col("currency") == currency, F.col("amount")).alias("native_amount"),
        F.lit(currency).alias("currency"),
    )
    amount = F.coalesce(
        "native_amount",
        multiply_by_rate(F.col("amount_usd"), F.nullif("rate_to_usd", F.lit(0))),
    )
    return (
        with_month(rates.attach(usd_ledger))
        .withColumn("value", amount)
        .groupBy("player_id", "kind", "month")
        .agg(
            F.sum("value").alias("value"),
            F.count_if(F.isnull("value")).alias("unconverted_cnt"),
        )
        .join(read_player_countries(warehouse), "player_id")
        .groupBy(*GRAIN)
        .agg(
            *totals_by_kind("value", "total_{}s_" + currency.lower()),
            F.sum("unconverted_cnt").alias("unconverted_cnt"),
        )
    )


def summary_in_euros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per country in EUR, converted via USD at the rates for each transaction's date."""
    return summary_in_currency(Warehouse(spark, data_dir), "EUR")


def summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of totals and exact active player counts by month, country and registration type.

    Rolled-up dimensions are null. Each player has one country and type, so player counts are additive
    across both. Counting each player only in their first active month makes them additive across months
    too. The cube can therefore run on pre-aggregated rows without a distinct count.
    """
    warehouse = Warehouse(spark, data_dir)
    dimensions = [*GRAIN, "registration_type"]
    players = select_player_attributes(
        warehouse.read(PLAYERS), "country", "registration_type"
    )
    base_aggregates = (
        build_usd_ledger(warehouse)
        .groupBy("player_id", "month")
        .agg(*totals_by_kind(), F.count("*").alias("txn_cnt"))
        .withColumn(
            "is_first",
            F.col("month") == F.min("month").over(Window.partitionBy("player_id")),
        )
        .join(players, "player_id")
        .groupBy(*dimensions)
        .agg(
            *rollup_measures(USD_TOTALS),
            F.sum("txn_cnt").alias("txn_cnt"),
            F.count("*").alias("active"),
            F.count_if("is_first").alias("first_active"),
        )
    )
    active_players = F.when(F.grouping("month") == 1, F.sum("first_active")).otherwise(
        F.sum("active")
    )
    return base_aggregates.cube(*dimensions).agg(
        *rollup_measures(USD_TOTALS),
        F.sum("txn_cnt").alias("txn_cnt"),
        active_players.alias("active_players"),
    )
