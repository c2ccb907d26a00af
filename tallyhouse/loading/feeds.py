"""Validate and deduplicate the typed feeds, and identify their new rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import trim_to_length
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import anti_join_stored
from tallyhouse.plans.staging import transactions
from tallyhouse.schema import (
    BET,
    CURRENCY_RATES,
    KINDS,
    PLAYER_FEED,
    PLAYERS,
    RATE_FEED,
    TRANSACTION_COLUMNS,
    TXN_FEED,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse

FEED_BY_TABLE = {PLAYERS: PLAYER_FEED, CURRENCY_RATES: RATE_FEED}
TRANSACTION_VALUE_COLUMNS = [
    name for name in TRANSACTION_COLUMNS if name not in TXN_FEED.key
]


def is_complete() -> Column:
    """Check that an incoming transaction has a known kind and all required values. Never evaluates to null."""
    not_null_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in TRANSACTION_COLUMNS if name != "game_id"
    )
    kind = F.col("kind")
    return (
        F.expr(not_null_sql)
        & kind.isin(*KINDS)
        & ((kind != BET) | F.col("game_id").isNotNull())
    )


def normalize_transactions(df: DataFrame) -> DataFrame:
    """Set ``game_id`` to null for all transactions except bets, to match the target tables."""
    return df.withColumn("game_id", F.when(F.col("kind") == BET, F.col("game_id")))


def deduplicate_transactions(feed: DataFrame, **aggregations: Column) -> DataFrame:
    """Return the first complete row for each kind and id. Incomplete rows are dropped before deduplication."""
    return first_per_key(
        feed.filter(is_complete()), TXN_FEED.key, "seq_no", **aggregations
    )


def find_new_transactions(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Return the deduplicated transactions whose kind and id are not already stored under any date."""
    return anti_join_stored(
        deduplicate_transactions(feed), transactions(warehouse), TXN_FEED.key
    )


def find_new_rows(warehouse: Warehouse, table: Table, feed: DataFrame) -> DataFrame:
    """Return the first valid row (no nulls or over-length text) for each new player or rate key."""
    trimmed_columns = {
        field.name: trim_to_length(F.col(field.name), field.max_length)
        for field in table.fields
        if field.max_length
    }
    valid_df = (
        feed.select("seq_no", *table.columns).withColumns(trimmed_columns).dropna()
    )
    deduplicated_df = first_per_key(valid_df, table.key, "seq_no")
    return anti_join_stored(deduplicated_df, warehouse.read(table), table.key).select(
        *table.columns
    )


def preview_feed_merge(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the players or rates table as it would be after merging its feed, without writing anything."""
    return warehouse.read(table).unionByName(
        find_new_rows(warehouse, table, warehouse.read(FEED_BY_TABLE[table]))
    )


def dedupe_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming transactions, keeping the first complete row per key and the number of copies."""
    feed = Warehouse(spark, data_dir).read(TXN_FEED).drop("received_at")
    return deduplicate_transactions(feed, copies=F.count("*")).select(
        *TRANSACTION_COLUMNS, "seq_no", "copies"
    )
