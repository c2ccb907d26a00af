"""Staging models: transactions normalized to a common schema, with exchange rates and USD amounts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import to_usd
from tallyhouse.operators.asof import AsOfTable
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import (
    BETS,
    CURRENCY_RATES,
    DEPOSIT,
    DEPOSITS,
    PLAYERS,
    TRANSACTION_COLUMNS,
    TRANSACTION_TABLES,
    WITHDRAWAL,
    WITHDRAWALS,
    Table,
)
from tallyhouse.sources.warehouse import Warehouse

STAGED_COLUMNS = [
    "id",
    "player_id",
    "txn_date",
    "provider_id",
    "amount",
    "currency",
    "rate_to_usd",
    "amount_usd",
]


class ExchangeRates:
    """Exchange rate history for as-of joins on ``currency``.

    Each row gets the latest rate on or before its date, matching the currency exactly. Rates never expire,
    a zero rate does not fall back to an older one, and USD needs a rate like any other currency.
    """

    def __init__(self, rates: DataFrame):
        history_df = rates.select(
            "currency", F.col("date").alias("rate_date"), "rate_to_usd"
        )
        self._history = AsOfTable(history_df, by="currency", date="rate_date")

    @classmethod
    def of(cls, warehouse: Warehouse) -> ExchangeRates:
        return cls(warehouse.read(CURRENCY_RATES))

    def attach(self, df: DataFrame, on: str = "txn_date") -> DataFrame:
        """Add ``rate_date`` and ``rate_to_usd`` as of the date column ``on``."""
        return self._history.attach(df, on)

    def convert(self, df: DataFrame) -> DataFrame:
        """Add the rate and ``amount_usd``, which is null where the rate is missing or zero."""
        return self.attach(df).withColumn("amount_usd", to_usd("amount", "rate_to_usd"))


def to_common_schema(table: Table, df: DataFrame) -> DataFrame:
    """Map rows of a transaction table to the common transaction schema, preserving any extra columns."""
    source_exprs = {"kind": f"'{table.kind}'", "txn_date": table.date_column}
    if "game_id" not in table.columns:
        source_exprs["game_id"] = "CAST(NULL AS bigint)"
    common_exprs = [
        f"{source_exprs.get(name, name)} AS {name}" for name in TRANSACTION_COLUMNS
    ]
    return df.selectExpr(
        *common_exprs, *[name for name in df.columns if name not in table.columns]
    )


def to_table_schema(table: Table, df: DataFrame) -> DataFrame:
    """Filter transactions to the table's kind and rename ``txn_date`` to the table's date column."""
    return df.filter(F.col("kind") == table.kind).withColumnRenamed(
        "txn_date", table.date_column
    )


def transactions(
    warehouse: Warehouse,
    tables: Sequence[Table] = TRANSACTION_TABLES,
    origin: Sequence[str] = (),
    months: Collection[date] | None = None,
) -> DataFrame:
    """Read and union the transaction tables, tagging each row with its ``kind``."""
    return union_by_name(
        to_common_schema(table, warehouse.read(table, *origin, months=months))
        for table in tables
    )


def build_usd_ledger(
    warehouse: Warehouse, tables: Sequence[Table] = TRANSACTION_TABLES
) -> DataFrame:
    """Return the stored transactions with their month, exchange rate and USD amount."""
    return with_month(
        ExchangeRates.of(warehouse).convert(transactions(warehouse, tables))
    )


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the transaction's month."""
    return df.withColumn("month", month_start("txn_date"))


def select_player_attributes(
    players_df: DataFrame, *attributes: str | Column
) -> DataFrame:
    """Select player attributes, with ``id`` aliased to the join key ``player_id``."""
    return players_df.select(F.col("id").alias("player_id"), *attributes)


def read_player_countries(warehouse: Warehouse) -> DataFrame:
    """Read the lookup table from ``player_id`` to ``country``."""
    return select_player_attributes(warehouse.read(PLAYERS), "country")


def signed_inflow(amount_column: str = "amount_usd") -> Column:
    """Return the signed cash inflow: deposits as is, withdrawals negated, and null for bets (no cash flow)."""
    kind = F.col("kind")
    return F.when(kind == DEPOSIT, F.col(amount_column)).when(
        kind == WITHDRAWAL, -F.col(amount_column)
    )


def build_staging_model(
    warehouse: Warehouse, table: Table, rates: ExchangeRates | None = None
) -> DataFrame:
    """Build the staging model for a transaction table: every row with its exchange rate and USD amount."""
    converted_df = (rates or ExchangeRates.of(warehouse)).convert(
        transactions(warehouse, [table])
    )
    return converted_df.select(*staged_columns(table))


def staged_columns(table: Table) -> list[str]:
    """Return the column names of a transaction table's staging model."""
    return STAGED_COLUMNS + (["game_id"] if "game_id" in table.columns else [])


def stg_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every deposit with its as-of exchange rate and USD amount."""
    return build_staging_model(Warehouse(spark, data_dir), DEPOSITS)


def stg_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every withdrawal with its as-of exchange rate and USD amount."""
    return build_staging_model(Warehouse(spark, data_dir), WITHDRAWALS)


def stg_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bet with its as-of exchange rate, USD amount and ``game_id``."""
    return build_staging_model(Warehouse(spark, data_dir), BETS)


def union_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's input rows: transactions of known players, with month, country and USD amount."""
    warehouse = Warehouse(spark, data_dir)
    ledger_df = build_usd_ledger(warehouse).select(
        "kind", "id", "month", "player_id", "amount_usd"
    )
    return lookup_join(
        ledger_df, read_player_countries(warehouse), ["player_id"]
    ).select("kind", "id", "month", "player_id", "country", "amount_usd")
