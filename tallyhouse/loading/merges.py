"""Merge the typed feeds into the warehouse. Every merge is idempotent.

The queries in this module do not modify their input: each merges into a copy, then reruns the merge to
verify that no further rows change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.loading.feeds import (
    FEED_BY_TABLE,
    TRANSACTION_VALUE_COLUMNS,
    normalize_transactions,
    is_complete,
    find_new_rows,
    find_new_transactions,
)
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.frames import run_concurrently
from tallyhouse.operators.joins import (
    anti_join_stored,
    prefilter_by_batch_keys,
    exclude_batch_keys,
)
from tallyhouse.plans.staging import to_table_schema, transactions
from tallyhouse.schema import (
    CURRENCY_RATES,
    PLAYERS,
    TRANSACTION_COLUMNS,
    TRANSACTION_TABLES,
    TXN_FEED,
    Table,
)
from tallyhouse.sources.storage import materialize, scratch_folder
from tallyhouse.sources.warehouse import LINEAGE_COLUMN_TYPES, Warehouse

INCOMPLETE_TRANSACTIONS = Table(
    "incomplete_transactions", TXN_FEED.fields, key=("seq_no",)
)


def append_from_feed(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    """Append rows with ``feed_action`` set to ``inserted``."""
    warehouse.append(table, df.withColumn("feed_action", F.lit("inserted")))


def append_transactions(warehouse: Warehouse, df: DataFrame) -> None:
    """Append each feed transaction to the table for its kind."""

    def append(table: Table) -> None:
        append_from_feed(warehouse, table, to_table_schema(table, df))

    run_concurrently(warehouse.spark, append, TRANSACTION_TABLES)


def quarantine_incomplete(warehouse: Warehouse, feed: DataFrame) -> None:
    """Append the feed's incomplete rows to the ``incomplete_transactions`` table, skipping duplicates."""
    quarantined_df = warehouse.create([INCOMPLETE_TRANSACTIONS]).read(
        INCOMPLETE_TRANSACTIONS
    )
    incomplete_df = anti_join_stored(
        feed.filter(~is_complete()).distinct(),
        quarantined_df,
        INCOMPLETE_TRANSACTIONS.key,
    )
    _materialize_and_write(
        incomplete_df, lambda df: warehouse.append(INCOMPLETE_TRANSACTIONS, df)
    )


def insert_transactions(warehouse: Warehouse, feed: DataFrame) -> int:
    """Insert the first complete row for each new key and return the row count. Existing rows are never updated."""
    quarantine_incomplete(warehouse.recover(), feed)
    return _materialize_and_write(
        find_new_transactions(warehouse, feed),
        lambda df: append_transactions(warehouse, df),
    )


def insert_rows(warehouse: Warehouse, table: Table, feed: DataFrame) -> int:
    """Insert the first valid row for each new player or rate and return the row count."""
    new_rows_df = find_new_rows(warehouse.recover([table]), table, feed)
    return _materialize_and_write(
        new_rows_df, lambda df: append_from_feed(warehouse, table, df)
    )


def upsert_transactions(warehouse: Warehouse, feed: DataFrame) -> int:
    """Upsert the latest complete row for each key and return the number of rows inserted or updated.

    Only the affected month partitions are rewritten; a corrected date can move a row between partitions.
    """
    key = list(TXN_FEED.key)
    complete_df = feed.filter(is_complete())
    latest_df = normalize_transactions(last_per_key(complete_df, key, "seq_no")).select(
        *TRANSACTION_COLUMNS
    )
    values = F.struct(*TRANSACTION_VALUE_COLUMNS)
    stored_df = prefilter_by_batch_keys(
        transactions(warehouse.recover()), complete_df, key
    ).select(*key, values.alias("stored"))
    changes_df = (
        latest_df.join(stored_df, key, "left")
        .filter(~values.eqNullSafe(F.col("stored")))
        .select(
            *TRANSACTION_COLUMNS,
            F.when(F.isnull("stored"), "inserted")
            .otherwise("updated")
            .alias("feed_action"),
            F.array(month_start("txn_date"), month_start("stored.txn_date")).alias(
                "months"
            ),
        )
    )
    with scratch_folder(warehouse.spark) as scratch_dir:
        changes_df = materialize(changes_df, scratch_dir)
        affected_months_df = changes_df.select(
            "kind", F.explode("months").alias("month")
        )
        months_by_kind = dict(
            affected_months_df.groupBy("kind").agg(F.collect_set("month")).collect()
        )

        def rewrite_partitions(table: Table) -> None:
            upserts_df = to_table_schema(table, changes_df)
            current_df = warehouse.read(
                table, *LINEAGE_COLUMN_TYPES, months=months_by_kind[table.kind]
            )
            unchanged_df = exclude_batch_keys(
                current_df, upserts_df.filter("feed_action = 'updated'"), table.key
            )
            warehouse.replace_months(
                table,
                unchanged_df.unionByName(upserts_df, allowMissingColumns=True),
                months_by_kind[table.kind],
            )

        run_concurrently(
            warehouse.spark,
            rewrite_partitions,
            [table for table in TRANSACTION_TABLES if table.kind in months_by_kind],
        )
        return changes_df.count()


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions after inserting the feed's new keys, with new rows flagged as ``inserted``."""
    target = _merge_into_copy(
        Warehouse(spark, data_dir), TRANSACTION_TABLES, TXN_FEED, insert_transactions
    )
    return _with_inserted_flag(transactions(target, origin=["feed_action"]))


def insert_players_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players after inserting the feed's valid new players, with new rows flagged as ``inserted``."""
    return _table_after_insert(Warehouse(spark, data_dir), PLAYERS)


def insert_rates_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rates after inserting the feed's new (date, currency) keys, with new rows flagged as ``inserted``."""
    return _table_after_insert(Warehouse(spark, data_dir), CURRENCY_RATES)


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions after upserting the feed, each labeled as inserted, updated or unchanged."""
    target = _merge_into_copy(
        Warehouse(spark, data_dir), TRANSACTION_TABLES, TXN_FEED, upsert_transactions
    )
    transactions_df = transactions(target, origin=["feed_action"])
    return transactions_df.select(
        *TRANSACTION_COLUMNS,
        F.coalesce("feed_action", F.lit("unchanged")).alias("outcome"),
    )


def _materialize_and_write(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Materialize ``df`` before the table it depends on changes, write it if non-empty, and return its row count."""
    with scratch_folder(df.sparkSession) as scratch_dir:
        df = materialize(df, scratch_dir)
        count = df.count()
        if count:
            write_fn(df)
        return count


def _merge_into_copy(
    source: Warehouse,
    tables: Sequence[Table],
    feed: Table,
    merge_fn: Callable[[Warehouse, DataFrame], int],
) -> Warehouse:
    target = source.copy(tables)
    merge_fn(target, source.read(feed))
    if changed_count := merge_fn(target, source.read(feed)):
        raise RuntimeError(
            f"merging {feed.name} again changed {changed_count} more rows in {target.root}"
        )
    return target


def _table_after_insert(source: Warehouse, table: Table) -> DataFrame:
    merged = _merge_into_copy(
        source,
        [table],
        FEED_BY_TABLE[table],
        lambda target, feed: insert_rows(target, table, feed),
    )
    return _with_inserted_flag(merged.read(table, "feed_action"))


def _with_inserted_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("inserted", F.isnotnull("feed_action")).drop("feed_action")
