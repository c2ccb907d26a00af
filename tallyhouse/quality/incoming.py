"""Audits of incoming feeds and deliveries, reporting rows that a load would reject, duplicate or silently drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.text import exceeds_length
from tallyhouse.loading.feeds import (
    TRANSACTION_VALUE_COLUMNS,
    normalize_transactions,
    preview_feed_merge,
    is_complete,
    find_new_transactions,
)
from tallyhouse.loading.records import (
    RECORD_KEY,
    extract_data_records,
    headers,
    cast_records,
    with_record_key,
    with_table_name,
)
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.frames import from_rows, union_by_name
from tallyhouse.operators.joins import (
    lookup_join,
    prefilter_by_batch_keys,
    prefilter_duplicate_keys,
)
from tallyhouse.plans.staging import transactions
from tallyhouse.quality.audits import find_foreign_key_violations
from tallyhouse.quality.checks import AcceptedValues, UniqueGrain
from tallyhouse.schema import (
    BET,
    COUNTRIES,
    CSV_RECORDS,
    CURRENCIES,
    CURRENCY_RATES,
    PLAYER_FEED,
    PLAYERS,
    RATE_FEED,
    RAW_TABLES,
    REGISTRATION_TYPES,
    TRANSACTION_COLUMNS,
    TRANSACTION_TABLES,
    TXN_FEED,
    Table,
)
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.warehouse import Warehouse

FEEDS = (TXN_FEED, PLAYER_FEED, RATE_FEED)
ACCEPTED_VALUES = {
    "country": COUNTRIES,
    "registration_type": REGISTRATION_TYPES,
    "currency": CURRENCIES,
}


def find_constraint_violations(feed: Table, df: DataFrame) -> DataFrame:
    """Return one row per not-null or max-length violation in a feed."""
    stack_args = []
    for field in feed.fields:
        value = F.col(field.name)
        is_missing = (
            value.isNull() & (F.col("kind") == BET)
            if field.name == "game_id"
            else value.isNull()
        )
        rule = F.when(is_missing, "not_null")
        length = F.lit(None)
        if field.max_length:
            rule = rule.when(exceeds_length(value, field.max_length), "length")
            length = F.length(value)
        stack_args += [F.lit(field.name), rule, length.cast("bigint")]
    return df.select(
        F.lit(feed.name).alias("feed"),
        "seq_no",
        F.stack(F.lit(len(feed.fields)), *stack_args).alias(
            "column_name", "rule", "text_length"
        ),
    ).filter(F.isnotnull("rule"))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct violations of the raw tables' not-null and max-length constraints in all three feeds."""
    warehouse = Warehouse(spark, data_dir)
    return union_by_name(
        find_constraint_violations(feed, warehouse.read(feed)) for feed in FEEDS
    ).distinct()


def enforce_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming transactions that would be inserted as orphans. Incoming players count as valid parents."""
    warehouse = Warehouse(spark, data_dir)
    candidates_df = normalize_transactions(
        find_new_transactions(warehouse, warehouse.read(TXN_FEED))
    )
    keys_df = materialize(
        candidates_df.select(
            "kind", "id", "seq_no", "player_id", "provider_id", "game_id"
        )
    )
    parents = warehouse.parents() | {
        PLAYERS.name: preview_feed_merge(warehouse, PLAYERS)
    }
    return find_foreign_key_violations(keys_df, parents).select(
        "kind", "id", "column_name", "seq_no", "missing_id"
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-sent transactions whose changes the insert-only load discards, and list the changed columns."""
    warehouse = Warehouse(spark, data_dir)
    incoming_df = normalize_transactions(
        warehouse.read(TXN_FEED).filter(is_complete())
    ).drop("received_at")
    stored_df = prefilter_by_batch_keys(
        transactions(warehouse), incoming_df, TXN_FEED.key
    )
    # Prefilter to duplicate keys: most keys have a single version, which cannot conflict.
    versions_df = materialize(
        prefilter_duplicate_keys(union_by_name([stored_df, incoming_df]), TXN_FEED.key)
    )
    values = F.struct(*TRANSACTION_VALUE_COLUMNS)
    # Stored rows have a null seq_no, which sorts first, so they take precedence over every feed version.
    conflicts_df = materialize(
        first_per_key(
            versions_df,
            TXN_FEED.key,
            F.struct("seq_no"),
            is_contested=F.min(values) != F.max(values),
        )
        .filter("is_contested")
        .select(
            *TXN_FEED.key,
            F.when(F.isnull("seq_no"), "stored").otherwise("feed").alias("kept_from"),
            values.alias("kept"),
        )
    )
    changed_columns = [
        F.when(F.col(name) != F.col("kept")[name], name)
        for name in TRANSACTION_VALUE_COLUMNS
    ]
    resent_df = prefilter_by_batch_keys(
        versions_df.filter(F.isnotnull("seq_no")), conflicts_df, TXN_FEED.key
    )
    return (
        lookup_join(resent_df, conflicts_df, TXN_FEED.key)
        .filter(values != F.col("kept"))
        .select(
            "seq_no",
            "kind",
            "id",
            "kept_from",
            F.concat_ws(",", *changed_columns).alias("changed"),
            F.col("kept.amount").alias("kept_amount"),
            F.col("amount").alias("offered_amount"),
        )
        .distinct()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that would be duplicated if the feeds were appended to their tables without deduplication."""
    warehouse = Warehouse(spark, data_dir)
    kind_to_table = F.create_map(
        *[
            F.lit(arg)
            for table in TRANSACTION_TABLES
            for arg in (table.kind, table.name)
        ]
    )
    incoming_df = union_by_name(
        [
            warehouse.read(PLAYER_FEED).select(
                F.lit(PLAYERS.name).alias("table_name"), "id"
            ),
            warehouse.read(TXN_FEED).select(
                kind_to_table[F.col("kind")].alias("table_name"), "id"
            ),
        ]
    ).dropna()
    stored_df = union_by_name(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"), "id", F.lit(True).alias("is_stored")
        )
        for table in (PLAYERS, *TRANSACTION_TABLES)
    )
    # Stored ids are unique, so only those that also appear in a feed can be duplicated.
    ids_df = union_by_name(
        [
            prefilter_by_batch_keys(stored_df, incoming_df, ["id", "table_name"]),
            incoming_df,
        ]
    )
    return UniqueGrain("ids", "table_name,id").violations(
        {"ids": ids_df}, is_stored=F.count("is_stored") > 0
    )


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, currency) keys across stored and incoming rates, with each key's rate range."""
    warehouse = Warehouse(spark, data_dir)
    rates_df = union_by_name(
        [warehouse.read(CURRENCY_RATES), warehouse.read(RATE_FEED)]
    )
    duplicates_df = UniqueGrain("rates", "date,currency").violations(
        {"rates": rates_df},
        distinct_rates=F.count_distinct("rate_to_usd"),
        min_rate=F.min("rate_to_usd"),
        max_rate=F.max("rate_to_usd"),
    )
    return duplicates_df.withColumnRenamed("row_cnt", "n")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each invalid country, registration type and currency in the tables and feeds."""
    warehouse = Warehouse(spark, data_dir)
    return union_by_name(
        AcceptedValues(table.name, column, ACCEPTED_VALUES[column])
        .violations({table.name: warehouse.read(table)})
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS bad_value",
            "row_cnt",
        )
        for table in (*RAW_TABLES, *FEEDS)
        for column in table.columns
        if column in ACCEPTED_VALUES
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, top value count and max string length."""
    columns_df = from_rows(
        df.sparkSession,
        [(name, dtype == "string") for name, dtype in df.dtypes],
        "column_name string, is_text boolean",
    )
    is_null = F.isnull("value")
    stats_df = (
        df.select(*[F.col(name).cast("string") for name in df.columns])
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_cnt"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_cnt"),
            F.count("value").alias("distinct_cnt"),
            F.max(F.when(~is_null, F.col("count"))).alias("top_value_cnt"),
            F.max(F.length("value")).cast("bigint").alias("max_length"),
        )
    )
    return (
        columns_df.join(stats_df, "column_name", "left")
        .fillna(0, ["row_cnt", "null_cnt", "distinct_cnt", "top_value_cnt"])
        .withColumn("max_length", F.when(F.col("is_text"), F.col("max_length")))
        .drop("is_text")
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every business column of the transaction feed."""
    return profile_columns(
        Warehouse(spark, data_dir).read(TXN_FEED).select(*TRANSACTION_COLUMNS)
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize new transactions' arrival delay by received date and kind, and count those dated in a prior month."""
    warehouse = Warehouse(spark, data_dir)
    delay_days = F.datediff("received_date", "txn_date")
    return (
        find_new_transactions(warehouse, warehouse.read(TXN_FEED))
        .withColumn("received_date", F.col("received_at").cast("date"))
        .groupBy("received_date", "kind")
        .agg(
            F.count("*").alias("txn_cnt"),
            F.count_if(delay_days < 0).alias("early_cnt"),
            F.count_if(delay_days == 0).alias("same_day_cnt"),
            F.count_if(delay_days > 0).alias("late_cnt"),
            F.count_if(F.col("txn_date") < month_start("received_date")).alias(
                "past_month_cnt"
            ),
            F.max(delay_days).cast("bigint").alias("max_delay_days"),
        )
    )


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivered file to help detect truncated or duplicate exports.

    Records are counted as malformed, duplicate keys within the file, keys seen in an earlier delivery
    (accepted or not), or new keys. A header-only file has all-zero counts.
    """
    archive_df = Warehouse(spark, data_dir).read(CSV_RECORDS)
    files_df = with_table_name(headers(archive_df)).select(
        "delivery_date", "table_name"
    )
    typed_df = with_record_key(cast_records(extract_data_records(archive_df)))
    is_valid = F.col("is_sound")
    record_count = F.col("count")
    first_delivery_date = F.min("delivery_date").over(
        Window.partitionBy(*RECORD_KEY, "is_sound")
    )
    profiles_df = (
        typed_df.groupBy(
            *RECORD_KEY, (F.col("faults") == "").alias("is_sound"), "delivery_date"
        )
        .count()
        .withColumn("is_new", F.col("delivery_date") == first_delivery_date)
        .groupBy("delivery_date", "table_name")
        .agg(
            F.sum(record_count).alias("record_cnt"),
            F.sum(F.when(is_valid, 0).otherwise(record_count)).alias("malformed_cnt"),
            F.sum(F.when(is_valid, record_count - 1).otherwise(0)).alias(
                "repeated_cnt"
            ),
            F.count_if(is_valid & ~F.col("is_new")).alias("resent_cnt"),
            F.count_if(is_valid & F.col("is_new")).alias("new_cnt"),
        )
    )
    return files_df.join(profiles_df, files_df.columns, "left").fillna(0)
