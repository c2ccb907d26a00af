"""Audits of the stored tables. Each returns row-level findings for manual review."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join, mark_unmatched
from tallyhouse.plans.marts import (
    COUNTS,
    GRAIN,
    USD_TOTALS,
    summarize,
    build_monthly_summary,
)
from tallyhouse.plans.staging import (
    read_player_countries,
    select_player_attributes,
    transactions,
    build_usd_ledger,
)
from tallyhouse.quality.checks import NonNegative
from tallyhouse.schema import (
    CURRENCY_RATES,
    DEPOSITS,
    FOREIGN_KEYS,
    GAMES_MAP,
    KINDS,
    PLAYERS,
    RAW_TABLES,
    TOTAL_TYPE,
    WITHDRAWALS,
)
from tallyhouse.sources.warehouse import Warehouse

# Consecutive rates can be four days apart over a long weekend.
MAX_RATE_GAP_DAYS = 4
MAX_RATE_MOVE_PERCENT = 20


def find_foreign_key_violations(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per orphaned foreign key in ``df``, as ``column_name`` and ``missing_id``.

    ``df`` must have ``player_id``, ``provider_id`` and ``game_id``, null where not applicable; its other
    columns are passed through. ``parents`` maps parent table names to their DataFrames.
    """
    fk_columns = [field.name for field in FOREIGN_KEYS]
    passthrough_columns = [name for name in df.columns if name not in fk_columns]
    for field in FOREIGN_KEYS:
        df = mark_unmatched(
            df,
            parents[field.parent].select(F.col("id").alias(field.name)),
            "is_missing",
        )
        df = df.withColumn(
            field.name, F.when(F.col("is_missing"), F.col(field.name))
        ).drop("is_missing")
    return df.unpivot(
        passthrough_columns, fk_columns, "column_name", "missing_id"
    ).filter(F.isnotnull("missing_id"))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that reference a missing player, provider or game, with one row per violation."""
    warehouse = Warehouse(spark, data_dir)
    child_df = union_by_name(
        warehouse.read(table).select(
            F.lit(table.name).alias("table_name"),
            "id",
            *[field.name for field in table.foreign_keys],
        )
        for table in RAW_TABLES
        if table.foreign_keys
    )
    return find_foreign_key_violations(child_df, warehouse.parents())


def check_not_null_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with no USD amount, with the reason: unknown currency, no rate yet, or zero rate."""
    warehouse = Warehouse(spark, data_dir)
    known_currencies_df = warehouse.read(CURRENCY_RATES).select("currency").distinct()
    rate = F.col("rate_to_usd")
    reason = (
        F.when(rate == 0, "zero_rate")
        .when(F.col("is_unknown"), "unknown_currency")
        .otherwise("before_first_rate")
    )
    unconverted_df = build_usd_ledger(warehouse).filter(rate.isNull() | (rate == 0))
    return mark_unmatched(unconverted_df, known_currencies_df, "is_unknown").select(
        "kind", "id", "txn_date", "amount", "currency", reason.alias("reason")
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative deposit, withdrawal and bet totals in the mart."""
    totals_df = build_monthly_summary(Warehouse(spark, data_dir)).unpivot(
        GRAIN, USD_TOTALS, "column_name", "total_usd"
    )
    return NonNegative("totals", "total_usd").violations({"totals": totals_df})


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate payments: groups of deposits or withdrawals that differ only in id."""
    match_columns = ["player_id", "txn_date", "provider_id", "amount", "currency"]
    excess = F.col("amount") * (F.col("row_cnt") - 1)
    return (
        transactions(Warehouse(spark, data_dir), [DEPOSITS, WITHDRAWALS])
        .groupBy("kind", *match_columns)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("row_cnt"),
        )
        .filter(F.col("row_cnt") > 1)
        .select(
            "kind",
            "first_id",
            "last_id",
            *match_columns,
            "row_cnt",
            excess.cast(TOTAL_TYPE).alias("excess_amount"),
        )
    )


def ledger_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that violate business rules not enforced by constraints, with one row per violation.

    Amounts should be positive, activity should not precede registration, and a bet's provider should match
    its game's provider. A rule is skipped if the player or game it depends on is unknown.
    """
    warehouse = Warehouse(spark, data_dir)
    registrations_df = select_player_attributes(
        warehouse.read(PLAYERS), "registration_date"
    )
    game_providers_df = warehouse.read(GAMES_MAP).selectExpr(
        "id AS game_id", "provider_id AS game_provider_id"
    )
    transactions_df = lookup_join(
        transactions(warehouse).drop("currency"), game_providers_df, ["game_id"], "left"
    )
    rules = {
        "non_positive_amount": F.col("amount") <= 0,
        "before_registration": F.col("txn_date") < F.col("registration_date"),
        "provider_mismatch": F.col("provider_id") != F.col("game_provider_id"),
    }
    return (
        lookup_join(transactions_df, registrations_df, ["player_id"], "left")
        .withColumns(rules)
        .unpivot(
            ["kind", "id", "player_id", "txn_date"], list(rules), "rule", "is_broken"
        )
        .filter("is_broken")
        .select("kind", "id", "rule", "player_id", "txn_date")
    )


def reconcile(
    ledger_df: DataFrame, players_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Reconcile a USD ledger with the mart by month and kind. Source should equal mart plus orphan totals."""
    is_orphan = F.isnull("is_known")
    source_df = (
        ledger_df.groupBy("player_id", "kind", "month")
        .agg(
            F.count("*").alias("txn_cnt"),
            F.count_if(F.isnull("amount_usd")).alias("unconverted_cnt"),
            F.sum("amount_usd").alias("usd"),
        )
        .join(
            select_player_attributes(players_df, F.lit(True).alias("is_known")),
            "player_id",
            "left",
        )
        .groupBy("month", "kind")
        .agg(
            F.sum("txn_cnt").alias("source_cnt"),
            total("usd").alias("source_usd"),
            F.sum(F.when(is_orphan, F.col("txn_cnt")).otherwise(0)).alias("orphan_cnt"),
            total("usd", is_orphan).alias("orphan_usd"),
            F.sum(F.when(is_orphan, 0).otherwise(F.col("unconverted_cnt"))).alias(
                "unconverted_cnt"
            ),
        )
    )
    stack_args = ", ".join(
        f"'{kind}', {count}, {usd}"
        for kind, count, usd in zip(KINDS, COUNTS, USD_TOTALS)
    )
    mart_df = (
        summary_df.selectExpr(
            "month", f"stack({len(KINDS)}, {stack_args}) AS (kind, txn_cnt, usd)"
        )
        .groupBy("month", "kind")
        .agg(F.sum("txn_cnt").alias("mart_cnt"), F.sum("usd").alias("mart_usd"))
    )
    return source_df.join(mart_df, ["month", "kind"], "left").select(
        *source_df.columns[:-1],
        F.coalesce("mart_cnt", F.lit(0)).alias("mart_cnt"),
        coalesce_zero(F.col("mart_usd")).alias("mart_usd"),
        "unconverted_cnt",
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart with the raw transactions, accounting for dropped and unconverted rows."""
    warehouse = Warehouse(spark, data_dir)
    ledger_df = build_usd_ledger(warehouse)
    return reconcile(
        ledger_df,
        warehouse.read(PLAYERS),
        summarize(ledger_df, read_player_countries(warehouse)),
    )


def rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that are non-positive, follow a date gap, or differ from the last positive rate by over 20%."""
    rate = F.col("rate_to_usd")
    quote = F.struct(F.col("date").alias("previous_date"), rate.alias("previous_rate"))
    # A currency has at most one rate per day, so the window partition size is bounded by the date range.
    preceding_window = (
        Window.partitionBy("currency")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_positive_rate = F.col("positive.previous_rate")
    rules = [
        ("non_positive", rate <= 0, F.lit(None)),
        (
            "gap",
            F.datediff("date", "previous.previous_date") > MAX_RATE_GAP_DAYS,
            F.col("previous"),
        ),
        (
            "jump",
            (rate > 0)
            & (
                F.abs(rate - last_positive_rate) * 100
                > last_positive_rate * MAX_RATE_MOVE_PERCENT
            ),
            F.col("positive"),
        ),
    ]
    stack_args = [
        arg
        for name, is_violated, baseline in rules
        for arg in (F.lit(name), is_violated, baseline)
    ]
    return (
        Warehouse(spark, data_dir)
        .read(CURRENCY_RATES)
        .withColumn("previous", F.last(quote).over(preceding_window))
        .withColumn(
            "positive",
            F.last(F.when(rate > 0, quote), ignorenulls=True).over(preceding_window),
        )
        .select(
            "*",
            F.stack(F.lit(len(rules)), *stack_args).alias(
                "rule", "is_broken", "compared"
            ),
        )
        .filter("is_broken")
        .select("currency", "date", "rule", "rate_to_usd", "compared.*")
    )
