"""Incremental refresh of the monthly summary mart, rewriting only the partitions affected by the feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal, month_starts
from tallyhouse.loading.feeds import (
    normalize_transactions,
    find_new_rows,
    find_new_transactions,
)
from tallyhouse.loading.merges import (
    append_from_feed,
    append_transactions,
    quarantine_incomplete,
)
from tallyhouse.operators.frames import run_concurrently, union_by_name
from tallyhouse.plans.marts import (
    GRAIN,
    MEASURES,
    SUMMARY_DDL,
    mart_measures,
    compute_player_subtotals,
    summarize,
)
from tallyhouse.plans.staging import (
    ExchangeRates,
    read_player_countries,
    select_player_attributes,
    transactions,
    with_month,
)
from tallyhouse.schema import (
    CURRENCY_RATES,
    PLAYER_FEED,
    PLAYERS,
    RATE_FEED,
    TRANSACTION_COLUMNS,
    TRANSACTION_TABLES,
    TXN_FEED,
)
from tallyhouse.sources import storage
from tallyhouse.sources.partitions import (
    get_distinct_months,
    replace_months,
    list_month_partitions,
)
from tallyhouse.sources.storage import materialize, scratch_folder
from tallyhouse.sources.warehouse import Warehouse

_BUILD_MARKER = "_BUILT"
# Hidden sidecar table of (player_id, month) pairs excluded from the mart because the player is not in players.
_UNKNOWN_PLAYERS = "_unknown/players"
_UNKNOWN_DDL = "player_id bigint, month date"


def default_mart_dir(warehouse: Warehouse) -> str:
    """Return the default storage path of the mart."""
    return f"{warehouse.root}/monthly_summary.parquet"


def write_summary(
    warehouse: Warehouse, mart_dir: str, rates: ExchangeRates | None = None
) -> None:
    """Write the full monthly summary, partitioned by month, replacing all existing rows."""
    spark = warehouse.spark
    unknown_player_id = F.when(F.isnull("country"), F.col("player_id")).alias(
        "player_id"
    )
    ledger = with_month(
        (rates or ExchangeRates.of(warehouse)).convert(transactions(warehouse))
    )
    by_player = compute_player_subtotals(ledger, ["month"]).join(
        read_player_countries(warehouse), "player_id", "left"
    )
    with scratch_folder(spark) as scratch:
        totals = materialize(
            by_player.groupBy(*GRAIN, unknown_player_id).agg(*mart_measures()), scratch
        )
        summary = totals.filter(F.isnotnull("country")).drop("player_id")
        storage.make_dirs(spark, mart_dir)
        replace_months(
            summary,
            mart_dir,
            {*list_month_partitions(spark, mart_dir), *get_distinct_months(summary)},
        )
        unknown_players = totals.filter(F.isnull("country")).select(
            "player_id", "month"
        )
        unknown_players.write.parquet(
            f"{mart_dir}/{_UNKNOWN_PLAYERS}", mode="overwrite"
        )
    if not is_stored(spark, mart_dir):
        storage.write_text_file(
            spark, f"{mart_dir}/{_BUILD_MARKER}", "all months have been written"
        )


def is_stored(spark: SparkSession, mart_dir: str) -> bool:
    """Return whether :func:`write_summary` has ever completed. The directory alone may be left by a failed run."""
    return storage.exists(spark, f"{mart_dir}/{_BUILD_MARKER}")


def read_summary(spark: SparkSession, mart_dir: str) -> DataFrame:
    """Read the stored monthly summary mart."""
    return spark.read.schema(SUMMARY_DDL).parquet(mart_dir).select(*GRAIN, *MEASURES)


def refresh_summary(
    warehouse: Warehouse, feeds: Warehouse, mart_dir: str
) -> list[date]:
    """Insert new feed rows into the warehouse and rewrite the affected month partitions of the mart.

    The mart is written first. If the job fails, rows not yet inserted are detected as new on the next run,
    so no partition is left stale. Apart from their ids, stored transactions are read only for the months that
    may change. Returns the rewritten months.
    """
    spark = warehouse.spark
    quarantine_incomplete(warehouse.recover(), feeds.read(TXN_FEED))
    increments = [
        normalize_transactions(
            find_new_transactions(warehouse, feeds.read(TXN_FEED))
        ).select(*TRANSACTION_COLUMNS),
        find_new_rows(warehouse, PLAYERS, feeds.read(PLAYER_FEED)),
        find_new_rows(warehouse, CURRENCY_RATES, feeds.read(RATE_FEED)),
    ]
    with scratch_folder(spark) as scratch:
        txns, players, rates = run_concurrently(
            spark, lambda df: materialize(df, scratch), increments
        )
        if txns.isEmpty() and players.isEmpty() and rates.isEmpty():
            return []

        all_rates = ExchangeRates(warehouse.read(CURRENCY_RATES).union(rates))
        all_countries = select_player_attributes(
            warehouse.read(PLAYERS).union(players), "country"
        )
        unknown_players_dir = f"{mart_dir}/{_UNKNOWN_PLAYERS}"
        unknown_players = spark.read.schema(_UNKNOWN_DDL).parquet(unknown_players_dir)
        affected = [
            with_month(txns),
            unknown_players.join(
                select_player_attributes(players), "player_id", "left_semi"
            ),
        ]
        if not rates.isEmpty():
            candidate_months = _months_with_effective_rates(
                warehouse, rates, list_month_partitions(spark, mart_dir)
            )
            affected.append(_repriced_months(warehouse, all_rates, candidate_months))
        months = get_distinct_months(
            union_by_name(df.select("month") for df in affected)
        )
        ledger = with_month(
            all_rates.convert(transactions(warehouse, months=months).union(txns))
        )
        replace_months(summarize(ledger, all_countries), mart_dir, months)
        player_months = with_month(txns).select("player_id", "month").distinct()
        new_unknown_players = materialize(
            player_months.join(all_countries, "player_id", "left_anti"), scratch
        )
        if not new_unknown_players.isEmpty():
            storage.append_parquet(new_unknown_players.write, unknown_players_dir)

        append_from_feed(warehouse, PLAYERS, players)
        append_from_feed(warehouse, CURRENCY_RATES, rates)
        append_transactions(warehouse, txns)
        return months


def incremental_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart on a copy of the warehouse, refresh it from the feeds, and return it.

    A second refresh verifies idempotency.
    """
    source = Warehouse(spark, data_dir)
    warehouse = source.copy([PLAYERS, CURRENCY_RATES, *TRANSACTION_TABLES])
    mart_dir = default_mart_dir(warehouse)
    write_summary(warehouse, mart_dir)
    refresh_summary(warehouse, source, mart_dir)
    if rewritten_months := refresh_summary(warehouse, source, mart_dir):
        raise RuntimeError(
            f"a repeated refresh rewrote {len(rewritten_months)} months of {mart_dir}"
        )
    return read_summary(spark, mart_dir)


def _months_with_effective_rates(
    warehouse: Warehouse, rates: DataFrame, months: list[date]
) -> list[date]:
    """Return the ``months`` in which any of the new ``rates`` is effective for at least one day."""
    history = union_by_name(
        [warehouse.read(CURRENCY_RATES), rates.withColumn("is_new", F.lit(True))]
    )
    valid_to = F.date_sub(
        F.lead("date").over(Window.partitionBy("currency").orderBy("date")), 1
    )
    end_date = F.greatest(
        "date", F.least(valid_to, date_literal(max(months, default=date.min)))
    )
    intervals = history.withColumn("last", end_date).filter("is_new")
    return sorted(
        {
            *get_distinct_months(
                intervals.select(F.explode(month_starts("date", "last")).alias("month"))
            )
        }
        & {*months}
    )


def _repriced_months(
    warehouse: Warehouse, new_rates: ExchangeRates, months: list[date]
) -> DataFrame:
    """Find the ``months`` in which the exchange rate of any stored transaction changes."""
    rate_keys = (
        transactions(warehouse, months=months).select("currency", "txn_date").distinct()
    )
    old_rates = (
        ExchangeRates.of(warehouse)
        .attach(rate_keys)
        .select(*rate_keys.columns, F.col("rate_to_usd").alias("booked"))
    )
    return with_month(
        new_rates.attach(old_rates).filter(
            ~F.col("booked").eqNullSafe(F.col("rate_to_usd"))
        )
    )
