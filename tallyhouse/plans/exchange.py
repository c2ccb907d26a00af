"""Exchange rate analysis: closing rates, rate staleness and restatements under alternative rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_starts
from tallyhouse.functions.money import coalesce_zero, multiply_by_rate, to_usd, total
from tallyhouse.loading.feeds import preview_feed_merge
from tallyhouse.plans.marts import GRAIN, totals_by_kind
from tallyhouse.plans.staging import (
    ExchangeRates,
    read_player_countries,
    signed_inflow,
    transactions,
    build_usd_ledger,
    with_month,
)
from tallyhouse.schema import CURRENCY_RATES, DEPOSITS, TOTAL_TYPE, WITHDRAWALS
from tallyhouse.sources.warehouse import Warehouse

# A rate up to this many days old is expected after a long weekend; an older one suggests an outage.
MAX_CARRIED_DAYS = 3
# A rate that changes by more than this factor and immediately reverts is treated as a data entry error.
RATE_OUTLIER_FACTOR = 2


def month_end_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's last known rate and its age at each month end, through the latest rate's month."""
    rates = Warehouse(spark, data_dir).read(CURRENCY_RATES)
    month_ends = (
        rates.groupBy("currency")
        .agg(F.min("date").alias("first_date"))
        .withColumn("last_date", rates.agg(F.max("date")).scalar())
        .select(
            "currency",
            F.explode(month_starts("first_date", "last_date")).alias("month"),
        )
        .select(F.last_day("month").alias("month_end"), "currency")
    )
    return (
        ExchangeRates(rates)
        .attach(month_ends, on="month_end")
        .withColumn("age_days", F.datediff("month_end", "rate_date").cast("bigint"))
    )


def rate_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions with a same-day, forward-filled, stale or missing rate per month and currency."""
    warehouse = Warehouse(spark, data_dir)
    daily_counts = transactions(warehouse).groupBy("currency", "txn_date").count()
    age_days = F.datediff("txn_date", "rate_date")
    age_buckets = {
        "same_day_cnt": age_days == 0,
        "carried_cnt": age_days.between(1, MAX_CARRIED_DAYS),
        "stale_cnt": age_days > MAX_CARRIED_DAYS,
        "no_rate_cnt": age_days.isNull(),
    }
    return (
        with_month(ExchangeRates.of(warehouse).attach(daily_counts))
        .groupBy("month", "currency")
        .agg(
            F.sum("count").alias("txn_cnt"),
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in age_buckets.items()
            ],
            F.max(age_days).cast("bigint").alias("max_age_days"),
        )
    )


def compute_restatement(warehouse: Warehouse, new_rates: DataFrame) -> DataFrame:
    """Return the mart rows that would change under ``new_rates``, with their deltas.

    Converts every transaction at both the stored and the new rates in a single pass.
    """
    booked = (
        build_usd_ledger(warehouse)
        .withColumnRenamed("amount_usd", "old_usd")
        .drop("rate_date", "rate_to_usd")
    )
    return (
        ExchangeRates(new_rates)
        .convert(booked)
        .groupBy("player_id", "kind", "month")
        .agg(
            F.count_if(~F.col("old_usd").eqNullSafe(F.col("amount_usd"))).alias(
                "repriced_cnt"
            ),
            F.sum("old_usd").alias("old_usd"),
            F.sum("amount_usd").alias("new_usd"),
        )
        .withColumn(
            "change_usd",
            coalesce_zero(F.col("new_usd")) - coalesce_zero(F.col("old_usd")),
        )
        .join(read_player_countries(warehouse), "player_id")
        .groupBy(*GRAIN)
        .agg(
            F.sum("repriced_cnt").alias("repriced_cnt"),
            *totals_by_kind("change_usd", "{}s_change_usd"),
            total(signed_inflow("old_usd")).alias("old_net_usd"),
            total(signed_inflow("new_usd")).alias("new_net_usd"),
        )
        .filter(F.col("repriced_cnt") > 0)
    )


def backdated_rate_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how historical mart figures would change once the rate feed backfills the missing dates."""
    warehouse = Warehouse(spark, data_dir)
    return compute_restatement(warehouse, preview_feed_merge(warehouse, CURRENCY_RATES))


def drop_rate_outliers(rates: DataFrame) -> DataFrame:
    """Return the positive rates, excluding outliers far above or far below both the previous and next rate."""
    rate = F.col("rate_to_usd")
    window = Window.partitionBy("currency").orderBy("date")
    prev_rate = F.lag(rate).over(window)
    next_rate = F.lead(rate).over(window)
    is_spike = (rate > prev_rate * RATE_OUTLIER_FACTOR) & (
        rate > next_rate * RATE_OUTLIER_FACTOR
    )
    is_dip = (rate * RATE_OUTLIER_FACTOR < prev_rate) & (
        rate * RATE_OUTLIER_FACTOR < next_rate
    )
    return (
        rates.filter(rate > 0)
        .withColumn("is_slip", is_spike | is_dip)
        .filter("is_slip IS NOT TRUE")
        .drop("is_slip")
    )


def rate_slip_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the mart would change if zero and outlier rates were replaced with the last valid rate."""
    warehouse = Warehouse(spark, data_dir)
    return compute_restatement(
        warehouse, drop_rate_outliers(warehouse.read(CURRENCY_RATES))
    )


def month_end_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FX gain or loss per month and currency: net inflow at the closing rate minus its booked value."""
    warehouse = Warehouse(spark, data_dir)
    rates = ExchangeRates.of(warehouse)
    booked = (
        with_month(rates.convert(transactions(warehouse, [DEPOSITS, WITHDRAWALS])))
        .filter(F.col("rate_to_usd") != 0)
        .groupBy("month", "currency")
        .agg(
            total(signed_inflow("amount")).alias("net_amount"),
            total(signed_inflow()).alias("booked_usd"),
        )
    )
    return (
        rates.attach(
            booked.withColumn("month_end", F.last_day("month")), on="month_end"
        )
        .select(
            *booked.columns,
            F.col("rate_to_usd").alias("closing_rate"),
            to_usd("net_amount", "rate_to_usd", TOTAL_TYPE).alias("revalued_usd"),
        )
        .withColumn("gain_usd", F.col("revalued_usd") - F.col("booked_usd"))
    )


def rate_direction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare USD totals per kind and currency when dividing by the rate (as the mart does) versus multiplying.

    The column name ``rate_to_usd`` leaves the quote direction ambiguous; this report quantifies the difference.
    """
    return (
        build_usd_ledger(Warehouse(spark, data_dir))
        .filter(F.col("rate_to_usd") != 0)
        .groupBy("kind", "currency")
        .agg(
            F.count("*").alias("txn_cnt"),
            total("amount_usd").alias("divided_usd"),
            total(multiply_by_rate(F.col("amount"), F.col("rate_to_usd"))).alias(
                "multiplied_usd"
            ),
        )
        .withColumn("difference_usd", F.col("multiplied_usd") - F.col("divided_usd"))
    )
