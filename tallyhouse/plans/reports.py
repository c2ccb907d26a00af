"""Reports by month, by day and by country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_starts
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.plans.marts import (
    GRAIN,
    USD_TOTALS,
    rollup_measures,
    monthly_summary,
    build_monthly_summary,
)
from tallyhouse.plans.staging import (
    read_player_countries,
    signed_inflow,
    build_usd_ledger,
)
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.warehouse import Warehouse

ACTIVE_DAYS = 30


def totals_by_month(summary: DataFrame) -> DataFrame:
    """Sum the mart's three USD totals across countries, ordered by month."""
    return summary.groupBy("month").agg(*rollup_measures(USD_TOTALS)).orderBy("month")


def totals_by_country(summary: DataFrame) -> DataFrame:
    """Sum the mart's three USD totals per country, ranked by deposits descending. Ties share a ``place``."""
    # The unpartitioned window is safe because there is only one row per country.
    rank = F.rank().over(Window.orderBy(F.desc("total_deposits_usd")))
    return (
        summary.groupBy("country")
        .agg(*rollup_measures(USD_TOTALS))
        .withColumn("place", rank.cast("bigint"))
        .orderBy("place", "country")
    )


def monthly_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly deposits, withdrawals and bets in USD, with the month as a timestamp for chart axes."""
    return totals_by_month(build_monthly_summary(Warehouse(spark, data_dir))).select(
        "month", F.col("month").cast("timestamp_ntz").alias("month_ts"), *USD_TOTALS
    )


def by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time deposits, withdrawals and bets in USD per country, ranked by deposits."""
    return totals_by_country(build_monthly_summary(Warehouse(spark, data_dir)))


def summary_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 20
) -> DataFrame:
    """Return the first ``num_rows`` rows of the mart, ordered by month and country, to spot-check a run."""
    return monthly_summary(spark, data_dir).limit(num_rows)


def summary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per country, with deposit growth and cumulative net inflow.

    Month-over-month and year-over-year growth are null unless the baseline month's total is positive.
    """
    summary = build_monthly_summary(Warehouse(spark, data_dir)).select(
        *GRAIN, "total_deposits_usd", "net_usd"
    )
    summary = materialize(summary)
    months = summary.agg(month_starts(F.min("month"), F.max("month"))).scalar()
    country_months = summary.select("country").distinct().withColumn("months", months)
    country_window = Window.partitionBy("country").orderBy("month")

    def compute_growth(lag_months: int) -> Column:
        baseline = F.lag("total_deposits_usd", lag_months).over(country_window)
        change = F.col("total_deposits_usd") - baseline
        return F.when(baseline > 0, change.cast("double") / baseline.cast("double"))

    return (
        country_months.select(F.explode("months").alias("month"), "country")
        .join(summary, GRAIN, "left")
        .withColumns(
            {
                name: coalesce_zero(F.col(name))
                for name in ("total_deposits_usd", "net_usd")
            }
        )
        .withColumns(
            {
                "cumulative_net_usd": F.sum("net_usd").over(country_window),
                "mom_growth": compute_growth(1),
                "yoy_growth": compute_growth(12),
            }
        )
    )


def daily_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net inflow, its rolling 7- and 30-day totals, and 30-day active players per country and active day.

    The exact active player count is a running sum of deltas: +1 on each day a player transacts, and -1
    either 30 days later or on the player's next active day, whichever comes first. Both windows process
    one row per day, so their partition sizes are bounded by the date range.
    """
    warehouse = Warehouse(spark, data_dir)
    next_active_day = F.lead("day").over(Window.partitionBy("player_id").orderBy("day"))
    player_days = (
        build_usd_ledger(warehouse)
        .groupBy("player_id", F.unix_date("txn_date").alias("day"))
        .agg(F.sum(signed_inflow()).alias("net_usd"))
        .withColumn("lapses_on", F.least(next_active_day, F.col("day") + ACTIVE_DAYS))
        .join(read_player_countries(warehouse), "player_id")
    )
    daily_totals = (
        player_days.selectExpr(
            "country",
            "stack(2, day, 1, net_usd, lapses_on, -1, NULL) AS (day, step, net_usd)",
        )
        .groupBy("country", "day")
        .agg(
            coalesce_zero(F.sum("net_usd")).alias("net_usd"),
            F.sum("step").alias("player_change"),
            (F.max("step") == 1).alias("has_transactions"),
        )
    )
    country_window = Window.partitionBy("country").orderBy("day")
    return (
        daily_totals.select(
            "country",
            F.date_from_unix_date("day").alias("txn_date"),
            "net_usd",
            F.sum("net_usd")
            .over(country_window.rangeBetween(-6, 0))
            .alias("net_7d_usd"),
            F.sum("net_usd")
            .over(country_window.rangeBetween(-29, 0))
            .alias("net_30d_usd"),
            F.sum("player_change").over(country_window).alias("active_players_30d"),
            "has_transactions",
        )
        .filter("has_transactions")
        .drop("has_transactions")
    )
