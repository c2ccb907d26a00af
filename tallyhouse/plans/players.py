"""Player reports: lifetime totals, statements, cohorts, funnels and streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.bits import bitmap_bit_mask, bitmap_word_index
from tallyhouse.functions.dates import month_start, calendar_months_between
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import build_ordered_groups
from tallyhouse.plans.marts import COUNTS, USD_TOTALS, rollup_measures, totals_by_kind
from tallyhouse.plans.staging import (
    read_player_countries,
    signed_inflow,
    select_player_attributes,
    transactions,
    build_usd_ledger,
)
from tallyhouse.schema import (
    BET,
    BETS,
    DEPOSIT,
    DEPOSITS,
    KINDS,
    PLAYERS,
    WITHDRAWAL,
    WITHDRAWALS,
)
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.warehouse import Warehouse

BETS_PER_TASK = 1_000_000


def player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime USD totals, counts and activity dates for all registered players, including inactive ones."""
    warehouse = Warehouse(spark, data_dir)
    # Encode each month's active days as a bitmask to avoid a distinct count over dates.
    day_bit = F.expr("shiftleft(1L, day(txn_date))")
    lifetime_totals = (
        build_usd_ledger(warehouse)
        .groupBy("player_id", "month")
        .agg(
            *totals_by_kind(),
            *[
                F.count_if(F.col("kind") == kind).alias(name)
                for kind, name in zip(KINDS, COUNTS)
            ],
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            F.bit_count(F.bit_or(day_bit)).alias("active_days"),
        )
        .groupBy("player_id")
        .agg(
            *rollup_measures([*USD_TOTALS, *COUNTS]),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("active_days").alias("active_days"),
        )
    )
    players = select_player_attributes(
        warehouse.read(PLAYERS), "country", "registration_type"
    )
    return players.join(lifetime_totals, "player_id", "left").select(
        *players.columns,
        *[coalesce_zero(F.col(name)).alias(name) for name in USD_TOTALS],
        coalesce_zero(
            F.col("total_deposits_usd") - F.col("total_withdrawals_usd")
        ).alias("net_usd"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in COUNTS],
        "first_date",
        "last_date",
        F.coalesce("active_days", F.lit(0)).alias("active_days"),
    )


def player_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's deposits and withdrawals as numbered lines with a running net inflow in USD.

    Lines are ordered by date, kind (deposits first) and id. Unconverted amounts do not affect the running total.
    """
    lines = build_usd_ledger(
        Warehouse(spark, data_dir), [DEPOSITS, WITHDRAWALS]
    ).select("kind", "id", "player_id", "txn_date", signed_inflow().alias("signed_usd"))
    return (
        build_ordered_groups(lines, ["player_id"], ["txn_date", "kind", "id"])
        .preceding(sums={"lines_before": F.lit(1), "net_before": F.col("signed_usd")})
        .rows.select(
            "kind",
            "id",
            "player_id",
            "txn_date",
            (F.col("lines_before") + 1).alias("line_no"),
            "signed_usd",
            (F.col("net_before") + coalesce_zero(F.col("signed_usd"))).alias(
                "running_net_usd"
            ),
        )
    )


def deposit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure deposit concentration per country: the share of the top 1% of depositors and the Gini coefficient.

    Only players with a positive USD deposit total are included.
    """
    warehouse = Warehouse(spark, data_dir)
    depositors = materialize(
        build_usd_ledger(warehouse, [DEPOSITS])
        .groupBy("player_id")
        .agg(F.sum("amount_usd").alias("usd"))
        .filter(F.col("usd") > 0)
        .join(read_player_countries(warehouse), "player_id")
    )
    counts = materialize(
        depositors.groupBy("country").agg(F.count("*").alias("depositors"))
    )
    ranked = build_ordered_groups(
        lookup_join(depositors, counts, ["country"]), ["country"], ["usd", "player_id"]
    )
    n = F.col("depositors")
    rank = F.col("smaller") + 1
    usd = F.col("usd")
    country_total = F.sum(usd).cast("double")
    return (
        ranked.preceding(sums={"smaller": F.lit(1)})
        .rows.groupBy("country", "depositors")
        .agg(
            total(usd).alias("total_deposits_usd"),
            (total(usd, (n - rank) * 100 < n).cast("double") / country_total).alias(
                "top_percent_share"
            ),
            (
                F.sum((2 * rank - n - 1) * usd).cast("double") / (n * country_total)
            ).alias("gini"),
        )
    )


def deposit_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in each country's deposits.

    The change is split into new, reactivated, increased, decreased and churned amounts, based on each
    player's deposits. ``previous_usd`` and the five components sum to ``total_deposits_usd``.
    """
    warehouse = Warehouse(spark, data_dir)
    player_months = (
        build_usd_ledger(warehouse, [DEPOSITS])
        .groupBy("player_id", "month")
        .agg(total("amount_usd").alias("usd"))
        .withColumn("first_month", F.min("month").over(Window.partitionBy("player_id")))
        .join(read_player_countries(warehouse), "player_id")
        .selectExpr(
            "player_id",
            "country",
            "first_month",
            "stack(2, month, usd, NULL, add_months(month, 1), NULL, usd) AS (month, usd, previous_usd)",
        )
        .groupBy("player_id", "country", "first_month", "month")
        .agg(F.max("usd").alias("usd"), F.max("previous_usd").alias("previous_usd"))
    )
    usd = F.col("usd")
    previous_usd = F.col("previous_usd")
    is_new = F.col("month") == F.col("first_month")
    is_in_range = (
        F.col("month") <= warehouse.read(DEPOSITS).agg(F.max("deposit_date")).scalar()
    )
    grouped = player_months.filter(is_in_range).groupBy("month", "country")
    return grouped.agg(
        total(previous_usd).alias("previous_usd"),
        total(usd, is_new).alias("new_usd"),
        total(usd, previous_usd.isNull() & ~is_new).alias("returned_usd"),
        total(usd - previous_usd, usd > previous_usd).alias("increased_usd"),
        total(usd - previous_usd, usd < previous_usd).alias("decreased_usd"),
        total(-previous_usd, usd.isNull()).alias("stopped_usd"),
        total(usd).alias("total_deposits_usd"),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active players, retention and net USD inflow by registration cohort and months since registration."""
    warehouse = Warehouse(spark, data_dir)
    cohorts = select_player_attributes(
        warehouse.read(PLAYERS), month_start("registration_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return (
        build_usd_ledger(warehouse)
        .groupBy("player_id", "month")
        .agg(F.sum(signed_inflow()).alias("net_usd"))
        .join(cohorts, "player_id")
        .withColumn(
            "month_offset",
            calendar_months_between("cohort_month", "month").cast("bigint"),
        )
        .filter(F.col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_players"), total("net_usd").alias("net_usd"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_players",
            (F.col("active_players") / F.col("cohort_size")).alias("retention"),
            "net_usd",
        )
    )


def first_deposit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players reaching each funnel step (deposit, bet, withdrawal) by registration month and type.

    Each step uses the earliest matching transaction on or after the date of the previous step.
    """
    warehouse = Warehouse(spark, data_dir)
    # Each collected set holds one date per active day, so its size is bounded by the date range.
    active_days = (
        transactions(warehouse)
        .groupBy("player_id")
        .agg(
            *[
                F.collect_set(F.when(F.col("kind") == kind, F.col("txn_date"))).alias(
                    kind
                )
                for kind in KINDS
            ]
        )
    )

    def find_first_date(kind: str, since: str) -> Column:
        return F.array_min(F.filter(kind, lambda day: day >= F.col(since)))

    return (
        select_player_attributes(
            warehouse.read(PLAYERS), "registration_date", "registration_type"
        )
        .join(active_days, "player_id", "left")
        .withColumn("deposited", find_first_date(DEPOSIT, since="registration_date"))
        .withColumn("played", find_first_date(BET, since="deposited"))
        .withColumn("withdrew", find_first_date(WITHDRAWAL, since="played"))
        .groupBy(
            month_start("registration_date").alias("cohort_month"), "registration_type"
        )
        .agg(
            F.count("*").alias("registered"),
            *[
                F.count(step).alias(step)
                for step in ("deposited", "played", "withdrew")
            ],
            F.median(F.datediff("deposited", "registration_date")).alias(
                "median_days_to_deposit"
            ),
        )
    )


def betting_streaks(
    spark: SparkSession, data_dir: str, bets_per_task: int = BETS_PER_TASK
) -> DataFrame:
    """Return each player's streaks of consecutive betting days, with bet and distinct game counts.

    Each day's games are first packed into a bitmap of 64-bit words, so the window processes a few rows per
    player and day regardless of bet volume. OR-ing the bitmaps gives a streak's distinct games. A task holds
    all streaks of its players at once, so at least one partition is used per ``bets_per_task`` bets,
    regardless of the session's shuffle partition setting.
    """
    bets = Warehouse(spark, data_dir).read(BETS)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-bets.count() // bets_per_task)
    )
    # Gaps and islands: the date minus its dense rank is constant across consecutive days.
    streak_id = F.unix_date("game_date") - F.dense_rank().over(
        Window.partitionBy("player_id").orderBy("game_date")
    )
    return (
        bets.groupBy(
            "player_id", "game_date", bitmap_word_index("game_id").alias("word")
        )
        .agg(
            F.count("*").alias("bets_cnt"),
            F.bit_or(bitmap_bit_mask("game_id")).alias("games"),
        )
        .repartition(num_partitions, "player_id")
        .withColumn("streak", streak_id)
        .groupBy("player_id", "streak", "word")
        .agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            F.sum("bets_cnt").alias("bets_cnt"),
            F.bit_count(F.bit_or("games")).alias("games_cnt"),
        )
        .groupBy("player_id", "streak")
        .agg(
            F.min("first_date").alias("start_date"),
            F.max("last_date").alias("end_date"),
            (F.datediff(F.max("last_date"), F.min("first_date")) + 1)
            .cast("bigint")
            .alias("streak_days"),
            F.sum("bets_cnt").alias("bets_cnt"),
            F.sum("games_cnt").alias("games_cnt"),
        )
        .drop("streak")
    )
