"""Approximate aggregations. Each task builds sketches of a few kilobytes, and only the sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import build_ordered_groups
from tallyhouse.plans.marts import GRAIN
from tallyhouse.plans.staging import (
    read_player_countries,
    transactions,
    build_usd_ledger,
    with_month,
)
from tallyhouse.schema import BETS, USD
from tallyhouse.sources.storage import materialize, new_scratch_path
from tallyhouse.sources.warehouse import Warehouse

# Sketches with 2^14 entries estimate distinct counts with a standard error under 1%.
SKETCH_BITS = 14
QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Doubles retain cent precision below this USD amount.
MAX_EXACT_DOUBLE_AMOUNT = 1e13
# Tracking this many players per month limits each count's error to 0.1% of the month's bets.
TRACKED_BETTORS = 4_096

_KIND_COUNTRY = ["kind", "country"]


def build_activity_sketches(warehouse: Warehouse) -> DataFrame:
    """Compute the transaction count and a mergeable HLL sketch of ``players`` per month and country."""
    return (
        with_month(transactions(warehouse))
        .groupBy("player_id", "month")
        .count()
        .join(read_player_countries(warehouse), "player_id")
        .groupBy(*GRAIN)
        .agg(
            F.sum("count").alias("txn_cnt"),
            F.hll_sketch_agg("player_id", SKETCH_BITS).alias("players"),
        )
    )


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Merge the sketches into transaction counts and distinct player estimates, cubed by month and country."""
    return sketches.cube(*GRAIN).agg(
        F.sum("txn_cnt").alias("txn_cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("active_players"),
    )


def approx_active_players(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write activity sketches to ``sketch_dir`` and use them to estimate active players, including subtotals."""
    sketch_dir = sketch_dir or new_scratch_path(spark, "activity-sketches")
    sketches = build_activity_sketches(Warehouse(spark, data_dir))
    sketches.write.parquet(sketch_dir)
    return estimate_active_players(
        spark.read.schema(sketches.schema).parquet(sketch_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of USD amounts per transaction kind and country.

    Each estimate is an actual amount from its group, with a rank error of at most 0.05%.
    """
    warehouse = Warehouse(spark, data_dir)
    converted = build_usd_ledger(warehouse).filter(F.col("rate_to_usd") != 0)
    amounts = lookup_join(
        converted.select("kind", "id", "player_id", "amount_usd"),
        read_player_countries(warehouse),
        ["player_id"],
    )
    sketch = F.percentile_approx(
        F.col("amount_usd").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    groups = materialize(
        amounts.groupBy(*_KIND_COUNTRY).agg(
            F.count("*").alias("txn_cnt"), sketch.alias("found")
        )
    )

    # The sketch uses doubles, which lose cent precision on very large amounts. Use an exact sort for those groups.
    loses_precision = F.exists(
        "found", lambda value: F.abs(value) >= MAX_EXACT_DOUBLE_AMOUNT
    )
    quantile_cols = [
        F.col("found")[index].cast(USD).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    estimates = groups.filter(~loses_precision).select(
        *_KIND_COUNTRY, "txn_cnt", *quantile_cols
    )
    fallback_groups = groups.filter(loses_precision).drop("found")
    return (
        estimates
        if fallback_groups.isEmpty()
        else estimates.union(
            _exact_quantiles(lookup_join(amounts, fallback_groups, _KIND_COUNTRY))
        )
    )


def _exact_quantiles(amounts: DataFrame) -> DataFrame:
    ranked = build_ordered_groups(
        amounts, _KIND_COUNTRY, ["amount_usd", "id"]
    ).preceding(sums={"below": F.lit(1)})
    return ranked.rows.groupBy(*_KIND_COUNTRY, "txn_cnt").agg(
        *[
            F.max(
                F.when(
                    F.col("below") < quantile * F.col("txn_cnt"), F.col("amount_usd")
                )
            ).alias(name)
            for name, quantile in QUANTILES.items()
        ]
    )


def approx_heavy_bettors(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: accounts, such as bots, that place a disproportionate share of a month's bets.

    Includes every account with at least ``min_share`` of the month's bets, and none with less than half of that.
    """
    top_bettors = F.expr(
        f"approx_top_k(player_id, {round(2 / min_share)}, {round(TRACKED_BETTORS * 0.01 / min_share)})"
    )
    return (
        with_month(transactions(Warehouse(spark, data_dir), [BETS]))
        .groupBy("month")
        .agg(F.count("*").alias("month_bets"), top_bettors.alias("leaders"))
        .select(
            "month",
            "month_bets",
            F.inline("leaders").alias("player_id", "bets_estimate"),
        )
        .filter(F.col("bets_estimate") >= 0.75 * min_share * F.col("month_bets"))
        .select("month", "player_id", "month_bets", "bets_estimate")
    )


def approx_provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of game providers, estimate how many players have bet with either and with both.

    Pairs are built from one theta sketch per provider, never from player-level or bet-level rows.
    """
    provider_sketches = materialize(
        Warehouse(spark, data_dir)
        .read(BETS)
        .groupBy("provider_id")
        .agg(F.theta_sketch_agg("player_id", SKETCH_BITS).alias("players"))
    )
    providers = provider_sketches.agg(F.collect_list("provider_id")).scalar()
    paired_providers = F.filter(
        "providers", lambda provider: provider > F.col("provider_a")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("players_a", "players_b", SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("players_a", "players_b")
    )
    return (
        provider_sketches.toDF("provider_a", "players_a")
        .withColumn("providers", providers)
        .withColumn("provider_b", F.explode(paired_providers))
        .join(provider_sketches.toDF("provider_b", "players_b"), "provider_b")
        .select(
            "provider_a",
            "provider_b",
            union_size.alias("either_players"),
            intersection_size.alias("shared_players"),
        )
        .withColumn("shared_players", F.least("shared_players", "either_players"))
    )
