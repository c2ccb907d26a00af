"""Outlier detection on player behaviour, ranking players for fraud review.

The score follows ECOD (Li et al., IEEE TKDE 2022): it sums each feature's negative log tail probability, based
on the fraction of players who are at least as extreme. It needs no labels or tuning, one extreme amount
cannot dominate the other features, and the largest term explains why a player was flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.plans.marts import USD_TOTALS, rollup_measures, totals_by_kind
from tallyhouse.plans.staging import read_player_countries, build_usd_ledger
from tallyhouse.schema import BET
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.warehouse import Warehouse

# Higher values are more suspicious. All but the first are ratios, so a normal high-volume player scores high on
# only one feature. The smoothing terms ($50 and 10 transactions) keep tiny accounts from looking like outliers.
OUTLIER_FEATURES = {
    "large_payments": "deposited + withdrawn",
    "withdraws_more_than_deposited": "withdrawn / (deposited + 50)",
    "moves_money_without_playing": "(deposited + withdrawn) / (staked + 50)",
    "stakes_more_than_deposited": "staked / (deposited + 50)",
    "mixed_currencies": "10 * (txn_cnt - main_currency_cnt) / (txn_cnt + 10)",
    "many_payment_providers": "10 * payment_providers_cnt / (payments_cnt + 10)",
    "zero_or_negative_amounts": "10 * non_positive_cnt / (txn_cnt + 10)",
    "unconvertible_amounts": "10 * unconverted_cnt / (txn_cnt + 10)",
}
# Features are binned in steps of about 5%, so a few thousand bins cover all players.
BINS_PER_LOG_UNIT = 20


def build_player_profiles(ledger: DataFrame) -> DataFrame:
    """Aggregate a USD ledger to one row per player with the inputs to the outlier features."""
    is_payment = F.col("kind") != BET
    count_conditions = {
        "txn_cnt": F.lit(True),
        "payments_cnt": is_payment,
        "non_positive_cnt": F.col("amount") <= 0,
        "unconverted_cnt": F.isnull("amount_usd"),
    }
    # The collected sets are bounded by the number of payment providers.
    return (
        ledger.groupBy("player_id", "currency")
        .agg(
            *totals_by_kind(),
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.collect_set(F.when(is_payment, F.col("provider_id"))).alias("providers"),
        )
        .groupBy("player_id")
        .agg(
            *rollup_measures(USD_TOTALS),
            *[F.sum(name).alias(name) for name in count_conditions],
            F.max("txn_cnt").alias("main_currency_cnt"),
            F.count("*").alias("currencies_cnt"),
            F.expr(
                "bigint(size(array_distinct(flatten(collect_list(providers))))) AS payment_providers_cnt"
            ),
        )
    )


def score_outliers(profiles: DataFrame) -> DataFrame:
    """Return a non-negative ``score`` per ``player_id`` and the top contributing feature, if any, as ``main_reason``."""
    abs_totals = dict(
        zip(
            ("deposited", "withdrawn", "staked"),
            (F.abs(name).cast("double") for name in USD_TOTALS),
        )
    )
    bin_exprs = [
        f"floor(log1p({expr}) * {BINS_PER_LOG_UNIT}) AS {name}"
        for name, expr in OUTLIER_FEATURES.items()
    ]
    binned_df = profiles.withColumns(abs_totals).selectExpr("player_id", *bin_exprs)
    binned_df = binned_df.unpivot("player_id", list(OUTLIER_FEATURES), "trait", "level")
    feature_window = Window.partitionBy("trait")
    tail_score = F.ln(
        F.sum("count").over(feature_window)
        / F.sum("count").over(feature_window.orderBy(F.desc("level")))
    )
    # Decimal sums are order-independent, which keeps the ranking deterministic across runs.
    bin_scores = (
        binned_df.groupBy("trait", "level")
        .count()
        .withColumn("surprise", tail_score.cast("decimal(8,4)"))
    )
    return (
        lookup_join(binned_df, materialize(bin_scores), ["trait", "level"])
        .groupBy("player_id")
        .agg(
            F.sum("surprise").cast("double").alias("score"),
            F.max(F.when(F.col("surprise") > 0, F.struct("surprise", "trait")))[
                "trait"
            ].alias("main_reason"),
        )
    )


def unusual_player_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every player with transactions by outlier score; ``place`` 1 has the highest review priority.

    Unknown players are included with a null country.
    """
    warehouse = Warehouse(spark, data_dir)
    profiles = materialize(build_player_profiles(build_usd_ledger(warehouse)))
    scored = materialize(
        score_outliers(profiles)
        .join(profiles, "player_id")
        .join(read_player_countries(warehouse), "player_id", "left")
        .withColumn("commonness", -F.col("score"))
    )
    return with_row_number(scored, ["commonness", "player_id"], "place").select(
        "player_id",
        "country",
        "place",
        "score",
        "main_reason",
        *USD_TOTALS,
        "txn_cnt",
        "currencies_cnt",
        "payment_providers_cnt",
    )
