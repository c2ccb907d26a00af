"""Predict each depositor's total deposits over the next quarter, using ridge regression on a log scale."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.learning.features import (
    filter_before_cutoff,
    daily_activity,
    log_days_since_sql,
    log_recent_sum_sql,
    build_snapshots,
    training_cutoffs,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.staging import transactions, build_usd_ledger
from tallyhouse.schema import BETS, DEPOSITS, WITHDRAWALS
from tallyhouse.sources.storage import materialize, new_scratch_path, scratch_folder
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CUTOFF = date(2025, 10, 1)
HORIZON_DAYS = 90

# Cap on log-scale predictions, above any representable USD total; it keeps extreme extrapolations finite.
_MAX_LOG_USD = 83.0

# Recency and frequency features: whether the player is still active.
_ACTIVITY_FEATURES = {
    "since_seen": log_days_since_sql("1"),
    "freshness": f"exp(-exp({log_days_since_sql('1')}) / 45)",
    **{f"active_days_{days}": log_recent_sum_sql("1", days) for days in (30, 90)},
}
# Spend features: how much the player deposits while active.
_SPEND_FEATURES = {
    **{f"usd_{days}": log_recent_sum_sql("deposits_usd", days) for days in (90, 365)},
    **{
        f"deposits_{days}": log_recent_sum_sql("deposits_cnt", days)
        for days in (90, 365)
    },
    "bets_180": log_recent_sum_sql("bets_cnt", 180),
    "typical_deposit": "coalesce(avg(if(age > 0 AND deposits_usd > 0, log1p(deposits_usd / deposits_cnt), NULL)), 0)",
    "tenure": "ln(greatest(max(age), 1))",
}


def daily_deposits(warehouse: Warehouse) -> DataFrame:
    """Return transaction counts and ``deposits_usd`` per player and day."""
    ledger = union_by_name(
        [
            build_usd_ledger(warehouse, [DEPOSITS]),
            transactions(warehouse, [WITHDRAWALS, BETS]),
        ]
    )
    return daily_activity(ledger, total("amount_usd").alias("deposits_usd"))


def train(daily_df: DataFrame, cutoff: date, model_dir: str) -> PipelineModel | None:
    """Train on quarters that ended before ``cutoff`` and save the model. Returns None if no label is positive.

    Spend matters only to the extent that the player is still active, so the model includes interaction terms.
    """
    train_df = _build_depositor_features(
        filter_before_cutoff(daily_df, cutoff), training_cutoffs(cutoff, HORIZON_DAYS)
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_ACTIVITY_FEATURES), outputCol="presence"),
            VectorAssembler(inputCols=list(_SPEND_FEATURES), outputCol="appetite"),
            Interaction(inputCols=["presence", "appetite"], outputCol="products"),
            VectorAssembler(
                inputCols=["presence", "appetite", "products"], outputCol="features"
            ),
            LinearRegression(regParam=0.05, solver="normal"),
        ]
    )
    with scratch_folder(daily_df.sparkSession) as scratch:
        train_df = materialize(
            train_df.withColumn("label", F.expr("log1p(greatest(actual_usd, 0))")),
            scratch,
        )
        if train_df.filter(F.col("label") > 0).isEmpty():
            return None
        model = pipeline.fit(train_df)
    model.save(model_dir)
    return model


def score(model: PipelineModel | None, daily_df: DataFrame, cutoff: date) -> DataFrame:
    """Return predicted and actual USD deposits for each player who deposited before ``cutoff``.

    Without a model, the prediction falls back to the previous quarter's total.
    """
    if model is None:
        log.warning(
            "there is no value model, for lack of history before %s; the last quarter is repeated",
            cutoff,
        )
    features_df = _build_depositor_features(daily_df, [cutoff])
    scored = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", F.col("usd_90"))
    )
    predicted_usd = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_USD))
    )
    return scored.select(
        "player_id", "actual_usd", F.round(predicted_usd, 2).alias("predicted_usd")
    )


def player_value_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Backtest the 90-day deposit model at ``cutoff``, and save it to ``model_dir`` for later scoring."""
    with scratch_folder(spark) as scratch:
        daily_df = materialize(daily_deposits(Warehouse(spark, data_dir)), scratch)
        model = train(
            daily_df, cutoff, model_dir or new_scratch_path(spark, "value-model")
        )
        return materialize(score(model, daily_df, cutoff))


def _build_depositor_features(
    daily_df: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    agg_exprs = {
        **_ACTIVITY_FEATURES,
        **_SPEND_FEATURES,
        "has_deposited": "bool_or(age > 0 AND deposits_cnt > 0)",
        "actual_usd": f"sum(if(age BETWEEN {1 - HORIZON_DAYS} AND 0, deposits_usd, 0))",
    }
    return build_snapshots(daily_df, cutoffs, agg_exprs).filter("has_deposited")
