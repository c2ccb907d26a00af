"""Churn prediction for recently active players, using logistic regression on frequency and recency features."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.learning.features import (
    filter_before_cutoff,
    daily_activity,
    log_days_since_sql,
    log_recent_sum_sql,
    build_snapshots,
    training_cutoffs,
)
from tallyhouse.plans.staging import select_player_attributes, transactions
from tallyhouse.schema import PLAYERS, REGISTRATION_TYPES
from tallyhouse.sources.storage import materialize, new_scratch_path, scratch_folder
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CUTOFF = date(2025, 11, 1)
# A player with a bet in the last ACTIVE_DAYS has churned if they place no bet in the next CHURN_HORIZON_DAYS.
ACTIVE_DAYS = 90
CHURN_HORIZON_DAYS = 60

_ACTIVITY_FEATURES = {
    **{
        f"betting_days_{days}": log_recent_sum_sql("sign(bets_cnt)", days)
        for days in (7, 14, 30, 60, 90, 365)
    },
    **{
        f"deposits_{days}": log_recent_sum_sql("deposits_cnt", days)
        for days in (30, 90)
    },
    "bets_90": log_recent_sum_sql("bets_cnt", 90),
    "withdrawals_90": log_recent_sum_sql("withdrawals_cnt", 90),
    "since_bet": log_days_since_sql("bets_cnt"),
    "since_seen": log_days_since_sql("1"),
    "tenure": "ln(greatest(max(age), 1))",
}
_DERIVED_FEATURES = {
    # A week of inactivity is a stronger churn signal for a daily player than for an occasional one.
    "silence_by_pace": "since_seen * betting_days_90",
    "missed_days": "log1p(exp(since_seen) * expm1(betting_days_365) / (least(exp(tenure), 365) + 30))",
    **{
        f"is_{tier}": f"if(registration_date < cutoff AND registration_type = '{tier}', 1, 0)"
        for tier in REGISTRATION_TYPES
    },
}


def train(
    daily_df: DataFrame, players: DataFrame, cutoff: date, model_dir: str
) -> PipelineModel | None:
    """Train on label windows that ended before ``cutoff``, and save the model to ``model_dir``.

    Returns None if the history is too short to produce any training examples.
    """
    train_df = _build_active_player_features(
        filter_before_cutoff(daily_df, cutoff),
        players,
        training_cutoffs(cutoff, CHURN_HORIZON_DAYS),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=[*_ACTIVITY_FEATURES, *_DERIVED_FEATURES],
                outputCol="features",
            ),
            LogisticRegression(regParam=0.005, tol=1e-5),
        ]
    )
    with scratch_folder(daily_df.sparkSession) as scratch:
        train_df = materialize(
            train_df.withColumn("label", F.col("churned").cast("double")), scratch
        )
        if train_df.isEmpty():
            return None
        pipeline.fit(train_df).save(model_dir)
    # Reload the model: a freshly fitted one references the session, which cannot always be serialized to executors.
    return PipelineModel.load(model_dir)


def score(
    model: PipelineModel | None, daily_df: DataFrame, players: DataFrame, cutoff: date
) -> DataFrame:
    """Return the churn probability and observed churn label for each player active at ``cutoff``.

    Without a model, every probability defaults to an uninformative 0.5.
    """
    features_df = _build_active_player_features(daily_df, players, [cutoff])
    if model is None:
        log.warning(
            "there is no churn model, for lack of history before %s; every score is one half",
            cutoff,
        )
        return features_df.select(
            "player_id", "churned", F.lit(0.5).alias("churn_score")
        )
    churn_probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(features_df).select(
        "player_id", "churned", churn_probability.alias("churn_score")
    )


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Backtest the churn model at ``cutoff``, and save it to ``model_dir`` for later scoring."""
    warehouse = Warehouse(spark, data_dir)
    players = warehouse.read(PLAYERS)
    with scratch_folder(spark) as scratch:
        daily_df = materialize(daily_activity(transactions(warehouse)), scratch)
        model = train(
            daily_df,
            players,
            cutoff,
            model_dir or new_scratch_path(spark, "churn-model"),
        )
        return materialize(score(model, daily_df, players, cutoff))


def _build_active_player_features(
    daily_df: DataFrame, players: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    agg_exprs = {
        **_ACTIVITY_FEATURES,
        "is_active": f"bool_or(bets_cnt > 0 AND age BETWEEN 1 AND {ACTIVE_DAYS})",
        "churned": f"NOT bool_or(bets_cnt > 0 AND age BETWEEN {1 - CHURN_HORIZON_DAYS} AND 0)",
    }
    return (
        build_snapshots(daily_df, cutoffs, agg_exprs)
        .filter("is_active")
        .join(
            select_player_attributes(players, "registration_date", "registration_type"),
            "player_id",
            "left",
        )
        .withColumns({name: F.expr(expr) for name, expr in _DERIVED_FEATURES.items()})
    )
