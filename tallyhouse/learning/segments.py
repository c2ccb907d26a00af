"""Behavioural player segmentation, using k-means on transaction frequency and recency."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.marts import COUNTS
from tallyhouse.plans.staging import transactions
from tallyhouse.schema import KINDS
from tallyhouse.sources.storage import materialize, new_scratch_path
from tallyhouse.sources.warehouse import Warehouse

NUM_SEGMENTS = 5
FEATURE_COLUMNS = [*COUNTS, "idle_days"]


def build_player_features(ledger: DataFrame) -> DataFrame:
    """Compute each player's transaction counts by kind and days of inactivity as of the ledger's latest date."""
    counts = [
        F.count_if(F.col("kind") == kind).alias(name)
        for kind, name in zip(KINDS, COUNTS)
    ]
    players = materialize(
        ledger.groupBy("player_id").agg(*counts, F.max("txn_date").alias("last_date"))
    )
    idle_days = F.datediff(players.agg(F.max("last_date")).scalar(), "last_date")
    return players.select(
        "player_id", *COUNTS, idle_days.cast("bigint").alias("idle_days")
    )


def train(features_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> PipelineModel:
    """Fit the scaling and k-means pipeline. The model adds a ``segment`` column to a DataFrame of player features."""
    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in FEATURE_COLUMNS)
    stages = [
        SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"log_{name}" for name in FEATURE_COLUMNS], outputCol="logs"
        ),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", maxIter=60, tol=0.002, seed=1),
    ]
    return Pipeline(stages=stages).fit(features_df)


def player_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign every player with transactions to one of five segments, and save the model to ``model_dir``."""
    features_df = build_player_features(transactions(Warehouse(spark, data_dir)))
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0).cast("bigint"))
    model = train(features_df)
    model.save(model_dir or new_scratch_path(spark, "segment-model"))
    return model.transform(features_df).select(
        *features_df.columns, F.col("segment").cast("bigint")
    )
