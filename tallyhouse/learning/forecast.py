"""Forecast next month's daily deposit counts per country, using Poisson regression on country, weekday and trend."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.frames import from_rows
from tallyhouse.plans.staging import read_player_countries
from tallyhouse.schema import COUNTRIES, DEPOSITS
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MONTH = date(2025, 12, 1)
# Half-life of the exponential decay applied to sample weights.
HALF_LIFE_DAYS = 60


def daily_deposit_counts(warehouse: Warehouse, month: date) -> DataFrame:
    """Count deposits per accepted country and day from the first deposit to the end of ``month``, zero-filling gaps."""
    month_start = date_literal(month)
    counts = materialize(
        warehouse.read(DEPOSITS)
        .groupBy("player_id", "deposit_date")
        .count()
        .join(
            read_player_countries(warehouse).filter(F.col("country").isin(*COUNTRIES)),
            "player_id",
        )
        .groupBy("country", "deposit_date")
        .agg(F.sum("count").alias("actual_cnt"))
    )
    date_spine = (
        from_rows(warehouse.spark, zip(COUNTRIES), "country string")
        .withColumn(
            "since", F.least(counts.agg(F.min("deposit_date")).scalar(), month_start)
        )
        .select(
            "country",
            F.explode(F.sequence("since", F.last_day(month_start))).alias(
                "deposit_date"
            ),
        )
    )
    return date_spine.join(counts, ["country", "deposit_date"], "left").fillna(
        0, "actual_cnt"
    )


def forecast(counts: DataFrame, month: date) -> DataFrame:
    """Train on the rows of ``counts`` before ``month`` and return the remaining rows with a ``forecast_cnt``.

    Countries have their own intercepts but share weekly seasonality and trend, which stabilises low-volume ones.
    """
    feature_exprs = {
        "years": F.col("lead") / 365,
        **{f"in_{country}": F.col("country") == country for country in COUNTRIES[1:]},
        **{
            f"on_{weekday}": F.weekday("deposit_date") == weekday
            for weekday in range(1, 7)
        },
    }
    features_df = counts.withColumn(
        "lead", F.datediff("deposit_date", date_literal(month))
    ).withColumns(feature_exprs)
    features_df = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(materialize(features_df))
    train_df = features_df.filter(F.col("lead") < 0).withColumn(
        "weight", F.pow(2, F.col("lead") / HALF_LIFE_DAYS)
    )
    future_df = features_df.filter(F.col("lead") >= 0)
    if train_df.isEmpty():
        log.warning(
            "there is no forecast model, for lack of history before %s; every forecast is zero",
            month,
        )
        return future_df.select(*counts.columns, F.lit(0.0).alias("forecast_cnt"))
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="actual_cnt",
        weightCol="weight",
        predictionCol="forecast_cnt",
        regParam=0.001,
        tol=1e-4,
    )
    predictions = regression.fit(train_df).transform(future_df)
    return predictions.select(
        *counts.columns, F.round("forecast_cnt", 3).alias("forecast_cnt")
    )


def deposit_forecast(
    spark: SparkSession, data_dir: str, month: date = MONTH
) -> DataFrame:
    """Backtest the forecast of daily deposits per country on the month that starts on ``month``."""
    return forecast(daily_deposit_counts(Warehouse(spark, data_dir), month), month)
