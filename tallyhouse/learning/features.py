"""Point-in-time player features for model training and scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.plans.marts import COUNTS
from tallyhouse.schema import KINDS

# Number of training snapshots and the interval between them.
TRAINING_CUTOFFS = 4
DAYS_BETWEEN_CUTOFFS = 45


def daily_activity(ledger: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the transactions of each kind per player and ``txn_date``."""
    counts = [
        F.count_if(F.col("kind") == kind).alias(name)
        for kind, name in zip(KINDS, COUNTS)
    ]
    return ledger.groupBy("player_id", "txn_date").agg(*counts, *extra_aggs)


def filter_before_cutoff(df: DataFrame, cutoff: date) -> DataFrame:
    """Return the rows with a ``txn_date`` strictly before ``cutoff``."""
    return df.filter(F.col("txn_date") < date_literal(cutoff))


def training_cutoffs(cutoff: date, horizon_days: int) -> list[date]:
    """Return earlier cutoffs whose label windows of ``horizon_days`` all end by ``cutoff``."""
    return [
        cutoff - timedelta(horizon_days + step * DAYS_BETWEEN_CUTOFFS)
        for step in range(TRAINING_CUTOFFS)
    ]


def build_snapshots(
    daily_df: DataFrame, cutoffs: Sequence[date], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate daily activity to one row per player and ``cutoff`` using the SQL expressions in ``agg_exprs``.

    The expressions can reference ``age``, the days from ``txn_date`` to the cutoff (positive before the cutoff).
    """
    return (
        daily_df.withColumn("cutoff", F.explode(F.array(*map(date_literal, cutoffs))))
        .withColumn("age", F.datediff("cutoff", "txn_date"))
        .groupBy("player_id", "cutoff")
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()])
    )


def log_recent_sum_sql(value_expr: str, days: int) -> str:
    """Return SQL for the log-scaled sum of ``value_expr`` over the last ``days`` days, clipping negative sums to 0."""
    return f"log1p(greatest(sum(if(age BETWEEN 1 AND {days}, {value_expr}, 0)), 0))"


def log_days_since_sql(count_expr: str, max_days: int = 730) -> str:
    """Return SQL for the log of the days since ``count_expr`` was last positive.

    The days are capped at ``max_days``, which is also the default if it was never positive.
    """
    return f"ln(least(min(if(age > 0 AND {count_expr} > 0, age, NULL)), {max_days}))"
