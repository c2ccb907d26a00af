"""Deduplicate to the first or last row per key.

These operators use aggregations rather than window functions to handle skew: partial aggregation runs before
the shuffle, so even a key with a billion duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str, **aggregations: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus any ``aggregations`` over all rows of that key."""
    return _deduplicate_by_key(df, key, F.min_by, order_by, aggregations)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column | str, **aggregations: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, plus any ``aggregations`` over all rows of that key."""
    return _deduplicate_by_key(df, key, F.max_by, order_by, aggregations)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    agg_fn: Callable,
    order_by: Column | str,
    aggregations: dict[str, Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in key])
    deduplicated_df = df.groupBy(*key).agg(
        agg_fn(values, order_by).alias("_row"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return deduplicated_df.select(
        *[name if name in key else f"_row.{name}" for name in df.columns], *aggregations
    )
