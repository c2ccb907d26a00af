"""Level-wise frequent itemset mining that counts support without shuffling the baskets.

Spark's FP-growth replicates the baskets to every item group and builds each group's tree in a single task,
so its memory use grows with the data. Here each task counts its local baskets with bitmaps and only the
counts are shuffled ("count distribution"; Agrawal and Shafer, IEEE TKDE 1996).

Items are ranked by descending frequency, and an itemset is extended only with items ranked before all of its
members. This generates each candidate exactly once, and most itemsets have few possible extensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import from_rows, union_by_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.operators.workers import map_batches
from tallyhouse.sources.storage import append_parquet, materialize, scratch_folder

# Approximate limit on counters per task, one per (itemset, item) pair. Larger levels are counted in chunks.
COUNTERS_PER_CHUNK = 10_000_000

_ITEMSET_DDL = "ranks array<bigint>, count bigint"


def frequent_itemsets(
    basket_items: DataFrame, min_count: int, counters_per_part: int = COUNTERS_PER_CHUNK
) -> DataFrame:
    """Return each sorted set of two or more ``items`` found in at least ``min_count`` baskets, with its ``count``.

    ``basket_items`` must have one row per ``basket`` and numeric ``item``.
    """
    spark = basket_items.sparkSession
    with scratch_folder(spark) as scratch_dir:
        freq_items = (
            basket_items.groupBy("item")
            .agg((-F.count("*")).alias("rarity"))
            .filter(F.col("rarity") <= -min_count)
        )
        freq_items = with_row_number(
            materialize(freq_items, scratch_dir),
            ["rarity", "item"],
            "rank",
            scratch_dir,
        )
        freq_items = materialize(freq_items.select("item", "rank"), scratch_dir)
        # Prune items below the minimum support, since they cannot appear in a frequent itemset.
        baskets = (
            lookup_join(basket_items, freq_items, ["item"])
            .groupBy("basket")
            .agg(F.collect_list("rank").alias("ranks"))
        )
        baskets = materialize(baskets.select("ranks"), scratch_dir)

        levels = [from_rows(spark, [], _ITEMSET_DDL)]
        level = freq_items.select(F.array("rank").alias("ranks"))
        itemset_count = freq_items.count()
        width = min(itemset_count, isqrt(counters_per_part))
        while itemset_count:
            level_dir = f"{scratch_dir}/level-{len(levels)}"
            for chunk in _iter_itemset_chunks(
                level, 1 + itemset_count * width // counters_per_part, scratch_dir
            ):
                _write_extensions(baskets, chunk, width, min_count, level_dir)
            level = spark.read.schema(_ITEMSET_DDL).parquet(level_dir)
            itemset_count = level.count()
            levels.append(level)

        members = lookup_join(
            union_by_name(levels).withColumn("rank", F.explode("ranks")),
            freq_items,
            ["rank"],
        )
        itemsets = members.groupBy("ranks", "count").agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )
        return materialize(itemsets.select("items", "count"))


def _iter_itemset_chunks(
    level: DataFrame, chunk_count: int, scratch_dir: str
) -> Iterator[np.ndarray]:
    """Yield a level's itemsets as up to ``chunk_count`` matrices, collecting one at a time to the driver."""
    partitioned = level.select(
        "ranks", F.pmod(F.xxhash64("ranks"), F.lit(chunk_count)).alias("part")
    )
    if chunk_count > 1:
        partitioned = materialize(partitioned, scratch_dir, folders=["part"])
    for chunk_id in range(chunk_count):
        if (
            itemsets := partitioned.filter(F.col("part") == chunk_id)
            .toArrow()["ranks"]
            .to_pylist()
        ):
            yield np.array(itemsets, dtype=np.int64)


def _write_extensions(
    baskets: DataFrame,
    itemsets: np.ndarray,
    width: int,
    min_count: int,
    output_dir: str,
) -> None:
    """Append the frequent extensions of ``itemsets`` to ``output_dir``, testing ``width`` items at a time."""
    broadcast_itemsets = baskets.sparkSession.sparkContext.broadcast(itemsets)
    try:
        for start_rank in range(1, itemsets[:, 0].max() + 1, width):
            count_fn = partial(
                _count_extensions,
                shared=broadcast_itemsets,
                added=np.arange(start_rank, start_rank + width),
            )
            totals = (
                map_batches(baskets, count_fn, _ITEMSET_DDL)
                .groupBy("ranks")
                .agg(F.sum("count").alias("count"))
            )
            append_parquet(totals.filter(F.col("count") >= min_count).write, output_dir)
    finally:
        broadcast_itemsets.destroy()


def _count_extensions(
    batches: Iterator[pa.RecordBatch], shared: Broadcast[np.ndarray], added: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the support of candidate itemsets within one partition.

    Each candidate is a broadcast itemset from ``shared`` plus one item from ``added`` that ranks before its members.
    """
    itemsets = shared.value
    items = np.union1d(itemsets, added)
    member_indices = np.searchsorted(items, itemsets)
    added_offset = np.searchsorted(items, added[0])
    counts = np.zeros((len(itemsets), len(added)), dtype=np.int64)
    for batch in batches:
        values = batch["ranks"].flatten().to_numpy()
        is_relevant = np.isin(values, items)
        basket_indices = (
            batch["ranks"]
            .value_parent_indices()
            .to_numpy()[is_relevant]
            .astype(np.uint64)
        )
        # One row per item and one bit per basket.
        bitmaps = np.zeros((len(items), len(batch) // 64 + 1), dtype=np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (np.searchsorted(items, values[is_relevant]), basket_indices >> 6),
            1 << (basket_indices & 63),
        )
        for itemset_counts, members, num_extensions in zip(
            counts, member_indices, np.searchsorted(added, itemsets[:, 0])
        ):
            matches = bitmaps[
                added_offset : added_offset + num_extensions
            ] & np.bitwise_and.reduce(bitmaps[members])
            itemset_counts[:num_extensions] += np.bitwise_count(matches).sum(
                axis=1, dtype=np.int64
            )

    itemset_indices, added_indices = np.nonzero(counts)
    candidates = np.column_stack([added[added_indices], itemsets[itemset_indices]])
    offsets = np.arange(len(candidates) + 1, dtype=np.int32) * candidates.shape[1]
    ranks = pa.ListArray.from_arrays(offsets, candidates.ravel())
    yield pa.record_batch(
        {"ranks": ranks, "count": counts[itemset_indices, added_indices]}
    )
