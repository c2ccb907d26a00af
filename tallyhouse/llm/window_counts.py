"""Count the pages per host that contain each token window, and report the counts to the shards containing it.

Most windows occur once, and one row per window would be several times the size of the text. Their anchors, which are
fewer and shorter, are therefore counted first as a prefilter: a window can only repeat if its anchor does.

Both are shuffled as packed rows: arrays of hashes, with the shard and page weight of each hash. Windows are
pre-aggregated across pages that are packed together, so a host's boilerplate does not skew a single bucket. The other
shards of those pages request the window's count in separate packed rows, which have negative bucket IDs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tallyhouse.functions.bits import bitmap_bit_mask, bitmap_word_index
from tallyhouse.llm.rows import FILTER_WORDS
from tallyhouse.llm.words import WordIndex, run_starts
from tallyhouse.operators.joins import prefilter_by_batch_keys

# Target bucket size, measured in shards' worth of windows.
SHARDS_PER_BUCKET = 2
PACKED_WINDOWS_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("host", "bucket")]
    + [StructField(name, BinaryType()) for name in ("windows", "shards", "weights")]
)


class AnchorFilter(NamedTuple):
    """A bounded-size ``bitmap`` filter that matches all repeated anchors, plus their total ``occurrences``."""

    bitmap: np.ndarray
    occurrences: int

    @classmethod
    def of(cls, anchor_counts: DataFrame) -> AnchorFilter:
        """Build the filter from the materialized result of :func:`count_packed_windows` for anchors."""
        num_anchors, occurrences = anchor_counts.agg(
            F.count("*"), F.sum("spread")
        ).first()
        bitmap = np.zeros(min(num_anchors + 1, FILTER_WORDS), np.int64)
        word_index = F.pmod(bitmap_word_index("window"), F.lit(len(bitmap))).alias(
            "word"
        )
        words = (
            anchor_counts.groupBy(word_index)
            .agg(F.bit_or(bitmap_bit_mask("window")).alias("bits"))
            .toArrow()
        )
        bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
        return cls(bitmap, occurrences or 0)

    @property
    def fill(self) -> float:
        """The fraction of bits set, which is the filter's expected false positive rate."""
        return np.bitwise_count(self.bitmap.view(np.uint64)).mean() / 64

    def passes(self, anchors: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[(anchors >> 6) % len(self.bitmap)] >> (anchors & 63) & 1
        ).astype(bool)


def compute_anchors(
    host: int, tokens: WordIndex, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a 32-bit anchor per window from its minimum sub-window hash. Adjacent windows usually share an anchor."""
    max_offset = 3 * length // 8
    subwindow_hashes = tokens.window_hashes(length - max_offset)
    min_hashes = np.minimum.reduce(
        [subwindow_hashes[starts + offset] for offset in range(max_offset + 1)]
    )
    return (min_hashes.view(np.int64) ^ host).astype(np.int32)


def pack_windows(
    host: int,
    windows: np.ndarray,
    pages: np.ndarray,
    shards: np.ndarray,
    weights: np.ndarray,
    volume: float,
) -> Iterator[tuple]:
    """Yield ``PACKED_WINDOWS_SCHEMA`` rows for ``windows``. ``pages`` indexes into ``shards`` and ``weights``.

    ``volume`` is how many shards' worth of the host's windows are counted together. It must match across those calls.
    """
    unique_windows, window_ids = np.unique(windows, return_inverse=True)
    window_page_keys = np.sort(window_ids << 32 | pages)
    window_ids, pages = np.divmod(
        window_page_keys[run_starts(window_page_keys)], 1 << 32
    )
    windows = unique_windows[window_ids]
    shards = shards[pages]
    weights = weights[pages]
    is_first = run_starts(window_ids)
    totals = np.where(is_first, np.bincount(window_ids, weights)[window_ids], 0.0)
    buckets = np.where(
        is_first, windows % math.ceil(volume / SHARDS_PER_BUCKET), ~shards
    )
    indices = np.flatnonzero(is_first | (shards != shards[is_first][window_ids]))
    # Runs of equal weights and shards compress to almost nothing, leaving about eight bytes per entry for the hash.
    indices = indices[
        np.argsort(
            buckets[indices] << 32 | (totals[indices] != 1) << 31 | shards[indices],
            kind="stable",
        )
    ]
    for group in np.split(indices, np.flatnonzero(run_starts(buckets[indices])))[1:]:
        shard_ids = shards[group].astype(np.min_scalar_type(shards[group].max()))
        yield host, int(buckets[group[0]]), windows[
            group
        ].tobytes(), shard_ids.tobytes(), totals[group].tobytes()


def count_packed_windows(packed_df: DataFrame) -> DataFrame:
    """Return each repeated ``window`` by ``host`` and ``shard``. Its page count, ``spread``, is null for requests."""
    schema = "host bigint, shard bigint, window bigint, spread bigint"
    return packed_df.groupBy("host", "bucket").applyInArrow(_count_bucket, schema)


def fill_missing_spreads(counts_df: DataFrame) -> DataFrame:
    """Fill null spreads in the result of :func:`count_packed_windows` by joining on window and host."""
    keys = ["window", "host"]
    known = counts_df.filter(F.isnotnull("spread"))
    missing = counts_df.filter(F.isnull("spread")).drop("spread")
    return known.unionByName(
        missing.join(
            prefilter_by_batch_keys(known.drop("shard"), missing, keys).distinct(), keys
        )
    )


def _count_bucket(bucket: pa.Table) -> pa.Table:
    weights = [np.frombuffer(buf) for buf in bucket["weights"].to_pylist()]

    def unpack_column(name: str, dtype_kind: str) -> np.ndarray:
        buffers = zip(bucket[name].to_pylist(), map(len, weights))
        return np.concatenate(
            [np.frombuffer(buf, f"{dtype_kind}{len(buf) // n}") for buf, n in buffers],
            dtype="i8",
        )

    windows = unpack_column("windows", "i")
    shards = unpack_column("shards", "u")
    window_ids = np.unique(windows, return_inverse=True)[1]
    # The weights of all copies of a page sum to one, so duplicate pages count once.
    spreads = np.rint(np.bincount(window_ids, np.concatenate(weights))).astype(
        np.int64
    )[window_ids]
    indices = np.flatnonzero(spreads != 1)
    indices = indices[np.lexsort((windows[indices], shards[indices]))]
    indices = indices[run_starts(shards[indices]) | run_starts(windows[indices])]
    return pa.table(
        {
            "host": np.full(len(indices), bucket["host"][0].as_py(), np.int64),
            "shard": shards[indices],
            "window": windows[indices],
            "spread": pa.array(spreads[indices], mask=spreads[indices] == 0),
        }
    )
