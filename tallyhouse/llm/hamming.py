"""Connect 64-bit fingerprints within a Hamming radius, without enumerating every pair in a cluster.

A family of bitmasks is chosen so that any two fingerprints within the radius match under at least one of them. Each
mask defines an LSH table, and only rows in the same bucket are compared. Callers only need connected components, so
each bucket emits a spanning forest, which has fewer edges than the bucket has rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import run_starts, mix64
from tallyhouse.operators.graph import connected_components, union_find
from tallyhouse.operators.workers import map_batches
from tallyhouse.sources.storage import materialize

BITS = 64
BLOCK_BITS = 16
SLICE_ROWS = 2_048
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_WEIGHT_LEVELS = 400
_ROWS_PER_STEP = 512
_HUGE_PAGE_BYTES = 1 << 21

PairVerifier = Callable[[Sequence[str], Sequence[str]], np.ndarray]


def compute_simhash(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the SimHash (bitwise strict majority) of each consecutive group of ``counts`` hashes, as signed int64."""
    fingerprints = np.zeros(len(counts), np.int64)
    if len(hashes):
        non_empty = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[non_empty]
        # Each addition updates eight one-byte counters, so sum at most 255 hashes at a time to avoid overflow.
        chunk_starts = np.union1d(starts, np.arange(0, len(hashes), 255))
        lanes = [
            np.add.reduceat((hashes >> bit) & _LOW_BIT_OF_EACH_BYTE, chunk_starts).view(
                np.uint8
            )
            for bit in range(8)
        ]
        bit_counts = np.add.reduceat(
            np.stack(lanes, axis=1).reshape(-1, BITS),
            np.searchsorted(chunk_starts, starts),
            dtype=int,
        )
        bits = np.packbits(
            2 * bit_counts > counts[non_empty, None], axis=1, bitorder="little"
        )
        fingerprints[non_empty] = bits.view("<i8").ravel()
    return fingerprints


def compute_weighted_simhash(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Like :func:`compute_simhash`, but with a separate heavy-tailed weight for each hash and bit.

    With uniform weights, replacing one of n hashes flips about 26 / sqrt(n) bits. Here each bit is dominated by a
    different small set of hashes, so only about 64 / n bits flip, and unrelated groups get no closer. The bits
    are the signs of stable random projections (Li, Samorodnitsky and Hopcroft, NIPS 2013).

    Each column of ``hashes`` produces a column of fingerprints.
    """
    blocks = np.ascontiguousarray(hashes, "<u8").view("<u2")
    starts = np.cumsum(counts) - counts
    signs = np.zeros((len(counts), blocks.shape[1], 16), bool)
    # Stack equal-sized groups into a matrix, which is much faster to sum than ragged arrays.
    for count in np.unique(counts[counts > 0]).tolist():
        group_indices = np.flatnonzero(counts == count)
        group_blocks = blocks.take(
            starts[group_indices] + np.arange(count)[:, None], axis=0
        )
        batch_size = max(_ROWS_PER_STEP // count, 1)
        for batch_start in range(0, len(group_indices), batch_size):
            batch_slice = slice(batch_start, batch_start + batch_size)
            chunks = (
                group_blocks[row : row + _ROWS_PER_STEP, batch_slice]
                for row in range(0, count, _ROWS_PER_STEP)
            )
            partial_sums = (
                _build_weight_table().take(chunk, axis=0).sum(axis=0, dtype=np.int32)
                for chunk in chunks
            )
            signs[group_indices[batch_slice]] = reduce(np.add, partial_sums) > 0
    return (
        np.packbits(signs, bitorder="little")
        .view("<i8")
        .reshape(len(counts), hashes.shape[1])
    )


@cache
def _build_weight_table() -> np.ndarray:
    """Build a lookup table from each 16-bit block value to 16 Pareto weights, signed by the corresponding bits.

    Integer weights keep sums deterministic across machines, even when the total for a very large group overflows.
    """
    blocks = np.arange(1 << 16, dtype=np.uint64)[:, None]
    bits = np.arange(16, dtype=np.uint64)
    weights = (_WEIGHT_LEVELS**3 // np.arange(1, _WEIGHT_LEVELS + 1) ** 3).astype(
        np.int32
    )
    sampled_weights = weights[mix64(blocks << 4 | bits) % _WEIGHT_LEVELS]
    # Rows are accessed randomly, so align the table to fill whole huge pages, with one cache line per row.
    buffer = np.empty(sampled_weights.nbytes + _HUGE_PAGE_BYTES, np.uint8)
    table = np.ndarray(
        sampled_weights.shape, np.int32, buffer, -buffer.ctypes.data % _HUGE_PAGE_BYTES
    )
    table[:] = np.where(blocks >> bits & 1, sampled_weights, -sampled_weights)
    return table


def covering_masks(radius: int) -> list[int]:
    """Return the covering LSH family (Pagh, SODA 2016): for any ``radius`` bits, some mask excludes all of them.

    Each bit is labeled with a non-zero binary vector of length ``radius + 1``, and each such vector defines a mask
    of the bits whose labels have an odd dot product with it. ``radius`` labels cannot span the space, so some
    vector is orthogonal to all of them. Every mask keeps about half of the bits, which makes its buckets small.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [
        sum(
            1 << bit
            for bit in range(BITS)
            if (vectors[bit % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def pigeonhole_masks(radius: int, key_bits: int) -> list[int]:
    """Return masks that each omit ``radius`` blocks, the most that ``radius`` differing bits can affect.

    Uses the fewest blocks that leave about ``key_bits`` bits per mask. More blocks would find the same pairs, with
    more tables and smaller buckets.
    """
    num_blocks = next(
        count
        for count in range(radius + 1, BITS + 1)
        if BITS * (count - radius) >= key_bits * count
    )
    block_masks = [
        sum(1 << bit for bit in range(BITS) if bit * num_blocks // BITS == block)
        for block in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]


def find_near_duplicate_edges(
    items_df: DataFrame,
    masks: Sequence[int],
    radius: int,
    scratch_dir: str,
    check: PairVerifier | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as the graph of all pairs within ``radius``.

    ``items_df`` must have a unique ``node`` and its ``fingerprint``, and is scanned several times. If ``check`` is
    given, a ``text`` column is also required and only pairs that pass are connected. ``check`` is called with
    batches of left and right texts.
    """
    bucketed_df = items_df.withColumn(
        "bucket", F.explode(lsh_buckets(["fingerprint"], masks))
    )
    return bucket_links(bucketed_df, radius, scratch_dir, check, slice_rows)


def lsh_buckets(fingerprints: Sequence[str], masks: Sequence[int]) -> Column:
    """Return an array column with one bucket ID per combination of ``fingerprints`` column and mask."""
    tables = enumerate(
        product(fingerprints, np.array(masks, np.uint64).view(np.int64).tolist())
    )
    return F.array(
        *[
            F.xxhash64(F.lit(table), F.col(name).bitwiseAND(mask))
            for table, (name, mask) in tables
        ]
    )


def bucket_links(
    bucketed_df: DataFrame,
    radius: int,
    scratch_dir: str,
    check: PairVerifier | None = None,
    slice_rows: int = SLICE_ROWS,
    deals: int = 1,
) -> DataFrame:
    """Like :func:`find_near_duplicate_edges`, for pairs that share a ``bucket``. Expects one row per node and bucket.

    The Hamming distance is summed over all columns prefixed with ``fingerprint``. If any columns are prefixed with
    ``blocks``, a pair must also match on a 16-bit block of one of them.

    Skewed buckets with more than ``slice_rows`` rows are salted into slices of about that size. Each hash table is
    salted differently, so this pass alone connects most of a duplicate cluster. Rows left outside their bucket's
    largest component are then compared with all of its slices, so no connection is missed. If duplicates share only
    one bucket, the first pass needs two independent saltings (``deals=2``) to connect them.
    """
    oversized_df = materialize(
        bucketed_df.groupBy("bucket").count().filter(F.col("count") > slice_rows),
        scratch_dir,
    )
    if oversized_df.isEmpty():
        return _find_tile_edges(bucketed_df, F.col("bucket"), radius, check)

    salt_round = F.explode(
        F.sequence(F.lit(1), F.when(F.isnull("count"), 1).otherwise(deals))
    )
    salted_df = bucketed_df.join(oversized_df, "bucket", "left").withColumn(
        "deal", salt_round if deals > 1 else F.lit(1)
    )
    slice_id = _salted_slice_id(F.ceil(F.col("count") / slice_rows), "deal")
    slice_edges_df = _find_tile_edges(
        salted_df, F.xxhash64("bucket", "deal", slice_id), radius, check
    )
    edges_df = materialize(slice_edges_df, scratch_dir)
    members_df = bucketed_df.join(oversized_df, "bucket", "left_semi").join(
        connected_components(edges_df, scratch_dir), "node", "left"
    )
    members_df = materialize(
        members_df.withColumn("component", F.coalesce("component", "node")), scratch_dir
    )
    unresolved_df = _assign_tiles(members_df, slice_rows, scratch_dir).withColumn(
        "node", F.col("component")
    )
    return edges_df.union(_find_tile_edges(unresolved_df, F.col("tile"), radius, check))


def _salted_slice_id(num_slices: Column, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node", *salt_cols), num_slices)


def _assign_tiles(
    members_df: DataFrame, slice_rows: int, scratch_dir: str
) -> DataFrame:
    """Replicate rows so that every pair in a bucket shares a ``tile``, unless both are in its largest component."""
    bucket_stats_df = (
        members_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("core"),
            F.ceil(F.max("count") / slice_rows).alias("core_slices"),
            F.ceil((F.sum("count") - F.max("count")) / slice_rows).alias(
                "outer_slices"
            ),
        )
        .filter("outer_slices > 0")
    )
    in_core = F.col("component") == F.col("core")
    outer_slices = F.col("outer_slices")
    core_slices = F.col("core_slices")
    return (
        members_df.join(materialize(bucket_stats_df, scratch_dir), "bucket")
        .withColumn(
            "own",
            F.when(in_core, outer_slices + _salted_slice_id(core_slices)).otherwise(
                _salted_slice_id(outer_slices)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_core, outer_slices).otherwise(outer_slices + core_slices)
                    - 1,
                )
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")),
        )
    )


def _filter_by_prefix(prefix: str, names: Sequence[str]) -> list[str]:
    return [name for name in names if name.startswith(prefix)]


def _find_tile_edges(
    df: DataFrame, tile_id: Column, radius: int, check: PairVerifier | None
) -> DataFrame:
    fingerprint_cols = _filter_by_prefix("fingerprint", df.columns)
    extra_cols = _filter_by_prefix("blocks", df.columns) + (["text"] if check else [])
    tiles_df = df.select(
        tile_id.alias("tile"), "node", *fingerprint_cols, *extra_cols
    ).repartition("tile")
    # Sorting makes similar rows adjacent, so they are connected before less similar pairs are compared.
    tiles_df = tiles_df.sortWithinPartitions(
        "tile", *fingerprint_cols, *([F.octet_length("text")] if check else []), "node"
    )
    return map_batches(
        tiles_df,
        partial(_iter_spanning_forests, radius=radius, check=check),
        "src bigint, dst bigint",
    )


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int, check: PairVerifier | None
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        carryover = [rows[last_tile_start:]]
        yield _build_spanning_forest(rows[:last_tile_start], radius, check)
    for rows in carryover:
        yield _build_spanning_forest(rows, radius, check)


def _build_spanning_forest(
    batch: pa.RecordBatch, radius: int, check: PairVerifier | None
) -> pa.RecordBatch:
    """Build a spanning forest for a batch of complete tiles by comparing rows at increasing offsets.

    Candidate pairs are buffered because ``check`` is cheaper in bulk. The flush interval grows geometrically, since
    the first few offsets connect most duplicates and already connected rows need no verification.
    """
    tiles = batch["tile"].to_numpy()
    nodes = batch["node"].to_numpy()
    fingerprints = [
        batch[name].to_numpy().view(np.uint64)
        for name in _filter_by_prefix("fingerprint", batch.schema.names)
    ]
    blocks = [
        batch[name].to_numpy()
        for name in _filter_by_prefix("blocks", batch.schema.names)
    ]
    indices = np.arange(len(batch))
    is_tile_start = run_starts(tiles)
    remaining_rows = (
        np.append(np.flatnonzero(is_tile_start)[1:], len(batch))[
            np.cumsum(is_tile_start) - 1
        ]
        - indices
    )
    texts = batch["text"].to_numpy(zero_copy_only=False) if check else None
    labels, active, offset = indices, indices, 1
    pairs = []
    num_pending = 0
    flush_offset = 1
    max_offset = remaining_rows.max(initial=0) - 1
    while len(active := active[remaining_rows[active] > offset]):
        neighbors = active + offset
        distances = sum(
            (np.bitwise_count(bits[active] ^ bits[neighbors]) for bits in fingerprints),
            np.uint16(0),
        )
        left = active[distances <= radius]
        left = left[
            (labels[left] != labels[left + offset])
            & (nodes[left] != nodes[left + offset])
        ]
        if blocks and len(left):
            diff_bits = np.column_stack(
                [bits[left] ^ bits[left + offset] for bits in blocks]
            )
            left = left[~diff_bits.view(np.uint16).all(axis=1)]
        pairs.append((left, left + offset))
        num_pending += len(left)
        if (
            not check
            or offset in (flush_offset, max_offset)
            or num_pending > len(batch)
        ):
            left, right = map(np.concatenate, zip(*pairs))
            verified = check(texts[left], texts[right]) if check else slice(None)
            labels = union_find(labels, left[verified], right[verified])
            pairs = []
            num_pending = 0
            flush_offset = 4 * offset
        offset += 1
    non_roots = labels != indices
    return pa.record_batch({"src": nodes[labels[non_roots]], "dst": nodes[non_roots]})
