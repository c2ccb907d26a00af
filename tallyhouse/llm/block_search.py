"""Find edges between near-duplicate fingerprints that match on a 16-bit block.

Each item belongs to four buckets per fingerprint. Shuffling and sorting one row per membership would cost far more
than the comparisons, so each task packs its items into one row per shard (a contiguous range of buckets).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hamming import BITS, BLOCK_BITS, SLICE_ROWS, bucket_links
from tallyhouse.llm.words import concat_ranges, run_starts
from tallyhouse.operators.graph import connected_components, union_find
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.workers import map_batches
from tallyhouse.sources.storage import materialize

SHARD_ROWS = 65_536

_BLOCKS = 1 << BLOCK_BITS
_ROWS_PER_STEP = 250_000


def find_block_edges(
    items_df: DataFrame,
    fingerprints: Sequence[str],
    compared: Sequence[str],
    radius: int,
    scratch_dir: str,
    slice_rows: int = SLICE_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as the graph of all near-duplicate pairs.

    A near-duplicate pair matches on a block of any ``fingerprints`` column and has a total Hamming distance of at
    most ``radius`` over the ``compared`` subset. ``items_df`` must have a unique ``node`` and is scanned several
    times. Heavily skewed buckets are excluded from the shards and salted by :func:`bucket_links` instead.

    The edges form star graphs, each centered on its minimum node ``src``. Every near-duplicate pair shares a star.
    """
    items_df = items_df.select("node", *fingerprints)
    item_count = items_df.count()
    width = min(max(_BLOCKS * shard_rows // max(item_count, 1), 1), _BLOCKS)
    max_bucket_size = max(slice_rows, min(4 * item_count // _BLOCKS, shard_rows))
    shard_schema = "shard bigint, buckets binary, payload binary"

    sizes_df = map_batches(
        items_df.drop("node"),
        partial(_count_bucket_sizes, fingerprints=fingerprints, width=width),
        shard_schema,
    )
    oversized_df = sizes_df.groupBy("shard").applyInArrow(
        lambda shard: _find_oversized_buckets(shard, max_bucket_size), "bucket bigint"
    )
    oversized_df = materialize(oversized_df, scratch_dir)
    # Safe to collect to the driver: the number of buckets is fixed regardless of input size.
    left_out = oversized_df.toArrow()["bucket"].to_numpy()

    partition_fn = partial(
        _partition_into_shards,
        fingerprints=fingerprints,
        compared=compared,
        width=width,
        left_out=left_out,
    )
    shards = map_batches(items_df, partition_fn, shard_schema).groupBy("shard")
    edges_df = shards.applyInArrow(
        lambda shard: _build_spanning_forest(shard, radius), "src bigint, dst bigint"
    )
    if not len(left_out):
        return edges_df
    tables = enumerate(product(fingerprints, range(0, BITS, BLOCK_BITS)))
    buckets = [
        F.shiftright(name, shift).bitwiseAND(_BLOCKS - 1) + table * _BLOCKS
        for table, (name, shift) in tables
    ]
    bucketed_df = items_df.select(
        "node", *compared, F.explode(F.array(*buckets)).alias("bucket")
    )
    bucketed_df = materialize(
        bucketed_df.join(F.broadcast(oversized_df), "bucket", "left_semi"), scratch_dir
    )
    components_df = connected_components(
        bucket_links(bucketed_df, radius, scratch_dir, slice_rows=slice_rows),
        scratch_dir,
    )
    members_df = materialize(
        bucketed_df.select("node", "bucket").join(components_df, "node"), scratch_dir
    )
    roots_df = materialize(
        members_df.groupBy("bucket", "component").agg(F.min("node").alias("src")),
        scratch_dir,
    )
    star_edges_df = lookup_join(members_df, roots_df, ["bucket", "component"]).filter(
        "src != node"
    )
    return edges_df.union(star_edges_df.select("src", "node"))


def _count_bucket_sizes(
    batches: Iterator[pa.RecordBatch], fingerprints: Sequence[str], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        for bucket_offset, blocks in _iter_hash_tables(batch, fingerprints):
            sizes = np.bincount(blocks)
            non_empty = np.flatnonzero(sizes)
            yield _pack_shards(bucket_offset + non_empty, sizes[non_empty, None], width)


def _partition_into_shards(
    batches: Iterator[pa.RecordBatch],
    fingerprints: Sequence[str],
    compared: Sequence[str],
    width: int,
    left_out: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch in _coalesce_batches(batches):
        payload = np.column_stack(
            [batch[name].to_numpy() for name in ("node", *compared)]
        )
        for bucket_offset, blocks in _iter_hash_tables(batch, fingerprints):
            order = np.argsort(blocks, kind="stable")
            buckets = bucket_offset + blocks[order].astype(np.int32)
            if len(left_out):
                keep_mask = np.isin(buckets, left_out, invert=True, kind="table")
                order = order[keep_mask]
                buckets = buckets[keep_mask]
            yield _pack_shards(buckets, payload.take(order, axis=0), width)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_STEP:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _iter_hash_tables(
    batch: pa.RecordBatch, fingerprints: Sequence[str]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each hash table's bucket offset and the block value it uses as the key for each row."""
    block_matrices = [
        batch[name].to_numpy().view("<u2").reshape(-1, BITS // BLOCK_BITS)
        for name in fingerprints
    ]
    for table, blocks in enumerate(
        blocks for matrix in block_matrices for blocks in matrix.T
    ):
        yield table * _BLOCKS, np.ascontiguousarray(blocks)


def _pack_shards(
    buckets: np.ndarray, payload: np.ndarray, width: int
) -> pa.RecordBatch:
    """Serialize one row per shard of ``width`` buckets. ``buckets`` must be sorted and aligned with ``payload``."""
    shards = buckets // width
    shard_starts = np.flatnonzero(run_starts(shards))
    offsets = np.append(shard_starts, len(buckets)).astype(np.int32)

    def to_binary_array(values: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(offsets * (values.shape[1] * values.itemsize)),
            pa.py_buffer(values.ravel()),
        ]
        return pa.Array.from_buffers(pa.binary(), len(shard_starts), buffers)

    columns = (
        shards[shard_starts].astype(np.int64),
        to_binary_array(buckets.astype("<i4")[:, None]),
        to_binary_array(np.asarray(payload, "<i8")),
    )
    return pa.record_batch(list(columns), names=["shard", "buckets", "payload"])


def _opened(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a shard's packed rows into bucket and payload arrays."""
    buckets = np.frombuffer(b"".join(shard["buckets"].to_pylist()), "<i4")
    return buckets, np.frombuffer(
        b"".join(shard["payload"].to_pylist()), "<i8"
    ).reshape(len(buckets), -1)


def _find_oversized_buckets(shard: pa.Table, max_bucket_size: int) -> pa.Table:
    buckets, sizes = _opened(shard)
    min_bucket = buckets.min()
    return pa.table(
        {
            "bucket": min_bucket
            + np.flatnonzero(
                np.bincount(buckets - min_bucket, sizes[:, 0]) > max_bucket_size
            )
        }
    )


def _build_spanning_forest(shard: pa.Table, radius: int) -> pa.Table:
    """Build a spanning forest of each bucket's near-duplicates by comparing rows at increasing offsets.

    Buckets are sorted by descending size, so those with pairs left to compare form a contiguous prefix of the arrays.
    """
    buckets, payload = _opened(shard)
    buckets = (buckets - buckets.min()).astype(np.uint16)
    sizes = np.bincount(buckets)
    candidate_buckets = np.flatnonzero(sizes > 1)
    candidate_buckets = candidate_buckets[
        np.argsort(-sizes[candidate_buckets], kind="stable")
    ]
    starts = (np.cumsum(sizes) - sizes)[candidate_buckets]
    sizes = sizes[candidate_buckets]
    order = np.argsort(buckets, kind="stable")[concat_ranges(starts, sizes)]
    buckets = buckets[order]
    nodes, *fingerprints = np.ascontiguousarray(payload.take(order, axis=0).T).view(
        np.uint64
    )
    ends = np.cumsum(sizes)[
        np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0))) - 1
    ]

    labels = indices = np.arange(len(order))
    zero = np.min_scalar_type(BITS * len(fingerprints)).type(0)
    pairs, num_pending = [], 0
    for offset, end in enumerate(ends.tolist(), 1):
        distances = sum(
            (
                np.bitwise_count(bits[: end - offset] ^ bits[offset:end])
                for bits in fingerprints
            ),
            zero,
        )
        (left,) = (distances <= radius).nonzero()
        if len(left):
            left = left[
                (buckets[left] == buckets[left + offset])
                & (labels[left] != labels[left + offset])
            ]
            pairs.append((left, left + offset))
            num_pending += len(left)
        if num_pending > len(order) or num_pending and offset == len(ends):
            labels = union_find(labels, *map(np.concatenate, zip(*pairs)))
            pairs, num_pending = [], 0
    nodes = nodes.view(np.int64)
    non_roots = np.flatnonzero(labels != indices)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, labels[non_roots], nodes[non_roots])
    min_nodes[non_roots] = min_nodes[labels[non_roots]]
    is_leaf = min_nodes != nodes
    return pa.table({"src": min_nodes[is_leaf], "dst": nodes[is_leaf]})
