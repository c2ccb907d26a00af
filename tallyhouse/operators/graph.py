"""Graph algorithms implemented as joins and aggregations over an edge list with integer ``src`` and ``dst``.

Both algorithms checkpoint their state to shared storage between passes. This truncates the lineage and limits
recomputation after an executor failure to one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.workers import map_batches
from tallyhouse.sources.storage import materialize, scratch_folder

STEPS_PER_PASS = 8
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, parent: str | None = None, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the minimum node ID connected to it.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each pass merges every node
    into the neighbour with the lowest hash, using a different seed per pass. The graph shrinks by a
    constant factor each time, so even a long chain needs only O(log n) passes. Before each pass, every
    partition reduces its local edges to star graphs, in chunks of about ``edges_per_task`` edges.
    The result is materialized under ``parent``, which defaults to the shared directory.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        merge_maps: list[DataFrame] = []
        remaining_edges = materialize(
            edges.selectExpr("bigint(src) AS src", "bigint(dst) AS dst"), scratch_dir
        )
        while not merge_maps or not remaining_edges.isEmpty():
            star_edges = materialize(
                _build_local_stars(remaining_edges, len(merge_maps), edges_per_task),
                scratch_dir,
            )
            merge_map = materialize(
                _choose_merge_targets(star_edges, seed=len(merge_maps)), scratch_dir
            )
            remaining_edges = materialize(_contract(star_edges, merge_map), scratch_dir)
            merge_maps.append(merge_map)

        # Propagate labels back from the smallest graph: each node inherits its merge target's final label.
        labels = merge_maps.pop()
        for merge_map in reversed(merge_maps):
            joined = lookup_join(
                merge_map, labels.toDF("label", "final"), ["label"], "left"
            )
            labels = materialize(
                joined.select("node", F.coalesce("final", "label").alias("label")),
                scratch_dir,
            )
        component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
        return materialize(
            lookup_join(labels, component_ids, ["label"]).select("node", "component"),
            parent,
        )


def union_find(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find. Both ``labels`` and the result map each index to the lowest index in its set."""
    while (is_disjoint := labels[left] != labels[right]).any():
        left = labels[left[is_disjoint]]
        right = labels[right[is_disjoint]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _build_local_stars(edges: DataFrame, seed: int, edges_per_task: int) -> DataFrame:
    """Rewrite each partition's edges as star graphs with the same connectivity.

    Each star is centred on its lowest-hash node, so a single pass can contract the whole star.
    """
    hashes = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_hash")
        for endpoint in ("src", "dst")
    ]
    contract_fn = partial(_contract_batches, edges_per_task=edges_per_task)
    return map_batches(
        edges.select("src", "dst", *hashes), contract_fn, "src bigint, dst bigint"
    )


def _contract_batches(
    batches: Iterator[pa.RecordBatch], edges_per_task: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack(batch.columns))
        if sum(map(len, buffer)) >= edges_per_task:
            yield _to_star_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    # The hash is collision-free for 64-bit integers, so it uniquely identifies the node.
    _, first_indices, endpoints = np.unique(
        edges[:, 2:].ravel(), return_index=True, return_inverse=True
    )
    nodes = edges[:, :2].ravel()[first_indices]
    node_indices = np.arange(len(first_indices))
    roots = union_find(node_indices, endpoints[0::2], endpoints[1::2])
    # Preserve the self-loop of a node that has no other edges.
    keep_mask = (roots != node_indices) | (
        np.bincount(roots, minlength=len(node_indices)) == 1
    )
    return pa.record_batch({"src": nodes[roots[keep_mask]], "dst": nodes[keep_mask]})


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``label``: the node with the lowest hash among itself and its neighbours."""
    candidates = edges.selectExpr(
        "stack(4, src, src, src, dst, dst, src, dst, dst) AS (node, label)"
    )
    return candidates.groupBy("node").agg(
        F.min_by("label", F.xxhash64(F.lit(seed), "label")).alias("label")
    )


def _contract(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace edge endpoints with their labels, then drop self-loops and duplicate edges."""
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, labels.toDF(endpoint, f"{endpoint}_label"), [endpoint]
        )
    label_cols = ("src_label", "dst_label")
    return (
        edges.select(
            F.least(*label_cols).alias("src"), F.greatest(*label_cols).alias("dst")
        )
        .filter("src < dst")
        .distinct()
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Scores sum to 1.

    Each edge's ``weight`` must be positive. A dangling node (no outgoing edges) distributes its score evenly
    across all nodes. Iteration stops when the L1 change in scores over one pass is within ``tolerance``.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"))

    with scratch_folder(nodes.sparkSession) as scratch_dir:
        out_weights = materialize(
            edges.groupBy("src").agg(F.sum("weight").alias("outflow")), scratch_dir
        )
        edge_probs = lookup_join(edges, out_weights, ["src"]).select(
            "src", "dst", damping * F.col("weight") / F.col("outflow")
        )
        # Zero-probability self-loops keep nodes with no incoming edges in the aggregation.
        self_loops = nodes.selectExpr("node AS src", "node AS dst", "0D AS chance")
        transitions = materialize(
            self_loops.union(edge_probs), scratch_dir
        ).repartition("src")
        node_weights = nodes.selectExpr("node AS src").join(out_weights, "src", "left")
        state = node_weights.selectExpr(
            "src", "outflow IS NULL AS dead_end", "1D AS score", "0D AS before"
        )
        while True:
            state = materialize(state, scratch_dir)
            delta, total_score, teleport_mass = state.agg(
                F.sum(F.abs(F.col("score") - F.col("before"))),
                F.sum("score"),
                F.sum(
                    F.col("score")
                    * F.when(F.col("dead_end"), 1.0).otherwise(1 - damping)
                ),
            ).first()
            scores = state.select(
                "src", "dead_end", (F.col("score") / total_score).alias("score")
            )
            if delta <= tolerance:
                return materialize(scores.select(F.col("src").alias("node"), "score"))
            new_scores = _run_power_iterations(
                transitions, scores, landing=teleport_mass / total_score / node_count
            )
            state = new_scores.join(scores.withColumnRenamed("score", "before"), "src")


def _run_power_iterations(
    transitions: DataFrame, scores: DataFrame, landing: float
) -> DataFrame:
    """Run one pass of power iterations, adding the teleport probability ``landing`` to every node in each.

    ``landing`` is fixed at the start of the pass and is exact at convergence. This avoids collecting a total
    in every iteration or routing all teleports through a single node.
    """
    for _ in range(STEPS_PER_PASS):
        scores = (
            transitions.join(scores.select("src", "score").hint("shuffle_hash"), "src")
            .groupBy(F.col("dst").alias("src"))
            .agg((F.sum(F.col("score") * F.col("chance")) + landing).alias("score"))
        )
    return scores
