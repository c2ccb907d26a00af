"""Approximate nearest neighbour search by cosine similarity, using a permutation index (Amato and Savino, 2008).

Similar vectors rank a set of pivots in nearly the same order. Each vector is added to the posting lists of its few
nearest pivots. A query probes the lists of its own nearest pivots and computes the exact cosine similarity for all
their entries, because near-duplicates have almost identical permutations and cannot be ranked by permutation alone.

A vector is excluded if it is null, zero, or has a null or non-finite component, if its id is null, or if its
dimension is not the most common one. Rows that share an id are treated as one item, scored by its nearest vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.tables import read_table, working_space
from tallyhouse.operators.workers import map_batches, ship_library
from tallyhouse.sources.storage import materialize

NUM_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50
MIN_PIVOTS, MAX_PIVOTS = 128, 8_192
POSTINGS = 4
CALIBRATION_ROWS = 200
TARGET_COVERAGE = 0.985
TILE_ROWS = 2_048

_ROWS_PER_PRODUCT = 256


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``entries`` (``vec_id``, ``embedding``, ``permutation``); a query scans ``probes`` posting lists."""

    entries: DataFrame
    pivots: Broadcast[np.ndarray]
    probes: int

    def search(
        self, queries: DataFrame, k: int = NUM_NEIGHBOURS, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

        Self-matches are excluded, and ties are broken by the smaller id. A query with fewer than ``k``
        candidates in its posting lists falls back to brute-force search.
        """
        pivots = self.pivots
        queries = _filter_valid_embeddings(queries).filter(
            F.size("embedding") == pivots.value.shape[1]
        )
        with working_space(queries.sparkSession) as scratch_dir:
            query_permutations = materialize(
                _with_permutation(queries, pivots, self.probes), scratch_dir
            )
            query_probes = query_permutations.select(
                "vec_id", "embedding", F.explode("permutation").alias("file")
            )
            postings = self.entries.select(
                "vec_id", "embedding", F.explode("permutation").alias("file")
            )
            top_k = materialize(
                _top_k_per_query(_score_tiles(postings, query_probes, k, tile_rows), k)
            )
        complete_ids = top_k.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        fallback_queries = queries.join(complete_ids, "vec_id", "left_anti")
        return (
            top_k
            if fallback_queries.isEmpty()
            else _top_k_per_query(
                top_k.union(
                    exact_neighbours(self.entries, fallback_queries, k, tile_rows)
                ),
                k,
            )
        )


def build_index(embeddings: DataFrame) -> PermutationIndex:
    """Build an index over all rows with a valid ``vec_id`` and ``embedding``; other columns are ignored.

    Two bounded samples of distinct vectors are selected by hash: 4 sqrt(n) pivots, clamped between ``MIN_PIVOTS``
    and ``MAX_PIVOTS``, and ``CALIBRATION_ROWS`` calibration queries. The probe count is the smallest that covers
    ``TARGET_COVERAGE`` of those queries' true neighbours: low for clustered vectors, high for unclustered ones.
    A search scores every entry in the probed lists, so this coverage equals recall on the calibration queries.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dimension, count = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    valid_df = valid_df.filter(F.size("embedding") == dimension)
    sample = _sample_distinct_vectors(
        valid_df, min(max(4 * math.isqrt(count), MIN_PIVOTS), MAX_PIVOTS), seed=0
    ).toArrow()
    vectors = _scale_vectors(sample["embedding"]) if count else np.zeros((0, 0))
    pivots = embeddings.sparkSession.sparkContext.broadcast(
        vectors / _norms(vectors)[:, None]
    )
    entries = materialize(_with_permutation(valid_df, pivots, POSTINGS))
    return PermutationIndex(entries, pivots, _calibrate_probes(entries, pivots.value))


def exact_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a tiled brute-force search, the ground truth for the recall of :meth:`PermutationIndex.search`."""
    entries, query_probes = (
        _filter_valid_embeddings(df).withColumn("file", F.size("embedding"))
        for df in (embeddings, queries)
    )
    return _top_k_per_query(_score_tiles(entries, query_probes, k, tile_rows), k)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = embeddings.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("bigint"), "embedding")


def _sample_distinct_vectors(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample at most ``sample_size`` rows with distinct vectors. Only hashes are shuffled to select them."""
    hashed = df.withColumn("lot", F.xxhash64(F.lit(seed), "embedding"))
    sampled = hashed.join(
        F.broadcast(hashed.select("lot").distinct().orderBy("lot").limit(sample_size)),
        "lot",
    )
    deduplicated = sampled.groupBy("lot").agg(
        F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding")
    )
    return deduplicated.orderBy("lot").limit(sample_size).drop("lot")


def _calibrate_probes(entries: DataFrame, pivots: np.ndarray) -> int:
    with working_space(entries.sparkSession) as scratch_dir:
        sample_queries = materialize(
            _sample_distinct_vectors(entries, CALIBRATION_ROWS, seed=1), scratch_dir
        )
        pairs = exact_neighbours(entries, sample_queries).join(
            F.broadcast(sample_queries.toDF("query_id", "query")), "query_id"
        )
        pairs = (
            entries.join(F.broadcast(pairs), "vec_id")
            .groupBy("query", "vec_id")
            .agg(F.min("permutation"))
        )
        queries, _, permutations = pairs.toArrow().columns
    if not len(queries):
        return len(pivots)
    ranks = np.argsort(
        _nearest_pivots(_scale_vectors(queries), pivots, len(pivots)), axis=1
    )
    required_probes = (
        np.take_along_axis(ranks, _to_matrix(permutations), axis=1).min(axis=1) + 1
    )
    return max(
        int(np.quantile(required_probes, TARGET_COVERAGE, method="higher")), POSTINGS
    )


def _with_permutation(
    df: DataFrame, pivots: Broadcast[np.ndarray], length: int
) -> DataFrame:
    def append_permutation(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _nearest_pivots(
                _scale_vectors(batch["embedding"]), pivots.value, length
            )
            permutations = pa.FixedSizeListArray.from_arrays(
                nearest.ravel(), nearest.shape[1]
            )
            yield batch.append_column(
                "permutation", permutations.cast(pa.list_(pa.int16()))
            )

    return map_batches(
        df, append_permutation, f"{df.schema.toDDL()}, permutation array<smallint>"
    )


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    blocks = np.split(
        vectors, range(_ROWS_PER_PRODUCT, len(vectors), _ROWS_PER_PRODUCT)
    )
    return np.concatenate(
        [
            np.argsort(-(block @ pivots.T), axis=1)[:, :length].astype(np.int16)
            for block in blocks
        ]
    )


def _score_tiles(
    entries: DataFrame, query_probes: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return the top ``k`` entries for each query in each tile.

    Each posting list's entries and queries are hashed into buckets of about ``tile_rows``, and a tile pairs one bucket
    from each side, so no task loads an entire skewed list. The broadcast table has one row per posting list.
    """

    def count_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
        return df.groupBy("file").agg(
            F.ceil(F.count("*") / tile_rows).alias(bucket_col)
        )

    def assign_tiles(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        bucketed = df.join(F.broadcast(bucket_counts), "file").withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), bucket_col)
        )
        bucketed = bucketed.withColumn(
            other_bucket_col,
            F.explode(F.sequence(F.lit(0), F.col(other_bucket_col) - 1)),
        )
        tile = F.xxhash64("file", "entry_part", "visit_part").alias("tile")
        return bucketed.select(
            tile, *[F.col(name).alias(name) for name in df.columns if name != "file"]
        )

    def score(entries: pa.Table, query_probes: pa.Table) -> pa.Table:
        return _score_tile(entries, query_probes, k)

    ship_library(entries.sparkSession)
    bucket_counts = materialize(
        count_buckets(entries, "entry_part").join(
            count_buckets(query_probes, "visit_part"), "file"
        )
    )
    left = assign_tiles(entries, "entry_part", "visit_part")
    right = assign_tiles(query_probes, "visit_part", "entry_part")
    tiles = left.groupBy("tile").cogroup(right.groupBy("tile"))
    return tiles.applyInArrow(score, "query_id bigint, vec_id bigint, score double")


def _score_tile(entries: pa.Table, query_probes: pa.Table, k: int) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(entries) and len(query_probes):
        ids = entries["vec_id"].to_numpy()
        vectors = _scale_vectors(entries["embedding"])
        norms = _norms(vectors)
        queries = _scale_vectors(query_probes["embedding"])
        for query_id, query, norm in zip(
            query_probes["vec_id"].to_pylist(), queries, _norms(queries)
        ):
            # Unlike a matrix product, einsum sums in the same order for every pair, so equal vectors tie exactly.
            scores = np.einsum("ij,j->i", vectors, query) / (norms * norm)
            top_k = {}
            for idx in np.lexsort((ids, -scores)):
                if ids[idx] != query_id:
                    top_k.setdefault(int(ids[idx]), float(scores[idx]))
                if len(top_k) == k:
                    break
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += top_k.keys()
            results["score"] += top_k.values()
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ids per query. Spark applies the limit within each task before shuffling by query."""
    pairs = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _scale_vectors(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return float64 vectors, each scaled by a power of two to avoid overflow when squared. Cosines are unchanged."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )
