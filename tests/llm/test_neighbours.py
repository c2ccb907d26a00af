import math
from dataclasses import replace

import numpy as np
import pytest

from tallyhouse.llm.neighbours import (
    build_index,
    embedding_neighbours,
    exact_neighbours,
)
from tallyhouse.operators.frames import from_rows
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns
from tests.support import collect_tuples

EMBEDDINGS_DDL = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    neighbours = []
    for query_id in query_ids:
        query = np.array(vectors[query_id])
        scores = (
            (matrix * query).sum(axis=1)
            / np.linalg.norm(matrix, axis=1)
            / np.linalg.norm(query)
        )
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:5]
        neighbours += [
            (query_id, rank, ids[i], pytest.approx(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    return neighbours


def compute_recall(actual, expected) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    return np.mean(
        [
            scores.get((query_id, vec_id)) == score
            for query_id, _, vec_id, score in expected
        ]
    )


def test_recall_on_stored_embeddings(spark, large):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(large, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    actual = collect_tuples(embedding_neighbours(spark, large))
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9


def test_clustered_vectors_need_few_probes_and_tiling_handles_skew(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 16))[np.arange(900) % 30] + 0.1 * rng.normal(
        size=(900, 16)
    )
    matrix[600:] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = from_rows(spark, vectors.items(), EMBEDDINGS_DDL)
    queries_df = embeddings_df.filter("vec_id % 7 = 0")
    expected = brute_force_neighbours(vectors, range(0, 900, 7))
    index = build_index(embeddings_df)
    assert index.probes <= 8
    assert (
        compute_recall(collect_tuples(index.search(queries_df, tile_rows=32)), expected)
        >= 0.95
    )
    assert (
        sorted(
            collect_tuples(exact_neighbours(embeddings_df, queries_df, tile_rows=64))
        )
        == expected
    )


def test_recall_within_large_near_duplicate_groups(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3_600, 64))
    matrix[:1_200] = np.repeat(
        matrix[:3], [300, 400, 500], axis=0
    ) + 0.002 * rng.normal(size=(1_200, 64))
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = from_rows(spark, vectors.items(), EMBEDDINGS_DDL)
    actual = collect_tuples(
        build_index(embeddings_df).search(embeddings_df.filter("vec_id % 20 = 0"))
    )
    assert (
        compute_recall(actual, brute_force_neighbours(vectors, range(0, 1_200, 20)))
        == 1
    )
    assert (
        compute_recall(actual, brute_force_neighbours(vectors, range(1_200, 3_600, 20)))
        >= 0.9
    )


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [-1.0, 0.0]),
        (1, [0.0, 2.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *((50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    embeddings_df = with_conflicting_columns(from_rows(spark, rows, EMBEDDINGS_DDL))
    neighbours_df = replace(build_index(embeddings_df), probes=1).search(
        embeddings_df.filter("vec_id % 50 = 0")
    )
    assert sorted(collect_tuples(neighbours_df)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 0.0),
    ]


def test_handles_empty_input(spark):
    empty_df = from_rows(spark, [], EMBEDDINGS_DDL)
    assert build_index(empty_df).search(empty_df).collect() == []
