"""A calibrated logistic regression on hashed word and character n-grams."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.rows import flat_map_text_batches, with_computed_columns
from tallyhouse.llm.tables import working_space
from tallyhouse.llm.words import WordIndex, run_starts
from tallyhouse.sources.storage import materialize

FEATURE_BITS = 17
WORD_GRAMS = (1, 2)
CHARACTER_GRAM = 3
MAX_TRAINING_ROWS = 8_000
CALIBRATION_FOLDS = 4
ROWS_PER_TRAINING_TASK = 1_000
REGULARISATION = 1e-4
MAX_ITERATIONS = 25

# Knuth's multiplier for hashing 32-bit words.
_MULTIPLIER = np.uint32(2654435761)

log = logging.getLogger(__name__)


class SparseFeatures(NamedTuple):
    """A sorted sparse matrix in COO format: text ``owners[i]`` has ``values[i]`` in column ``indices[i]``."""

    owners: np.ndarray
    indices: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Predict the probability that a text is high quality as the sigmoid of ``intercept`` plus weighted features."""

    weights: np.ndarray
    intercept: float

    def log_odds(self, words: WordIndex) -> np.ndarray:
        doc_indices, feature_indices, values = hashed_features(words)
        return self.intercept + np.bincount(
            doc_indices, self.weights[feature_indices] * values, len(words.counts)
        )

    def probabilities(self, words: WordIndex) -> np.ndarray:
        return _logistic(self.log_odds(words))


def hashed_features(words: WordIndex) -> SparseFeatures:
    """Compute the square root of each hashed n-gram's relative frequency, giving every text unit L2 norm."""
    texts = [
        words.raw[start:end].decode(errors="replace")
        for start, end in pairwise(words.text_starts)
    ]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    key_type = np.min_scalar_type(max(len(texts), 1) << FEATURE_BITS)
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=key_type), [len(text) for text in texts]
    )
    end_doc_indices = doc_indices[CHARACTER_GRAM - 1 :]
    hashes = np.zeros(len(end_doc_indices), np.uint32)
    for offset in range(CHARACTER_GRAM):
        hashes = (
            hashes + code_points[offset : offset + len(end_doc_indices)]
        ) * _MULTIPLIER
    keys = [
        (end_doc_indices << FEATURE_BITS | hashes >> 32 - FEATURE_BITS)[
            doc_indices[: len(end_doc_indices)] == end_doc_indices
        ]
    ]
    for ngram_size in WORD_GRAMS:
        starts = words.window_starts(ngram_size)
        feature_indices = words.window_hashes(ngram_size)[starts] >> 64 - FEATURE_BITS
        keys.append(
            words.owners[starts].astype(key_type) << FEATURE_BITS
            | feature_indices.astype(key_type)
        )

    keys = np.sort(np.concatenate(keys))
    run_offsets = np.flatnonzero(run_starts(keys))
    counts = np.diff(run_offsets, append=len(keys))
    keys = keys[run_offsets].astype(np.int64)
    doc_indices = keys >> FEATURE_BITS
    return SparseFeatures(
        doc_indices,
        keys & (1 << FEATURE_BITS) - 1,
        np.sqrt(counts / np.bincount(doc_indices, counts)[doc_indices]),
    )


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model on the full text of at most ``max_rows`` labelled documents, sampled by a hash of the id.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values, null ids and ids with
    conflicting labels are excluded. A quarter of the texts is held out for Platt scaling; duplicate texts
    stay in the same split. If either class is missing, a warning is logged and the model always predicts
    the smoothed positive rate, which is 0.5 if there are no labels.
    """
    with working_space(documents.sparkSession) as scratch_dir:
        sample = materialize(
            _sample_labelled_documents(documents, labels, max_rows), scratch_dir
        )
        counts = {
            (held_out, label): n
            for held_out, label, n in sample.groupBy("held_out", "label")
            .count()
            .collect()
        }
        num_negative, num_positive = (
            counts.get((False, label), 0) + counts.get((True, label), 0)
            for label in (0, 1)
        )
        if not (num_positive and num_negative):
            log.warning(
                "no quality model was trained: %d good and %d bad documents have labels",
                num_positive,
                num_negative,
            )
            return QualityModel(
                np.zeros(1 << FEATURE_BITS),
                float(np.log((num_positive + 1) / (num_negative + 1))),
            )

        train_df, calibration_df = sample.filter("NOT held_out"), sample.filter(
            "held_out"
        )
        if len(counts) < 4:
            log.warning(
                "too few labels to hold any out; the quality model is calibrated on its training rows"
            )
            train_df = calibration_df = sample
        base_model = _fit(
            train_df, tasks=-(-(num_positive + num_negative) // ROWS_PER_TRAINING_TASK)
        )
        scored = with_computed_columns(
            calibration_df,
            lambda texts: {"score": base_model.log_odds(WordIndex(texts))},
            "score double",
            "text",
        )
        slope, intercept = platt_scaling(
            *np.array(sorted(scored.select("score", "label").collect())).T
        )
    return QualityModel(
        slope * base_model.weights, slope * base_model.intercept + intercept
    )


def platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to log odds. Label smoothing keeps them finite (Platt, 1999)."""
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    design_matrix, params = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, design_matrix @ params) - targets * (design_matrix @ params)
        ).sum()

    for _ in range(100):
        probabilities = _logistic(design_matrix @ params)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - probabilities))
        while loss(params + step) > loss(params):
            step /= 2
        params += step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text``, ``label`` and ``held_out``. Ids are sampled first, so only sampled texts are shuffled."""
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return sample.withColumn(
        "held_out", F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    )


def _fit(train_df: DataFrame, tasks: int) -> QualityModel:
    schema = StructType().add("features", VectorUDT()).add("label", "double")
    partitioned = train_df.repartition(tasks, "doc_id").sortWithinPartitions("doc_id")
    estimator = LogisticRegression(
        regParam=REGULARISATION, maxIter=MAX_ITERATIONS, standardization=False
    )
    model = estimator.fit(
        flat_map_text_batches(
            partitioned, _to_sparse_vectors, schema, "text", "label"
        ).coalesce(tasks)
    )
    return QualityModel(model.coefficients.toArray(), model.intercept)


def _to_sparse_vectors(texts: list[bytes], labels: pa.Array) -> dict:
    """Return the hashed features in Spark ML's sparse vector layout, with their labels."""
    doc_indices, feature_indices, values = hashed_features(WordIndex(texts))
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1)).astype(np.int32)
    fields = {
        "type": np.zeros(len(texts), np.int8),
        "size": np.full(len(texts), 1 << FEATURE_BITS, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, feature_indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return {"features": pa.record_batch(fields).to_struct_array(), "label": labels}


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
