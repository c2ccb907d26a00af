"""Quality filtering for training documents: two heuristic rules, followed by a classifier score."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.quality_model import QualityModel, train_quality_model
from tallyhouse.llm.rows import with_computed_columns
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.words import WordIndex, segment_sums

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MIN_PROBABILITY = 0.5

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


def evaluate_quality(
    documents: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add ``METRIC_COLUMNS`` for each full ``text``, the model's ``probability``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ten words, or if over 20% of its words are in repeated
    5-grams. It is kept if it passes both rules and reaches ``min_probability``. Null and empty texts have no
    words and fail. Rows are evaluated independently, without a shuffle, so ids and duplicates have no effect.
    Other columns are preserved unless an output column has the same name.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(texts: list[bytes]) -> dict:
        words = WordIndex(texts)
        return {
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
                for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": _count_repeated_words(words),
            "probability": model_broadcast.value.probabilities(words),
        }

    schema = ", ".join(
        [*(f"{name} bigint" for name in METRIC_COLUMNS), "probability double"]
    )
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("probability") >= min_probability),
    }
    return with_computed_columns(
        documents, compute_metrics, schema, "text"
    ).withColumns(flags)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged."""
    df = documents.select("text", F.struct("*").alias("row"))
    return evaluate_quality(df, model, min_probability).filter("kept").select("row.*")


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordIndex) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = words.window_hashes(REPEAT_WINDOW)[starts] + words.owners[
        starts
    ].astype(np.uint64)
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the labelled documents and return quality metrics and filter flags for every document."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_table(spark, data_dir, "labels"))
    return evaluate_quality(documents, model).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "probability"
    )
