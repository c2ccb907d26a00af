from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.quality import (
    METRIC_COLUMNS,
    document_quality,
    drop_low_quality,
    evaluate_quality,
)
from tallyhouse.llm.quality_model import (
    FEATURE_BITS,
    QualityModel,
    hashed_features,
    platt_scaling,
    train_quality_model,
)
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.words import WordIndex
from tallyhouse.operators.frames import from_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, get_physical_plan

LENIENT_MODEL = QualityModel(np.zeros(1 << FEATURE_BITS), 5.0)


def plain_measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_metrics_and_filtering_on_edge_case_and_duplicate_texts(spark):
    threshold_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n \nx\n \nx \nx",
        threshold_text,
        threshold_text,
        threshold_text.replace(generate_text(1, 40), generate_text(1, 39)),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts)
    ).selectExpr("*", "'mine' AS kept")
    scored_df = evaluate_quality(documents_df, LENIENT_MODEL)
    assert to_multiset(scored_df.select(*METRIC_COLUMNS, "base_failed")) == to_multiset(
        list(map(plain_measures, texts))
    )
    filtered_df = drop_low_quality(documents_df, LENIENT_MODEL)
    assert to_multiset(filtered_df.select("text", "kept")) == to_multiset(
        [(text, "mine") for text in texts if not plain_measures(text)[-1]]
    )
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    batch_features = hashed_features(WordIndex(texts))
    for i, text in enumerate(texts):
        doc_features = hashed_features(WordIndex([text]))
        doc_mask = batch_features.owners == i
        assert (
            batch_features.indices[doc_mask].tolist() == doc_features.indices.tolist()
        )
        assert batch_features.values[doc_mask].tolist() == doc_features.values.tolist()


def test_calibration_recovers_true_log_odds():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(1 - 3 * scores))
    assert platt_scaling(scores, labels.astype(float)) == pytest.approx(
        (3, -1), abs=0.1
    )


def test_accuracy_and_calibration_on_held_out_labels(spark, medium):
    documents_df = read_table(spark, medium, "documents")
    labels_df = read_table(spark, medium, "labels")
    model = train_quality_model(
        documents_df, labels_df.filter("doc_id % 3 > 0"), max_rows=250
    )
    scored_rows = evaluate_quality(
        documents_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), model
    ).collect()
    assert np.mean([row.kept == bool(row.quality) for row in scored_rows]) > 0.95
    assert np.mean([(row.probability - row.quality) ** 2 for row in scored_rows]) < 0.04


def test_falls_back_to_base_rules_without_valid_labels(spark, caplog):
    documents_df = create_documents_df(
        spark, [generate_text(1, 30), "short", generate_text(2, 30)]
    )
    labels_df = from_rows(
        spark,
        [(0, 1), (0, 0), (None, 0), (1, None), (2, 7), (99, 0)],
        "doc_id bigint, quality int",
    )
    model = train_quality_model(documents_df, labels_df)
    assert "no quality model" in caplog.text
    assert to_multiset(
        drop_low_quality(documents_df, model).select("doc_id")
    ) == to_multiset([(0,), (2,)])
    assert (
        evaluate_quality(
            create_documents_df(spark, []),
            train_quality_model(create_documents_df(spark, []), labels_df),
        ).collect()
        == []
    )


def test_metrics_and_filtering_on_stored_documents(spark, small):
    expected = [
        (row["doc_id"], *plain_measures(row["text"]))
        for row in read_parquet_rows(small, "documents")
    ]
    scored_rows = document_quality(spark, small).collect()
    assert to_multiset([tuple(row[:7]) for row in scored_rows]) == to_multiset(expected)
    assert not any(row.kept and row.base_failed for row in scored_rows)
    assert any(not row.kept and not row.base_failed for row in scored_rows)
