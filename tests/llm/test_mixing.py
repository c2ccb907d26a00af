from collections import Counter

import pytest

from tallyhouse.llm.mixing import mix_sources, plan_mix, source_mix
from tallyhouse.operators.frames import from_rows
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset


def compute_reference_targets(source_sizes: dict) -> dict:
    """Compute target sizes, capping each at 3x its source's size and redistributing the excess by weight."""
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget, total_weight = sum(source_sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in weights
        }
        if not (
            sources_over_cap := [
                source
                for source in targets
                if targets[source] > 3 * source_sizes[source]
            ]
        ):
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_near_targets(plan, rows):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(words_of(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words_of(text)))
    targets = compute_reference_targets(source_sizes)
    assert to_multiset([(row.doc_id, row.size) for row in plan]) == to_multiset(
        [(row[0], len(words_of(row[1]))) for row in rows]
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 3
        )
        sampled_sizes[row.source] += row.size * row.copies
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source]


def test_handles_skewed_null_source_capped_sources_and_edge_case_rows(spark):
    rows = [(doc_id, "word " * (1 + doc_id % 17), None) for doc_id in range(4_000)]
    rows += [
        (doc_id, "a b c", source)
        for source in ("é", "Z", "a", "", "😀", "\uffff")
        for doc_id in range(5)
    ]
    rows += [(None, text, "odd") for text in 2 * EDGE_CASE_TEXTS] + [
        (1, None, "silent")
    ]
    documents_df = with_conflicting_columns(from_rows(spark, rows, DOCUMENTS_DDL))
    plan = plan_mix(documents_df).collect()
    assert_near_targets(plan, rows)

    mixed_df = mix_sources(documents_df.repartition(5))
    assert mixed_df.columns == documents_df.columns
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert to_multiset(mixed_df.select("doc_id", "source")) == to_multiset(expected)


def test_handles_skewed_null_source_when_broadcast_is_disabled(spark, session_with):
    rows = [
        (doc_id, "word " * (1 + doc_id % 17), None if doc_id % 2 else f"s{doc_id % 50}")
        for doc_id in range(5_000)
    ]
    with session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_mix(from_rows(spark, rows, DOCUMENTS_DDL)).collect()
    assert_near_targets(plan, rows)


def test_applies_per_source_weights_and_reduced_budget(spark):
    rows = [
        (doc_id, "a b", source)
        for source in ("books", "web", "spam", None)
        for doc_id in range(100)
    ]
    plan_df = plan_mix(
        from_rows(spark, rows, DOCUMENTS_DDL),
        {"books": 6, "web": 1, None: 1},
        budget=0.5,
    )
    assert dict(plan_df.groupBy("source").sum("copies").collect()) == {
        "books": 150,
        "web": 25,
        None: 25,
        "spam": 0,
    }


def test_mix_of_stored_documents_is_near_targets(spark, small):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_parquet_rows(small, "documents")
    ]
    assert_near_targets(source_mix(spark, small).collect(), rows)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert mix_sources(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        plan_mix(create_documents_df(spark, []), [1, -1])
