import duckdb
import pytest

from tallyhouse.llm.substring_dedup import (
    drop_repeated_passages,
    passage_removal_report,
    winnow,
)
from tallyhouse.llm.words import WordIndex
from tallyhouse.operators.frames import from_rows
from tallyhouse.plain_sql import statement
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, collect_tuples


def brute_force_substring_dedup(texts, window_size: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def test_winnow_covers_all_windows_with_few_seeds():
    seeds = winnow(WordIndex([generate_text(1, 7_000).encode(), b"too short"]), 20, 8)
    assert (seeds.ends - seeds.starts - 19).sum() == 7_000 - 19
    assert 900 < len(seeds.anchors) < 1_100


@pytest.mark.parametrize("min_words, anchor_words, vocabulary", [(20, 8, 2), (7, 2, 4)])
def test_matches_brute_force_with_frequent_anchors(
    spark, min_words, anchor_words, vocabulary
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300, vocabulary) for seed in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    actual = (
        drop_repeated_passages(
            create_documents_df(spark, texts), min_words, anchor_words
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = brute_force_substring_dedup(texts, min_words)
    assert [words_of(row.text) for row in actual] == expected
    assert [row.n_words - row.n_removed for row in actual] == list(map(len, expected))


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 19)
    rewrapped = passage.replace(" ", "\n", 5)
    texts = [
        f"{passage} a {short_passage}",
        f"Head\n\n{rewrapped} b\tc {short_passage}",
        f"d {passage}\n",
        None,
    ]
    actual = (
        drop_repeated_passages(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        texts[0],
        f"Head\n\nb\tc {short_passage}",
        "d",
        None,
    ]
    assert [row.repeats for row in actual] == [[], [(1, 61)], [(1, 61)], []]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 20)
    documents_df = with_conflicting_columns(
        from_rows(
            spark, [(3, text, None), (3, text, None), (None, text, None)], DOCUMENTS_DDL
        )
    )
    result_df = drop_repeated_passages(documents_df).select("doc_id", "text", "matches")
    assert to_multiset(result_df) == to_multiset(
        [(3, text, "mine"), (3, text, "mine"), (None, "", "mine")]
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(drop_repeated_passages(create_documents_df(spark, []))) == []


def test_passage_removal_report_matches_reference_sql(spark, small):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW documents AS FROM '{small}/documents.parquet'")
        expected = connection.execute(statement("passage_removal_report")).fetchall()
    assert to_multiset(passage_removal_report(spark, small)) == to_multiset(expected)
    assert any(removed for _, _, removed, _ in expected)
