import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.packing import Encoder
from tallyhouse.llm.token_counts import (
    TokenCounter,
    count_merges,
    count_tokens,
    document_token_counts,
)
from tallyhouse.llm.vocabulary import ChunkCache, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aZé'.,<|>1 \n\t\u00a0\u2003\u3000\u0301\x1c\x85ß×=\u0338",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
    ),
    max_size=5,
)


@cache
def tools(name: str, prefix_space: bool = False):
    config = json.loads(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    return (
        Tokenizer.from_str(tokenizer_json),
        TokenCounter(tokenizer_json),
        Encoder(tokenizer_json),
    )


def library_count(text: str | None) -> int:
    return len(tools(WORD_BPE)[0].encode(text or "", add_special_tokens=False))


def test_merges_lowest_rank_first_and_skips_stale_pairs():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    assert count_merges("aaaaa", {("a", "a"): 0, ("aa", "aa"): 1}) == 3
    assert count_merges("", {}) == 0


@pytest.mark.parametrize("tokenizer", [(WORD_BPE,), (BYTE_BPE,), (BYTE_BPE, True)])
@settings(max_examples=300, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_counts_and_ids_match_reference_tokenizer(tokenizer, texts):
    reference_tokenizer, counter, encoder = tools(*tokenizer)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    utf8_texts = [text.encode() for text in texts]
    ids, lengths = encoder.encode(utf8_texts)
    assert (
        counter.count(utf8_texts).tolist()
        == lengths.tolist()
        == list(map(len, expected))
    )
    assert ids.tolist() == sum(expected, [])


def test_chunk_cache_returns_all_results_when_full():
    chunk_cache = ChunkCache(len, pa.int32(), capacity=200)
    for start in range(0, 60, 7):
        chunks = [b"x" * size for size in [*range(start, start + 20), start]]
        assert chunk_cache(
            pa.array(chunks, pa.large_binary()).dictionary_encode()
        ).to_pylist() == list(map(len, chunks))


def test_counts_edge_case_and_duplicate_rows_without_shuffle(spark):
    documents_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS)
    ).selectExpr("*", "'old' AS N_Tokens")
    counts_df = count_tokens(documents_df.union(documents_df), tokenizer_path(WORD_BPE))
    assert counts_df.columns == [*documents_df.columns[:-1], "n_tokens"]
    assert [
        count for count, in collect_tuples(counts_df.select("n_tokens"))
    ] == 2 * list(map(library_count, EDGE_CASE_TEXTS))
    assert "Exchange" not in get_physical_plan(counts_df)
    assert (
        count_tokens(create_documents_df(spark, []), tokenizer_path(WORD_BPE)).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_model(spark, tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps({"model": {"type": "Unigram"}, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="Unigram"):
        count_tokens(create_documents_df(spark, []), str(tmp_path / "other.json"))


def test_document_token_counts_match_reference_tokenizer(spark, small):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := library_count(row["text"]),
            count > 2048,
        )
        for row in read_parquet_rows(small, "documents")
    ]
    assert sorted(collect_tuples(document_token_counts(spark, small))) == sorted(
        expected
    )
