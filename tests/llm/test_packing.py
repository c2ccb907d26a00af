import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm.bin_plan import plan_bins
from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_pieces,
    packed_documents,
    tokenize_pieces,
)
from tallyhouse.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

TOKENIZER_FILE = "byte_bpe_50k.json"


def reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    """Pack items one at a time and return the bin loads in ascending order."""
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_items:
        loads.append(large_items.pop())
        if candidates := [
            length for length in large_items if loads[-1] + length <= capacity
        ]:
            large_items.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def reference_chunks(texts: dict, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    chunks = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        offsets = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
        ]
        chunks += [
            (doc_id, n, start, end - start, token_ids[start:end].tobytes())
            for n, (start, end) in enumerate(zip(offsets, offsets[1:]))
        ]
    return chunks


def get_contiguous_bin_loads(placements) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_histogram_bin_plan_matches_item_by_item_packing(counts):
    slots = [
        (run, i) for run in plan_bins(counts, 30) for i in range(run.bins * run.per_bin)
    ]
    ranks = sorted((run.length, run.first_rank + i) for run, i in slots)
    assert ranks == [
        (length, rank) for length in sorted(counts) for rank in range(counts[length])
    ]
    placements = [
        (
            run.first_bin + n % run.bins,
            run.offset + n // run.bins * run.length,
            run.length,
        )
        for run, n in slots
    ]
    assert get_contiguous_bin_loads(placements) == reference_bin_loads(
        list(Counter(counts).elements()), 30
    )


def test_bin_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(
            plan_bins(
                {length: 10**12 // length + length for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


def test_packing_of_stored_documents_matches_reference(spark, small):
    chunks = reference_chunks(
        {row["doc_id"]: row["text"] for row in read_parquet_rows(small, "documents")},
        1024,
    )
    packed_rows = packed_documents(spark, small).collect()
    assert to_multiset([tuple(row[:5]) for row in packed_rows]) == to_multiset(
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    )
    loads = get_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert loads == reference_bin_loads([chunk[3] for chunk in chunks], 1024)
    assert sum(loads) > 0.98 * 1024 * len(loads)


def test_edge_case_and_duplicate_documents_round_trip_through_sequences(spark):
    documents_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    documents_df = documents_df.union(documents_df).selectExpr(
        "nullif(doc_id, 3) AS doc_id", "* EXCEPT (doc_id)"
    )
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_pieces(documents_df, tokenizer_path(TOKENIZER_FILE), 6)
        ),
        6,
    )
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        byte_offsets = 4 * np.cumsum([0, *sequence.lengths])
        assert len(sequence.ids) == byte_offsets[-1] <= 4 * 6
        actual += [
            (doc_id, bytes(sequence.ids[start:end]))
            for doc_id, start, end in zip(
                sequence.doc_ids, byte_offsets, byte_offsets[1:]
            )
        ]
    texts = {None if i == 3 else i: text for i, text in enumerate(EDGE_CASE_TEXTS)}
    assert to_multiset(actual) == to_multiset(
        2 * [(chunk[0], chunk[4]) for chunk in reference_chunks(texts, 6)]
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_pieces(
                create_documents_df(spark, []), tokenizer_path(TOKENIZER_FILE)
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.sql(
                "SELECT * FROM VALUES (1, 5), (2, 2000), (3, NULL) AS pieces(doc_id, length)"
            )
        )
