import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.hamming import (
    covering_masks,
    find_near_duplicate_edges,
    pigeonhole_masks,
)
from tallyhouse.llm.simhash import (
    document_components,
    drop_near_duplicates,
    fingerprint_texts,
    near_duplicate_groups,
)
from tallyhouse.operators.frames import from_rows
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    create_documents_df,
    brute_force_connected_components,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, get_physical_plan, collect_tuples


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_edge_case_fingerprints_match_reference():
    actual = fingerprint_texts([(text or "").encode() for text in EDGE_CASE_TEXTS])[
        "fingerprint"
    ]
    assert actual.view(np.uint64).tolist() == list(
        map(plain_fingerprint, EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    "masks", [covering_masks(3), pigeonhole_masks(3, 0), pigeonhole_masks(3, 30)]
)
def test_any_three_bits_are_excluded_by_at_least_one_mask(masks):
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_masks_keep_enough_bits_for_small_buckets():
    assert min(mask.bit_count() for mask in covering_masks(3)) >= 32
    assert [len(pigeonhole_masks(3, bits)) for bits in (16, 17, 30)] == [4, 10, 20]


@pytest.mark.parametrize("slice_rows", [3, 10_000])
def test_components_match_brute_force_with_sliced_buckets(spark, tmp_path, slice_rows):
    rng = random.Random(1)
    fingerprints = list(
        {
            sum(1 << bit for bit in rng.sample(range(22), rng.randrange(8)))
            for _ in range(200)
        }
    )
    fingerprints_df = from_rows(
        spark, enumerate(fingerprints), "node bigint, fingerprint bigint"
    )
    edges = set(
        collect_tuples(
            find_near_duplicate_edges(
                fingerprints_df,
                pigeonhole_masks(3, 0),
                3,
                str(tmp_path),
                slice_rows=slice_rows,
            )
        )
    )
    expected = brute_force_connected_components(
        range(len(fingerprints)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3,
    )
    assert (
        brute_force_connected_components(
            range(len(fingerprints)), lambda a, b: (a, b) in edges or (b, a) in edges
        )
        == expected
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_stored_documents_match_brute_force(spark, small):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_parquet_rows(small, "documents")
    }
    components = brute_force_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert to_multiset(document_components(spark, small)) == to_multiset(expected)


def test_keeps_one_row_per_group_with_nulls_and_duplicates(spark):
    long_text = generate_text(1, 3_000)
    short_text = generate_text(2, 50)
    null_id_text = generate_text(3, 50)
    rows = [
        (5, long_text),
        (5, long_text),
        (7, long_text.upper() + " more"),
        (5, short_text),
        (None, short_text),
        (None, null_id_text),
    ]
    documents_df = from_rows(
        spark, [(*row, None) for row in [*rows, (8, None), (9, " ")]], DOCUMENTS_DDL
    )
    documents_df = with_conflicting_columns(documents_df)
    groups_df = near_duplicate_groups(documents_df).select("doc_id", "component_id")
    assert to_multiset(groups_df) == to_multiset(
        [(5, 5), (5, 5), (7, 5), (5, 5), (None, 5), (None, None), (8, 8), (9, 8)]
    )
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(5, long_text), (5, short_text), (None, null_id_text), (8, None)]
    )


def test_salts_skewed_duplicate_group_when_broadcast_is_disabled(spark, session_with):
    texts = [generate_text(doc_id if doc_id < 50 else 0, 20) for doc_id in range(3_000)]
    with session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        groups_df = near_duplicate_groups(create_documents_df(spark, texts)).select(
            "doc_id", "component_id"
        )
        assert "_salt" in get_physical_plan(groups_df)
        assert to_multiset(groups_df) == to_multiset(
            [(doc_id, doc_id if doc_id < 50 else 0) for doc_id in range(3_000)]
        )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
