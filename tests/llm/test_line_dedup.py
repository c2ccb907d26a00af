from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import line_dedup
from tallyhouse.llm.block_search import find_block_edges
from tallyhouse.llm.edit_distance import are_similar, edit_distance, which_are_similar
from tallyhouse.llm.hamming import bucket_links
from tallyhouse.llm.line_dedup import (
    documents_without_repeated_lines,
    drop_repeated_lines,
    fingerprint_lines,
    normalise_lines,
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
)
from tests.support import to_multiset, stages_run, collect_tuples


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def brute_force_line_dedup(texts: dict) -> list[tuple]:
    lines_by_doc = {
        doc_id: normalise_lines((texts[doc_id] or "").encode())
        for doc_id in sorted(texts)
    }
    distinct_lines = list(
        {line for doc_lines in lines_by_doc.values() for line in doc_lines if line}
    )
    fingerprints = dict(
        zip(distinct_lines, fingerprint_lines(distinct_lines).view("u8").tolist())
    )

    def is_near_duplicate(a: bytes, b: bytes) -> bool:
        diff_bits = [x ^ y for x, y in zip(fingerprints[a], fingerprints[b])]
        within_distance = diff_bits[0].bit_count() + diff_bits[1].bit_count() <= 32
        is_candidate = within_distance and any(
            not bits >> shift & 0xFFFF
            for bits in diff_bits
            for shift in (0, 16, 32, 48)
        )
        left, right = a.decode(), b.decode()
        return (is_candidate or max(len(left), len(right)) <= 14) and are_similar(
            left, right, 0.8
        )

    components = brute_force_connected_components(distinct_lines, is_near_duplicate)
    seen, result = set(), []
    for doc_id, doc_lines in lines_by_doc.items():
        original_lines = texts[doc_id].split("\n") if texts[doc_id] else []
        retained_lines = []
        for line, normalised in zip(original_lines, doc_lines):
            if not normalised or components[normalised] not in seen:
                retained_lines.append(line)
            seen.add(components.get(normalised))
        result.append(
            (
                doc_id,
                texts[doc_id] and "\n".join(retained_lines),
                len(original_lines),
                len(original_lines) - len(retained_lines),
            )
        )
    return result


@settings(max_examples=300, deadline=None)
@given(
    *[
        st.lists(
            st.sampled_from(["a", "b", "é", generate_text(1, 4), generate_text(2, 5)]),
            max_size=8,
        ).map("".join)
    ]
    * 2
)
def test_edit_distance_matches_reference(left, right):
    distance = reference_edit_distance(left, right)
    assert edit_distance(left, right) == distance
    assert are_similar(left, right, 0.75) == (
        4 * distance <= max(len(left), len(right))
    )


@pytest.mark.parametrize("seed", range(12))
def test_banded_edit_distance_is_exact_up_to_limit(seed):
    shared = generate_text(seed, 130, vocabulary=30)
    left = generate_text(seed + 20, 5 * seed) + shared
    right = shared.replace("wee", "x") + generate_text(seed + 40, 25)
    distance = reference_edit_distance(left, right)
    assert [
        edit_distance(left, right, limit) for limit in (distance, distance + 1, None)
    ] == [distance] * 3
    assert all(
        edit_distance(left, right, limit) > limit
        for limit in (0, distance // 2, distance - 1)
    )


def test_removes_long_near_duplicate_lines_and_keeps_unrelated_lines(spark):
    words = generate_text(1, 20_000).split()
    edited = [
        generate_text(i, 1, vocabulary=10**6) if i % 100 == 50 else word
        for i, word in enumerate(words)
    ]
    deduped_df = drop_repeated_lines(
        create_documents_df(
            spark, [" ".join(words), " ".join(edited), generate_text(2, 20_000)]
        )
    )
    assert to_multiset(deduped_df.select("doc_id", "n_removed")) == to_multiset(
        [(0, 0), (1, 1), (2, 0)]
    )


def test_similarity_of_long_lines_with_shared_vocabulary():
    assert not are_similar(
        generate_text(1, 100_000, vocabulary=10),
        generate_text(2, 100_000, vocabulary=10),
        0.8,
    )
    assert not are_similar("yes " * 100_000 + "no", "no " * 130_000 + "yes", 0.8)
    assert are_similar(
        generate_text(1, 60_000, vocabulary=2),
        generate_text(2, 60_000, vocabulary=2),
        0.8,
    )


@pytest.mark.parametrize("length, least_share", [(15, 0.3), (40, 0.85), (100, 0.98)])
def test_single_word_edits_meet_min_recall_at_hamming_distance_three(
    length, least_share
):
    lines = [generate_text(seed, length - 1) for seed in range(500)]
    left, right = (
        fingerprint_lines(
            [f"{line} {prefix}{n}".encode() for n, line in enumerate(lines)]
        )
        for prefix in "xy"
    )
    assert np.mean(np.bitwise_count((left ^ right).view("u8")) <= 3) >= least_share
    assert np.bitwise_count((left[1:] ^ left[:-1]).view("u8")).min() > 10


def test_fingerprint_is_independent_of_other_lines_in_batch():
    lines = [
        generate_text(seed, length).encode()
        for seed, length in enumerate([1, 700, 0, 3_000, 2, 900])
    ]
    assert fingerprint_lines(lines).tolist() == [
        fingerprint_lines([line])[0].tolist() for line in lines
    ]


def test_normalisation():
    text = "  © 2024 ACME, Inc. \r\n---\nSTRASSE – Straße ＡＢ\n数据"
    assert [line.decode() for line in normalise_lines(text.encode())] == [
        "0000 acme inc",
        "",
        "strasse strasse ab",
        "数 据",
    ]


def test_removes_near_duplicates_but_keeps_lines_with_reordered_words(spark):
    line = generate_text(3, 40)
    reversed_line = " ".join(reversed(line.split()))
    fingerprint, *variant_fingerprints = fingerprint_lines(
        [text.encode() for text in (line, f"{line} extra", reversed_line)]
    ).view("u8")[:, 0]
    assert (
        fingerprint ^ variant_fingerprints[0]
    ).bit_count() <= 3 and fingerprint == variant_fingerprints[1]
    texts = [
        f"Title\n{line}\n\n}}\ntitle!",
        f"{line} extra\nown words\n\n}}",
        f"{reversed_line}\nTITLE",
    ]
    deduped_df = drop_repeated_lines(create_documents_df(spark, texts)).select(
        "doc_id", "text", "n_removed"
    )
    assert to_multiset(deduped_df) == to_multiset(
        [
            (0, f"Title\n{line}\n\n}}", 1),
            (1, "own words\n\n}", 1),
            (2, reversed_line, 1),
        ]
    )


def test_recall_against_exact_edit_similarity(spark):
    pairs = []
    for seed, (length, num_edits) in enumerate(
        [(8, 1), (15, 1), (27, 2), (27, 3), (60, 6)] * 80
    ):
        words = generate_text(seed, length).split()
        edited = [
            generate_text(-seed * 100 - n - 1000, 1) if n % 4 == 0 else word
            for n, word in enumerate(words)
        ]
        pairs.append(
            (
                " ".join(words),
                " ".join(edited[: 4 * num_edits] + words[4 * num_edits :]),
            )
        )
    texts = ["\n".join(pair) for pair in pairs if are_similar(*pair, 0.8)]
    removed_counts = [
        row.n_removed
        for row in drop_repeated_lines(create_documents_df(spark, texts)).collect()
    ]
    assert (
        len(removed_counts) == 400
        and max(removed_counts) == 1
        and np.mean(removed_counts) >= 0.95
    )


def test_removes_similar_short_lines_without_shared_words(spark):
    texts = [
        "colour\ncolor",
        "sign up\nsignup",
        "écoles\nécolé\nécole",
        "cookie notices\ncookies notice",
        "cat\ncar",
    ]
    deduped_df = drop_repeated_lines(create_documents_df(spark, texts)).select("text")
    assert to_multiset(deduped_df) == to_multiset(
        [("colour",), ("sign up",), ("écoles",), ("cookie notices",), ("cat\ncar",)]
    )


def test_edge_cases_and_transitive_duplicates_match_brute_force(spark):
    words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(words[start : start + 150]) for start in range(0, 120, 2)),
    ]
    deduped_df = drop_repeated_lines(create_documents_df(spark, texts).drop("source"))
    assert to_multiset(deduped_df) == to_multiset(
        brute_force_line_dedup(dict(enumerate(texts)))
    )


def test_stored_documents_match_brute_force(spark, small):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small, "documents")
    }
    assert to_multiset(documents_without_repeated_lines(spark, small)) == to_multiset(
        brute_force_line_dedup(texts)
    )


def test_lines_are_not_shuffled_once_per_block(spark):
    lines = [generate_text(seed, 12) for seed in range(5_000)]
    with stages_run(spark) as stages:
        deduped_df = drop_repeated_lines(create_documents_df(spark, ["\n".join(lines)]))
        assert collect_tuples(deduped_df.select("n_lines", "n_removed")) == [
            (len(lines), 0)
        ]
    assert 0 < sum(stage.shuffled_rows for stage in stages) < 4 * len(lines)


@pytest.mark.parametrize(
    "slice_rows, shard_rows", [(5, 100), (10_000, 40), (10_000, 10_000)]
)
def test_components_match_brute_force_with_shards_and_skewed_blocks(
    spark, tmp_path, slice_rows, shard_rows
):
    rng = np.random.default_rng(1)
    bits = np.repeat(rng.random((20, 128)) < 0.5, np.arange(1, 21), axis=0)
    fingerprints = np.packbits(bits ^ (rng.random(bits.shape) < 0.06), axis=1).view(
        "i8"
    )
    fingerprint_cols = ["fingerprint_0", "fingerprint_1"]
    rows = [(node, *values) for node, values in enumerate(fingerprints.tolist())]
    fingerprints_df = from_rows(
        spark, rows, "node bigint, fingerprint_0 bigint, fingerprint_1 bigint"
    )
    edges = set(
        collect_tuples(
            find_block_edges(
                fingerprints_df,
                fingerprint_cols,
                fingerprint_cols[:1],
                6,
                str(tmp_path),
                slice_rows,
                shard_rows,
            )
        )
    )

    def is_near_duplicate(a: int, b: int) -> bool:
        diff_bits = (fingerprints[a] ^ fingerprints[b]).view("u8")
        return diff_bits[0].bit_count() <= 6 and not diff_bits.view("u2").all()

    expected = brute_force_connected_components(range(len(rows)), is_near_duplicate)
    assert (
        brute_force_connected_components(
            range(len(rows)), lambda a, b: (a, b) in edges or (b, a) in edges
        )
        == expected
    )
    assert 20 < len(set(expected.values())) < len(rows)


@pytest.mark.parametrize("slice_rows", [8, 10_000])
def test_near_duplicate_pairs_share_star_graph_centred_on_min_node(
    spark, tmp_path, slice_rows
):
    fingerprints = np.packbits(
        np.random.default_rng(1).random((60, 64)) < 0.05, axis=1
    ).view("i8")
    fingerprints_df = from_rows(
        spark,
        enumerate(fingerprints[:, 0].tolist(), -30),
        "node bigint, fingerprint bigint",
    )
    stars = {}
    for src, dst in collect_tuples(
        find_block_edges(
            fingerprints_df,
            ["fingerprint"],
            ["fingerprint"],
            4,
            str(tmp_path),
            slice_rows,
        )
    ):
        stars.setdefault(src, {src}).add(dst)
    diff_bits = {
        (a - 30, b - 30): (fingerprints[a] ^ fingerprints[b]).view("u2")
        for a, b in combinations(range(60), 2)
    }
    similar_pairs = [
        set(pair)
        for pair, bits in diff_bits.items()
        if np.bitwise_count(bits).sum() <= 4 and not bits.all()
    ]
    assert len(similar_pairs) > 100 and all(
        any(pair <= star for star in stars.values()) for pair in similar_pairs
    )
    assert all(centre == min(star) for centre, star in stars.items())


def test_large_near_duplicate_group_assigns_about_one_bucket_per_text(
    spark, monkeypatch
):
    row_counts = []

    def spy_bucket_links(bucketed_df, *args, **kwargs):
        row_counts.append(bucketed_df.count())
        return bucket_links(bucketed_df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "bucket_links", spy_bucket_links)
    texts = [
        f"{generate_text(0, 40)} {generate_text(seed, 2)}" for seed in range(1, 601)
    ]
    unchanged_df = drop_repeated_lines(create_documents_df(spark, texts)).filter(
        "n_removed = 0"
    )
    assert collect_tuples(unchanged_df.select("doc_id")) == [(0,)]
    assert len(texts) <= sum(row_counts) < 1.5 * len(texts)


def test_overlapping_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "TEXT_SLICE_ROWS", 16)
    lines = [
        f"{generate_text(seed, seed % 9)} {generate_text(seed % 2, 25)} {generate_text(seed + 500, seed % 7)}"
        for seed in range(2, 200)
    ]
    texts = [
        f"{line}\nAll rights reserved\n{lines[7 * i % 50]}"
        for i, line in enumerate(lines)
    ]
    deduped_df = drop_repeated_lines(create_documents_df(spark, texts).drop("source"))
    assert to_multiset(deduped_df) == to_multiset(
        brute_force_line_dedup(dict(enumerate(texts)))
    )


def test_duplicate_rows_across_partitions_keep_first_line_occurrences(spark):
    documents_df = create_documents_df(
        spark, ["first\nsecond\nfirst", "second\nthird"], partitions=1
    )
    deduped_df = drop_repeated_lines(documents_df.union(documents_df)).select(
        "doc_id", "text"
    )
    assert to_multiset(deduped_df) == to_multiset(
        [(0, "first\nsecond"), (1, "third")] * 2
    )


@pytest.mark.parametrize("alphabet", ["ab ", "a\x00 ", "aš数🙂\U00010061"])
@pytest.mark.parametrize("min_similarity", [0.0, 0.5, 0.8, 1.0])
def test_batch_similarity_matches_scalar_similarity(alphabet, min_similarity):
    rng = np.random.default_rng(1)

    def generate_string(*lengths: int) -> str:
        return "".join(
            alphabet[i] for i in rng.integers(len(alphabet), size=rng.choice(lengths))
        )

    shared_texts = [generate_string(0, 5, 63, 64, 128, 200) for _ in range(1_500)]
    pairs = [
        [
            generate_string(0, 0, 1, 16, 50) + shared + generate_string(0, 0, 1, 16, 50)
            for _ in range(2)
        ]
        for shared in shared_texts
    ]
    expected = [are_similar(*pair, min_similarity) for pair in pairs]
    assert which_are_similar(*zip(*pairs), min_similarity).tolist() == expected


def test_edges_within_bucket_require_shared_block(spark, tmp_path):
    rows = [
        (0, 0, 0, 0x0001_0001_0001_0001),
        (1, 0, 0, 0x0002_0001_0002_0002),
        (2, 0, 0, 0x0003_0003_0003_0003),
    ]
    bucketed_df = from_rows(
        spark, rows, "node bigint, bucket bigint, fingerprint bigint, blocks bigint"
    )
    assert collect_tuples(bucket_links(bucketed_df, 0, str(tmp_path))) == [(0, 1)]


@settings(max_examples=1_000, deadline=None)
@given(
    *[st.lists(st.sampled_from(["", "a", "b", "ab", "éba"]), max_size=8).map(" ".join)]
    * 2
)
def test_similarity_is_exact_at_threshold_with_word_insertions_and_deletions(
    left, right
):
    length = max(len(left), len(right), 1)
    distance = reference_edit_distance(left, right)
    assert are_similar(left, right, 1 - distance / length)
    assert not distance or not are_similar(left, right, 1 - (distance - 1) / length)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    documents = [
        (1, "a\nb", None),
        (1, "a\nb", None),
        (None, "b\nc", None),
        (2, "c", "web"),
    ]
    documents = with_conflicting_columns(from_rows(spark, documents, DOCUMENTS_DDL))
    deduped_df = drop_repeated_lines(documents, counts=False)
    assert deduped_df.columns == documents.columns
    expected = [
        (1, "a\nb", "mine"),
        (1, "a\nb", "mine"),
        (None, "", "mine"),
        (2, "c", "mine"),
    ]
    assert to_multiset(deduped_df.select("doc_id", "text", "leaving")) == to_multiset(
        expected
    )


def test_handles_empty_input(spark):
    assert collect_tuples(drop_repeated_lines(create_documents_df(spark, []))) == []
