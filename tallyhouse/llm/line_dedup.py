"""Remove exact and near-duplicate lines across a corpus.

Lines are shuffled as a hash and several independent SimHashes. Text is fetched for edit distance verification only
when a line has a candidate match in some SimHash block. In a very short line one edit can change every word, so
short lines are also matched exhaustively using their deletion variants (symmetric delete).
"""

from __future__ import annotations

import re
import string
import unicodedata
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.block_search import find_block_edges
from tallyhouse.llm.edit_distance import allowed_edits, which_are_similar
from tallyhouse.llm.hamming import bucket_links, compute_weighted_simhash
from tallyhouse.llm.rows import (
    KEY,
    exclude_first_per_group,
    aggregate_first_per_group,
    flat_map_text_batches,
    join_with_bitmap_filter,
    with_row_key,
    unpack_documents,
    with_computed_columns,
)
from tallyhouse.llm.tables import read_table, working_space
from tallyhouse.llm.words import WordIndex, concat_ranges, run_starts, mix64
from tallyhouse.operators.graph import connected_components
from tallyhouse.sources.storage import materialize

NUM_SIMHASHES = 4
# Hamming distance over 128 bits: about 21 for lines with 20% of their words replaced, and 64 for unrelated lines.
MAX_DISTANCE = 32
SHORT_LINE_CHARACTERS = 14
MIN_SIMILARITY = 0.8
# Rows with text are much larger than fingerprint rows, so oversized buckets are split into smaller slices.
TEXT_SLICE_ROWS = 256

_LINE_KEY = [*KEY, "line"]
_FINGERPRINT_COLUMNS = [f"fingerprint_{i}" for i in range(NUM_SIMHASHES)]
_DISTANCE_COLUMNS = _FINGERPRINT_COLUMNS[:2]
_FEATURE_BITS = 36
_SEPARATORS = string.punctuation + "\t\v\f\r"
_FOLD_ASCII = bytes.maketrans(
    (string.ascii_uppercase + string.digits + _SEPARATORS).encode(),
    (
        string.ascii_lowercase + "0" * len(string.digits) + " " * len(_SEPARATORS)
    ).encode(),
)
# UTF-8 bytes of ASCII characters and lowercase Latin-1 letters.
_NEED_NO_UNICODE_FOLDING = bytes([*range(0x80), 0xC3, *range(0xA0, 0xC0)])
# Latin-1, general and CJK punctuation; then kana and ideographs, which are written without spaces.
_OTHER_PUNCTUATION = re.compile(r"[\u00a1-\u00bf\u2000-\u206f\u3000-\u303f]")
_UNSPACED_LETTERS = re.compile(r"[\u3040-\u9fff]")


def drop_repeated_lines(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    counts: bool = True,
) -> DataFrame:
    """Return every row with duplicate lines removed from ``text``; ``counts`` adds ``n_lines`` and ``n_removed``.

    Two normalised lines match if they are a candidate pair and their edit similarity is at least
    ``min_similarity``. Candidate pairs share a 16-bit block in any of their SimHashes and differ by at most
    ``max_distance`` bits across the first two. All pairs of lines up to ``SHORT_LINE_CHARACTERS`` long are candidates.
    The first occurrence in each connected component is kept, ordered by ``doc_id`` (nulls last) and line number.
    Lines with no letters or digits are always kept.

    Null text stays null and, like empty text, has zero lines. Exact duplicate rows are treated as one document and
    get the same result; other rows that share an id are ordered by a hash. Other columns pass through unless their
    names collide with the count columns.
    """
    keyed_df = with_row_key(documents)
    with working_space(documents.sparkSession) as scratch:
        lines = materialize(_explode_lines(keyed_df), scratch)
        near_duplicates = _find_near_duplicates(
            keyed_df, lines.filter("NOT repeat"), max_distance, min_similarity, scratch
        )
        duplicates = (
            lines.filter("repeat")
            .select(*_LINE_KEY)
            .union(near_duplicates.select(*_LINE_KEY))
        )
        lines_to_remove = materialize(
            duplicates.groupBy(*KEY).agg(F.collect_set("line").alias("leaving"))
        )
    flagged_df = keyed_df.join(lines_to_remove, KEY, "left")
    deduped_df = with_computed_columns(
        flagged_df,
        _remove_lines,
        "text string, n_lines bigint, n_removed bigint",
        "row.text",
        "leaving",
    )
    deduped_df = deduped_df.withColumn("text", F.coalesce("text", "row.text"))
    return unpack_documents(
        deduped_df, "text", *(["n_lines", "n_removed"] if counts else [])
    )


def normalise_lines(text: bytes) -> list[bytes]:
    """Split text into lowercase lines, mapping punctuation to spaces and digits to zero, and collapsing whitespace."""
    if not text.isascii():
        text = b"\n".join(map(_fold_unicode, text.split(b"\n")))
    data = np.frombuffer(b" " + text.translate(_FOLD_ASCII), np.uint8)
    non_space = data != ord(" ")
    return [
        line.strip()
        for line in data[1:][non_space[1:] | non_space[:-1]].tobytes().split(b"\n")
    ]


def _fold_unicode(line: bytes) -> bytes:
    if line.isascii() or not line.translate(None, _NEED_NO_UNICODE_FOLDING):
        return line
    folded = unicodedata.normalize("NFKC", line.decode(errors="replace")).casefold()
    return _UNSPACED_LETTERS.sub(
        r" \g<0> ", _OTHER_PUNCTUATION.sub(" ", folded)
    ).encode()


def fingerprint_lines(lines: list[bytes]) -> np.ndarray:
    """Compute weighted SimHashes of each line's distinct words, as repeated common words would inflate similarity."""
    words = WordIndex(lines)
    features = np.sort(
        words.owners.astype(np.uint64) << _FEATURE_BITS
        | words.hashes >> 64 - _FEATURE_BITS
    )
    features = features[run_starts(features)]
    counts = np.diff(
        np.searchsorted(
            features, np.arange(len(lines) + 1, dtype=np.uint64) << _FEATURE_BITS
        )
    )
    features &= (1 << _FEATURE_BITS) - 1
    seeds = np.arange(NUM_SIMHASHES, dtype=np.uint64) << _FEATURE_BITS
    return compute_weighted_simhash(
        np.column_stack([mix64(features | seed) for seed in seeds]), counts
    )


def _explode_lines(keyed_df: DataFrame) -> DataFrame:
    """Return one row per line occurrence, with ``repeat`` flagging exact duplicates of an earlier line.

    Duplicates within a batch are flagged before the shuffle and salted to avoid skew. However frequent a line is,
    its window partition holds only one row per batch.
    """
    bigint_fields = (f"{name} bigint" for name in (*KEY, "node", *_FINGERPRINT_COLUMNS))
    schema = ", ".join(["line int", "short boolean", "repeat boolean", *bigint_fields])
    lines = flat_map_text_batches(
        keyed_df, _extract_line_features, schema, "row.text", *KEY
    )
    lines = lines.withColumn("salt", F.when(F.col("repeat"), F.xxhash64(*_LINE_KEY)))
    dedup_window = Window.partitionBy("node", "salt").orderBy(*_LINE_KEY)
    ranked = lines.withColumns(
        {
            "rank": F.rank().over(dedup_window),
            "number": F.row_number().over(dedup_window),
        }
    )
    # Exact duplicate rows produce the same line keys, so keep one row per key.
    occurrences = ranked.filter("rank = number")
    return occurrences.withColumn("repeat", F.col("repeat") | (F.col("rank") > 1)).drop(
        "salt", "rank", "number"
    )


def _find_near_duplicates(
    keyed_df: DataFrame,
    distinct_lines: DataFrame,
    max_distance: int,
    min_similarity: float,
    scratch: str,
) -> DataFrame:
    """Return the first occurrence of each distinct line that shares a connected component with an earlier line."""
    candidates = (
        distinct_lines.join(
            _find_candidate_buckets(distinct_lines, max_distance, scratch),
            "node",
            "left",
        )
        .filter(F.col("short") | F.isnotnull("buckets"))
        .groupBy(*KEY)
        .agg(
            F.collect_list(
                F.struct("line", "node", *_FINGERPRINT_COLUMNS, "buckets")
            ).alias("wanted")
        )
    )
    fields = candidates.schema["wanted"].dataType.elementType.toDDL()
    schema = f"id bigint, tag bigint, {fields}, text string, remnants array<bigint>"
    candidate_docs = join_with_bitmap_filter(keyed_df, materialize(candidates, scratch))
    fetch = partial(_fetch_lines, min_similarity=min_similarity)
    bucketed = materialize(
        _place(
            flat_map_text_batches(
                candidate_docs, fetch, schema, "row.text", *KEY, "wanted"
            )
        ),
        scratch,
    )

    verify_pairs = partial(which_are_similar, min_similarity=min_similarity)
    edges = bucket_links(
        bucketed.drop("copy", *_LINE_KEY),
        max_distance,
        scratch,
        verify_pairs,
        TEXT_SLICE_ROWS,
        deals=2,
    )
    members = (
        bucketed.filter("copy = 0")
        .select("node", *_LINE_KEY)
        .join(connected_components(edges, scratch), "node")
    )
    return exclude_first_per_group(
        members, aggregate_first_per_group(members, ["component"], _LINE_KEY), scratch
    )


def _find_candidate_buckets(
    distinct_lines: DataFrame, max_distance: int, scratch: str
) -> DataFrame:
    """Return each ``node`` that has candidate matches, with the ``buckets`` it shares with them.

    Near-duplicates collide in most hash tables, forming star graphs with different centres. Each star is assigned to
    the bucket of its centre's minimum neighbour. Near-duplicates usually share that neighbour, so each text is
    shuffled and verified about once, regardless of cluster size. Stopping after one hop avoids merging clusters
    that are connected only by a chain of false positives.
    """
    star_edges = materialize(
        find_block_edges(
            distinct_lines,
            _FINGERPRINT_COLUMNS,
            _DISTANCE_COLUMNS,
            max_distance,
            scratch,
        ).distinct(),
        scratch,
    )
    min_neighbours = materialize(
        star_edges.groupBy("dst").agg(F.min("src")).toDF("src", "lowest"), scratch
    )
    bucketed_edges = star_edges.join(min_neighbours, "src", "left").withColumn(
        "bucket", F.coalesce("lowest", "src")
    )
    members = bucketed_edges.select(
        F.explode(F.array("src", "dst")).alias("node"), "bucket"
    )
    return members.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))


def _place(candidates: DataFrame) -> DataFrame:
    """Explode each line into one row per ``bucket`` in its ``remnants`` and ``buckets``, indexed by ``copy``."""
    buckets = F.concat("remnants", F.coalesce("buckets", F.array()))
    exploded = candidates.select("*", F.posexplode(buckets).alias("copy", "bucket"))
    # Zero the fingerprints in deletion variant buckets so that lines sharing a variant are always verified.
    fingerprints = {
        name: F.when(F.col("copy") < F.size("remnants"), 0).otherwise(F.col(name))
        for name in _FINGERPRINT_COLUMNS
    }
    distance_cols = [fingerprints[name].alias(name) for name in _DISTANCE_COLUMNS]
    block_cols = [
        fingerprints[name].alias(f"blocks_of_{name}") for name in _FINGERPRINT_COLUMNS
    ]
    return exploded.select(
        "node", *_LINE_KEY, "copy", "bucket", "text", *distance_cols, *block_cols
    )


def _extract_line_features(texts: list[bytes], ids: pa.Array, tags: pa.Array) -> dict:
    """Compute features once per line key. Duplicates within the batch are flagged ``repeat`` and not fingerprinted."""
    counts = np.array([text.count(b"\n") + 1 for text in texts], np.int64)
    lines = normalise_lines(b"\n".join(texts))
    line_hashes = np.fromiter(
        map(xxh3_64_intdigest, lines), np.uint64, len(lines)
    ).view(np.int64)
    line_keys = (
        ids.to_numpy().repeat(counts),
        tags.to_numpy().repeat(counts),
        concat_ranges(np.zeros_like(counts), counts),
    )
    order = np.lexsort((*reversed(line_keys), line_hashes))
    order = order[np.fromiter(map(bool, lines), bool, len(lines))[order]]
    order = order[np.any([run_starts(key_col[order]) for key_col in line_keys], axis=0)]
    is_first = run_starts(line_hashes[order])
    distinct_lines = [lines[i] for i in order[is_first].tolist()]
    is_short = np.zeros(len(order), bool)
    fingerprints = np.zeros((len(order), NUM_SIMHASHES), np.int64)
    is_short[is_first], fingerprints[is_first] = list(
        map(_is_short, distinct_lines)
    ), fingerprint_lines(distinct_lines)
    return {
        **{name: key_col[order] for name, key_col in zip(_LINE_KEY, line_keys)},
        "node": line_hashes[order],
        "short": is_short,
        "repeat": ~is_first,
        **dict(zip(_FINGERPRINT_COLUMNS, fingerprints.T)),
    }


def _fetch_lines(
    texts: list[bytes],
    ids: pa.Array,
    tags: pa.Array,
    wanted: pa.ListArray,
    min_similarity: float,
) -> dict:
    lines_by_doc = [text.split(b"\n") for text in texts]
    doc_indices = wanted.value_parent_indices()
    fields = dict(zip(wanted.type.value_type.names, wanted.flatten().flatten()))
    lines = [
        lines_by_doc[doc_idx][line_idx]
        for doc_idx, line_idx in zip(
            doc_indices.to_pylist(), fields["line"].to_pylist()
        )
    ]
    lines = normalise_lines(b"\n".join(lines))[: len(lines)]
    return {
        "id": ids.take(doc_indices),
        "tag": tags.take(doc_indices),
        **fields,
        "text": lines,
        "remnants": [
            _deletion_variant_hashes(line, min_similarity) if _is_short(line) else []
            for line in lines
        ],
    }


def _is_short(line: bytes) -> bool:
    return (
        len(line) <= 4 * SHORT_LINE_CHARACTERS
        and len(line.decode(errors="replace")) <= SHORT_LINE_CHARACTERS
    )


def _deletion_variant_hashes(text: bytes, min_similarity: float) -> list[int]:
    """Hash every deletion variant of a short line within its allowed edit distance. Similar lines share a variant."""
    line = text.decode(errors="replace")
    lengths = range(len(line) - allowed_edits(len(line), min_similarity), len(line) + 1)
    variants = {
        "".join(chars) for length in lengths for chars in combinations(line, length)
    }
    return [xxh3_64_intdigest(variant.encode()) >> 1 for variant in sorted(variants)]


def _remove_lines(texts: list[bytes], leaving: pa.ListArray) -> dict:
    """Remove the lines indexed by ``leaving``, returning line counts and the new text (null if unchanged)."""
    lines_by_doc = [text.split(b"\n") if text else [] for text in texts]
    removed_by_doc = [set(indices or ()) for indices in leaving.to_pylist()]
    updated_texts = [
        (
            b"\n".join(line for i, line in enumerate(lines) if i not in removed)
            if removed
            else None
        )
        for lines, removed in zip(lines_by_doc, removed_by_doc)
    ]
    return {
        "text": pa.array(updated_texts, pa.binary()).view(pa.string()),
        "n_lines": list(map(len, lines_by_doc)),
        "n_removed": list(map(len, removed_by_doc)),
    }


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text with its original and removed line counts."""
    return drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
