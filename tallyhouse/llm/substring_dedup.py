"""Substring deduplication: remove passages that occur earlier in the corpus, using seed-and-extend matching.

Each minimum-length window selects its lowest-hash word n-gram as an anchor (winnowing: Schleimer, Wilkerson and
Aiken, SIGMOD 2003). Identical windows select identical anchors and adjacent windows usually share one, so a small
number of seeds covers all windows. Each seed is joined only to the first occurrence of its anchor, which avoids
an all-pairs join, and the match is then extended word by word in both directions.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from tallyhouse.llm.words import WordIndex, run_starts, normalize_whitespace
from tallyhouse.sources.storage import materialize, scratch_folder

MIN_WORDS = 20
ANCHOR_WORDS = 8

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start: int, end: int>>"


def drop_repeated_passages(
    documents_df: DataFrame,
    min_words: int = MIN_WORDS,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """Remove from each document all words covered by a ``min_words``-word window that also occurs earlier.

    Occurrences are ordered by ``doc_id`` (nulls last), then by start position. Adds ``n_words``, ``n_removed``
    and ``repeats``, the maximal removed spans as ``start`` and ``end`` word offsets. Whitespace between the
    remaining words is preserved. ``anchor_words`` only affects performance: shorter anchors produce fewer seeds
    but more false positives.

    Null text stays null and has zero words. Exact duplicate rows count as one document and get the same result;
    other rows that share an id are ordered by a hash. Other columns pass through unless an output column
    replaces them.
    """
    keyed_df = with_row_key(documents_df)
    with working_space(documents_df.sparkSession) as scratch_dir:
        seeds_df = _find_shared_seeds(
            keyed_df, min_words, min(anchor_words, min_words), scratch_dir
        )
        pairs_df = exclude_first_per_group(
            seeds_df,
            aggregate_first_per_group(
                seeds_df, ["anchor"], [*KEY, "start", "lead", "words"]
            ),
            scratch_dir,
        )
        extended_df = materialize(
            _extend_seed_matches(pairs_df, min_words), scratch_dir
        )
        matches_df = extended_df.filter(
            F.col("end") - F.col("start") >= min_words
        ).select(*KEY, "start", "end")
        matches_df = matches_df.union(
            _matches_among_later_seeds(extended_df, min_words, scratch_dir)
        )
        doc_matches_df = materialize(
            matches_df.groupBy(*KEY).agg(
                F.collect_set(F.struct("start", "end")).alias("matches")
            )
        )
    deduped_df = with_computed_columns(
        keyed_df.join(doc_matches_df, KEY, "left"),
        _remove_matches,
        _RESULT_SCHEMA,
        "row.text",
        "matches",
    )
    return unpack_documents(
        deduped_df.withColumn("text", F.coalesce("text", "row.text")),
        "text",
        "n_words",
        "n_removed",
        "repeats",
    )


class Seeds(NamedTuple):
    """Anchor hashes, their word positions (``places``), and the word range of the windows that selected each."""

    anchors: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def winnow(words: WordIndex, min_words: int, anchor_words: int) -> Seeds:
    """Select each window's anchor. Ties go to the leftmost, so the result depends only on the window's words."""
    hashes = words.window_hashes(anchor_words)
    window_starts = words.window_starts(min_words)
    selected = window_starts
    if len(window_starts):
        candidates = np.lib.stride_tricks.sliding_window_view(
            hashes, min_words - anchor_words + 1
        )
        selected = window_starts + candidates.argmin(axis=1)[window_starts]
    is_first = run_starts(selected)
    positions = selected[is_first]
    return Seeds(
        hashes[positions].view(np.int64),
        positions,
        window_starts[is_first],
        window_starts[np.roll(is_first, -1)] + min_words,
    )


def _find_shared_seeds(
    keyed_df: DataFrame, min_words: int, anchor_words: int, scratch_dir: str
) -> DataFrame:
    """Return the seeds whose ``anchor`` occurs more than once.

    ``words`` is extracted only for these seeds; ``lead`` is the number of words before the anchor.
    """
    size_kwargs = {"min_words": min_words, "anchor_words": anchor_words}
    schema = "anchor bigint, id bigint, tag bigint"
    with scratch_folder(keyed_df.sparkSession) as temp_dir:
        anchors_df = materialize(
            flat_map_text_batches(
                keyed_df,
                partial(_list_anchors, **size_kwargs),
                schema,
                "row.text",
                *KEY,
            ),
            temp_dir,
        )
        shared_df = materialize(
            anchors_df.groupBy("anchor").count().filter("count > 1").select("anchor"),
            temp_dir,
        )
        doc_anchors_df = (
            anchors_df.join(shared_df, "anchor")
            .groupBy(*KEY)
            .agg(F.collect_set("anchor").alias("wanted"))
        )
        candidates_df = join_with_bitmap_filter(
            keyed_df, materialize(doc_anchors_df, temp_dir)
        )
        schema += ", start int, lead int, size int, words string"
        seeds_df = flat_map_text_batches(
            candidates_df,
            partial(_fetch_seeds, **size_kwargs),
            schema,
            "row.text",
            *KEY,
            "wanted",
        )
        return materialize(seeds_df, scratch_dir)


def _list_anchors(
    texts: list[bytes], ids: pa.Array, tags: pa.Array, min_words: int, anchor_words: int
) -> dict:
    words = WordIndex(texts)
    seeds = winnow(words, min_words, anchor_words)
    doc_indices = words.owners[seeds.places]
    return {
        "anchor": seeds.anchors,
        "id": ids.take(doc_indices),
        "tag": tags.take(doc_indices),
    }


def _fetch_seeds(
    texts: list[bytes],
    ids: pa.Array,
    tags: pa.Array,
    wanted: pa.ListArray,
    min_words: int,
    anchor_words: int,
) -> dict:
    words = WordIndex([normalize_whitespace(text) for text in texts])
    seeds = winnow(words, min_words, anchor_words)
    is_shared = np.isin(seeds.anchors, wanted.flatten().to_numpy())
    anchors, positions, starts, ends = (column[is_shared] for column in seeds)
    doc_indices = words.owners[positions]
    return {
        "anchor": anchors,
        "id": ids.take(doc_indices),
        "tag": tags.take(doc_indices),
        "start": starts - words.bounds[doc_indices],
        "lead": positions - starts,
        "size": ends - starts,
        "words": pa.array(words.spans(starts, ends), pa.binary()).view(pa.string()),
    }


def _extend_seed_matches(pairs_df: DataFrame, min_words: int) -> DataFrame:
    """Extend each seed's match against the ``first`` occurrence of its anchor.

    ``start`` and ``end`` delimit the match; ``beyond`` lists the seed's windows that it does not fully cover.
    """
    lead = F.col("lead")
    size = F.col("size")
    first_lead = F.col("first.lead")
    # Seeds inside a duplicated passage have identical words, so splitting them can be skipped.
    differs = (F.col("words") != F.col("first.words")) | (lead != first_lead)
    seed_words = F.col("own")
    first_words = F.col("other")
    left = F.col("left")
    right = F.col("right")

    def count_matching_words(first_offset: int, last_offset: Column) -> Column:
        match_flags = F.transform(
            F.sequence(F.lit(first_offset), last_offset),
            lambda offset: F.coalesce(
                F.get(seed_words, lead + offset)
                == F.get(first_words, first_lead + offset),
                F.lit(False),
            ),
        )
        return (F.array_position(match_flags, False) - 1).cast("int")

    def hash_window(offset: Column) -> Column:
        digest = F.unhex(
            F.md5(F.array_join(F.slice(seed_words, offset + 1, min_words), " "))
        )
        return F.struct(
            (F.col("start") + offset).alias("start"), digest.alias("digest")
        )

    unmatched_offsets = F.filter(
        F.sequence(F.lit(0), size - min_words),
        lambda offset: (offset < lead - left) | (offset + min_words > lead + right),
    )
    return (
        pairs_df.withColumn("own", F.when(differs, F.split("words", " ")))
        .withColumn("other", F.when(differs, F.split("first.words", " ")))
        .withColumn(
            "left",
            F.when(seed_words.isNull(), lead).otherwise(
                count_matching_words(-1, -lead - 1)
            ),
        )
        .withColumn(
            "right",
            F.when(seed_words.isNull(), size - lead).otherwise(
                count_matching_words(0, size - lead)
            ),
        )
        .select(
            *KEY,
            F.when(
                seed_words.isNotNull(), F.transform(unmatched_offsets, hash_window)
            ).alias("beyond"),
            (F.col("start") + lead + right).alias("end"),
            (F.col("start") + lead - left).alias("start"),
        )
    )


def _matches_among_later_seeds(
    extended_df: DataFrame, min_words: int, scratch_dir: str
) -> DataFrame:
    """Find duplicate windows that later seeds share with each other where they diverge from the first seed."""
    windows_df = extended_df.select(*KEY, F.inline("beyond"))
    duplicates_df = exclude_first_per_group(
        windows_df,
        aggregate_first_per_group(windows_df, ["digest"], [*KEY, "start"]),
        scratch_dir,
    )
    return duplicates_df.select(*KEY, "start", F.col("start") + min_words)


def _remove_matches(texts: list[bytes], matches: pa.ListArray) -> dict:
    """Merge each document's matches into maximal spans and remove them. ``text`` is null if unchanged."""
    words = WordIndex(texts)
    doc_indices = matches.value_parent_indices().to_numpy()
    # Pad each document by one position so that spans in adjacent documents are not merged.
    doc_offsets = words.bounds + np.arange(len(words.bounds))
    starts, ends = (
        doc_offsets[doc_indices] + field.to_numpy()
        for field in matches.flatten().flatten()
    )
    is_covered = (
        np.cumsum(
            np.bincount(starts, minlength=doc_offsets[-1])
            - np.bincount(ends, minlength=doc_offsets[-1])
        )
        > 0
    )
    merged_spans = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2)
    bounds = np.searchsorted(merged_spans[:, 0], doc_offsets)
    spans_by_doc = [
        (merged_spans[low:high] - offset).tolist()
        for offset, low, high in zip(doc_offsets, bounds, bounds[1:])
    ]
    cleaned_texts = [
        _remove_word_spans(words, i, spans) if spans else None
        for i, spans in enumerate(spans_by_doc)
    ]
    return {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": [
            sum(end - start for start, end in spans) for spans in spans_by_doc
        ],
        "repeats": [list(map(tuple, spans)) for spans in spans_by_doc],
    }


def _remove_word_spans(
    words: WordIndex, doc_index: int, spans: list[list[int]]
) -> bytes:
    """Return one document's text with the given word spans and their trailing whitespace removed."""
    text_start = words.text_starts[doc_index] + 1
    text_end = words.text_starts[doc_index + 1]
    word_starts = np.append(
        words.starts[words.bounds[doc_index] : words.bounds[doc_index + 1]], text_end
    )
    bounds = [text_start, *word_starts[np.ravel(spans)], text_end]
    cleaned_text = b"".join(
        words.raw[low:high] for low, high in zip(bounds[0::2], bounds[1::2])
    )
    return cleaned_text.rstrip() if bounds[-2] == text_end else cleaned_text


def passage_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and removed word counts and the SHA-256 of its single-spaced remaining text."""
    deduped_df = drop_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    hashed_df = with_computed_columns(
        deduped_df, _hash_normalized_texts, "kept_sha256 string", "text"
    )
    return hashed_df.select("doc_id", "n_words", "n_removed", "kept_sha256")


def _hash_normalized_texts(texts: list[bytes]) -> dict:
    return {
        "kept_sha256": [
            sha256(normalize_whitespace(text)).hexdigest() for text in texts
        ]
    }
