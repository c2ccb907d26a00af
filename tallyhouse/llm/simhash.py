"""Near-duplicate detection using SimHash (Charikar, 2002) and covering locality-sensitive hashing."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.hamming import (
    covering_masks,
    compute_simhash,
    find_near_duplicate_edges,
)
from tallyhouse.llm.rows import (
    KEY,
    aggregate_first_per_group,
    with_row_key,
    distinct_with_row_key,
    with_computed_columns,
)
from tallyhouse.llm.tables import read_table, working_space
from tallyhouse.llm.words import WordIndex, concat_ranges, normalize_whitespace
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``; no such pair is
    missed. ``component_id`` is the smallest id in the connected component. Texts without words, including nulls,
    have fingerprint zero and are matched as usual. Null ids sort last, so ``component_id`` is null only if
    every id in the group is null. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(
        documents.select("doc_id", "text"), shingle_words, max_distance
    )
    return groups.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate group, unchanged. Ties are broken by row hash."""
    groups = _assign_duplicate_groups(documents, shingle_words, max_distance)
    duplicate_keys = groups.filter("id != first.id OR tag != first.tag").select(*KEY)
    return (
        distinct_with_row_key(documents)
        .join(duplicate_keys.distinct(), KEY, "left_anti")
        .select("row.*")
    )


def fingerprint_texts(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> dict:
    """Compute each text's SimHash over ASCII-lowercased word shingles. A text shorter than a shingle counts as one."""
    words = WordIndex([normalize_whitespace(text.lower()) for text in texts])
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    shingles = words.spans(
        starts,
        np.minimum(starts + shingle_words, np.repeat(words.bounds[1:], shingle_counts)),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles)
    )
    return {"fingerprint": compute_simhash(hashes, shingle_counts)}


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``fingerprint`` and its group's ``first`` row. No text is shuffled."""
    compute_fingerprints = partial(fingerprint_texts, shingle_words=shingle_words)
    texts = with_row_key(documents).select(*KEY, "row.doc_id", "row.text")
    with working_space(documents.sparkSession) as scratch_dir:
        fingerprinted = materialize(
            with_computed_columns(
                texts, compute_fingerprints, "fingerprint bigint", "text"
            ).drop("text")
        )
        # Deduplicate by fingerprint so that identical texts are searched only once.
        distinct_fingerprints = materialize(
            aggregate_first_per_group(fingerprinted, ["fingerprint"], [*KEY, "doc_id"]),
            scratch_dir,
        )
        nodes = distinct_fingerprints.select(
            F.col("fingerprint").alias("node"), "fingerprint"
        )
        edges = find_near_duplicate_edges(
            nodes, covering_masks(max_distance), max_distance, scratch_dir
        )
        components = connected_components(edges, scratch_dir).withColumnRenamed(
            "node", "fingerprint"
        )
        representatives = (
            distinct_fingerprints.join(components, "fingerprint")
            .groupBy("component")
            .agg(F.min("first").alias("lowest"))
        )
        representative_lookup = lookup_join(
            components, materialize(representatives, scratch_dir), ["component"]
        )
        groups = distinct_fingerprints.join(
            representative_lookup, "fingerprint", "left"
        )
        groups = materialize(
            groups.select("fingerprint", F.coalesce("lowest", "first").alias("first"))
        )
    return lookup_join(fingerprinted, groups, ["fingerprint"])


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
