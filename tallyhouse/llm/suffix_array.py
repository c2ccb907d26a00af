"""Suffix array utilities for finding substrings shared by multiple token streams."""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.words import run_starts


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the suffix array and each entry's dense rank. Suffixes with the same first ``depth`` tokens share a rank.
    """
    keys, sorted_depth = tokens, 1
    while True:
        suffixes = np.argsort(keys)
        sorted_ranks = np.cumsum(run_starts(keys[suffixes]))
        if sorted_depth >= depth:
            return suffixes, sorted_ranks
        step = min(sorted_depth, depth - sorted_depth)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[suffixes] = sorted_ranks
        keys = ranks[:-step] * (len(tokens) + 1) + ranks[step:]
        sorted_depth = sorted_depth + step


def count_streams_sharing_substring(
    tokens: np.ndarray, stream_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """For each token, return the maximum number of streams sharing a covering substring of at least ``min_length``.

    ``stream_ids`` gives each token's stream and must be ascending. Tokens outside any shared substring get 1.
    """
    suffixes, ranks = sort_suffixes(tokens, min_length)
    in_single_stream = (
        np.append(stream_ids, np.full(min_length, -1))[suffixes + min_length - 1]
        == stream_ids[suffixes]
    )
    suffixes = suffixes[in_single_stream]
    ranks = ranks[in_single_stream]
    rank_stream_keys = np.sort(ranks << 32 | stream_ids[suffixes])
    window_counts = np.ones(len(tokens), np.int64)
    window_counts[suffixes] = np.bincount(
        rank_stream_keys[run_starts(rank_stream_keys)] >> 32
    )[ranks]
    return max_covering_window_count(window_counts, min_length)


def max_covering_window_count(window_counts: np.ndarray, length: int) -> np.ndarray:
    """For each token, return the maximum count among the ``length``-token windows that cover it.

    ``window_counts`` is indexed by window start position.
    """
    max_counts = window_counts.copy()
    for offset in range(1, length):
        np.maximum(
            max_counts[offset:], window_counts[:-offset], out=max_counts[offset:]
        )
    return max_counts
