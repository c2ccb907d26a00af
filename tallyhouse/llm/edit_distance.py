"""Levenshtein similarity of two texts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np

_COLUMNS_PER_STEP = 128
_GRAM_LENGTH = 3
_PROBE_LENGTH = 16
_SEGMENT_LENGTH = 4_096
_WORD_BITS = 64
# Batch size limits: smaller batches do not amortize NumPy call overhead, and larger ones exceed the CPU cache.
_FEWEST_PAIRS, _MOST_PAIRS = 64, 2_048
# (left, right) word offsets to try when realigning the texts after a mismatch.
_SKIPS = [(1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2)]


def allowed_edits(length: int, min_similarity: float) -> int:
    """Return the maximum edit distance that meets ``min_similarity`` when the longer text has ``length`` characters."""
    return int((1 - min_similarity) * length + 1e-9)


def are_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether the similarity, 1 - edit distance / longer length, is at least ``min_similarity``."""
    max_edits = allowed_edits(max(len(left), len(right)), min_similarity)
    if abs(len(left) - len(right)) > max_edits:
        return False
    # The exact distance takes quadratic time, so try cheaper bounds first.
    if _align_words(left, right, max_edits) <= max_edits:
        return True
    left, right = _strip_common_affixes(left, right)
    if _upper_bound(left, right) <= max_edits:
        return True
    if len(left) > _SEGMENT_LENGTH and _lower_bound(left, right) > max_edits:
        return False
    return (
        _segment_alignment_cost(left, right) <= max_edits
        or edit_distance(left, right, max_edits) <= max_edits
    )


def which_are_similar(
    left_texts: Sequence[str], right_texts: Sequence[str], min_similarity: float
) -> np.ndarray:
    """Evaluate :func:`are_similar` for many pairs. Pairs not resolved by a bound are batched by similar length."""
    is_similar = np.zeros(len(left_texts), bool)
    pairs_by_length: dict[int, list[tuple]] = {}
    for i, (left, right) in enumerate(zip(left_texts, right_texts)):
        longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
        max_edits = allowed_edits(len(longer), min_similarity)
        if len(longer) - len(shorter) > max_edits:
            continue
        has_common_affix = left.startswith(right[:_PROBE_LENGTH]) or left.endswith(
            right[-_PROBE_LENGTH:]
        )
        if has_common_affix and _align_words(left, right, max_edits) <= max_edits:
            is_similar[i] = True
        else:
            pairs_by_length.setdefault(1 << len(longer).bit_length(), []).append(
                (i, longer, shorter, max_edits)
            )
    for length, pairs in pairs_by_length.items():
        if length > _SEGMENT_LENGTH or len(pairs) < _FEWEST_PAIRS:
            for i, longer, shorter, _ in pairs:
                is_similar[i] = are_similar(longer, shorter, min_similarity)
            continue
        num_batches = len(pairs) // _MOST_PAIRS + 1
        for batch_index in range(num_batches):
            indices, longer, shorter, limits = zip(*pairs[batch_index::num_batches])
            is_similar[list(indices)] = (
                _batch_edit_distances(longer, shorter, np.array(limits)) <= limits
            )
    return is_similar


def edit_distance(left: str, right: str, limit: int | None = None) -> int:
    """Return the Levenshtein distance, or an arbitrary value above ``limit`` if the distance exceeds it.

    Uses a banded version of Myers' bit-vector algorithm (JACM 1999). ``vp`` and ``vn`` encode a column's positive
    and negative vertical deltas for rows ``top`` to ``bottom``, the band an alignment within the limit can reach.
    ``base_distance`` is the distance just above the band.
    """
    longer, shorter = (left, right) if len(left) >= len(right) else (right, left)
    limit = len(longer) if limit is None else limit
    distance = length_diff = len(longer) - len(shorter)
    slack = (limit - length_diff) // 2
    match_masks: dict[str, int] = {}
    top = bottom = base_distance = vp = vn = 0

    def distance_at(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            base_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(shorter), _COLUMNS_PER_STEP):
        # Safe to exit early: distances never decrease along the diagonal that ends in the final cell.
        if distance > limit:
            break
        end = min(start + _COLUMNS_PER_STEP, len(shorter))
        new_chars = longer[bottom : end + length_diff + slack]
        for position, character in enumerate(new_chars, bottom - top):
            match_masks[character] = match_masks.get(character, 0) | 1 << position
        vp |= (1 << len(new_chars)) - 1 << bottom - top
        bottom += len(new_chars)
        if (shift := start - slack - top) > 0:
            base_distance = distance_at(top + shift)
            top, vp, vn = top + shift, vp >> shift, vn >> shift
            match_masks = {
                character: bits >> shift
                for character, bits in match_masks.items()
                if bits
            }
        band_mask = (1 << bottom - top) - 1
        for character in shorter[start:end]:
            matches = match_masks.get(character, 0) | vn
            d0 = ((matches & vp) + vp ^ vp) | matches
            hp = (vn | band_mask ^ (d0 | vp)) << 1 | 1
            hn = (vp & d0) << 1
            vp, vn = (hn | band_mask ^ (d0 | hp)) & band_mask, hp & d0 & band_mask
        base_distance += end - start
        distance = distance_at(end + length_diff)
    return distance


def _batch_edit_distances(
    longer: Sequence[str], shorter: Sequence[str], limits: np.ndarray
) -> np.ndarray:
    """Compute :func:`edit_distance` vectorized across pairs, 64 rows of their distance matrices at a time.

    Each shorter text is left-padded with zero-cost, non-matching columns so that all bands start on the main diagonal.
    Both texts are right-padded with zeros, which, like any common suffix, do not change the distance.
    """
    lengths = np.array([len(text) for text in longer])
    distances = lengths - [len(text) for text in shorter]
    slacks = (limits - distances) // 2
    shifts = distances + slacks
    padded_dtype = f"U{lengths.max() + limits.max() + _WORD_BITS}"
    shifted = [" " * shift + text for shift, text in zip(shifts.tolist(), shorter)]
    rows, columns = (
        np.array(texts, padded_dtype).view(np.uint32).reshape(len(texts), -1)
        for texts in (longer, shifted)
    )
    active = np.arange(len(limits))
    base_distances = np.zeros_like(limits)
    deltas = (np.arange(shifts.max())[:, None] >= shifts).astype(np.int8)
    for top in range(0, lengths.max(), _WORD_BITS):
        width = _WORD_BITS + limits[active].max()
        match_masks = _build_match_masks(
            rows[active, top : top + _WORD_BITS], columns[active, top : top + width]
        )
        match_masks[np.arange(width)[:, None] < shifts[active] - top] = 0
        deltas = _propagate_horizontal_deltas(
            match_masks,
            np.vstack([deltas, np.ones((width, len(active)), np.int8)])[:width],
        )
        delta_sums = deltas.cumsum(axis=0, dtype=np.int32)
        distances[active] = (
            base_distances
            + _WORD_BITS
            + delta_sums[_WORD_BITS - 1 + slacks[active], np.arange(len(active))]
        )
        base_distances += _WORD_BITS + delta_sums[_WORD_BITS - 1]
        unresolved = (distances[active] <= limits[active]) & (
            lengths[active] > top + _WORD_BITS
        )
        if not unresolved.any():
            break
        active = active[unresolved]
        base_distances = base_distances[unresolved]
        deltas = deltas[_WORD_BITS:].compress(unresolved, axis=1)
    return distances


def _build_match_masks(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return a bitmask of matching rows for each column and pair. Code points are compared byte by byte."""
    offsets = 256 * np.arange(len(rows))[:, None]
    bits = np.tile(1 << np.arange(_WORD_BITS, dtype=np.uint64), len(rows))
    match_masks = np.full(columns.shape, ~np.uint64(0))
    for shift in range(0, int(max(rows.max(), columns.max())).bit_length(), 8):
        table = np.zeros(256 * len(rows), np.uint64)
        np.add.at(table, (offsets + (rows >> shift & 255)).ravel(), bits)
        match_masks &= table.take(offsets + (columns >> shift & 255))
    return np.ascontiguousarray(match_masks.T)


def _propagate_horizontal_deltas(
    match_masks: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    """Return the horizontal deltas at the bottom of a 64-row block, given the ``deltas`` above it."""
    hp_carries = (deltas > 0).astype(np.uint64)
    hn_carries = (deltas < 0).astype(np.uint64)
    vn = np.zeros(match_masks.shape[1], np.uint64)
    vp, high_bit = ~vn, np.uint64(_WORD_BITS - 1)
    for matches, hp_carry, hn_carry in zip(match_masks, hp_carries, hn_carries):
        matches = matches | vn | hn_carry
        d0 = ((matches & vp) + vp ^ vp) | matches
        hp, hn = vn | ~(d0 | vp), vp & d0
        hp_shifted = hp + hp | hp_carry
        hn_shifted = hn + hn | hn_carry
        np.right_shift(hp, high_bit, out=hp_carry)
        np.right_shift(hn, high_bit, out=hn_carry)
        vp = hn_shifted | ~(d0 | hp_shifted)
        vn = hp_shifted & d0
    return (hp_carries - hn_carries).astype(np.int8)


def _lower_bound(left: str, right: str) -> float:
    """Return the n-gram lower bound: one edit changes at most ``_GRAM_LENGTH`` n-grams (Ukkonen, 1992)."""
    left_ngrams, right_ngrams = (
        Counter(zip(*(text[shift:] for shift in range(_GRAM_LENGTH))))
        for text in (left, right)
    )
    return (
        max((left_ngrams - right_ngrams).total(), (right_ngrams - left_ngrams).total())
        / _GRAM_LENGTH
    )


def _align_words(left: str, right: str, limit: int) -> int:
    """Return the character cost of a greedy word-level alignment, stopping early once it exceeds ``limit``."""
    left_words = left.split(" ")
    right_words = right.split(" ")
    left_count = len(left_words)
    right_count = len(right_words)
    i = j = cost = 0
    while i < left_count and j < right_count:
        if left_words[i] == right_words[j]:
            i, j = i + 1, j + 1
            continue
        for left_skip, right_skip in _SKIPS:
            next_i, next_j = i + left_skip, j + right_skip
            if left_words[next_i : next_i + 2] == right_words[next_j : next_j + 2]:
                break
        else:
            next_i, next_j = i + 1, j + 1
        cost += _replacement_cost(left_words[i:next_i], right_words[j:next_j])
        if cost > limit:
            return cost
        i, j = next_i, next_j
    return cost + _replacement_cost(left_words[i:], right_words[j:])


def _replacement_cost(old_words: list[str], new_words: list[str]) -> int:
    """Return the character cost of replacing words. A pure insertion or deletion also counts the separating space."""
    return max(len(" ".join(old_words)), len(" ".join(new_words))) + (
        bool(old_words) != bool(new_words)
    )


def _upper_bound(left: str, right: str) -> int:
    """Return an upper bound by splitting recursively at common substrings. Resolves most near-duplicates quickly."""
    left, right = _strip_common_affixes(left, right)
    if min(len(left), len(right)) > 2 * _PROBE_LENGTH:
        for left_split in (len(left) // 2, len(left) // 3, 2 * len(left) // 3):
            right_split = right.find(
                left[left_split : left_split + _PROBE_LENGTH],
                left_split - left_split // 4,
            )
            if right_split >= 0:
                return _upper_bound(
                    left[:left_split], right[:right_split]
                ) + _upper_bound(left[left_split:], right[right_split:])
    return max(len(left), len(right))


def _segment_alignment_cost(left: str, right: str) -> int:
    """Return an upper bound by splitting both texts into the same number of segments and aligning them pairwise."""
    num_segments = len(left) // _SEGMENT_LENGTH + 1

    def split_segments(text: str) -> list[str]:
        return [
            text[len(text) * i // num_segments : len(text) * (i + 1) // num_segments]
            for i in range(num_segments)
        ]

    return (
        sum(map(edit_distance, split_segments(left), split_segments(right)))
        if num_segments > 1
        else max(len(left), len(right))
    )


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    prefix_length = _common_prefix_length(left, right)
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffix_length = _common_prefix_length(left[::-1], right[::-1])
    return left[: len(left) - suffix_length], right[: len(right) - suffix_length]


def _common_prefix_length(left: str, right: str) -> int:
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left[low:middle] == right[low:middle]
            else (low, middle - 1)
        )
    return low
