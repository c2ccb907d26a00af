"""Vectorized word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class WordIndex:
    """Word offsets for a batch of texts.

    Word ``i`` is ``raw[starts[i]:ends[i]]``; text ``t`` contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        # Prefix each text with a space, and pad the end so that an eight-byte read at any word stays in bounds.
        self.raw = b" ".join([b"", *texts, b" " * 8])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        space_mask = is_space(self.data)
        word_boundaries = np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.astype(np.uint64) * _STEP)
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = mix64(
            hashes[over_8_bytes] ^ uint64_view[self.ends[over_8_bytes] - 8]
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        hashes[over_16_bytes] = np.fromiter(
            map(xxh3_64_intdigest, self.spans(over_16_bytes, over_16_bytes + 1)),
            np.uint64,
            len(over_16_bytes),
        )
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every ``size``-word window that lies within a single text."""
        end_text_indices = self.owners[size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash every sliding window of ``size`` words. Only the hashes at :meth:`window_starts` are valid."""
        n_windows = max(len(self.hashes) - size + 1, 0)
        hashes = self.hashes[:n_windows].copy()
        for offset in range(1, size):
            hashes *= _STEP
            hashes += self.hashes[offset : offset + n_windows]
        return mix64(hashes)

    def spans(self, start_indices: np.ndarray, end_indices: np.ndarray) -> list[bytes]:
        """Return the text of each word range from ``start_indices`` to ``end_indices`` (exclusive)."""
        raw = self.raw
        return [
            raw[start:stop]
            for start, stop in zip(
                self.starts[start_indices].tolist(), self.ends[end_indices - 1].tolist()
            )
        ]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def normalize_whitespace(text: bytes) -> bytes:
    """Trim ``text`` and collapse each run of ASCII whitespace to a single space."""
    text = text.translate(_WHITESPACE_TO_SPACE).strip()
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return text


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[bounds[i]:bounds[i + 1]]``."""
    totals = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[non_empty], dtype=np.int64
    )
    return totals
