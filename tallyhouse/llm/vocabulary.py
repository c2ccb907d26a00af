"""Load tokenizer files and split texts into chunks whose tokenization can be cached."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.words import is_space

# Larger text slices contain a higher proportion of duplicate chunks.
SLICE_BYTES = 4 << 20
CACHE_BYTES = 40 << 20

# With these patterns and normalizers, a word always ends at whitespace or where punctuation follows a letter.
_WORD_PATTERNS = {
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the contents of a ``tokenizers`` JSON file. The broadcast size is independent of the corpus."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    for token in json.loads(tokenizer_json)["added_tokens"]:
        if unsupported := [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]:
            raise ValueError(
                f"special tokens must be matched literally, but {token['content']} has {unsupported}"
            )
    return spark.sparkContext.broadcast(tokenizer_json)


class PreTokenizer:
    """The tokenizer stages that run before the model: special token matching, normalization and word splitting."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._cuts_words = _has_local_word_boundaries(config)
        self._is_punctuation = np.zeros(256, bool)
        self._is_punctuation[
            [
                ord(char)
                for char in set(string.punctuation).difference(*self._special_ids)
            ]
        ] = True
        if self._cuts_words:
            self._spelling = {
                ord(letter): self._words(letter)[0] for letter in _LATIN_LETTERS
            }
            self._spelling[ord(" ")] = self._words(" a")[0].removesuffix("a")

    def cut(self, texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into independently tokenizable chunks, and return them with each text's chunk offset.

        A chunk is usually a word with its leading whitespace. If splitting is not known to be safe for this
        tokenizer, each text is a single chunk.
        """
        raw = b"".join(texts)
        data = np.frombuffer(raw, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            space_mask = is_space(data)
            letter_mask = (data | 0x20) - np.uint8(ord("a")) < 26
            ends = np.flatnonzero(space_mask[1:] > space_mask[:-1]) + 1
            # Non-ASCII spaces have UTF-8 lead byte C2 or E1-E3. Splitting after one could break up a whitespace run.
            second_last = data.take(ends - 2, mode="clip")
            third_last = data.take(ends - 3, mode="clip")
            is_boundary[ends] = (second_last != 0xC2) & (
                (third_last < 0xE1) | (third_last > 0xE3)
            )
            ends = np.flatnonzero(letter_mask[:-1] > (letter_mask | space_mask)[1:]) + 1
            is_boundary[ends] = self._is_punctuation[data[ends]]
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.Array.from_buffers(
            pa.large_binary(),
            len(chunk_offsets) - 1,
            [None, pa.py_buffer(chunk_offsets), pa.py_buffer(raw)],
        )
        return chunks.dictionary_encode(), np.searchsorted(chunk_offsets, text_offsets)

    def split(self, chunk: bytes) -> list[str | int]:
        """Pre-tokenize a chunk into words in the model's alphabet, replacing special tokens with their ids."""
        text = chunk.decode(errors="replace")
        if self._cuts_words and _PLAIN_WORD.fullmatch(text):
            return [text.translate(self._spelling)]
        words = []
        for i, segment in enumerate(self._specials.split(text)):
            words += [self._special_ids[segment]] if i % 2 else self._words(segment)
        return words

    def _words(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None or not text:
            return [text] if text else []
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]


class ChunkCache:
    """Cache of ``compute_fn`` results by chunk, limited to roughly ``capacity`` bytes.

    Frequent chunks tend to appear early, so a full cache evicts the newest quarter of its entries.
    """

    def __init__(
        self,
        compute_fn: Callable[[bytes], object],
        result_type: pa.DataType,
        capacity: int = CACHE_BYTES,
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._known = pa.record_batch(
            {
                "chunk": pa.array([], pa.large_binary()),
                "result": pa.array([], result_type),
            }
        )

    def __call__(self, chunks: pa.DictionaryArray) -> pa.Array:
        hits = pc.index_in(self._known["chunk"], value_set=chunks.dictionary)
        cache_indices = np.full(len(chunks.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = chunks.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        results = [
            self._compute(chunk) for chunk in misses.to_numpy(zero_copy_only=False)
        ]
        entries = pa.concat_batches(
            [self._known, pa.record_batch([misses, results], schema=self._known.schema)]
        )
        self._known = entries
        while self._known.nbytes > self._capacity:
            self._known = self._known[: len(self._known) * 3 // 4]
        return entries["result"].take(cache_indices).take(chunks.indices)


def _has_local_word_boundaries(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"]
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = (
        pre_tokenizer.get("pretokenizers", [pre_tokenizer]) if pre_tokenizer else [{}]
    )
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and (
            first.get("use_regex", False)
            or first.get("pattern", {}).get("Regex") in _WORD_PATTERNS
        )
        and all(step["type"] == "ByteLevel" and not step["use_regex"] for step in rest)
        and not any(step.get("add_prefix_space") for step in (first, *rest))
        and all(
            re.fullmatch(r"[<\[]\S*", token["content"])
            for token in config["added_tokens"]
        )
    )
