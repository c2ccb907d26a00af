"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list with one symbol per character. A min-heap orders the mergeable adjacent pairs by
rank. Each merge removes one symbol, so the token count is the initial symbol count minus the number of merges.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import vocabulary
from tallyhouse.llm.rows import with_computed_columns
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.words import segment_sums

CONTEXT_LIMIT = 2048

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def count_tokens(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` under the BPE tokenizer in a ``tokenizers`` JSON file.

    No tokens are inserted and no padding or truncation is applied; a special token in the text counts as one.
    Null and empty texts have zero tokens. Rows are counted independently, without a shuffle, in O(n log n) time
    per n-character word. Other columns pass through, and an existing ``n_tokens`` is replaced.
    """
    tokenizer_broadcast = vocabulary.broadcast_tokenizer(
        documents_df.sparkSession, tokenizer_file
    )
    _validate_bpe_model(json.loads(tokenizer_broadcast.value)["model"])

    def count_batch_tokens(texts: list[bytes]) -> dict:
        return {"n_tokens": _get_token_counter(tokenizer_broadcast.value).count(texts)}

    return with_computed_columns(
        documents_df,
        count_batch_tokens,
        "n_tokens bigint",
        "text",
        slice_bytes=vocabulary.SLICE_BYTES,
    )


def count_merges(symbols: Sequence[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``symbols``, taking the lowest-ranked pair first and the leftmost on ties."""
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    # The empty string matches no merge rule, so it is a sentinel for both list ends and a tombstone after merges.
    symbols = [*symbols, ""]
    next_indices = list(range(1, len(symbols) + 1))
    prev_indices = list(range(-1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Token counter that reuses a tokenizer's normalizer and pre-tokenizer but applies the BPE merges itself."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self._splitter = vocabulary.PreTokenizer(tokenizer_json)
        self._suffix = model.get("end_of_word_suffix") or ""
        self._is_symbol = frozenset(model["vocab"]).__contains__
        self._ranks = {
            tuple(pair.split(" ") if isinstance(pair, str) else pair): rank
            for rank, pair in enumerate(model["merges"])
        }
        self._count_chunks = vocabulary.ChunkCache(self._count_chunk, pa.int32())

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        chunks, bounds = self._splitter.cut(texts)
        return segment_sums(self._count_chunks(chunks).to_numpy(), bounds)

    def _count_chunk(self, chunk: bytes) -> int:
        count = 0
        for word in self._splitter.split(chunk):
            if isinstance(word, int):
                count += 1
            else:
                symbols = list(
                    filter(self._is_symbol, [*word[:-1], word[-1] + self._suffix])
                )
                count += len(symbols) - count_merges(symbols, self._ranks)
        return count


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer_json: str) -> TokenCounter:
    """Return one counter per worker, so that its chunk cache is reused across tasks."""
    return TokenCounter(tokenizer_json)


def _validate_bpe_model(model: dict) -> None:
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    if model["type"] != "BPE" or unsupported:
        raise ValueError(
            f"only plain byte-pair tokenizers can be counted, not {model['type']} with {unsupported}"
        )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts and whether it exceeds the 2,048-token context limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        vocabulary.tokenizer_path("word_bpe_49k.json"),
    )
    return counts_df.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )
