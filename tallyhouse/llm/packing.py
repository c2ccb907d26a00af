"""Pack tokenized documents into fixed-capacity training sequences.

Pieces of equal length are interchangeable, so bin packing is planned on the length histogram, whose size is
bounded by the sequence capacity. Each piece is then assigned a position from its length and its rank among
the pieces of that length. This is equivalent to packing the whole corpus at once, with no wasted space at
partition boundaries.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import vocabulary
from tallyhouse.llm.bin_plan import PlacementRun, plan_bins
from tallyhouse.llm.rows import flat_map_text_batches, with_row_key, unpack_documents
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.words import concat_ranges
from tallyhouse.operators.frames import from_rows
from tallyhouse.operators.ordered import build_ordered_groups
from tallyhouse.sources.storage import materialize

CAPACITY = 1024
END_ID = 2

_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row and split it into pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    ``eos_token_id`` is appended to each document. Only documents longer than ``capacity`` are split: the first piece
    holds the remainder and the others are full. ``ids`` are little-endian uint32 values. Null or empty text yields only
    the EOS token. Duplicate rows and rows with null ids are tokenized as usual, and other columns are ignored.
    """
    tokenizer_broadcast = vocabulary.broadcast_tokenizer(
        documents.sparkSession, tokenizer_file
    )

    def tokenize_batch(texts: list[bytes], doc_ids: pa.Array) -> dict:
        ids, token_counts = _get_encoder(tokenizer_broadcast.value).encode(texts)
        ids = np.insert(ids, np.cumsum(token_counts), eos_token_id)
        token_counts = token_counts + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        offsets = (np.append(0, np.cumsum(lengths)) * _TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        return {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(piece_indices),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            ),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return flat_map_text_batches(
        documents,
        tokenize_batch,
        schema,
        "text",
        "doc_id",
        slice_bytes=vocabulary.SLICE_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with a ``doc_id`` and a ``length`` from 1 to ``capacity``.

    Every row, including duplicates, gets its own position, and each sequence is filled contiguously from offset zero.
    Rows of equal length are ordered by row hash, so the result is deterministic. Other columns are preserved unless
    an output column has the same name. Raises ``ValueError`` if a length is null or out of range.
    """
    keyed_df = materialize(
        with_row_key(pieces).select(F.col("row.length").alias("length"), "tag", "row")
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    schema = ", ".join(f"{name} bigint" for name in PlacementRun._fields)
    runs = from_rows(pieces.sparkSession, plan_bins(histogram, capacity), schema)
    ranked = (
        build_ordered_groups(keyed_df, ["length"], ["tag"])
        .preceding(sums={"rank": F.lit(1)})
        .rows
    )
    placements = ranked.join(F.broadcast(runs), "length").withColumn(
        "turn", F.col("rank") - F.col("first_rank")
    )
    placements = placements.filter("turn >= 0 AND turn < bins * per_bin").selectExpr(
        "row",
        "first_bin + turn % bins AS sequence_id",
        "offset + turn div bins * length AS offset",
    )
    return unpack_documents(placements, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class Encoder:
    """Encode text with the ``tokenizers`` library, caching results so each distinct chunk is tokenized once."""

    def __init__(self, tokenizer_json: str):
        self._splitter = vocabulary.PreTokenizer(tokenizer_json)
        self._tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
        self._encode_chunks = vocabulary.ChunkCache(
            self._encode_chunk, pa.list_(pa.uint32())
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        chunks, bounds = self._splitter.cut(texts)
        encoded = self._encode_chunks(chunks)
        return encoded.flatten().to_numpy().astype(_TOKEN_ID_DTYPE), np.diff(
            encoded.offsets.to_numpy()[bounds]
        ).astype(np.int64)

    def _encode_chunk(self, chunk: bytes) -> list[int]:
        ids = []
        for word in self._splitter.split(chunk):
            ids += (
                [word]
                if isinstance(word, int)
                else [token.id for token in self._tokenize(word)]
            )
        return ids


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> Encoder:
    """Return the worker's shared encoder, so its chunk cache is reused across tasks."""
    return Encoder(tokenizer_json)


def packing_manifest(
    documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY
) -> DataFrame:
    """Return the placement of every document piece, with the checksum ``ids_crc32`` replacing its token ids."""
    pieces = tokenize_pieces(documents, tokenizer_file, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into 1,024-token sequences."""
    return packing_manifest(
        read_table(spark, data_dir, "documents"),
        vocabulary.tokenizer_path("byte_bpe_50k.json"),
    )
