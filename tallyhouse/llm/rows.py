"""Helpers for passing rows with arbitrary extra columns through an operator.

Results are computed on narrow tables and joined back on ``KEY``: the document id, with null sorting last,
and a hash of the whole row. Different rows that share an id stay distinct and are ordered deterministically,
while exact duplicates count as one document and get the same result. Nothing depends on partitioning,
so Spark can safely retry any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.bits import bitmap_bit_mask, bitmap_word_index
from tallyhouse.operators.workers import map_batches, ship_library
from tallyhouse.sources.storage import materialize

KEY = ["id", "tag"]
# Text is passed to NumPy in slices of about this size to bound the size of intermediate arrays.
SLICE_BYTES = 1 << 20
FILTER_WORDS = 1 << 21

_BYTES_PER_ROW = 128
_MAX_ID = 2**63 - 1

Columns = Mapping[str, Sequence]


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return the ``KEY`` columns and the whole document as the struct ``row``."""
    # Cast to string because maps are not hashable, and add null flags because the hash skips nulls.
    values = [_quoted_column(name).cast("string") for name in documents.columns]
    return documents.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(*values, *map(F.isnull, values)).alias("tag"),
        F.struct("*").alias("row"),
    )


def distinct_with_row_key(documents: DataFrame) -> DataFrame:
    """Apply :func:`with_row_key` and drop exact duplicates; each task deduplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*KEY).orderBy("id"))
    return (
        with_row_key(documents)
        .withColumn("copy", row_number)
        .where("copy = 1")
        .drop("copy")
    )


def join_with_bitmap_filter(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join on ``KEY`` with a materialized ``lookup_df`` that covers a subset of the documents.

    A bitmap of its row hashes, at most ``FILTER_WORDS`` rows, is broadcast to drop most unmatched documents before
    the shuffle. The false positive rate grows as the bitmap fills, but the join keeps the result exact.
    """
    word_index = F.pmod(bitmap_word_index("tag"), F.lit(FILTER_WORDS))
    bitmap = lookup_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bitmap_bit_mask("tag")).alias("bits")
    )
    candidates = df.withColumn("word", word_index).join(F.broadcast(bitmap), "word")
    return (
        candidates.where(bitmap_bit_mask("tag").bitwiseAND(F.col("bits")) != 0)
        .select(*df.columns)
        .join(lookup_df, KEY)
    )


def unpack_documents(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand the ``row`` struct and add ``extra_cols``, replacing any columns of the same name."""
    row = F.col("row")
    for name in extra_cols:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *input_cols: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any of the same name. Only ``input_cols`` are serialized to Python.

    ``func`` receives the first input as a list of UTF-8 texts, with nulls as empty, and the others as Arrow arrays.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = [
            func(*args) for args in _iter_slices(texts, extra_arrays, slice_bytes)
        ]
        return pa.concat_arrays(
            [
                pa.record_batch(result, schema=arrow_schema).to_struct_array()
                for result in results
            ]
        )

    ship_library(df.sparkSession)
    passthrough_cols = [
        _quoted_column(name)
        for name in df.columns
        if name.lower() not in output_schema.names
    ]
    # The generator blocks predicate pushdown, which would otherwise evaluate the UDF a second time.
    return df.select(
        *passthrough_cols,
        F.inline(F.array(F.arrow_udf(compute, output_schema)(*input_cols))),
    )


def flat_map_text_batches(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str | StructType,
    *input_cols: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like :func:`with_computed_columns`, but return only the output of ``func``, which may have any number of rows."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for args in _iter_slices(batch.column(0), batch.columns[1:], slice_bytes):
                yield pa.record_batch(func(*args), schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return map_batches(df.select(*input_cols), compute, schema)


def aggregate_first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each group's row ``count`` and its minimum ``order_cols`` tuple as the struct ``first``."""
    return df.groupBy(*group_cols).agg(
        F.min(F.struct(*order_cols)).alias("first"), F.count("*").alias("count")
    )


def exclude_first_per_group(
    df: DataFrame, first_per_group: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return the rows that sort after their group's ``first``, as computed by :func:`aggregate_first_per_group`.

    Unlike a window, this never needs a whole group in one partition: the aggregation combines map-side, and the
    join is against a materialized table, so adaptive query execution can split a skewed key across tasks.
    """
    group_cols = first_per_group.columns[:-2]
    order_cols = first_per_group.schema["first"].dataType.names
    duplicate_groups = materialize(
        first_per_group.where("count > 1").drop("count"), scratch_dir
    )
    return df.join(duplicate_groups, group_cols).where(
        F.struct(*order_cols) != F.col("first")
    )


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _iter_slices(
    texts: pa.Array, extra_arrays: Sequence[pa.Array], slice_bytes: int
) -> Iterator[tuple]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW) // slice_bytes
    )
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        yield texts[start:end].to_pylist(), *(
            array[start:end] for array in extra_arrays
        )
