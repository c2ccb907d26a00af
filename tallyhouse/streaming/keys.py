"""Bitmap index of existing transaction keys, used to deduplicate streaming appends.

IDs are packed into 64-bit words and partitioned by ID range. Because IDs are assigned sequentially, a micro-batch
spans only a few ranges and reads only those partitions.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bits import bitmap_bit_mask, bitmap_word_index
from tallyhouse.operators.frames import from_rows, union_by_name
from tallyhouse.schema import TRANSACTION_TABLES
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runtime import StreamJob
from tallyhouse.streaming.tables import BatchTable, PartitionedState

RANGE_BITS = 26
# Ranges map to partitions modulo this count, so sparse IDs cannot create millions of directories.
NUM_RANGE_PARTITIONS = 1_024

_BITMAP_DDL = "kind string, word bigint, bits bigint"


class KeyIndex:
    """Index of the keys stored in a warehouse or appended by a job. Each warehouse file is scanned only once."""

    def __init__(self, job: StreamJob, warehouse: Warehouse):
        self._spark = job.spark
        self._warehouse = warehouse
        self._stored = PartitionedState(
            job, "stored_keys", _BITMAP_DDL, "id_range", "int"
        )
        self._appended = PartitionedState(
            job, "appended_keys", _BITMAP_DDL, "id_range", "int"
        )
        self._files = BatchTable(job, "indexed_files", "path string")

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows of ``df`` whose (kind, id) key is in neither the warehouse nor an earlier batch."""
        self._index_new_files(batch_id)
        (id_ranges,) = df.agg(F.collect_set(_id_range_partition())).first()
        bitmaps_df = union_by_name(
            [
                self._stored.read(id_ranges, batch_id),
                self._appended.read(id_ranges, batch_id - 1),
            ]
        )
        return (
            df.withColumn("word", bitmap_word_index("id"))
            .join(
                bitmaps_df.groupBy("word", "kind").agg(F.bit_or("bits").alias("bits")),
                ["word", "kind"],
                "left",
            )
            .filter(
                F.coalesce(bitmap_bit_mask("id").bitwiseAND(F.col("bits")), F.lit(0))
                == 0
            )
            .select(*df.columns)
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add the keys appended by a batch to the index."""
        self._appended.write(batch_id, _build_key_bitmaps(df))

    def _index_new_files(self, batch_id: int) -> None:
        indexed_paths = {
            path for (path,) in self._files.read(before=batch_id).collect()
        }
        new_paths_by_kind = {
            table.kind: {*self._warehouse.read(table).inputFiles()} - indexed_paths
            for table in TRANSACTION_TABLES
        }
        if any(new_paths_by_kind.values()):
            reader = self._spark.read.schema("id bigint")
            keys_df = union_by_name(
                reader.parquet(*map(unquote, paths)).withColumn("kind", F.lit(kind))
                for kind, paths in new_paths_by_kind.items()
                if paths
            )
            self._stored.write(batch_id, _build_key_bitmaps(keys_df))
            path_rows = [
                (path,) for paths in new_paths_by_kind.values() for path in paths
            ]
            self._files.write(
                batch_id, from_rows(self._spark, path_rows, self._files.ddl)
            )


def _id_range_partition() -> Column:
    return (
        F.pmod(F.shiftright("id", RANGE_BITS), F.lit(NUM_RANGE_PARTITIONS))
        .cast("int")
        .alias("id_range")
    )


def _build_key_bitmaps(df: DataFrame) -> DataFrame:
    return df.groupBy(
        _id_range_partition(), "kind", bitmap_word_index("id").alias("word")
    ).agg(F.bit_or(bitmap_bit_mask("id")).alias("bits"))
