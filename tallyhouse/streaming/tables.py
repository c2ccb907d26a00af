"""Tables with idempotent writes, giving ``foreachBatch`` sinks exactly-once semantics."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import from_rows
from tallyhouse.sources import storage
from tallyhouse.sources.partitions import create_partitioned_writer
from tallyhouse.streaming.runtime import StreamJob

RETAINED_VERSIONS = 3

_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class BatchTable:
    """A streaming job's Parquet table with one partition per micro-batch.

    After a failure, Spark retries the unfinished batch with the same ID. The retry overwrites that partition
    with identical rows, provided the job derives it only from earlier partitions.
    """

    job: StreamJob
    name: str
    ddl: str

    @property
    def path(self) -> str:
        return f"{self.job.job_dir}/{self.name}"

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Conform ``df`` to the table schema and overwrite the batch's partition."""
        writer = df.to(StructType.fromDDL(self.ddl)).write.option(
            _WRITE_SUCCESS_MARKER, True
        )
        writer.parquet(f"{self.path}/batch_id={batch_id}", mode="overwrite")

    def read(self, before: int | None = None) -> DataFrame:
        """Read all completed batches, or only those with an ID less than ``before``."""
        return self._read(self._batch_ids(before))

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single completed batch."""
        return self._read([batch_id])

    def _batch_ids(self, before: int | None) -> list[int]:
        spark = self.job.spark
        batch_ids = sorted(
            int(name.removeprefix("batch_id="))
            for name in storage.list_names(spark, self.path)
        )
        if before is not None:
            return [batch_id for batch_id in batch_ids if batch_id < before]
        if batch_ids and not storage.exists(
            spark, f"{self.path}/batch_id={batch_ids[-1]}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def _read(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return from_rows(self.job.spark, [], self.ddl)
        return self.job.spark.read.schema(self.ddl).parquet(
            *[f"{self.path}/batch_id={n}" for n in batch_ids]
        )


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table that each micro-batch fully rewrites, rotating through three version directories.

    A retried batch can still read the previous version, and readers of the latest version have two more batches
    to finish before it is overwritten.
    """

    job: StreamJob
    name: str
    ddl: str

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Conform ``df`` to the table schema and write it as the batch's version, replacing the oldest."""
        version_dir = self._folder(batch_id)
        df.to(StructType.fromDDL(self.ddl)).write.parquet(version_dir, mode="overwrite")
        storage.write_text_file(
            self.job.spark,
            f"{version_dir}/_batch/{batch_id}",
            "this version is complete",
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, optionally limited to batch IDs less than ``before``."""
        spark = self.job.spark
        commit_markers = [
            storage.list_names(spark, f"{self._folder(slot)}/_batch")
            for slot in range(RETAINED_VERSIONS)
        ]
        batch_ids = [
            int(name)
            for names in commit_markers
            for name in names
            if before is None or int(name) < before
        ]
        if not batch_ids:
            return from_rows(spark, [], self.ddl)
        return spark.read.schema(self.ddl).parquet(self._folder(max(batch_ids)))

    def _folder(self, batch_id: int) -> str:
        return f"{self.job.job_dir}/{self.name}/version-{batch_id % RETAINED_VERSIONS}"


@dataclass(frozen=True)
class PartitionedState:
    """Job state persisted across batches, partitioned by the ``by`` column and batch ID.

    Each batch reads only the partitions it needs, so its cost does not grow with the job's history.
    """

    job: StreamJob
    name: str
    ddl: str
    by: str = "month"
    by_type: str = "date"

    @property
    def path(self) -> str:
        return f"{self.job.job_dir}/{self.name}"

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch's rows, overwriting them if the batch is retried."""
        df = df.to(StructType.fromDDL(f"{self.ddl}, {self.by} {self.by_type}"))
        writer = create_partitioned_writer(
            df.withColumn("batch_id", F.lit(batch_id)), self.by, "batch_id"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def read(self, partition_values: Iterable, through: int) -> DataFrame:
        """Read the given partitions up to batch ``through`` inclusive, with the partition column and ``batch_id``."""
        spark = self.job.spark
        ddl = f"{self.ddl}, {self.by} {self.by_type}, batch_id bigint"
        paths = [
            path
            for value in partition_values
            if storage.exists(spark, path := f"{self.path}/{self.by}={value}")
        ]
        if not paths:
            return from_rows(spark, [], ddl)
        df = spark.read.schema(ddl).option("basePath", self.path).parquet(*paths)
        return df.filter(F.col("batch_id") <= through)
