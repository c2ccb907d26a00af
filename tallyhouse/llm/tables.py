"""Corpus table access and scratch space for an operator's intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.storage import scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def working_space(spark: SparkSession) -> Iterator[str]:
    """Provide a scratch directory on shared storage and enable shuffle cleanup for the duration of the block.

    Once a step is materialized there, its shuffle files are no longer needed for retries. Deleting them eagerly
    bounds an operator's shuffle disk usage by its largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_folder(spark) as scratch_dir:
            yield scratch_dir
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
