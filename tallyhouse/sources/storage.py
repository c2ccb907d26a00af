"""Helpers for Hadoop-compatible file systems and for scratch space in the cluster's shared directory."""

from __future__ import annotations

import atexit
import secrets
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file, followed by a newline."""
    write_bytes(spark, path, f"{text}\n".encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small byte string to a new file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(content)


def list_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a directory's entry names, unordered, skipping those Spark treats as hidden; empty if it is missing."""
    return (name for name, _ in _list_visible_entries(spark, path))


def get_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the size in bytes of each file listed by :func:`list_names`."""
    return [status.getLen() for _, status in _list_visible_entries(spark, path)]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as required by a catalog."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def append_parquet(writer: DataFrameWriter, path: str) -> None:
    """Append to a Parquet directory without committing files left behind by a crashed writer.

    By default, all Spark jobs stage their output under attempt ID 0, and a job commit publishes every completed
    task found there, regardless of which job ran it. A random attempt ID isolates this job's output.
    """
    writer.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
    ).parquet(path, mode="append")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach and that outlives each of them.

    A cluster must name it in ``spark.checkpoint.dir``. Only a session on one machine may leave that
    unset; it gets a temporary folder for as long as the process lives.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    parent: str | None = None,
    folders: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to a new table under ``parent`` (the shared directory by default) and read it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size statistics.
    ``folders`` lists the partition columns; filters on them benefit from partition pruning.
    """
    spark = df.sparkSession
    path = f"{parent or get_shared_dir(spark)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=list(folders) or None, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new directory path for intermediate tables and delete it recursively on exit."""
    path = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def journal_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new directory path under ``parent`` and delete it only if the block succeeds."""
    path = f"{parent}/{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    yield path
    file_system.delete(hadoop_path, True)


def _list_visible_entries(spark: SparkSession, path: str) -> Iterator[tuple]:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            status = entries.next()
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                yield name, status


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
