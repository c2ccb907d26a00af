"""Helpers for running this package's Python functions on executors."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.storage import qualify_path, new_scratch_path, write_bytes

_PACKAGE = __name__.partition(".")[0]
_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it need not be installed on them."""
    with _ship_lock:
        if spark.sparkContext not in _shipped_to:
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for name, source in _iter_module_sources(
                    resources.files(_PACKAGE), _PACKAGE
                ):
                    archive.writestr(name, source)
            path = qualify_path(spark, f"{new_scratch_path(spark, _PACKAGE)}.zip")
            write_bytes(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(path)
            _shipped_to.add(spark.sparkContext)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` with ``mapInArrow`` after making this package available on the executors."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def _iter_module_sources(directory, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
