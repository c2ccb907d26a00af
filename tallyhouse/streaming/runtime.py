"""Run streaming jobs on a landing directory and replay archived feeds through them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.schema import Table
from tallyhouse.sources import storage

REPLAY_SLICES = 3

# Keys never expire, so use RocksDB to keep state on disk rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that reads from ``landing_dir`` and stores its checkpoint and tables in ``job_dir``.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Otherwise it processes the
    available data and terminates. When restarted on the same directories, it resumes from its checkpoint.
    """

    spark: SparkSession
    landing_dir: str
    job_dir: str
    interval: str | None = None

    @classmethod
    def in_shared_folder(cls, spark: SparkSession) -> StreamJob:
        root = storage.new_scratch_path(spark, "stream")
        return cls(spark, f"{root}/landing", f"{root}/job")

    def read(self, feed: Table) -> DataFrame:
        """Read a feed's Parquet files as a stream. Files must arrive in ``seq_no`` order."""
        storage.make_dirs(self.spark, self.landing_dir)
        return self.spark.readStream.schema(feed.ddl).parquet(self.landing_dir)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with the job's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # An availableNow job terminates after its batch, so it does not need to keep state stores loaded.
        unload_conf = {
            "spark.sql.streaming.stateStore.unloadOnCommit": str(not self.interval)
        }
        with _session_defaults(self.spark, _STATE_STORE_DEFAULTS | unload_conf):
            return (
                writer.option("checkpointLocation", f"{self.job_dir}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def replay(
        self,
        feed_df: DataFrame,
        start_query: Callable[[], StreamingQuery],
        slices: int = REPLAY_SLICES,
    ) -> None:
        """Write an archived feed to ``landing_dir`` in slices ordered by ``seq_no``, running the query after each."""
        quantiles = [i / slices for i in range(1, slices)]
        boundaries = (
            feed_df.agg(F.percentile_approx("seq_no", quantiles, 100)).first()[0] or []
        )
        slice_index = sum(
            ((F.col("seq_no") > boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        )
        for i in range(len(boundaries) + 1):
            storage.append_parquet(
                feed_df.filter(slice_index == i).write, self.landing_dir
            )
            start_query().awaitTermination()


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies the configs when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
