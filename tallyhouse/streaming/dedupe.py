"""Deduplicate a stream so that each transaction is processed once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.loading.feeds import deduplicate_transactions
from tallyhouse.sources.storage import materialize, scratch_folder


def deduplicate_stream(
    feed: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Pass each key's first complete row to ``process_batch`` in one batch only, however late duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary version within a micro-batch. An aggregation keeps the one
    with the lowest ``seq_no``, but re-emits a key whenever it reappears. All rows in a batch share the same
    ``current_timestamp``, even on retry, so a key is new if it has only one batch timestamp.
    """
    timestamped_df = feed.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    new_transactions = (
        deduplicate_transactions(timestamped_df, is_new=is_new)
        .filter("is_new")
        .select(*feed.columns)
    )

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state store, so materialize it to evaluate it exactly once.
        with scratch_folder(feed.sparkSession) as scratch_dir:
            process_batch(materialize(batch_df, scratch_dir), batch_id)

    return new_transactions.writeStream.outputMode("update").foreachBatch(
        materialize_and_process
    )
