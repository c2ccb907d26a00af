"""Streaming ingestion of CSV deliveries and individual transactions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.loading.deliveries import load_deliveries
from tallyhouse.loading.feeds import deduplicate_transactions, is_complete
from tallyhouse.plans.staging import transactions
from tallyhouse.schema import CSV_RECORDS, TRANSACTION_COLUMNS, TXN_FEED
from tallyhouse.sources import storage
from tallyhouse.sources.csv_files import parse_delivery_date, unpack_archive
from tallyhouse.sources.warehouse import Warehouse, create_empty_warehouse
from tallyhouse.streaming.keys import KeyIndex
from tallyhouse.streaming.runtime import StreamJob
from tallyhouse.streaming.tables import BatchTable

log = logging.getLogger(__name__)

# The sender writes a non-empty marker file with this name to the delivery directory once the delivery is complete.
READY_MARKER = "READY"


def start_delivery_loader(job: StreamJob, warehouse: Warehouse) -> StreamingQuery:
    """Load each ``delivery_date=<date>`` folder that is marked ready, oldest first, whole or not at all.

    A rejected delivery is logged and passed over. Every decision leaves a note in the job's ``decided``
    folder, so a repeated batch cannot accept a delivery on the strength of parents from a later one.
    """
    spark = job.spark
    status_dir = f"{job.job_dir}/decided"

    def load_batch(markers_df: DataFrame, _batch_id: int) -> None:
        ready_dates = [
            parse_delivery_date(row.path.rpartition("/")[0])
            for row in markers_df.collect()
        ]
        pending_dates = [
            day
            for day in ready_dates
            if not storage.exists(spark, f"{status_dir}/{day}")
        ]
        for report in load_deliveries(
            warehouse,
            {day: f"{job.landing_dir}/delivery_date={day}" for day in pending_dates},
        ):
            status_path = f"{status_dir}/{report.delivery_date}"
            storage.write_text_file(
                spark, status_path, "\n".join(report.problems or ["accepted"])
            )
            if not report.accepted:
                log.warning(
                    "rejected the delivery of %s; the reasons are in %s",
                    report.delivery_date,
                    status_path,
                )

    markers_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(f"{job.landing_dir}/delivery_date=*/{READY_MARKER}")
    )
    return job.start(markers_df.select("path").writeStream.foreachBatch(load_batch))


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived deliveries into an empty warehouse, restarting the query halfway through.

    Returns the stored transactions, each with the date of the delivery that inserted it.
    """
    job = StreamJob.in_shared_folder(spark)
    warehouse = create_empty_warehouse(spark)
    delivery_dirs = list(
        unpack_archive(
            Warehouse(spark, data_dir).read(CSV_RECORDS), job.landing_dir
        ).values()
    )
    midpoint = len(delivery_dirs) // 2
    for batch_dirs in (delivery_dirs[:midpoint], delivery_dirs[midpoint:]):
        for delivery_dir in batch_dirs:
            storage.write_text_file(spark, f"{delivery_dir}/{READY_MARKER}", "complete")
        start_delivery_loader(job, warehouse).awaitTermination()
    return transactions(warehouse, origin=["delivery_date"])


def appended_transactions(job: StreamJob) -> BatchTable:
    """Return the table that :func:`start_transaction_loader` appends new transactions to."""
    return BatchTable(job, "transactions", TXN_FEED.ddl)


def quarantine(job: StreamJob) -> BatchTable:
    """Return the table where :func:`start_transaction_loader` quarantines incomplete rows."""
    return BatchTable(job, "quarantine", TXN_FEED.ddl)


def start_transaction_loader(job: StreamJob, warehouse: Warehouse) -> StreamingQuery:
    """Append the first complete row for each key not already in the warehouse, and quarantine incomplete rows."""
    appended_table = appended_transactions(job)
    key_index = KeyIndex(job, warehouse)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended_table.write(
            batch_id, key_index.unseen(deduplicate_transactions(batch_df), batch_id)
        )
        key_index.add(appended_table.batch(batch_id), batch_id)
        quarantine(job).write(batch_id, batch_df.filter(~is_complete()))

    return job.start(job.read(TXN_FEED).writeStream.foreachBatch(append_batch))


def stream_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transaction feed through the streaming loader and return the appended rows."""
    job = StreamJob.in_shared_folder(spark)
    warehouse = Warehouse(spark, data_dir)
    job.replay(
        warehouse.read(TXN_FEED), lambda: start_transaction_loader(job, warehouse)
    )
    return appended_transactions(job).read().select(*TRANSACTION_COLUMNS, "seq_no")
