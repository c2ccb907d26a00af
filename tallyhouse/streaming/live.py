"""Live tables updated from the feeds: USD amounts, monthly totals, latest rates and data quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import hour_start
from tallyhouse.loading.feeds import preview_feed_merge, is_complete
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.marts import GRAIN, SUMMARY_DDL, rollup_measures, summarize
from tallyhouse.plans.staging import ExchangeRates, select_player_attributes, with_month
from tallyhouse.schema import (
    AMOUNT_TYPE,
    CURRENCIES,
    CURRENCY_RATES,
    PLAYERS,
    PROVIDERS_MAP,
    RATE_TYPE,
    RATE_FEED,
    TXN_FEED,
    USD,
)
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.dedupe import deduplicate_stream
from tallyhouse.streaming.runtime import StreamJob
from tallyhouse.streaming.tables import BatchTable, VersionedTable

_CONVERTED_COLUMN_TYPES = {
    "seq_no": "bigint",
    "kind": "string",
    "id": "bigint",
    "txn_date": "date",
    "amount": AMOUNT_TYPE,
    "currency": "string",
    "rate_to_usd": RATE_TYPE,
    "amount_usd": USD,
}
_QUALITY_METRIC_COLUMNS = [
    "row_cnt",
    "incomplete_cnt",
    "bad_currency_cnt",
    "negative_cnt",
    "unknown_provider_cnt",
]


def get_converted_transactions_table(job: StreamJob) -> BatchTable:
    """Return the table that :func:`start_usd_conversion` appends to."""
    return BatchTable(
        job,
        "converted",
        ", ".join(
            f"{name} {data_type}" for name, data_type in _CONVERTED_COLUMN_TYPES.items()
        ),
    )


def start_usd_conversion(job: StreamJob, rates: ExchangeRates) -> StreamingQuery:
    """Append every complete row, including duplicates, with its USD amount at the transaction date's rate."""

    def convert_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_converted_transactions_table(job).write(batch_id, rates.convert(batch_df))

    return job.start(
        job.read(TXN_FEED).filter(is_complete()).writeStream.foreachBatch(convert_batch)
    )


def stream_usd_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transaction feed through the USD conversion, using stored and incoming rates."""
    job = StreamJob.in_shared_folder(spark)
    warehouse = Warehouse(spark, data_dir)
    rates = ExchangeRates(materialize(preview_feed_merge(warehouse, CURRENCY_RATES)))
    job.replay(warehouse.read(TXN_FEED), lambda: start_usd_conversion(job, rates))
    return get_converted_transactions_table(job).read()


def get_live_summary_table(job: StreamJob) -> VersionedTable:
    """Return the versioned mart written by :func:`start_monthly_summary`. Read it with ``latest()``."""
    return VersionedTable(job, "monthly_summary", SUMMARY_DDL)


def start_monthly_summary(
    job: StreamJob, players_df: DataFrame, rates: ExchangeRates
) -> StreamingQuery:
    """Incrementally update the monthly summary mart with each batch's previously unseen transactions."""
    mart = get_live_summary_table(job)
    player_countries_df = select_player_attributes(players_df, "country")

    def update_summary(batch_df: DataFrame, batch_id: int) -> None:
        increment_df = summarize(
            with_month(rates.convert(batch_df)), player_countries_df
        )
        mart.write(
            batch_id,
            union_by_name([mart.latest(before=batch_id), increment_df])
            .groupBy(*GRAIN)
            .agg(*rollup_measures()),
        )

    return job.start(deduplicate_stream(job.read(TXN_FEED), update_summary))


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transaction feed into a live mart, using stored and incoming players and rates."""
    job = StreamJob.in_shared_folder(spark)
    warehouse = Warehouse(spark, data_dir)
    players_df = materialize(preview_feed_merge(warehouse, PLAYERS))
    rates = ExchangeRates(materialize(preview_feed_merge(warehouse, CURRENCY_RATES)))
    job.replay(
        warehouse.read(TXN_FEED), lambda: start_monthly_summary(job, players_df, rates)
    )
    return get_live_summary_table(job).latest()


def current_rates(job: StreamJob) -> VersionedTable:
    """Return the versioned table written by :func:`start_latest_rates`. Read it with ``latest()``."""
    return VersionedTable(
        job,
        "current_rates",
        f"currency string, rate_date date, rate_to_usd {RATE_TYPE}, seq_no bigint",
    )


def start_latest_rates(job: StreamJob, stored_rates_df: DataFrame) -> StreamingQuery:
    """Write the latest rate per currency after each batch. Ties on date keep the first rate received."""
    table = current_rates(job)
    # Stored rates have a null seq_no, which sorts first, so they win ties.
    precedence = F.struct(-F.unix_date("rate_date"), "seq_no")

    def upsert_rates(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.latest(before=batch_id) if batch_id else stored_rates_df
        candidates_df = union_by_name(
            df.withColumnRenamed("date", "rate_date") for df in (existing_df, batch_df)
        )
        table.write(batch_id, first_per_key(candidates_df, ["currency"], precedence))

    return job.start(
        job.read(RATE_FEED)
        .dropna()
        .drop("received_at")
        .writeStream.foreachBatch(upsert_rates)
    )


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the rate feed on top of the stored rates and return the latest rate per currency."""
    job = StreamJob.in_shared_folder(spark)
    warehouse = Warehouse(spark, data_dir)
    job.replay(
        warehouse.read(RATE_FEED),
        lambda: start_latest_rates(job, warehouse.read(CURRENCY_RATES)),
    )
    return current_rates(job).latest()


def hourly_faults(job: StreamJob) -> VersionedTable:
    """Return the versioned table written by :func:`start_quality_monitor`. Read it with ``latest()``."""
    metrics_ddl = ", ".join(f"{name} bigint" for name in _QUALITY_METRIC_COLUMNS)
    return VersionedTable(
        job, "hourly_faults", f"hour_start timestamp_ntz, {metrics_ddl}"
    )


def start_quality_monitor(job: StreamJob, providers_df: DataFrame) -> StreamingQuery:
    """Count rows and data quality violations per arrival hour, writing the full result after each batch.

    The state is only one row per hour, so no watermark is needed and late rows are never dropped.
    """
    known_providers_df = providers_df.select(
        F.col("id").alias("provider_id"), F.lit(True).alias("is_known")
    )
    conditions = [
        F.lit(True),
        ~is_complete(),
        ~F.col("currency").isin(*CURRENCIES),
        F.col("amount") < 0,
        F.isnotnull("provider_id") & F.isnull("is_known"),
    ]
    hourly_metrics_df = (
        job.read(TXN_FEED)
        .join(known_providers_df, "provider_id", "left")
        .groupBy(hour_start("received_at").alias("hour_start"))
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in zip(_QUALITY_METRIC_COLUMNS, conditions)
            ]
        )
    )
    table = hourly_faults(job)
    return job.start(
        hourly_metrics_df.writeStream.outputMode("complete").foreachBatch(
            lambda df, batch_id: table.write(batch_id, df)
        )
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transaction feed through the quality monitor and return the hourly metrics."""
    job = StreamJob.in_shared_folder(spark)
    warehouse = Warehouse(spark, data_dir)
    job.replay(
        warehouse.read(TXN_FEED),
        lambda: start_quality_monitor(job, warehouse.read(PROVIDERS_MAP)),
    )
    return hourly_faults(job).latest()
