"""Alerts on the transaction feed: deposit limits reached, and withdrawals made shortly after a deposit.

Per-player state is stored in tables and updated with aggregations. A stateful function per player would
have to sort the busiest player's whole batch in a single task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import date_literal, month_start
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.operators.dedupe import last_per_key
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join, prefilter_by_batch_keys
from tallyhouse.operators.ordered import build_ordered_groups
from tallyhouse.plans.staging import ExchangeRates, with_month
from tallyhouse.schema import AMOUNT_TYPE, DEPOSIT, TOTAL_TYPE, TXN_FEED, WITHDRAWAL
from tallyhouse.sources.partitions import get_distinct_months
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.dedupe import deduplicate_stream
from tallyhouse.streaming.runtime import StreamJob
from tallyhouse.streaming.tables import BatchTable, PartitionedState

MONTHLY_LIMIT_USD = Decimal("1000.00")

_PLAYER_MONTH = ["player_id", "month"]
_MONTHLY_TOTALS_DDL = (
    f"seq_no bigint, deposit_id bigint, running_usd {TOTAL_TYPE}, deposits_cnt bigint"
)
_STANDING_DDL = f"player_id bigint, usd {TOTAL_TYPE}, cnt bigint, alerted boolean, alert struct<{_MONTHLY_TOTALS_DDL}>"
_PAYMENT_DDL = f"player_id bigint, received_at timestamp_ntz, amount {AMOUNT_TYPE}, currency string"


def get_limit_alerts_table(job: StreamJob) -> BatchTable:
    """Return the output table of :func:`start_deposit_limit_alerts`."""
    return BatchTable(
        job, "alerts", f"player_id bigint, month date, {_MONTHLY_TOTALS_DDL}"
    )


def start_deposit_limit_alerts(
    job: StreamJob, rates: ExchangeRates, limit_usd: Decimal = MONTHLY_LIMIT_USD
) -> StreamingQuery:
    """Append one alert per player and month, for the first deposit at which their total reaches the limit."""
    totals_state = PartitionedState(job, "standings", _STANDING_DDL)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = with_month(batch_df)
        months = get_distinct_months(batch_df)
        totals_history = prefilter_by_batch_keys(
            totals_state.read(months, through=batch_id - 1), batch_df, _PLAYER_MONTH
        )
        previous_totals = last_per_key(
            totals_history.drop("alert"), _PLAYER_MONTH, "batch_id"
        )
        totals_state.write(
            batch_id,
            _update_monthly_totals(previous_totals, rates.convert(batch_df), limit_usd),
        )
        new_alerts = totals_state.read(months, through=batch_id).filter(
            f"batch_id = {batch_id} AND alert IS NOT NULL"
        )
        get_limit_alerts_table(job).write(
            batch_id, new_alerts.select(*_PLAYER_MONTH, "alert.*")
        )

    return job.start(
        deduplicate_stream(
            job.read(TXN_FEED).filter(F.col("kind") == DEPOSIT), process_batch
        )
    )


def stream_deposit_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transaction feed and return the alerts raised when a player's monthly deposits reached $1,000."""
    job = StreamJob.in_shared_folder(spark)
    warehouse = Warehouse(spark, data_dir)
    rates = ExchangeRates.of(warehouse)
    job.replay(warehouse.read(TXN_FEED), lambda: start_deposit_limit_alerts(job, rates))
    return get_limit_alerts_table(job).read()


def quick_withdrawals(job: StreamJob) -> BatchTable:
    """Return the output table of :func:`start_quick_withdrawals`."""
    return BatchTable(job, "quick_withdrawals", f"withdrawal_id bigint, {_PAYMENT_DDL}")


def start_quick_withdrawals(job: StreamJob) -> StreamingQuery:
    """Append each withdrawal received within 24 hours after a deposit by the same player, exactly once.

    Each micro-batch rereads the stored payments for its date range plus one day on either side, so a deposit
    and a withdrawal are matched regardless of arrival order or delay.
    """
    payments_state = PartitionedState(
        job, "payments", f"kind string, id bigint, day date, {_PAYMENT_DDL}"
    )
    day = F.col("day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("day", F.col("received_at").cast("date"))
        payments_state.write(batch_id, batch_df.withColumn("month", month_start(day)))
        adjacent_days = batch_df.select(
            F.explode(F.array(day - 1, day + 1)).alias("day")
        )
        min_day, max_day, months = adjacent_days.agg(
            F.min(day), F.max(day), F.collect_set(month_start(day))
        ).first()
        if months:
            payments = payments_state.read(months, through=batch_id).filter(
                day.between(date_literal(min_day), date_literal(max_day))
            )
            quick_withdrawals(job).write(
                batch_id, _find_new_quick_withdrawals(payments, batch_id)
            )

    return job.start(
        deduplicate_stream(
            job.read(TXN_FEED).filter(F.col("kind").isin(DEPOSIT, WITHDRAWAL)),
            process_batch,
        )
    )


def stream_quick_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the transaction feed and return the withdrawals that followed a deposit within 24 hours."""
    job = StreamJob.in_shared_folder(spark)
    job.replay(
        Warehouse(spark, data_dir).read(TXN_FEED), lambda: start_quick_withdrawals(job)
    )
    return quick_withdrawals(job).read()


def _update_monthly_totals(
    previous_totals: DataFrame, deposits: DataFrame, limit_usd: Decimal
) -> DataFrame:
    """Return updated totals for each player and month with new deposits, including any newly triggered ``alert``."""
    increments = deposits.select(
        *_PLAYER_MONTH,
        "seq_no",
        F.col("id").alias("deposit_id"),
        coalesce_zero(F.col("amount_usd")).alias("usd"),
        F.lit(1).alias("cnt"),
        F.lit(False).alias("alerted"),
    )
    running_totals = F.struct(
        "seq_no",
        "deposit_id",
        (F.col("usd_before") + F.col("usd")).alias("running_usd"),
        (F.col("cnt_before") + 1).alias("deposits_cnt"),
    )
    first_at_limit = F.min(
        F.when(running_totals["running_usd"] >= limit_usd, running_totals)
    )
    # The previous totals row has a null seq_no, so it sorts first.
    return (
        build_ordered_groups(
            union_by_name([previous_totals, increments]), _PLAYER_MONTH, ["seq_no"]
        )
        .preceding(sums={"usd_before": F.col("usd"), "cnt_before": F.col("cnt")})
        .rows.groupBy(*_PLAYER_MONTH)
        .agg(
            total("usd").alias("usd"),
            F.sum("cnt").alias("cnt"),
            (F.bool_or("alerted") | first_at_limit.isNotNull()).alias("alerted"),
            F.when(~F.bool_or("alerted"), first_at_limit).alias("alert"),
            F.count("seq_no").alias("new_cnt"),
        )
        .filter(F.col("new_cnt") > 0)
    )


def _find_new_quick_withdrawals(payments: DataFrame, batch_id: int) -> DataFrame:
    """Return withdrawals that follow a deposit within 24 hours and were not matched before this batch.

    A matching deposit is earlier on the same day or within 24 hours on the previous day. A player's first and
    last deposit of each day cover both cases, so a withdrawal joins to one row instead of every deposit.
    """
    deposit_windows = (
        payments.filter(F.col("kind") == DEPOSIT)
        .selectExpr(
            "player_id",
            f"batch_id < {batch_id} AS is_old",
            "stack(2, day, received_at, NULL, day + 1, NULL, received_at + INTERVAL 24 HOURS) AS (day, since, until)",
        )
        .groupBy("player_id", "day")
        .agg(
            F.min("since").alias("since"),
            F.max("until").alias("until"),
            F.min(F.when(F.col("is_old"), F.col("since"))).alias("old_since"),
            F.max(F.when(F.col("is_old"), F.col("until"))).alias("old_until"),
        )
    )
    withdrawals = payments.filter(F.col("kind") == WITHDRAWAL).withColumnRenamed(
        "id", "withdrawal_id"
    )
    return (
        lookup_join(withdrawals, deposit_windows, ["player_id", "day"])
        .filter("since < received_at OR received_at <= until")
        .filter(
            f"batch_id = {batch_id} OR (old_since < received_at OR received_at <= old_until) IS NOT TRUE"
        )
    )
