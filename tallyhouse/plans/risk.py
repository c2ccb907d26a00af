"""Risk and compliance reports: withdrawal funding, deposit escalation, linked accounts and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.operators.asof import merge_asof
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import build_ordered_groups
from tallyhouse.plans.staging import (
    ExchangeRates,
    read_player_countries,
    transactions,
    build_usd_ledger,
    with_month,
)
from tallyhouse.schema import (
    BET,
    DEPOSIT,
    DEPOSITS,
    TOTAL_TYPE,
    USD,
    WITHDRAWAL,
    WITHDRAWALS,
)
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.warehouse import Warehouse

LOOKBACK_DAYS = 30
DEPOSITS_PER_STAKE = 10
MAX_PLAYERS_OF_RARE_SIGNATURE = 5
MIN_SHARED_SIGNATURES = 2


def withdrawal_last_deposit(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each withdrawal to the player's latest deposit on or before its date.

    ``same_route`` flags pairs with the same provider and currency. For same-day deposits, the highest id is used.
    """
    warehouse = Warehouse(spark, data_dir)
    route = F.struct("provider_id", "currency")
    deposits = warehouse.read(DEPOSITS).select(
        "player_id",
        "deposit_date",
        F.col("id").alias("deposit_id"),
        route.alias("route_in"),
    )
    withdrawals = warehouse.read(WITHDRAWALS).select(
        F.col("id").alias("withdrawal_id"),
        "player_id",
        "withdrawal_date",
        route.alias("route_out"),
    )
    matched = merge_asof(
        withdrawals,
        deposits,
        "player_id",
        "withdrawal_date",
        "deposit_date",
        tie_break="deposit_id",
    )
    return matched.select(
        "withdrawal_id",
        "player_id",
        "withdrawal_date",
        "deposit_id",
        "deposit_date",
        F.datediff("withdrawal_date", "deposit_date")
        .cast("bigint")
        .alias("days_since"),
        (F.col("route_in") == F.col("route_out")).alias("same_route"),
    )


def low_play_withdrawals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find withdrawals by players who staked less than 10% of their deposits over the trailing 30 days.

    Withdrawing funds after minimal play is an indicator of money laundering. The window runs over daily
    totals, so its partition size is bounded by the date range regardless of a player's transaction volume.
    """
    warehouse = Warehouse(spark, data_dir)
    rates = ExchangeRates.of(warehouse)
    kind, usd = F.col("kind"), F.col("amount_usd")
    lookback = (
        Window.partitionBy("player_id")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(1 - LOOKBACK_DAYS, 0)
    )
    deposited = F.col("deposits_30d_usd")
    staked = F.col("bets_30d_usd")
    flagged_days = (
        rates.convert(transactions(warehouse))
        .groupBy("player_id", "txn_date")
        .agg(
            F.sum(F.when(kind == DEPOSIT, usd)).alias("deposits_usd"),
            F.sum(F.when(kind == BET, usd)).alias("bets_usd"),
            F.bool_or(kind == WITHDRAWAL).alias("withdrew"),
        )
        .withColumns(
            {
                "deposits_30d_usd": coalesce_zero(F.sum("deposits_usd").over(lookback)),
                "bets_30d_usd": coalesce_zero(F.sum("bets_usd").over(lookback)),
            }
        )
        .filter(
            F.col("withdrew")
            & (deposited > 0)
            & (staked * DEPOSITS_PER_STAKE < deposited)
        )
        .select("player_id", "txn_date", deposited, staked)
    )
    flagged = lookup_join(
        transactions(warehouse, [WITHDRAWALS]),
        materialize(flagged_days),
        ["player_id", "txn_date"],
    )
    return rates.convert(flagged).select(
        F.col("id").alias("withdrawal_id"),
        "player_id",
        F.col("txn_date").alias("withdrawal_date"),
        usd,
        deposited,
        staked,
    )


def deposit_escalation(
    spark: SparkSession, data_dir: str, factor: int = 3, min_usd: int = 500
) -> DataFrame:
    """Find months in which a regular depositor's total spiked, a marker of gambling harm.

    A regular depositor has deposits in at least two of the previous three months, and ``usual_usd`` is the
    average over all three. A month is flagged if it reaches both ``factor`` times that average and ``min_usd``.
    """
    month_index = F.year("month") * 12 + F.month("month")
    lookback = Window.partitionBy("player_id").orderBy(month_index).rangeBetween(-3, -1)
    usd = F.col("deposits_usd")
    lookback_usd = F.col("earlier_usd")
    return (
        build_usd_ledger(Warehouse(spark, data_dir), [DEPOSITS])
        .filter(F.col("amount_usd") > 0)
        .groupBy("player_id", "month")
        .agg(
            F.count("*").alias("deposits_cnt"),
            total("amount_usd").alias("deposits_usd"),
        )
        .withColumn("earlier_usd", F.sum(usd).over(lookback))
        .withColumn("is_regular", F.count("*").over(lookback) >= 2)
        .filter(
            F.col("is_regular") & (usd >= min_usd) & (usd * 3 >= lookback_usd * factor)
        )
        .select(
            "player_id",
            "month",
            "deposits_cnt",
            usd,
            (lookback_usd / 3).cast(TOTAL_TYPE).alias("usual_usd"),
        )
    )


def fifo_withdrawal_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match withdrawals to their funding deposits in FIFO order, with the matched amount and holding period.

    Each transaction is an interval in the player's cumulative USD total for its kind, and a deposit funds a
    withdrawal where their intervals overlap. Every overlap begins at the start of one of the two intervals,
    so a single sweep over the start points finds all matches without generating non-overlapping pairs.
    """
    cash_flows = (
        build_usd_ledger(Warehouse(spark, data_dir), [DEPOSITS, WITHDRAWALS])
        .filter(F.col("amount_usd") > 0)
        .select("player_id", "kind", "txn_date", "id", "amount_usd")
    )
    intervals = materialize(
        build_ordered_groups(cash_flows, ["player_id", "kind"], ["txn_date", "id"])
        .preceding(sums={"start": F.col("amount_usd")})
        .rows
    )
    interval = F.struct(
        "id", "txn_date", (F.col("start") + F.col("amount_usd")).alias("end")
    )
    interval_by_kind = {
        kind: F.when(F.col("kind") == kind, interval) for kind in (DEPOSIT, WITHDRAWAL)
    }
    start = F.col("start")
    return (
        build_ordered_groups(intervals, ["player_id"], ["start", "kind"])
        .preceding(lasts=interval_by_kind)
        .rows.withColumns(
            {kind: F.coalesce(value, kind) for kind, value in interval_by_kind.items()}
        )
        .filter((F.col("deposit.end") > start) & (F.col("withdrawal.end") > start))
        .select(
            F.col("withdrawal.id").alias("withdrawal_id"),
            F.col("deposit.id").alias("deposit_id"),
            "player_id",
            (F.least("deposit.end", "withdrawal.end") - start)
            .cast(USD)
            .alias("matched_usd"),
            F.datediff("withdrawal.txn_date", "deposit.txn_date")
            .cast("bigint")
            .alias("days_held"),
        )
    )


def find_account_links(deposits: DataFrame) -> DataFrame:
    """Return ``src``/``dst`` edges, in both directions, between players sharing multiple rare deposit signatures.

    A deposit's signature is its date, provider, amount and currency; it is rare if two to five players
    share it. Six players are enough to rule a signature out, so each task needs to emit at most six per signature.
    """
    signature_cols = ["deposit_date", "provider_id", "amount", "currency"]
    row_number = F.row_number().over(
        Window.partitionBy(*signature_cols).orderBy("player_id")
    )
    return (
        deposits.select(*signature_cols, "player_id")
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= MAX_PLAYERS_OF_RARE_SIGNATURE + 1)
        .groupBy(*signature_cols)
        .agg(F.collect_list("player_id").alias("players"))
        .filter(F.size("players").between(2, MAX_PLAYERS_OF_RARE_SIGNATURE))
        .select(F.explode("players").alias("src"), "players")
        .select("src", F.explode(F.array_remove("players", F.col("src"))).alias("dst"))
        .groupBy("src", "dst")
        .count()
        .filter(F.col("count") >= MIN_SHARED_SIGNATURES)
        .drop("count")
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked, directly or transitively, by rare deposit signatures."""
    edges = materialize(find_account_links(Warehouse(spark, data_dir).read(DEPOSITS)))
    components = connected_components(edges).toDF("player_id", "group_id")
    component_sizes = components.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    degrees = edges.groupBy(F.col("src").alias("player_id")).agg(
        F.count("*").alias("links_cnt")
    )
    return (
        lookup_join(components, component_sizes, ["group_id"])
        .join(degrees, "player_id")
        .select("player_id", "group_id", "group_size", "links_cnt")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 25, shortlist: int = 200
) -> DataFrame:
    """Draw a deterministic sample of transactions for manual audit, stratified by month, country and kind.

    ``ticket`` is the SHA-256 hash of ``kind:id``, which an auditor can recompute. The ``sample_size`` rows
    with the lowest hashes in each stratum are selected. Hashes are uniformly distributed, so each stratum is
    pre-filtered to about ``shortlist`` rows before sorting, using a threshold derived from its size. If that
    leaves too few rows in any stratum, the function falls back to sorting all rows.
    """
    warehouse = Warehouse(spark, data_dir)
    strata_cols = ["month", "country", "kind"]
    ledger = with_month(transactions(warehouse)).select(
        "kind", "id", "month", "player_id", "amount", "currency"
    )
    sizes = materialize(
        ledger.groupBy("player_id", "month", "kind")
        .count()
        .join(read_player_countries(warehouse), "player_id")
        .groupBy(*strata_cols)
        .agg(F.sum("count").alias("stratum_size"))
    )
    txn_hash = F.sha2(F.concat_ws(":", "kind", "id"), 256).alias("ticket")
    hashed = lookup_join(
        lookup_join(ledger, read_player_countries(warehouse), ["player_id"]),
        sizes,
        strata_cols,
    ).select(
        "kind",
        "id",
        "month",
        "country",
        "player_id",
        "amount",
        "currency",
        txn_hash,
        "stratum_size",
    )

    def select_lowest_hashes(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*strata_cols).orderBy("ticket")
        )
        return (
            df.withColumn("place", row_number)
            .filter(F.col("place") <= sample_size)
            .drop("place")
        )

    expected_rank = (
        F.conv(F.left("ticket", F.lit(13)), 16, 10).cast("double")
        / 16**13
        * F.col("stratum_size")
    )
    sample = materialize(select_lowest_hashes(hashed.filter(expected_rank < shortlist)))
    expected_count = (
        sizes.agg(F.sum(F.least("stratum_size", F.lit(sample_size)))).first()[0] or 0
    )
    return sample if sample.count() == expected_count else select_lowest_hashes(hashed)
