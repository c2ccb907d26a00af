"""Process player erasure requests without changing any mart totals.

Transactions are reassigned to anonymous placeholder players, one per country. Unknown players share a
placeholder that is not added to ``players``, so their rows remain excluded from the mart.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.frames import run_concurrently, union_by_name
from tallyhouse.operators.joins import (
    anti_join_stored,
    lookup_join,
    prefilter_by_batch_keys,
)
from tallyhouse.operators.ordered import with_row_number
from tallyhouse.plans.staging import read_player_countries, transactions, with_month
from tallyhouse.schema import (
    ERASURE_REQUESTS,
    PLAYERS,
    TRANSACTION_TABLES,
    Field,
    Table,
)
from tallyhouse.sources.storage import materialize, scratch_folder
from tallyhouse.sources.warehouse import LINEAGE_COLUMN_TYPES, Warehouse

PLACEHOLDER_PLAYERS = Table(
    "stand_ins",
    (Field("stand_in", "bigint"), Field("country", "string")),
    key=("stand_in",),
)
# Placeholder ids are allocated upwards from here, far from the ids that the platform assigns.
FIRST_PLACEHOLDER_ID = -(2**62)
STAND_IN_TYPE = "standard"
STAND_IN_DATE = date(1970, 1, 1)


def erase_players(warehouse: Warehouse, requests: DataFrame) -> dict[str, list[date]]:
    """Erase every ``player_id`` in ``requests`` and return the rewritten months by table name.

    Player rows are deleted last, so a retry after an interruption can still look up the country and finish.
    """
    warehouse.recover().create([PLACEHOLDER_PLAYERS])
    with scratch_folder(warehouse.spark) as scratch_dir:
        requested_ids = requests.select("player_id").dropna().distinct()
        requested_ids = requested_ids.join(
            warehouse.read(PLACEHOLDER_PLAYERS).selectExpr("stand_in AS player_id"),
            "player_id",
            "left_anti",
        )
        players_to_erase = materialize(
            requested_ids.join(read_player_countries(warehouse), "player_id", "left"),
            scratch_dir,
        )
        activity = prefilter_by_batch_keys(
            with_month(transactions(warehouse)), players_to_erase, ["player_id"]
        )
        activity = (
            activity.select("player_id", "kind", "month")
            .distinct()
            .join(players_to_erase, "player_id", "left_semi")
        )
        months_by_kind = dict(
            activity.groupBy("kind").agg(F.collect_set("month")).collect()
        )
        months_by_table = {
            table.name: sorted(months_by_kind.get(table.kind, []))
            for table in TRANSACTION_TABLES
        }
        has_known_players = not players_to_erase.filter(
            F.isnotnull("country")
        ).isEmpty()
        if months_by_kind or has_known_players:
            id_mapping = materialize(
                _assign_placeholder_ids(warehouse, players_to_erase, scratch_dir),
                scratch_dir,
            )

            def anonymize_table(table: Table) -> None:
                df = warehouse.read(
                    table, *LINEAGE_COLUMN_TYPES, months=months_by_table[table.name]
                )
                df = lookup_join(df, id_mapping, ["player_id"], "left")
                anonymized = df.withColumn(
                    "player_id", F.coalesce("stand_in", "player_id")
                )
                warehouse.replace_months(table, anonymized, months_by_table[table.name])

            run_concurrently(
                warehouse.spark,
                anonymize_table,
                [table for table in TRANSACTION_TABLES if months_by_table[table.name]],
            )
        if has_known_players:
            players = warehouse.read(PLAYERS, *LINEAGE_COLUMN_TYPES)
            warehouse.replace_all(
                PLAYERS,
                players.join(
                    players_to_erase.selectExpr("player_id AS id"), "id", "left_anti"
                ),
            )
        return months_by_table


def player_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all erasure requests to a copy of the warehouse, and return its players and transactions.

    Placeholder transactions are flagged ``anonymised`` and have a null ``player_id``. The erasure runs twice to
    verify that it is idempotent.
    """
    source = Warehouse(spark, data_dir)
    warehouse = source.copy([PLAYERS, *TRANSACTION_TABLES])
    erase_players(warehouse, source.read(ERASURE_REQUESTS))
    if any(erase_players(warehouse, source.read(ERASURE_REQUESTS)).values()):
        raise RuntimeError(f"a repeated erasure rewrote months in {warehouse.root}")

    placeholders = warehouse.read(PLACEHOLDER_PLAYERS).selectExpr(
        "stand_in AS player_id", "true AS anonymised"
    )
    txns = transactions(warehouse).withColumnRenamed("txn_date", "row_date")
    players = warehouse.read(PLAYERS).selectExpr(
        "*", "'player' AS kind", "id AS player_id"
    )
    combined = union_by_name(
        [
            lookup_join(
                lookup_join(txns, placeholders, ["player_id"], "left"),
                read_player_countries(warehouse),
                ["player_id"],
                "left",
            ),
            players.join(placeholders, "player_id", "left_anti").withColumnRenamed(
                "registration_date", "row_date"
            ),
        ]
    ).fillna(False, "anonymised")
    masked_player_id = F.when(~F.col("anonymised"), F.col("player_id")).alias(
        "player_id"
    )
    detail_columns = [
        "row_date",
        "country",
        "registration_type",
        "provider_id",
        "amount",
        "currency",
        "game_id",
    ]
    return combined.select(
        "kind", "id", masked_player_id, "anonymised", *detail_columns
    )


def _assign_placeholder_ids(
    warehouse: Warehouse, players_to_erase: DataFrame, scratch_dir: str
) -> DataFrame:
    """Map each ``player_id`` to its country's placeholder id (``stand_in``), creating missing placeholders."""
    missing_countries = materialize(
        players_to_erase.select("country").subtract(
            warehouse.read(PLACEHOLDER_PLAYERS).select("country")
        ),
        scratch_dir,
    )
    if count := missing_countries.count():
        start_id = _find_unused_id_range(warehouse, players_to_erase, count)
        new_placeholders = with_row_number(
            missing_countries, ["country"], "place", scratch_dir
        ).withColumn("stand_in", F.col("place") + (start_id - 1))
        warehouse.append(PLACEHOLDER_PLAYERS, new_placeholders)

    placeholders = warehouse.read(PLACEHOLDER_PLAYERS)
    player_records = placeholders.dropna().select(
        F.col("stand_in").alias("id"),
        date_literal(STAND_IN_DATE).alias("registration_date"),
        F.lit(STAND_IN_TYPE).alias("registration_type"),
        "country",
    )
    warehouse.append(
        PLAYERS,
        materialize(
            anti_join_stored(player_records, warehouse.read(PLAYERS), PLAYERS.key),
            scratch_dir,
        ),
    )
    joined = players_to_erase.join(
        placeholders, players_to_erase["country"].eqNullSafe(placeholders["country"])
    )
    return joined.select("player_id", "stand_in")


def _find_unused_id_range(
    warehouse: Warehouse, players_to_erase: DataFrame, count: int
) -> int:
    """Return the first of ``count`` consecutive unused ids. Data skipping on file statistics keeps the scans cheap."""
    id_sources = (
        transactions(warehouse),
        read_player_countries(warehouse),
        players_to_erase,
    )
    used_ids = union_by_name(df.select("player_id") for df in id_sources).union(
        warehouse.read(PLACEHOLDER_PLAYERS).select("stand_in")
    )
    start_id = FIRST_PLACEHOLDER_ID
    while True:
        (max_used_id,) = (
            used_ids.filter(F.col("player_id").between(start_id, start_id + count - 1))
            .agg(F.max("player_id"))
            .first()
        )
        if max_used_id is None:
            return start_id
        start_id = max_used_id + 1
