"""Identify new records and validate their foreign keys for a batch of deliveries.

Which records are new depends on which earlier deliveries were accepted. Each record is therefore tagged with
``rivals``, the earlier deliveries that contain its key, and each foreign key reference with ``suppliers``, the
deliveries that contain its parent. Both are bitmasks indexed by ``turn``, the delivery's position in the batch.
Records with the same bitmasks have the same outcome, so a few aggregate counts are enough to evaluate all deliveries,
and the stored keys are read once per batch. Only keys are shuffled, unless many are duplicated or already stored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal, is_in_dates
from tallyhouse.loading.records import RECORD_KEY, read_stored_keys, with_record_key
from tallyhouse.operators.frames import run_concurrently, union_by_name
from tallyhouse.operators.joins import fits_broadcast, lookup_join, mark_existing_keys
from tallyhouse.schema import FOREIGN_KEYS
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.warehouse import Warehouse

# This batch size keeps the number of bitmask combinations collected to the driver below 25,000.
DELIVERIES_PER_PASS = 6
FILE_PARTITION_COLUMNS = ["delivery_date", "table_name"]

_CANDIDATE_GROUP_COLUMNS = ["turn", "table_name", "rivals"]
_DELIVERY_BIT_EXPR = "shiftleft(1, turn)"
_FOREIGN_KEY_BY_PARENT = {key.parent: key.name for key in FOREIGN_KEYS}


class AdmissionResult(NamedTuple):
    """The ``problems`` of a rejected delivery, or the ``new_records`` and per-table counts of an accepted one."""

    problems: list[str]
    inserted: Counter[str]
    new_records: DataFrame | None


def evaluate_deliveries(
    warehouse: Warehouse,
    typed_df: DataFrame,
    delivery_dates: Sequence[date],
    scratch_dir: str,
) -> dict[date, AdmissionResult]:
    """Accept or reject each delivery, with the same result as loading them sequentially.

    ``delivery_dates`` must be ascending, and their records in ``typed_df`` must have no validation errors.
    The first record for each key not yet stored is new. Foreign keys are checked only for new records,
    and may reference other new records.
    """
    if not delivery_dates:
        return {}
    delivery_index = (
        F.array_position(
            F.array(*map(date_literal, delivery_dates)), F.col("delivery_date")
        )
        - 1
    ).cast("int")
    incoming_df = with_record_key(
        typed_df.filter(is_in_dates(F.col("delivery_date"), delivery_dates))
    ).withColumn("turn", delivery_index)
    candidates_df = _find_insert_candidates(
        warehouse, incoming_df, len(delivery_dates), scratch_dir
    )
    count_dfs = (
        candidates_df.groupBy(*_CANDIDATE_GROUP_COLUMNS).count(),
        _count_unresolved_references(warehouse, incoming_df, candidates_df),
    )
    candidate_counts, unresolved_refs = run_concurrently(
        warehouse.spark, lambda df: df.collect(), count_dfs
    )

    results, accepted_mask = {}, 0
    for delivery_index, day in enumerate(delivery_dates):
        tentative_mask = accepted_mask | 1 << delivery_index
        delivery_refs = [
            ref
            for ref in unresolved_refs
            if ref.turn == delivery_index and not ref.rivals & accepted_mask
        ]
        if violations := [
            ref for ref in delivery_refs if not ref.suppliers & tentative_mask
        ]:
            results[day] = AdmissionResult(
                _describe_foreign_key_violations(violations), Counter(), None
            )
            continue
        inserted = Counter()
        for group in candidate_counts:
            if group.turn == delivery_index and not group.rivals & accepted_mask:
                inserted[group.table_name] += group["count"]
        is_new = (F.col("delivery_date") == date_literal(day)) & (
            F.col("rivals").bitwiseAND(accepted_mask) == 0
        )
        results[day], accepted_mask = (
            AdmissionResult([], inserted, candidates_df.filter(is_new)),
            tentative_mask,
        )
    return results


def _find_insert_candidates(
    warehouse: Warehouse, incoming_df: DataFrame, num_deliveries: int, scratch_dir: str
) -> DataFrame:
    """Return each delivery's first record for every key not yet stored, with its ``rivals`` bitmask."""
    first_lines = [
        F.min(F.when(F.col("turn") == index, F.col("record_id")))
        for index in range(num_deliveries)
    ]
    keys_df = incoming_df.groupBy(*RECORD_KEY).agg(
        F.count("*").alias("offer_cnt"),
        F.bit_or(F.expr(_DELIVERY_BIT_EXPR)).alias("offered_in"),
        F.array(*first_lines).alias("first_lines"),
    )
    keys_df = mark_existing_keys(
        keys_df, read_stored_keys(warehouse), RECORD_KEY, "is_stored"
    )
    conflicts_df = materialize(
        keys_df.filter("is_stored OR offer_cnt > 1"), scratch_dir
    )
    candidates_df = (
        lookup_join(incoming_df, conflicts_df, RECORD_KEY, "left")
        .filter(
            "is_stored IS NULL OR (NOT is_stored AND record_id = first_lines[turn])"
        )
        .selectExpr(
            *incoming_df.columns,
            f"coalesce(offered_in, 0) & ({_DELIVERY_BIT_EXPR} - 1) AS rivals",
        )
    )
    # The candidates are read several times, and recomputing them is only cheap with a broadcast join.
    return (
        candidates_df
        if fits_broadcast(conflicts_df)
        else materialize(candidates_df, scratch_dir, FILE_PARTITION_COLUMNS)
    )


def _count_unresolved_references(
    warehouse: Warehouse, incoming_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Count candidates whose ``parent`` is not stored, grouped by bitmask. Each referenced id is looked up once."""
    foreign_key_columns = [
        F.col(column).alias(parent) for parent, column in _FOREIGN_KEY_BY_PARENT.items()
    ]
    references_df = (
        candidates_df.unpivot(
            [*_CANDIDATE_GROUP_COLUMNS, "record_id"],
            foreign_key_columns,
            "parent",
            "id",
        )
        .dropna()
        .groupBy("id", "parent", *_CANDIDATE_GROUP_COLUMNS)
        .agg(F.count("*").alias("record_cnt"), F.min("record_id").alias("first_line"))
    )
    stored_parents_df = union_by_name(
        df.select("id", F.lit(name).alias("parent"))
        for name, df in warehouse.parents().items()
    )
    incoming_parents_df = (
        incoming_df.filter(F.col("table_name").isin(*_FOREIGN_KEY_BY_PARENT))
        .groupBy("id", F.col("table_name").alias("parent"))
        .agg(F.bit_or(F.expr(_DELIVERY_BIT_EXPR)).alias("suppliers"))
    )
    return (
        references_df.join(stored_parents_df, ["id", "parent"], "left_anti")
        .join(incoming_parents_df, ["id", "parent"], "left")
        .fillna(0, "suppliers")
        .groupBy(*_CANDIDATE_GROUP_COLUMNS, "parent", "suppliers")
        .agg(
            F.sum("record_cnt").alias("record_cnt"),
            F.min("first_line").alias("first_line"),
        )
    )


def _describe_foreign_key_violations(violations: Sequence[Row]) -> list[str]:
    """Return one error message per violated foreign key."""
    problems = []
    for table, parent in sorted({(ref.table_name, ref.parent) for ref in violations}):
        matching_refs = [
            ref for ref in violations if (ref.table_name, ref.parent) == (table, parent)
        ]
        count = sum(ref.record_cnt for ref in matching_refs)
        line = min(ref.first_line for ref in matching_refs)
        column = _FOREIGN_KEY_BY_PARENT[parent]
        problems.append(
            f"{table}.csv has {count} new records with an unknown {column}, the first on line {line}"
        )
    return problems
