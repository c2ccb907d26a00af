"""Test the physical plan properties that determine whether a query scales."""

import re
from datetime import date

from tallyhouse.operators.ordered import with_row_number
from tallyhouse.plans import marts, players, risk, staging
from tallyhouse.schema import BETS
from tallyhouse.sources.warehouse import Warehouse
from tests.datasets import WORKED_EXAMPLE
from tests.support import assert_matches_definition, get_physical_plan, write_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle, from the top of the plan down."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)", plan)
    ]


def find_table_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def test_staging_does_not_shuffle_transactions(spark, session_with, small):
    with session_with(NO_BROADCAST_CONF):
        assert get_shuffle_keys(get_physical_plan(staging.stg_games(spark, small))) == [
            ["currency"]
        ]


def test_outlier_rate_dates_add_no_shuffle_or_scan(spark, session_with, tmp_path):
    rates = [
        *WORKED_EXAMPLE["currency_rates"],
        ("0205-01-01", "GBP", "2"),
        ("9999-01-01", "USD", "3"),
    ]
    data_dir = write_tables(tmp_path, WORKED_EXAMPLE | {"currency_rates": rates})
    with session_with(NO_BROADCAST_CONF):
        staged_df = staging.stg_games(spark, data_dir)
        plan = get_physical_plan(staged_df)
    assert (
        get_shuffle_keys(plan) == [["currency"]]
        and len(find_table_scans(plan, "games")) == 1
    )
    assert_matches_definition(staged_df, "stg_games", data_dir)


def test_rates_join_is_eliminated_when_unused(spark, small):
    assert "Join" not in get_physical_plan(staging.stg_games(spark, small).select("id"))


def test_monthly_summary_prunes_columns_and_aggregates_before_join(
    spark, session_with, small
):
    with session_with(NO_BROADCAST_CONF):
        plan = get_physical_plan(marts.monthly_summary(spark, small))
    (scan,) = find_table_scans(plan, "games")
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == [
        "player_id",
        "game_date",
        "amount",
        "currency",
    ]
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning(player_id")
        < plan.rindex("partial_sum")
    )


def test_player_statement_shuffles_by_player_and_block(spark, medium):
    plan = get_physical_plan(players.player_statement(spark, medium))
    assert get_shuffle_keys(plan)[0] == ["player_id", "_block"]
    assert len(find_table_scans(plan, "deposits")) == 1


def test_audit_sample_fallback_is_exact_and_limits_before_shuffle(spark, small):
    sample_df = risk.audit_sample(spark, small, shortlist=3)
    assert re.search(r"WindowGroupLimit .* 25, Partial", get_physical_plan(sample_df))
    assert_matches_definition(sample_df, "audit_sample", small)


def test_with_row_number_avoids_single_partition(spark):
    plan = get_physical_plan(with_row_number(spark.range(50_000), ["id"], "place"))
    assert "_block" in get_shuffle_keys(plan)[0]
    assert "NestedLoop" not in plan


def test_month_filter_uses_predicate_pushdown_and_partition_pruning(spark, small):
    unpartitioned = Warehouse(spark, small)
    months = [date(2025, 3, 1)]
    assert "GreaterThanOrEqual(game_date,2025-03-01)" in get_physical_plan(
        unpartitioned.read(BETS, months=months)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2025-03-01",
        get_physical_plan(unpartitioned.copy([BETS]).read(BETS, months=months)),
    )
