"""Test reports against hand-calculated results. The corrupt records are synthetic test data."""

from datetime import date
from decimal import Decimal

from tallyhouse.plans.exchange import rate_slip_impact
from tallyhouse.plans.players import deposit_growth_bridge
from tallyhouse.plans.revenue import gaming_revenue, player_funds_liability
from tallyhouse.plans.risk import deposit_escalation
from tallyhouse.quality.incoming import delivery_profile
from tallyhouse.quality.suite import advisory_quality_report
from tests.support import collect_tuples, write_tables

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 2, 3, 4))
BASE = {
    "providers_map": [(1, "One")],
    "players": [
        (player_id, "2023-01-01", "standard", "DE") for player_id in range(1, 6)
    ],
    "currency_rates": [(JANUARY, "USD", "1")],
}


def make_usd_payment_rows(*payments):
    return [
        (txn_id, player_id, day, 1, amount, "USD")
        for txn_id, (player_id, day, amount) in enumerate(payments)
    ]


def result(query, spark, data_dir, **tables):
    return sorted(collect_tuples(query(spark, write_tables(data_dir, BASE | tables))))


def test_tenfold_rate_error_understates_deposit_by_90_percent(spark, tmp_path):
    rates = [(JANUARY, "USD", "1"), (FEBRUARY, "USD", "10"), (MARCH, "USD", "1")]
    deposits = make_usd_payment_rows((1, JANUARY, 50), (1, FEBRUARY, 100))
    actual = result(
        rate_slip_impact, spark, tmp_path, currency_rates=rates, deposits=deposits
    )
    assert actual == [(FEBRUARY, "DE", 1, 90, 0, 0, 10, 100)]


def test_growth_bridge_splits_new_reactivation_expansion_contraction_and_churn(
    spark, tmp_path
):
    prior_deposits = [
        (2, JANUARY, 1),
        (3, FEBRUARY, 10),
        (4, FEBRUARY, 20),
        (5, FEBRUARY, 40),
    ]
    deposits = make_usd_payment_rows(
        *prior_deposits,
        (1, MARCH, 100),
        (2, MARCH, 200),
        (3, MARCH, 13),
        (4, MARCH, 15),
    )
    assert result(deposit_growth_bridge, spark, tmp_path, deposits=deposits) == [
        (JANUARY, "DE", 0, 1, 0, 0, 0, 0, 1),
        (FEBRUARY, "DE", 1, 70, 0, 0, 0, -1, 70),
        (MARCH, "DE", 70, 100, 200, 3, -5, -40, 328),
    ]


def test_deposit_escalation_requires_baseline_threefold_increase_and_minimum_amount(
    spark, tmp_path
):
    amounts_by_player = {
        1: (200, 400, 600),
        2: (200, 400, 599),
        3: (0, 100, 900),
        4: (10, 10, 499),
    }
    months = (FEBRUARY, MARCH, APRIL)
    deposits = make_usd_payment_rows(
        *[
            (player_id, *payment)
            for player_id, amounts in amounts_by_player.items()
            for payment in zip(months, amounts)
        ]
    )
    assert result(deposit_escalation, spark, tmp_path, deposits=deposits) == [
        (1, APRIL, 1, 600, 200)
    ]


def test_advisory_checks_flag_negative_amount_and_unknown_currency_and_provider(
    spark, tmp_path
):
    withdrawals = make_usd_payment_rows((1, MARCH, -5), (1, MARCH, 0))
    bets = [(1, 1, MARCH, 1, "JPY", 9, 1)]
    actual = result(
        advisory_quality_report, spark, tmp_path, withdrawals=withdrawals, games=bets
    )
    failed_checks = [
        (model, column, failures)
        for model, column, _, failures, passed in actual
        if not passed
    ]
    assert failed_checks == [
        ("stg_games", "currency", 1),
        ("stg_games", "provider_id", 1),
        ("stg_withdrawals", "amount", 1),
    ]
    assert len(actual) == 9


def test_delivery_profile_includes_header_only_file(spark, tmp_path):
    lines_by_date = {
        JANUARY: ["1,a", "1,b", "junk"],
        FEBRUARY: ["1,a", "2,b"],
        MARCH: [],
    }
    records = [
        (day, "providers_map.csv", line)
        for day, lines in lines_by_date.items()
        for line in ("id,name", *lines)
    ]
    assert result(
        delivery_profile,
        spark,
        tmp_path,
        csv_records=[(n, *row) for n, row in enumerate(records)],
    ) == [
        (JANUARY, "providers_map", 3, 1, 1, 0, 1),
        (FEBRUARY, "providers_map", 2, 0, 0, 1, 1),
        (MARCH, "providers_map", 0, 0, 0, 0, 0),
    ]


def test_late_payout_uses_month_and_exchange_rate_of_payout_date(spark, tmp_path):
    tables = {
        "currency_rates": [(JANUARY, "USD", "1"), (MARCH, "USD", "2")],
        "deposits": make_usd_payment_rows((2, JANUARY, 7)),
        "games": [(1, 1, JANUARY, 10, "USD", 1, 8)],
        "payouts": [(1, 1, JANUARY, 4), (2, 1, MARCH, 30), (3, 99, APRIL, 1_000)],
    }
    assert result(gaming_revenue, spark, tmp_path, **tables) == [
        (JANUARY, "DE", 1, 8, 10, 4, 6, 0.4, 1, 1),
        (MARCH, "DE", 1, 8, 0, 15, -15, None, 0, 1),
    ]
    assert result(player_funds_liability, spark, tmp_path, **tables) == [
        (JANUARY, "USD", 1, 7, 7, 1, -6, -6),
        (FEBRUARY, "USD", 1, 7, 7, 1, -6, -6),
        (MARCH, "USD", 2, 31, Decimal("15.50"), 0, 0, 0),
    ]
