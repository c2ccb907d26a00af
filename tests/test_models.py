"""Tests for the staging models, mart and reports against hand-calculated expected values."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from tallyhouse.plans import marts, reports, staging
from tallyhouse.sources.warehouse import Warehouse
from tests.support import to_multiset, collect_tuples

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def to_decimals(*amounts):
    return tuple(amount and Decimal(amount) for amount in amounts)


def test_deposit_uses_latest_rate_as_of_deposit_date(spark, worked_example):
    staged_df = (
        staging.stg_deposits(spark, worked_example)
        .orderBy("id")
        .select("rate_to_usd", "amount_usd")
    )
    assert collect_tuples(staged_df) == [
        to_decimals("0.8", "125.00"),
        to_decimals("1.2", "83.33"),
        to_decimals("1.2", "83.33"),
        to_decimals("70", "100.00"),
        to_decimals(None, None),
        to_decimals("0", None),
    ]


def test_mart_rounds_before_summing_and_counts_unconverted_rows(spark, worked_example):
    assert collect_tuples(marts.monthly_summary(spark, worked_example)) == [
        (JANUARY, "DE", *to_decimals("291.66", "0.03", "0", "291.63"), 3, 1, 0),
        (JANUARY, "RU", *to_decimals("100", "0", "0", "100"), 1, 0, 0),
        (JANUARY, "UK", *to_decimals("0", "0", "10", "0"), 1, 0, 1),
        (FEBRUARY, "RU", *to_decimals("0", "20", "0", "-20"), 0, 1, 0),
        (FEBRUARY, "UK", *to_decimals("0", "0", "0", "0"), 1, 0, 0),
        (MARCH, "US", *to_decimals("0", "0", "20", "0"), 0, 0, 2),
    ]


def test_countries_with_equal_deposits_have_same_rank(spark, worked_example):
    ranks_df = reports.by_country(spark, worked_example).select("country", "place")
    assert collect_tuples(ranks_df) == [("DE", 1), ("RU", 2), ("UK", 3), ("US", 3)]


def test_summary_preserves_amounts_already_in_target_currency(spark, worked_example):
    summary_df = marts.summary_in_currency(
        Warehouse(spark, worked_example), "GBP"
    ).filter("month = '2024-01-01'")
    assert to_multiset(
        summary_df.select("country", "total_deposits_gbp", "unconverted_cnt")
    ) == to_multiset([("DE", Decimal("66.66"), 3), ("RU", 80, 0), ("UK", 50, 0)])
