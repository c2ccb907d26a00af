"""Test money, date and text expressions against exact arithmetic and Python's csv module."""

import csv
import io
import math
import operator
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import dates, money, text
from tallyhouse.operators.frames import from_rows
from tests.support import collect_tuples

# Products and quotients on a half-cent boundary, or close enough that double rounding would change the result.
ROUNDING_EDGE_CASES = [
    ("2.01", "2"),
    ("0.02", "0.8"),
    ("1.00", "200.000001"),
    ("1.00", "199.999999"),
    ("0.01", "0.499999"),
    ("0.01", "0.5"),
    ("4999999999.99", "999999999998.000001"),
    ("4999999999.99", "999999999998"),
    ("45999999999.99", "0.000001"),
    ("46116860184.27", "0.000002"),
    ("9999999999999999.99", "0.000001"),
    ("9999999999999999.99", "2"),
    ("9999999999999999.99", "999999999999.999999"),
]


def round_to_cents(value: Fraction) -> Fraction:
    return Fraction(math.floor(abs(value) * 100 + Fraction(1, 2)), 100) * (
        -1 if value < 0 else 1
    )


def evaluate(spark, rows, ddl, expression):
    return [
        value
        for (value,) in collect_tuples(from_rows(spark, rows, ddl).select(expression))
    ]


@pytest.fixture(scope="module")
def amounts_and_rates():
    rng = random.Random(5)

    def generate_decimal(scale):
        return Decimal(rng.randrange(1, 10 ** rng.randint(1, 18))).scaleb(-scale)

    pairs = [(Decimal(a), Decimal(r)) for a, r in ROUNDING_EDGE_CASES] + [
        (generate_decimal(2), generate_decimal(6)) for _ in range(2000)
    ]
    return [
        (a * a_sign, r * r_sign)
        for a, r in pairs
        for a_sign in (1, -1)
        for r_sign in (1, -1)
    ]


@pytest.mark.parametrize(
    "expression, amount_type, exact",
    [
        (lambda: money.to_usd("a", "r"), "decimal(18,2)", operator.truediv),
        (
            lambda: money.to_usd("a", "r", "decimal(38,2)"),
            "decimal(38,2)",
            operator.truediv,
        ),
        (
            lambda: money.multiply_by_rate(F.col("a"), F.col("r")),
            "decimal(25,2)",
            operator.mul,
        ),
    ],
)
def test_money_is_rounded_once_with_ties_away_from_zero(
    spark, amounts_and_rates, expression, amount_type, exact
):
    results = evaluate(
        spark, amounts_and_rates, f"a {amount_type}, r decimal(18,6)", expression()
    )
    mismatches = [
        (amount, rate, result)
        for (amount, rate), result in zip(amounts_and_rates, results)
        if Fraction(result) != round_to_cents(exact(Fraction(amount), Fraction(rate)))
    ]
    assert mismatches == []


def test_to_usd_returns_null_for_zero_or_null_rate(spark):
    rows = [
        (amount, rate)
        for amount in (Decimal(5), Decimal(10**15))
        for rate in (Decimal(0), None)
    ]
    assert (
        evaluate(
            spark, rows, "a decimal(18,2), r decimal(18,6)", money.to_usd("a", "r")
        )
        == [None] * 4
    )


def test_month_starts_includes_first_and_last_month(spark):
    rows = [(date(2023, 12, 31), date(2024, 2, 1))]
    assert evaluate(spark, rows, "a date, b date", dates.month_starts("a", "b")) == [
        [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1)]
    ]


def test_hour_start_ignores_dst_gap_in_session_time_zone(spark, session_with):
    with session_with({"spark.sql.session.timeZone": "America/New_York"}):
        hours = evaluate(
            spark,
            [(datetime(2026, 3, 8, 2, 30),)],
            "t timestamp_ntz",
            dates.hour_start("t"),
        )
    assert hours == [datetime(2026, 3, 8, 2)]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab ,"\\\r\n\té🎲', max_size=6), min_size=1, max_size=7),
        min_size=20,
        max_size=60,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, rows):
    def to_csv_record(values):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(values)
        return (buffer.getvalue().removesuffix("\r\n"),)

    fields = text.split_fields(F.col("record"))
    assert evaluate(spark, map(to_csv_record, rows), "record string", fields) == rows


def test_split_fields_handles_very_large_quoted_field(spark):
    record = '1,"' + 'a"",' * 200_000 + '",2'
    lengths = F.transform(
        text.split_fields(F.col("record")), lambda field: F.length(field)
    )
    assert evaluate(spark, [(record,)], "record string", lengths) == [[1, 600_000, 1]]


@pytest.mark.parametrize(
    "type_name, cases",
    [
        ("bigint", {" 007 ": 7, "+1": 1, "0" * 60 + "5": 5, str(-(2**63)): -(2**63)}),
        (
            "bigint",
            dict.fromkeys(["", "1.0", "1e3", "1\n", "\t1", "１", "--1", str(2**63)]),
        ),
        (
            "date",
            {
                " 2024-02-29 ": date(2024, 2, 29),
                "0001-01-01": date.min,
                "9999-12-31": date.max,
            },
        ),
        (
            "date",
            dict.fromkeys(
                ["", "2023", "2023-02-30", "2023-2-3", "0000-01-01", "2023-01-01 00:00"]
            ),
        ),
        (
            "decimal(18,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                ".5": Decimal("0.5"),
                "5.": 5,
            },
        ),
        ("decimal(18,2)", {"1.004" + "9" * 60: 1, "0" * 60 + "3": 3, "-0.001": 0}),
        (
            "decimal(18,2)",
            dict.fromkeys(
                ["", ".", "1,50", "1e2", "NaN", "1.2.3", "9" * 16 + ".995", "9" * 60]
            ),
        ),
    ],
)
def test_parse_enforces_strict_formats(spark, type_name, cases):
    assert evaluate(
        spark, zip(cases), "text string", text.parse(F.col("text"), type_name)
    ) == list(cases.values())


def test_trim_to_length_truncates_only_trailing_spaces(spark):
    cases = {
        "DE   ": "DE",
        "D  ": "D ",
        "": "",
        "🎲🎲": "🎲🎲",
        " DE": None,
        "DE\t": None,
        "USA": None,
    }
    assert evaluate(
        spark, zip(cases), "text string", text.trim_to_length(F.col("text"), 2)
    ) == list(cases.values())
