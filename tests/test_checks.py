"""Test each type of data quality check on valid and invalid rows."""

from collections import Counter

import pytest

from tallyhouse.operators.frames import from_rows
from tallyhouse.quality.checks import (
    AcceptedValues,
    NonNegative,
    NotNull,
    Relationship,
    Unique,
    UniqueGrain,
    run_checks,
)
from tallyhouse.quality.suite import CHECKS, failed_checks

EXPECTED_FAILURE_COUNTS = {
    NotNull("child", "n"): 2,
    NonNegative("child", "n"): 3,
    Unique("child", "n"): 1,
    Unique("child", "code"): 2,
    UniqueGrain("child", "n,code"): 2,
    AcceptedValues("child", "code", ("a", "b")): 3,
    Relationship("child", "n", "parent"): 3,
    Relationship("child", "code", "parent", "name"): 4,
}
CLEAN_ROWS = [(0, "a"), (1, "b")]
DIRTY_ROWS = [
    *CLEAN_ROWS,
    (-1, "A"),
    (-1, "A"),
    (-1, "a "),
    (None, None),
    (None, None),
    (2, ""),
    (3, "a"),
]


def create_models(spark, child_rows):
    parent_df = from_rows(
        spark,
        [(0, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")],
        "id bigint, name string",
    )
    return {
        "child": from_rows(spark, child_rows, "n int, code string"),
        "parent": parent_df,
    }


def test_run_checks_reports_failure_counts_in_input_order(spark):
    report = run_checks(create_models(spark, DIRTY_ROWS), list(EXPECTED_FAILURE_COUNTS))
    assert report == [
        ("child", check.column, check.name, count, False)
        for check, count in EXPECTED_FAILURE_COUNTS.items()
    ]


@pytest.mark.parametrize("rows", [CLEAN_ROWS, []])
def test_clean_and_empty_models_pass(spark, rows):
    assert (
        failed_checks(create_models(spark, rows), list(EXPECTED_FAILURE_COUNTS)) == []
    )


@pytest.mark.parametrize("check", EXPECTED_FAILURE_COUNTS, ids=str)
def test_violations_returns_one_row_per_failure(spark, check):
    assert (
        check.violations(create_models(spark, DIRTY_ROWS)).count()
        == EXPECTED_FAILURE_COUNTS[check]
    )
    assert check.violations(create_models(spark, CLEAN_ROWS)).isEmpty()


def test_unique_distinguishes_ids_in_same_bitmap_word(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    for duplicate_ids, expected_failures in [([], 0), ([-1], 1), ([63, 63, 63, 0], 2)]:
        (result,) = run_checks(
            {"ids": from_rows(spark, zip(ids + duplicate_ids), "id bigint")},
            [Unique("ids", "id")],
        )
        assert result.failures == expected_failures


def test_suite_has_38_distinct_checks():
    assert Counter(check.name for check in set(CHECKS)) == {
        "not_null": 17,
        "unique": 6,
        "accepted_values": 5,
        "relationships": 6,
        "non_negative": 3,
        "unique_grain": 1,
    }
