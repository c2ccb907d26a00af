"""Declarative data quality checks, and a runner that evaluates them in a single pass over each model.

A check returns its failing rows through ``violations``. For a whole suite, :func:`run_checks` scans
each model once: every row emits probe records, which are unioned and aggregated together without a join.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bits import (
    bitmap_bit_mask,
    is_integral_column,
    bitmap_word_index,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import lookup_join

Models = Mapping[str, DataFrame]


class CheckProbe(NamedTuple):
    """A projection of ``columns`` over the rows of ``model`` that satisfy ``where``.

    Probe records are grouped by value. If ``packed`` is set, 64 consecutive ids share one group as a bitmap.
    """

    model: str
    where: Column
    columns: Sequence[str] = ()
    is_parent: bool = False
    packed: bool = False


class CheckResult(NamedTuple):
    """The outcome of a single check."""

    model: str
    column_name: str
    check_name: str
    failures: int
    passed: bool


@dataclass(frozen=True)
class Check(ABC):
    """An assertion about one column of a model."""

    model: str
    column: str

    name: ClassVar[str]
    # SQL expression for a probe group's failure count, based on ``row_cnt``, ``value_cnt`` and ``has_parent``.
    failures: ClassVar[str] = "row_cnt"
    # True if that expression only detects failures, so a second pass is needed for an exact count.
    needs_recount: ClassVar[bool] = False

    @abstractmethod
    def suspects(self) -> Column:
        """Return a predicate selecting the rows that could fail the check."""

    def violations(self, models: Models) -> DataFrame:
        """Return one row per failure; the check passes if the result is empty."""
        return models[self.model].filter(self.suspects())

    def marks(self) -> list[CheckProbe]:
        return [CheckProbe(self.model, self.suspects())]


class NotNull(Check):
    """Report one failure per null value."""

    name = "not_null"

    def suspects(self) -> Column:
        return F.isnull(self.column)


class NonNegative(Check):
    """Report one failure per negative value. Zeros and nulls pass."""

    name = "non_negative"

    def suspects(self) -> Column:
        return F.col(self.column) < 0


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Report one failure per distinct value not in ``values``. Case- and whitespace-sensitive; nulls pass."""

    values: Sequence[str]

    name = "accepted_values"
    failures = "1"

    def suspects(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def violations(self, models: Models) -> DataFrame:
        return (
            super()
            .violations(models)
            .groupBy(self.column)
            .agg(F.count("*").alias("row_cnt"))
        )

    def marks(self) -> list[CheckProbe]:
        return [CheckProbe(self.model, self.suspects(), [self.column])]


class UniqueGrain(Check):
    """Report one failure per duplicated key, given as comma-separated columns. Nulls compare as equal."""

    name = "unique_grain"
    failures = "row_cnt - value_cnt"
    needs_recount = True

    def suspects(self) -> Column:
        return F.lit(True)

    def violations(self, models: Models, **extra_aggs: Column) -> DataFrame:
        """Return the duplicate keys with their ``row_cnt`` and any extra aggregates."""
        return (
            super()
            .violations(models)
            .groupBy(*self.column.split(","))
            .agg(
                F.count("*").alias("row_cnt"),
                *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
            )
            .filter(F.col("row_cnt") > 1)
        )

    def marks(self) -> list[CheckProbe]:
        return [
            CheckProbe(self.model, self.suspects(), self.column.split(","), packed=True)
        ]


class Unique(UniqueGrain):
    """Report one failure per duplicated value. Nulls pass."""

    name = "unique"

    def suspects(self) -> Column:
        return F.isnotnull(self.column)


@dataclass(frozen=True)
class Relationship(Check):
    """Report one failure per row whose foreign key is missing from the ``parent`` model. Nulls pass."""

    parent: str
    parent_column: str = "id"

    name = "relationships"
    failures = "if(has_parent, 0, row_cnt)"

    def suspects(self) -> Column:
        return F.isnotnull(self.column)

    def violations(self, models: Models) -> DataFrame:
        parent_keys_df = models[self.parent].select(
            F.col(self.parent_column).alias(self.column)
        )
        return lookup_join(
            super().violations(models), parent_keys_df, [self.column], "left_anti"
        )

    def marks(self) -> list[CheckProbe]:
        return [
            CheckProbe(self.model, self.suspects(), [self.column]),
            CheckProbe(
                self.parent,
                F.isnotnull(self.parent_column),
                [self.parent_column],
                is_parent=True,
            ),
        ]


def run_checks(models: Models, checks: Sequence[Check]) -> list[CheckResult]:
    """Run all checks without stopping on failure, and return their results in input order."""
    failure_counts = dict(evaluate_probes(models, checks).collect())
    results = []
    for check_no, check in enumerate(checks):
        failures = failure_counts.get(check_no, 0)
        if failures and check.needs_recount:
            failures = check.violations(models).count()
        results.append(
            CheckResult(
                check.model, check.column, check.name, failures, passed=not failures
            )
        )
    return results


def evaluate_probes(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Sum ``failures`` by index in ``checks`` in a single pass. Checks with no probe records are omitted."""
    probes_by_model = defaultdict(list)
    for check_no, check in enumerate(checks):
        for probe in check.marks():
            probes_by_model[probe.model].append(
                _probe_struct(check_no, probe, models[probe.model])
            )
    probes_df = union_by_name(
        models[model].select(F.inline(F.array(*structs)))
        for model, structs in probes_by_model.items()
    )

    when_clauses = " ".join(
        f"WHEN {check_no} THEN {check.failures}"
        for check_no, check in enumerate(checks)
    )
    return (
        probes_df.filter("applies")
        .groupBy("number", "check_no", "text")
        .agg(
            F.count_if(~F.col("is_parent")).alias("row_cnt"),
            F.bit_count(F.bit_or("bit")).alias("value_cnt"),
            F.bool_or("is_parent").alias("has_parent"),
        )
        .groupBy("check_no")
        .agg(F.expr(f"sum(CASE check_no {when_clauses} END)"))
    )


def _probe_struct(check_no: int, probe: CheckProbe, model_df: DataFrame) -> Column:
    """Encode a probe as a struct with the common probe schema. Ids, which are nearly all values, stay numeric."""
    numeric_key = F.expr("CAST(NULL AS bigint)")
    bit_mask = F.expr("1L")
    text_key = F.lit("")
    if len(probe.columns) == 1 and is_integral_column(
        model_df, column := probe.columns[0]
    ):
        numeric_key, bit_mask = (
            (bitmap_word_index(column), bitmap_bit_mask(column))
            if probe.packed
            else (F.col(column).cast("bigint"), bit_mask)
        )
    elif len(probe.columns) == 1:
        text_key = F.col(probe.columns[0]).cast("string")
    elif probe.columns:
        text_key = F.to_json(F.struct(*probe.columns))
    struct_fields = {
        "applies": probe.where,
        "check_no": F.lit(check_no),
        "number": numeric_key,
        "bit": bit_mask,
        "text": text_key,
        "is_parent": F.lit(probe.is_parent),
    }
    return F.struct(*[expr.alias(name) for name, expr in struct_fields.items()])
