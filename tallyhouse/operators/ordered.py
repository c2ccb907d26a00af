"""Running sums and forward fills over groups of any size.

A window function sends all rows for a key to one task, which fails under heavy skew, such as one player
having a third of the rows. This module splits large groups into blocks of consecutive rows. Windows run
within each block, and the results are combined with the carry-over from preceding blocks. The rows are
still shuffled only once. Block boundaries and carry-over values are small tables that are materialized
once, so the resulting plan also scans the input only once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.frames import get_shuffle_partitions
from tallyhouse.sources.storage import materialize

# Limits broadcasts to this many block boundaries and twice as many carry-over rows.
MAX_BOUNDARIES = 100_000
BOUNDARIES_PER_PARTITION = 16
MIN_BLOCK_ROWS = 1_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` in ascending ``order``. Create instances with :func:`build_ordered_groups`."""

    blocked: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    has_cuts: bool
    parent: str | None = None

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop("_block", "_is_cut")

    def preceding(
        self,
        sums: Mapping[str, Column] | None = None,
        lasts: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add aggregates over the preceding rows in each group, excluding the current row.

        ``sums`` are running totals starting at zero. ``lasts`` are the latest non-null values, or null if none.
        """
        sums, lasts = sums or {}, lasts or {}
        block_window = Window.partitionBy(*self.key, "_block").orderBy(*self.order)
        df = self.blocked.withColumns(
            _aggregate_preceding_rows(block_window, sums, lasts)
        )
        if self.has_cuts:
            carryover = F.col("_carried")
            carryover_by_block = materialize(self._carried(sums, lasts), self.parent)
            df = (
                df.join(F.broadcast(carryover_by_block), [*self.key, "_block"], "left")
                .withColumns(
                    {
                        name: F.col(name) + F.coalesce(carryover[name], F.lit(0))
                        for name in sums
                    }
                )
                .withColumns(
                    {name: F.coalesce(name, carryover[name]) for name in lasts}
                )
                .select(*df.columns)
            )
        return replace(self, blocked=df)

    def _carried(
        self, sums: Mapping[str, Column], lasts: Mapping[str, Column]
    ) -> DataFrame:
        """Compute the carry-over from preceding blocks for each block of a split group."""
        sort_key = F.struct(*self.order)
        block_aggregates = (
            self.blocked.filter("_is_cut")
            .groupBy(*self.key, "_block")
            .agg(
                *[F.sum(value).alias(name) for name, value in sums.items()],
                *[
                    F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                    for name, value in lasts.items()
                ],
            )
        )
        carryover = _aggregate_preceding_rows(
            Window.partitionBy(*self.key).orderBy("_block"),
            {name: F.col(name) for name in sums},
            {name: F.col(name) for name in lasts},
        )
        return block_aggregates.withColumns(carryover).select(
            *self.key, "_block", F.struct(*carryover).alias("_carried")
        )


def build_ordered_groups(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    min_block_rows: int = MIN_BLOCK_ROWS,
    parent: str | None = None,
) -> OrderedGroups:
    """Group ``df`` by ``key`` in ascending ``order``, splitting large groups into blocks.

    Boundaries are sampled uniformly from the whole input, so each group gets them in proportion to its size,
    regardless of how its sort keys are distributed. ``df`` is read more than once and must be deterministic.
    The small intermediate tables are written under ``parent``, which defaults to the shared directory.
    """
    row_count = df.count()
    boundary_count = min(
        row_count // min_block_rows,
        BOUNDARIES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_BOUNDARIES,
    )
    if not boundary_count:
        return OrderedGroups(
            df.withColumn("_block", F.lit(0)), key, order, has_cuts=False
        )

    boundaries = materialize(
        _sample_boundaries(df, key, order, boundary_count, row_count), parent
    )
    with_boundaries = (
        df.join(F.broadcast(boundaries), list(key), "left")
        if key
        else df.withColumn("_cuts", boundaries.scalar())
    )
    blocked = _with_block_index(with_boundaries, order, boundary_count).select(
        *df.columns, "_is_cut", "_block"
    )
    return OrderedGroups(blocked, key, order, has_cuts=True, parent=parent)


def ordered_groups_from_blocks(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    block_col: str | None,
    parent: str | None = None,
) -> OrderedGroups:
    """Build ordered groups from rows that are already split into blocks.

    ``block_col`` must ascend with ``order``. Pass None if all groups are small enough not to need splitting.
    """
    blocked = df.withColumns(
        {"_block": F.col(block_col) if block_col else F.lit(0), "_is_cut": F.lit(True)}
    )
    return OrderedGroups(blocked, key, order, has_cuts=bool(block_col), parent=parent)


def count_at_or_before(
    df: DataFrame, array_col: str, value_col: str, max_length: int, output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of elements <= ``value_col`` in the sorted ``array_col``, using binary search.

    The loop is unrolled because a lambda would break whole-stage codegen and copy the array into every row. Each
    step uses a single-row generator; otherwise the optimizer would inline the steps, doubling the work each time.
    """
    df = df.withColumn(output_col, F.lit(0))
    for stride in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        step_sql = f"{output_col} + if(get({array_col}, {output_col} + {stride - 1}) <= {value_col}, {stride}, 0)"
        df = df.withColumn(output_col, F.expr(f"explode(array({step_sql}))"))
    return df


def with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str, parent: str | None = None
) -> DataFrame:
    """Add a global 1-based row number in ascending ``order``, avoiding a single-partition sort."""
    groups = build_ordered_groups(df, [], order, parent=parent)
    return groups.preceding(sums={output_col: F.lit(1)}).rows.withColumn(
        output_col, F.col(output_col) + 1
    )


def _aggregate_preceding_rows(
    window: WindowSpec, sums: Mapping[str, Column], lasts: Mapping[str, Column]
) -> dict[str, Column]:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
            for name, value in sums.items()
        },
        **{
            name: F.last(value, ignorenulls=True).over(preceding_window)
            for name, value in lasts.items()
        },
    }


def _sample_boundaries(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    boundary_count: int,
    row_count: int,
) -> DataFrame:
    """Sample the ``boundary_count`` lowest-hash rows and collect their sort keys into a sorted array per group.

    Unlike random sampling, this produces the same boundaries when tasks are retried after an executor failure.
    """
    hash_threshold = min(2**64 * 2 * boundary_count // row_count - 2**63, 2**63 - 1)
    return (
        df.select(
            *key,
            F.struct(*order).alias("_position"),
            F.xxhash64(*key, *order).alias("_hash"),
        )
        .filter(F.col("_hash") <= hash_threshold)
        .orderBy("_hash", *key, "_position")
        .limit(boundary_count)
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )


def _with_block_index(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add ``_block``, the number of the group's sorted boundaries (``_cuts``) at or before each row."""
    df = df.withColumns(
        {"_is_cut": F.isnotnull("_cuts"), "_position": F.struct(*order)}
    )
    return count_at_or_before(df, "_cuts", "_position", max_boundaries, "_block")
