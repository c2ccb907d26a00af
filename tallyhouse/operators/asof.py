"""As-of join: match each row to the latest history entry dated on or before it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.ordered import count_at_or_before, build_ordered_groups

MAX_BROADCAST_ROWS = 1_000_000


class AsOfTable:
    """An effective-dated lookup table with at most one entry per ``by`` and ``date``, each valid until the next.

    A history of at most ``max_broadcast_rows`` entries is broadcast, so the input rows are never shuffled. If it
    still fits that limit when expanded to one row per key and day, each match is a single hash lookup; otherwise
    (e.g. after a mistyped year) it is a binary search. Larger histories fall back to :func:`merge_asof`.
    """

    def __init__(
        self,
        entries_df: DataFrame,
        by: str,
        date: str,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ):
        self._entries = entries_df.dropna(subset=[by, date])
        self._by = by
        self._date = date
        self._max_broadcast_rows = max_broadcast_rows

    def attach(self, df: DataFrame, on: str) -> DataFrame:
        """Add the columns of the entry in effect on each row's ``on`` date, or nulls if there is no match.

        No row is dropped or duplicated. ``df`` may be a streaming DataFrame if the history can be broadcast.
        """
        stats = self._span
        if (
            stats.key_count * (stats.last_day - stats.first_day + 1)
            <= self._max_broadcast_rows
        ):
            return self._join_by_day(df, on)
        if stats.entry_count <= self._max_broadcast_rows:
            return self._search(df, on)
        if df.isStreaming:
            raise ValueError(
                f"{stats.entry_count} entries are too many to broadcast; attach them in foreachBatch"
            )
        return merge_asof(df, self._entries, self._by, on, self._date)

    @cached_property
    def _span(self) -> Row:
        day = F.unix_date(self._date)
        return self._entries.agg(
            F.count("*").alias("entry_count"),
            F.count_distinct(self._by).alias("key_count"),
            F.coalesce(F.min(day), F.lit(0)).alias("first_day"),
            F.coalesce(F.max(day), F.lit(0)).alias("last_day"),
        ).first()

    @cached_property
    def _calendar(self) -> DataFrame:
        """The entries forward-filled to one row per key and day, up to the last day of the whole history."""
        day = F.unix_date(self._date)
        next_entry_day = F.lead(day, default=self._span.last_day + 1).over(
            Window.partitionBy(self._by).orderBy(self._date)
        )
        return (
            self._entries.withColumn("_until", next_entry_day - 1)
            .filter(day <= F.col("_until"))
            .withColumn("_day", F.explode(F.sequence(day, "_until")))
            .drop("_until")
            # The keys are already unique, but this lets Spark eliminate the join when no entry column is used.
            .dropDuplicates([self._by, "_day"])
        )

    def _join_by_day(self, df: DataFrame, on: str) -> DataFrame:
        day = F.unix_date(on)
        last_day = self._span.last_day
        return (
            df.withColumn("_day", F.when(day > last_day, last_day).otherwise(day))
            .join(F.broadcast(self._calendar), [self._by, "_day"], "left")
            .select(*df.columns, *_other_columns(self._entries, self._by))
        )

    def _search(self, df: DataFrame, on: str) -> DataFrame:
        entry = F.struct(
            F.col(self._date).alias("_date"),
            *(value_columns := _other_columns(self._entries, self._by)),
        )
        lookup_df = self._entries.groupBy(self._by).agg(
            F.sort_array(F.collect_list(entry)).alias("_entries")
        )
        joined_df = df.join(
            F.broadcast(lookup_df.withColumn("_dates", F.col("_entries._date"))),
            self._by,
            "left",
        )
        indexed_df = count_at_or_before(
            joined_df, "_dates", on, self._span.entry_count, "_earlier"
        )
        matched_entry = F.get("_entries", F.col("_earlier") - 1)
        return indexed_df.select(
            *df.columns, *[matched_entry[name].alias(name) for name in value_columns]
        )


def merge_asof(
    df: DataFrame,
    entries_df: DataFrame,
    by: str,
    on: str,
    entry_date: str,
    tie_break: str | None = None,
) -> DataFrame:
    """As-of join two large DataFrames in a single shuffle.

    Rows and entries are unioned and sorted by date, with entries first within a day, and each row is matched
    to the last preceding entry. If a key can have several entries on one day, the numeric ``tie_break``
    column must order them.
    """
    value_columns = _other_columns(entries_df, by)
    combined_df = union_by_name(
        [
            entries_df.dropna(subset=[by, entry_date]).select(
                by,
                F.col(entry_date).alias(on),
                F.lit(False).alias("_is_row"),
                (F.col(tie_break) if tie_break else F.lit(0)).alias("_place"),
                F.struct(*value_columns).alias("_entry"),
            ),
            # The hash acts as a salt, so rows with the same key and day can be split across partitions.
            df.withColumns({"_is_row": F.lit(True), "_place": F.xxhash64(*df.columns)}),
        ]
    )
    return (
        build_ordered_groups(combined_df, [by], [on, "_is_row", "_place"])
        .preceding(lasts={"_match": F.col("_entry")})
        .rows.filter("_is_row")
        .select(*df.columns, "_match.*")
    )


def _other_columns(entries_df: DataFrame, by: str) -> list[str]:
    return [name for name in entries_df.columns if name != by]
