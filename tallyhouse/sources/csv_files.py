"""Read CSV deliveries from disk.

A delivery is a directory with one ``<table>.csv`` per raw table, in UTF-8 with LF or CRLF line endings. A large
file may instead be a directory of part files, split on record boundaries, whose names sort in file order.

The files are read as text lines. Spark's CSV reader would drop blank records, which must reject a delivery,
and supports quoted line breaks only by reading each whole file in a single task. Lines are merged
only when a quoted field is properly closed. An unclosed quote makes its own line a malformed record
and does not affect the following lines, so it can neither hide them nor collapse a whole file into one row.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.text import (
    closes_in_mid_field,
    ends_in_quotes,
    normalize_csv_record,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.joins import fits_broadcast, lookup_join
from tallyhouse.operators.ordered import ordered_groups_from_blocks
from tallyhouse.schema import RAW_TABLES
from tallyhouse.sources import storage

_FILE_NAMES = [table.file_name for table in RAW_TABLES]
_FILE_KEY = ["delivery_date", "file_name"]
# A split is the byte range of one part file (the ``piece`` column) that a single task reads.
_SPLIT_KEY = [*_FILE_KEY, "piece", "offset"]
_LINE_KEY = [*_FILE_KEY, "record_id"]


def list_deliveries(spark: SparkSession, landing_dir: str) -> dict[date, str]:
    """The folders of ``landing_dir`` named ``delivery_date=<yyyy-MM-dd>``, oldest first."""
    names = [
        name
        for name in storage.list_names(spark, landing_dir)
        if name.startswith("delivery_date=")
    ]
    return {
        parse_delivery_date(name): f"{landing_dir}/{name}" for name in sorted(names)
    }


def parse_delivery_date(delivery_dir: str) -> date:
    """Parse the date from a delivery directory name."""
    return date.fromisoformat(delivery_dir.rpartition("delivery_date=")[2])


def unpack_archive(records: DataFrame, landing_dir: str) -> dict[date, str]:
    """Write archived records back out as deliveries, with each task writing its own part files.

    Field values and record boundaries are preserved, even for records with unbalanced quotes.
    """
    (
        records.withColumn(
            "file_name",
            F.when(F.col("file_name").isin(*_FILE_NAMES), F.col("file_name")),
        )
        .fillna("other", "file_name")
        .repartitionByRange(*_FILE_KEY, "record_id")
        .sortWithinPartitions(*_FILE_KEY, "record_id")
        .select(*_FILE_KEY, normalize_csv_record(F.col("raw_text")))
        .write.partitionBy(*_FILE_KEY)
        .text(landing_dir, lineSep="\r\n")
    )
    return list_deliveries(records.sparkSession, landing_dir)


def read_deliveries(
    spark: SparkSession, delivery_dirs: Mapping[date, str], scratch_dir: str
) -> tuple[DataFrame, dict[date, set[str]]]:
    """Return all records, including headers, and the names of the non-empty files in each delivery.

    Records have the archive columns plus an ``open_quote`` flag; ``record_id`` is the record's starting line
    number. The lines are materialized once in ``scratch_dir`` so that their positions are stable across
    downstream reads.
    """
    lines = union_by_name(
        _read_lines(spark, path, delivery_date)
        for delivery_date, path in delivery_dirs.items()
    )
    lines = storage.materialize(
        lines.withColumn("open_quote", ends_in_quotes(F.col("raw_text"))), scratch_dir
    )
    splits = storage.materialize(_compute_split_offsets(lines), scratch_dir)
    file_stats = (
        splits.groupBy(*_FILE_KEY).agg(F.bool_or("in_doubt"), F.max("offset")).collect()
    )
    records = lookup_join(lines, splits, _SPLIT_KEY).withColumn(
        "record_id", F.col("position") + F.col("shift")
    )

    if last_offsets := [
        last_offset
        for _, _, has_open_quote, last_offset in file_stats
        if has_open_quote
    ]:
        is_candidate = F.col("file_name").isin(
            *sorted(
                {name for _, name, has_open_quote, _ in file_stats if has_open_quote}
            )
        )
        record_starts = _find_record_starts(
            records.filter(is_candidate & F.col("in_doubt")),
            any(last_offsets),
            scratch_dir,
        )
        if fits_broadcast(record_starts):
            records = _merge_multiline_records(records, record_starts)
        else:
            records = union_by_name(
                [
                    records.filter(~is_candidate),
                    _merge_multiline_records(
                        records.filter(is_candidate), record_starts
                    ),
                ]
            )
    text = F.col("raw_text")
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    files_by_delivery = {
        delivery_date: {name for day, name, *_ in file_stats if day == delivery_date}
        for delivery_date in delivery_dirs
    }
    return (
        records.select(*_LINE_KEY, text_without_cr.alias("raw_text"), "open_quote"),
        files_by_delivery,
    )


def drop_headers(records: DataFrame) -> DataFrame:
    """Drop each file's header record. Fields are mapped by position, so the header's content is ignored.

    A header whose end cannot be determined is kept and rejects the delivery. This happens when it has an
    unclosed quote, or when the file has bare CR line endings and is read as one line.
    """
    return records.filter(
        (F.col("record_id") > 1)
        | F.col("open_quote")
        | F.col("raw_text").rlike(r'\A[^"\r]*+\r')
    )


def _read_lines(
    spark: SparkSession, delivery_dir: str, delivery_date: date
) -> DataFrame:
    """Read each line of a delivery with its split key and a ``position`` that is consecutive within the split."""
    # Spark treats paths as glob patterns, so escape any special characters.
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{delivery_dir}/{name}")
        for name in storage.list_names(spark, delivery_dir)
        if name.removeprefix("file_name=") in _FILE_NAMES
    ]
    part_file = F.col("_metadata.file_name")
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        date_literal(delivery_date).alias("delivery_date"),
        F.when(part_file.isin(*_FILE_NAMES), part_file)
        .otherwise(F.substring_index(parent_dir, "=", -1))
        .alias("file_name"),
        part_file.alias("piece"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("raw_text"),
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return one row per split, with the ``shift`` that converts its positions to 1-based line numbers.

    A split is flagged ``in_doubt`` if any line of its part file, parsed in isolation, ends inside quotes.
    """
    # Order by name length first so that numbered part files sort numerically.
    cumulative_window = Window.partitionBy(*_FILE_KEY).orderBy(
        F.length("piece"), "piece", "offset"
    )
    return (
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            F.count("*").alias("line_cnt"),
            F.max("position").alias("last_position"),
            F.bool_or("open_quote").alias("open_quote"),
        )
        .withColumn(
            "shift", F.sum("line_cnt").over(cumulative_window) - F.col("last_position")
        )
        .select(
            *_SPLIT_KEY,
            "shift",
            F.bool_or("open_quote")
            .over(Window.partitionBy(*_FILE_KEY, "piece"))
            .alias("in_doubt"),
        )
    )


def _find_record_starts(
    lines: DataFrame, has_splits: bool, scratch_dir: str
) -> DataFrame:
    """Map each line of a multiline record to that record's ``start`` line number.

    Only lines containing a quote matter, and their text is not shuffled. Each one preserves the in-quotes state,
    toggles it, or resets it to a value independent of the previous state. The state at the start of a line
    is therefore determined by the most recent reset and the number of toggles since.
    """
    text = F.col("raw_text")
    line_number = F.col("record_id")
    lines_with_quotes = lines.filter(text.contains('"')).select(
        *_SPLIT_KEY,
        line_number,
        F.col("open_quote").alias("from_outside"),
        ends_in_quotes(text, starts_in_quotes=True).alias("from_inside"),
        closes_in_mid_field(text).alias("is_stray"),
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    is_stray = F.col("is_stray")
    # A reset that ends inside quotes counts as one toggle.
    baseline = F.when(
        from_outside == from_inside, F.col("switches") - from_outside.cast("int")
    )
    starts_in_quotes = (
        F.col("switches") - F.coalesce("baseline", F.lit(0))
    ).bitwiseAND(1) == 1
    closing_lines = (
        ordered_groups_from_blocks(
            lines_with_quotes,
            [*_FILE_KEY, "piece"],
            ["record_id"],
            "offset" if has_splits else None,
            scratch_dir,
        )
        .preceding(sums={"switches": (from_outside & ~from_inside).cast("int")})
        .preceding(lasts={"baseline": baseline})
        .preceding(
            lasts={
                "start": F.when(~starts_in_quotes, line_number),
                "stray": F.when(starts_in_quotes & is_stray, line_number),
            }
        )
        .rows.filter(
            starts_in_quotes
            & ~from_inside
            & ~is_stray
            & (F.coalesce("stray", F.lit(0)) < F.col("start"))
        )
    )
    record_starts = closing_lines.select(
        *_FILE_KEY,
        "start",
        F.explode(F.sequence("start", line_number)).alias("record_id"),
    )
    return storage.materialize(record_starts, scratch_dir)


def _merge_multiline_records(lines: DataFrame, record_starts: DataFrame) -> DataFrame:
    """Merge the lines listed in ``record_starts`` into records, leaving all other lines unchanged."""
    merged_records = (
        lines.join(record_starts, _LINE_KEY)
        .groupBy(*_FILE_KEY, "start")
        .agg(
            F.sort_array(F.collect_list(F.struct("record_id", "raw_text"))).alias(
                "lines"
            )
        )
        .select(
            *_FILE_KEY,
            F.col("start").alias("record_id"),
            F.array_join("lines.raw_text", "\n").alias("raw_text"),
            F.lit(False).alias("open_quote"),
        )
    )
    return union_by_name(
        [lines.join(record_starts, _LINE_KEY, "left_anti"), merged_records]
    )
