"""Test reading CSV deliveries from disk, including files that span many input splits. All data is synthetic."""

import csv
import io
import random
from datetime import date

import pytest

from tallyhouse.functions.text import split_fields
from tallyhouse.schema import CSV_RECORDS
from tallyhouse.sources.csv_files import read_deliveries, unpack_archive
from tallyhouse.sources.warehouse import Warehouse
from tests.support import get_physical_plan, collect_tuples

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def read_records(spark, delivery_dir, scratch_dir):
    records_df, _ = read_deliveries(
        spark, {date(2024, 4, 1): str(delivery_dir)}, str(scratch_dir)
    )
    return collect_tuples(
        records_df.orderBy("file_name", "record_id").select("file_name", "raw_text")
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_preserves_quoted_line_breaks_across_input_splits(
    spark, session_with, tmp_path, ending
):
    rng = random.Random(8)

    def generate_record(number):
        buffer = io.StringIO()
        names = [
            "".join(
                rng.choices(['"', ",", "\n", "\r\n", "é", "ab"], k=rng.randrange(6))
            )
            for _ in range(2)
        ]
        csv.writer(buffer).writerow([number, *names])
        text = buffer.getvalue().removesuffix("\r\n")
        return rng.choice(
            [text] * 6 + ["", f'{number},a 5" disk,1', f'5",{text}', f'{text},5"']
        )

    records = [generate_record(number) for number in range(900)] + [
        "last,without,ending"
    ]
    (tmp_path / "games_map.csv").write_bytes(ending.join(records).encode())
    with session_with(TINY_SPLITS_CONF):
        actual = read_records(spark, tmp_path, tmp_path / "scratch")
    assert actual == [("games_map.csv", text) for text in records]


@pytest.mark.parametrize("last_line", ["3,plain", '3,"quoted"'])
def test_unclosed_quote_does_not_consume_following_lines(spark, tmp_path, last_line):
    lines = ['1,"open', *["2,plain"] * 2_000, last_line]
    (tmp_path / "providers_map.csv").write_text("\n".join(lines))
    assert [
        text for _, text in read_records(spark, tmp_path, tmp_path / "scratch")
    ] == lines


def test_reassembles_long_multiline_record_with_single_shuffle(spark, tmp_path):
    texts = ["id,name", '1,"' + "line\n" * 2_500 + '"', *["2,plain"] * 50]
    (tmp_path / "providers_map.csv").write_text("\n".join(texts))
    records_df, _ = read_deliveries(
        spark, {date(2024, 4, 1): str(tmp_path)}, str(tmp_path / "scratch")
    )
    plan = get_physical_plan(records_df)
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan
    assert (
        sum("FileScan" in line and "raw_text" in line for line in plan.splitlines())
        <= 3
    )
    assert collect_tuples(records_df.orderBy("record_id").select("raw_text")) == [
        (text,) for text in texts
    ]


def test_reads_part_files_in_numeric_order(spark, tmp_path):
    parts_dir = tmp_path / "in [1] games.csv" / "players.csv"
    parts_dir.mkdir(parents=True)
    for number in range(12):
        (parts_dir / f"piece-{number}").write_text(f"{number}\n")
    actual = read_records(spark, parts_dir.parent, tmp_path / "scratch")
    assert actual == [("players.csv", str(number)) for number in range(12)]


def test_unpack_archive_round_trip_preserves_fields(spark, awkward, tmp_path):
    def collect_fields(df):
        sorted_df = df.orderBy("delivery_date", "file_name", "record_id")
        return collect_tuples(
            sorted_df.select("delivery_date", "file_name", split_fields(df["raw_text"]))
        )

    archive_df = Warehouse(spark, awkward).read(CSV_RECORDS)
    deliveries = unpack_archive(archive_df, str(tmp_path / "landing"))
    assert list(deliveries) == sorted({day for day, _, _ in collect_fields(archive_df)})
    records_df, _ = read_deliveries(spark, deliveries, str(tmp_path / "scratch"))
    assert collect_fields(records_df) == collect_fields(
        archive_df.filter("file_name != 'notes.txt'")
    )
