"""Test streaming jobs with different micro-batch boundaries and with a crash before every commit."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.schema import DEPOSITS, PROVIDERS_MAP, TRANSACTION_TABLES, TXN_FEED
from tallyhouse.sources.warehouse import Warehouse, create_empty_warehouse
from tallyhouse.streaming import alerts, ingest, live
from tallyhouse.streaming.keys import RANGE_BITS, KeyIndex
from tallyhouse.streaming.runtime import StreamJob
from tallyhouse.streaming.tables import RETAINED_VERSIONS, VersionedTable
from tests.datasets import WORKED_EXAMPLE
from tests.row_by_row import strict_load
from tests.support import (
    assert_matches_definition,
    to_multiset,
    list_data_files,
    create_df,
    read_tables,
    collect_tuples,
    write_delivery,
    write_tables,
)

BATCH_WRITERS = {
    ingest.stream_insert_if_absent: "appended_transactions",
    live.stream_usd_conversion: "converted_feed",
    live.stream_monthly_summary: "feed_summary",
    live.stream_latest_rates: "current_rates",
    live.stream_quality_monitor: "hourly_faults",
    alerts.stream_deposit_limit_alerts: "deposit_limit_alerts",
    alerts.stream_quick_withdrawals: "quick_withdrawals",
}


@pytest.fixture
def crashed_batches(monkeypatch):
    """Fail each batch's first attempt after its writes complete, and return the list of failed batch IDs."""
    crashed_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id not in crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise InterruptedError("crash before the commit")

        return original_foreach_batch(writer, process_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    return crashed_batch_ids


def restart_query(start_query):
    with pytest.raises(StreamingQueryException, match="crash before the commit"):
        start_query().awaitTermination()
    return start_query()


def make_payment_row(seq_no, received_at, kind, txn_id, amount="1"):
    return seq_no, received_at, kind, txn_id, 1, "2026-01-01", 1, amount, "USD", None


def replay_row_by_row(monkeypatch):
    def replay(job, feed_df, start_query):
        for (seq_no,) in sorted(set(collect_tuples(feed_df.select("seq_no")))):
            feed_df.filter(feed_df.seq_no == seq_no).write.parquet(
                job.landing_dir, mode="append"
            )
            start_query().awaitTermination()

    monkeypatch.setattr(StreamJob, "replay", replay)


def test_incomplete_row_is_quarantined_without_marking_its_key_as_seen(
    spark, worked_example
):
    incomplete, complete, duplicate, already_stored = [
        make_payment_row(1, "2026-01-01 00:00", "deposit", 50, amount=None),
        make_payment_row(2, "2026-01-01 00:00", "deposit", 50),
        make_payment_row(3, "2026-01-01 00:00", "deposit", 50, amount="2"),
        make_payment_row(4, "2026-01-01 00:00", "deposit", 1),
    ]
    job = StreamJob.in_shared_folder(spark)
    warehouse = Warehouse(spark, worked_example)
    feed_df = create_df(
        spark, TXN_FEED, [incomplete, complete, duplicate, already_stored]
    )
    job.replay(
        feed_df, lambda: ingest.start_transaction_loader(job, warehouse), slices=4
    )
    assert to_multiset(ingest.appended_transactions(job).read()) == to_multiset(
        create_df(spark, TXN_FEED, [complete])
    )
    assert to_multiset(ingest.quarantine(job).read()) == to_multiset(
        create_df(spark, TXN_FEED, [incomplete])
    )


def test_key_index_prunes_by_id_range_and_reflects_later_loads(spark):
    range_start = 5 << RANGE_BITS
    warehouse = create_empty_warehouse(spark)
    key_index = KeyIndex(StreamJob.in_shared_folder(spark), warehouse)
    batch_df = create_df(
        spark,
        TXN_FEED,
        [
            make_payment_row(
                offset, "2026-01-01 00:00", "deposit", range_start + offset
            )
            for offset in range(3)
        ],
    )
    for batch_id, stored_ids, expected in (
        (0, [1, range_start], [range_start + 1, range_start + 2]),
        (1, [range_start + 1], [range_start + 2]),
    ):
        warehouse.append(
            DEPOSITS,
            create_df(
                spark,
                DEPOSITS,
                [(n, 1, "2024-01-01", 1, "1", "USD") for n in stored_ids],
            ),
        )
        unseen_df = key_index.unseen(batch_df, batch_id)
        assert sorted(row.id for row in unseen_df.collect()) == expected
        assert unseen_df.inputFiles() and all(
            "/id_range=5/" in path for path in unseen_df.inputFiles()
        )


def test_versioned_table_retains_only_latest_versions(spark, tmp_path):
    table = VersionedTable(
        StreamJob(spark, "unused", str(tmp_path)), "live", "id bigint"
    )
    for batch_id in range(5):
        table.write(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert (collect_tuples(table.latest()), collect_tuples(table.latest(before=4))) == (
        [(4,)],
        [(3,)],
    )
    assert len(list_data_files(tmp_path)) == RETAINED_VERSIONS


def test_deposit_limit_alert_is_not_retracted_or_duplicated(
    spark, tmp_path, monkeypatch
):
    id_amount_pairs = [(1, "600"), (1, "900"), (2, "400"), (3, "-500"), (4, "700")]
    feed = [
        make_payment_row(seq_no, "2026-01-01 00:00", "deposit", *row)
        for seq_no, row in enumerate(id_amount_pairs)
    ]
    replay_row_by_row(monkeypatch)
    alerts_df = alerts.stream_deposit_limit_alerts(
        spark, write_tables(tmp_path, WORKED_EXAMPLE | {"txn_feed": feed})
    )
    assert collect_tuples(alerts_df) == [(1, date(2026, 1, 1), 2, 2, 1000, 2)]


def test_late_arriving_deposit_flags_withdrawals_from_earlier_batches(
    spark, tmp_path, monkeypatch
):
    feed = [
        make_payment_row(1, "2026-01-05 12:00:00", "withdrawal", 1),
        make_payment_row(2, "2026-01-06 12:00:00", "withdrawal", 2),
        make_payment_row(3, "2026-01-06 12:00:00.000001", "withdrawal", 3),
        make_payment_row(4, "2026-01-05 12:00:00", "deposit", 1),
    ]
    replay_row_by_row(monkeypatch)
    alerts_df = alerts.stream_quick_withdrawals(
        spark, write_tables(tmp_path, {"txn_feed": feed})
    )
    assert collect_tuples(alerts_df.select("withdrawal_id")) == [(2,)]


def test_job_with_trigger_interval_keeps_processing_new_files(spark, small, tmp_path):
    warehouse = Warehouse(spark, small)
    job = StreamJob(
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "job"),
        interval="100 milliseconds",
    )
    query = live.start_quality_monitor(job, warehouse.read(PROVIDERS_MAP))
    try:
        for predicate in ("received_at < '2026-02-01'", "received_at >= '2026-02-01'"):
            warehouse.read(TXN_FEED).filter(predicate).write.parquet(
                job.landing_dir, mode="append"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_definition(live.hourly_faults(job).latest(), "hourly_faults", small)


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_streamed_deliveries_match_row_by_row_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    snapshots = [
        {},
        *(tables for *_, tables in strict_load(read_tables(data_dir)["csv_records"])),
    ]
    expected = []
    for table in TRANSACTION_TABLES:
        columns = [
            "id",
            "player_id",
            table.date_column,
            "provider_id",
            "amount",
            "currency",
            "game_id",
        ]
        rows = snapshots[-1].get(table.name, [])
        expected += [
            (table.kind, *map(dict(zip(table.columns, row)).get, columns), row[-1])
            for row in rows
        ]
    assert to_multiset(ingest.stream_csv_load(spark, data_dir)) == to_multiset(expected)


def test_restart_does_not_load_rejected_delivery(spark, tmp_path, crashed_batches):
    deliveries = {
        "2024-04-01": {"deposits": [(100, 1, "2024-01-01", 1, "5", "USD")]},
        "2024-05-01": WORKED_EXAMPLE,
        "2024-06-01": {"deposits": [(200, 1, "2024-01-01", 1, "5", "USD")]},
    }
    for day, tables in deliveries.items():
        write_delivery(tmp_path / "landing" / f"delivery_date={day}", tables)
    for day in list(deliveries)[:2]:
        (
            tmp_path / "landing" / f"delivery_date={day}" / ingest.READY_MARKER
        ).write_text("complete")
    job = StreamJob(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    warehouse = create_empty_warehouse(spark)
    restart_query(
        lambda: ingest.start_delivery_loader(job, warehouse)
    ).awaitTermination()
    assert sorted(collect_tuples(warehouse.read(DEPOSITS).select("id"))) == [
        (deposit_id,) for deposit_id in range(1, 7)
    ]
