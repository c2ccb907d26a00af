"""Test writes to shared storage, the ledger store and the relational database."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.jobs import exports
from tallyhouse.plans.marts import monthly_summary
from tallyhouse.schema import CURRENCY_RATES, PROVIDERS_MAP, RAW_TABLES
from tallyhouse.sources import storage
from tallyhouse.sources.database import Database
from tallyhouse.sources.warehouse import Warehouse
from tests.support import list_data_files, create_df, collect_tuples


@pytest.fixture
def database(spark, tmp_path):
    return Database.embedded(spark, str(tmp_path / "database"))


def test_intermediate_tables_are_written_to_shared_dir_and_cleaned_up(spark):
    with storage.scratch_folder(spark) as scratch_dir:
        df = storage.materialize(spark.range(3), scratch_dir)
        assert all(
            spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
        )
        assert df.count() == 3
    assert not Path(scratch_dir).exists()


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        storage.get_shared_dir(spark)


def test_ledger_rewrite_overwrites_only_requested_partition(
    spark, worked_example, tmp_path
):
    warehouse = Warehouse(spark, worked_example).copy(RAW_TABLES)
    store_dir = str(tmp_path / "store")
    exports.write_ledger_store(warehouse, store_dir)
    files_before = list_data_files(store_dir)
    warehouse.append(
        CURRENCY_RATES, create_df(spark, CURRENCY_RATES, [("2024-02-20", "RUB", "50")])
    )
    exports.rewrite_ledger_months(warehouse, store_dir, [date(2024, 2, 1)])
    assert {path.parent.name for path in files_before ^ list_data_files(store_dir)} == {
        "month=2024-02-01"
    }
    february_df = exports.read_ledger_store(spark, store_dir).filter(
        "month = '2024-02-01'"
    )
    assert dict(collect_tuples(february_df.select("kind", "amount_usd"))) == {
        "deposit": None,
        "withdrawal": 30,
    }


def test_insert_absent_does_not_overwrite_existing_rows(spark, database):
    database.insert_absent(PROVIDERS_MAP, create_df(spark, PROVIDERS_MAP, [(1, "old")]))
    database.insert_absent(
        PROVIDERS_MAP, create_df(spark, PROVIDERS_MAP, [(1, "changed"), (2, "new")])
    )
    assert sorted(collect_tuples(database.read(PROVIDERS_MAP))) == [
        (1, "old"),
        (2, "new"),
    ]


def test_insert_absent_limits_rows_per_transaction(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    row_counts = []

    def jdbc_spy(writer, *args):
        original_jdbc(writer, *args)
        row_counts.append(database.read(PROVIDERS_MAP).count())

    monkeypatch.setattr(DataFrameWriter, "jdbc", jdbc_spy)
    df = create_df(
        spark, PROVIDERS_MAP, [(provider_id, "name") for provider_id in range(7)]
    ).coalesce(1)
    replace(database, connections=1).insert_absent(
        PROVIDERS_MAP, df, rows_per_transaction=3
    )
    assert row_counts == [3, 6, 7]


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc

    def simulate_retry_after_commit(writer, *args):
        monkeypatch.undo()
        database.execute("INSERT INTO providers_map VALUES (2, 'two')")
        original_jdbc(create_df(spark, PROVIDERS_MAP, [(2, "two")]).write, *args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", simulate_retry_after_commit)
    database.insert_absent(
        PROVIDERS_MAP, create_df(spark, PROVIDERS_MAP, [(1, "one"), (2, "two")])
    )
    assert sorted(collect_tuples(database.read(PROVIDERS_MAP))) == [
        (1, "one"),
        (2, "two"),
    ]


def test_connection_settings_come_from_session_conf(spark, session_with, monkeypatch):
    # The URL and password are dummy test values.
    settings = {
        "spark.tallyhouse.jdbc.url": "jdbc:example://host/db",
        "spark.tallyhouse.jdbc.password": "sesame",
    }
    with session_with(settings):
        database = Database.from_session(spark)
    assert (database.url, database.properties) == (
        "jdbc:example://host/db",
        {"password": "sesame"},
    )
    assert "sesame" not in repr(database)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.tallyhouse.jdbc.url"):
        Database.from_session(spark)
