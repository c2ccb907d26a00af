"""Read and write relational database tables in parallel over JDBC."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import anti_join_stored
from tallyhouse.schema import Field, Table
from tallyhouse.sources import storage

log = logging.getLogger(__name__)

JDBC_CONF_PREFIX = "spark.tallyhouse.jdbc."
MAX_WRITE_ATTEMPTS = 3
JDBC_BATCH_SIZE = 10_000
ROWS_PER_TRANSACTION = 500_000

# Derby's largest comparable string type and maximum decimal precision. Other databases use the full types.
_DERBY_TEXT = "VARCHAR(32672)"
_DERBY_PRECISION = 31


@dataclass(frozen=True)
class Database:
    """A JDBC ``url`` with its connection ``properties``, such as user and password.

    A job opens at most ``connections`` connections per table.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """The database at ``spark.tallyhouse.jdbc.url``; ``connections`` and properties take that prefix too.

        Without a URL, a session that runs in one process gets a new embedded database.
        """
        settings = {
            name.removeprefix(JDBC_CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(JDBC_CONF_PREFIX)
        }
        if "url" in settings:
            url = settings.pop("url")
            connections = int(settings.pop("connections", cls.connections))
            return cls(spark, url, settings, connections)
        database_uri = urlparse(
            storage.qualify_path(spark, storage.new_scratch_path(spark, "database"))
        )
        if not storage.is_local_mode(spark) or database_uri.scheme != "file":
            raise RuntimeError(
                f"set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
            )
        return cls.embedded(spark, database_uri.path)

    @classmethod
    def embedded(cls, spark: SparkSession, database_dir: str) -> Database:
        """Return an embedded Derby database in ``database_dir``. It runs in this JVM and opens no port."""
        system = spark._jvm.java.lang.System
        if not system.getProperty("derby.stream.error.file"):
            storage.make_dirs(spark, database_dir)
            system.setProperty("derby.stream.error.file", f"{database_dir}/derby.log")
        return cls(spark, f"jdbc:derby:{database_dir}/data;create=true")

    def create(self, table: Table) -> None:
        """Create a table with its primary key if it does not exist. Foreign keys are not declared."""
        if not self._exists(table):
            self.execute(self.definition(table))

    def definition(self, table: Table) -> str:
        """Return the ``CREATE TABLE`` statement in this database's dialect."""
        length_columns = self._key_lengths(table)
        columns = [
            f'"{column.name}" {self._column_type(column)} NOT NULL'
            for column in table.fields
        ]
        columns += [f'"{name}" INTEGER NOT NULL' for name in length_columns]
        primary_key = ", ".join(f'"{name}"' for name in (*table.key, *length_columns))
        return f"CREATE TABLE {table.name} ({', '.join(columns)}, PRIMARY KEY ({primary_key}))"

    def read(self, table: Table) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on the first key column."""
        partition_column = f'"{table.key[0]}"'
        reader = self.spark.read.format("jdbc").options(
            **self.properties,
            url=self.url,
            dbtable=table.name,
            fetchsize=JDBC_BATCH_SIZE,
        )
        with self._connection() as connection:
            bounds = connection.createStatement().executeQuery(
                f"SELECT MIN({partition_column}) FROM {table.name} UNION ALL SELECT MAX({partition_column}) FROM {table.name} ORDER BY 1"
            )
            low, high = (bounds.next() and bounds.getString(1) for _ in range(2))
        if low != high:
            reader.options(
                partitionColumn=partition_column,
                lowerBound=low,
                upperBound=high,
                numPartitions=self.connections,
            )
        return reader.load().select(
            *[F.col(column.name).cast(column.type) for column in table.fields]
        )

    def insert_absent(
        self,
        table: Table,
        df: DataFrame,
        rows_per_transaction: int = ROWS_PER_TRANSACTION,
    ) -> None:
        """Insert rows whose key is not yet in the table, creating it if needed. ``df`` must be unique by key.

        Each task is one transaction. If an executor is lost after committing but before reporting success, the
        retried task violates the primary key; the next attempt then writes only the rows still missing.
        """
        self.create(table)
        for attempts_left in reversed(range(MAX_WRITE_ATTEMPTS)):
            try:
                return self._insert(
                    table,
                    anti_join_stored(df, self.read(table), table.key),
                    rows_per_transaction,
                )
            except Py4JJavaError:
                if not attempts_left:
                    raise
                log.warning(
                    "writing to %s failed; offering the missing rows again", table.name
                )

    def replace_rows(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with ``df`` by loading a staging table, then swapping the rows in one transaction."""
        staging_table = replace(table, name=f"{table.name}_{uuid.uuid4().hex[:12]}")
        self.create(table)
        self.create(staging_table)
        try:
            self.insert_absent(staging_table, df)
            self.execute(
                f"DELETE FROM {table.name}",
                f"INSERT INTO {table.name} SELECT * FROM {staging_table.name}",
            )
        finally:
            self.execute(f"DROP TABLE {staging_table.name}")

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    def _insert(self, table: Table, df: DataFrame, rows_per_transaction: int) -> None:
        """Stage ``df`` as sorted files using the whole cluster, then insert ``connections`` files at a time."""
        with storage.scratch_folder(self.spark) as scratch_dir:
            writer = df.sortWithinPartitions(*table.key).write.option(
                "maxRecordsPerFile", rows_per_transaction
            )
            writer.parquet(scratch_dir)
            reader = self.spark.read.schema(df.schema)
            files = sorted(reader.parquet(scratch_dir).inputFiles())
            for start in range(0, len(files), self.connections):
                batch_df = reader.parquet(
                    *map(unquote, files[start : start + self.connections])
                )
                writer = batch_df.withColumns(self._key_lengths(table)).write
                writer.options(
                    numPartitions=self.connections, batchsize=JDBC_BATCH_SIZE
                )
                writer.jdbc(self.url, table.name, "append", dict(self.properties))

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _column_type(self, column: Field) -> str:
        if column.type == "string":
            return _DERBY_TEXT if self._is_derby else "TEXT"
        return (
            column.type.replace("(38,", f"({_DERBY_PRECISION},")
            if self._is_derby
            else column.type
        ).upper()

    def _exists(self, table: Table) -> bool:
        try:
            self.execute(f"SELECT 1 FROM {table.name} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def _key_lengths(self, table: Table) -> dict:
        """Return the length columns added to string keys on Derby, which ignores trailing spaces in comparisons."""
        if not self._is_derby:
            return {}
        string_keys = [
            column.name
            for column in table.fields
            if column.name in table.key and column.type == "string"
        ]
        return {f"{name}_length": F.length(name) for name in string_keys}

    @contextmanager
    def _connection(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()
